"""Score streams: ingest, a continuously maintained leaderboard and live match totals.

- ``start_score_ingest``: each micro-batch of submissions is parsed, dropped,
  rejected or accepted as the batch ingest does, and committed to the score
  store; a replayed micro-batch is skipped.
- ``start_leaderboard``: bests only grow, so the new top five of a game is the
  top five of the previous top five and the bests of the micro-batch. Every
  step's board is committed as a snapshot.
- ``start_live_scores``: each micro-batch commits the latest total it has per
  player and match, with its place in the order of messages. The newest of these
  is current, in whatever order they were committed.

No stream keeps state, so none grows with the number of players or matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import scores as sc
from starmart.plans.scoring import ingest_batch
from starmart.plans.store import BatchStore
from starmart.streaming.batches import batch_name

BOARD_TABLE = "leaderboard"


def start_score_ingest(submissions: DataFrame, players: DataFrame, path: str, checkpoint: str,
                       available_now: bool = True):
    def each(batch: DataFrame, epoch: int) -> None:
        name = batch_name(batch.sparkSession, checkpoint, epoch)
        ingest_batch(batch.sparkSession, batch, players, path, name)

    writer = (submissions.writeStream.foreachBatch(each)
              .option("checkpointLocation", checkpoint).queryName("score_ingest"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def accepted_bests(submissions: DataFrame, players: DataFrame) -> DataFrame:
    """Best accepted point per (game, player)."""
    accepted = sc.accepted_scores(sc.classify_submissions(submissions, players))
    return sc.player_bests(accepted)


def latest_board(spark: SparkSession, path: str) -> DataFrame | None:
    store = BatchStore(spark, path)
    marks = [m for m in store.markers() if m["table_name"] == BOARD_TABLE]
    if not marks:
        return None
    latest = max(marks, key=lambda m: m["committed_at"])
    return spark.read.parquet(latest["path"])


def start_leaderboard(submissions: DataFrame, players: DataFrame, path: str, checkpoint: str,
                      k: int = 5, available_now: bool = True):
    def each(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        store = BatchStore(spark, path)
        batch_id = batch_name(batch.sparkSession, checkpoint, epoch)
        if store.is_committed(batch_id):
            return
        changed = accepted_bests(batch, players).select("game", "users_id", "best")
        previous = latest_board(spark, path)
        if previous is not None:
            changed = changed.unionByName(previous.select("game", "users_id", "best"))
        merged = changed.groupBy("game", "users_id").agg(F.max("best").alias("best"))
        names = players.select(F.col("id").alias("_player"), "player_name")
        named = merged.join(names.hint("merge"), merged.users_id == names._player, "inner")
        board = sc.rank_bests(named, k)
        written = store.write(BOARD_TABLE, batch_id, board)
        store.commit(batch_id, [written])

    writer = (submissions.writeStream.foreachBatch(each)
              .option("checkpointLocation", checkpoint).queryName("leaderboard"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def board_result(spark: SparkSession, path: str) -> DataFrame:
    board = latest_board(spark, path)
    if board is None:
        return spark.createDataFrame([], "game string, position int, player_name string, best int")
    return board.select("game", "position", "player_name", "best")


def start_live_scores(score_updates: DataFrame, path: str, checkpoint: str,
                      available_now: bool = True):
    """Commit the latest total of every player and match in each micro-batch."""
    def each(batch: DataFrame, epoch: int) -> None:
        store = BatchStore(batch.sparkSession, path)
        batch_id = batch_name(batch.sparkSession, checkpoint, epoch)
        if store.is_committed(batch_id):
            return
        rows = batch.groupBy("match_id", "user_id").agg(
            F.max_by("total", "seq").alias("total"), F.max("seq").alias("seq"))
        store.commit(batch_id, [store.write("live_totals", batch_id, rows)])

    writer = (score_updates.writeStream.foreachBatch(each)
              .option("checkpointLocation", checkpoint).queryName("live_scores"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_live_totals(spark: SparkSession, path: str) -> DataFrame:
    store = BatchStore(spark, path)
    rows = store.read("live_totals")
    if rows is None:
        return spark.createDataFrame([], "match_id bigint, user_id bigint, total int")
    return sc.last_totals(rows)
