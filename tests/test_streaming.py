"""Streams give the same result as their batch twins, across a stop and restart."""

import datetime as dt
import random
from starmart.schemas import SOURCE_SCHEMAS
from starmart.streaming import scores_stream

UTC = dt.timezone.utc


def _append(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _source(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _players(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    return spark.createDataFrame([(i, f"p{i}@example.com", f"P{i}", None, t, t)
                                  for i in range(1, 6)], SOURCE_SCHEMAS["players"])


def _submissions(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    texts = ["5", "12x", "0", "abc", "-3", "99999999999", "7", "7", "20", "1"]
    return spark.createDataFrame(
        [(i, t + dt.timedelta(minutes=i), (i % 7) + 1, ("pushup", "button", "bubble")[i % 3],
          texts[i % len(texts)]) for i in range(60)], SOURCE_SCHEMAS["score_submissions"])


def test_live_totals_are_the_newest_and_new_checkpoints_lose_nothing(spark, tmp_path):
    schema = "match_id long, user_id long, total int, seq long"
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    # The message with the highest seq arrives first.
    _append(spark.createDataFrame([(1, 1, 9, 5), (1, 2, 4, 2)], schema), folder)
    for part, checkpoint in (([(1, 1, 7, 3)], "a"), ([(2, 1, 3, 9)], "b"), ([], "b")):
        source = _source(spark, folder, spark.createDataFrame([], schema).schema)
        scores_stream.start_live_scores(source, out, str(tmp_path / checkpoint)).awaitTermination()
        if part:
            _append(spark.createDataFrame(part, schema), folder)
    totals = {tuple(r) for r in scores_stream.current_live_totals(spark, out).collect()}
    assert totals == {(1, 1, 9), (1, 2, 4), (2, 1, 3)}
