"""Two-player rooms, changed in bulk.

A room has a host and at most one guest; ``host_id`` and ``join_id`` hold
account ids as text and each is unique across rooms. One call applies one kind
of request to one snapshot of the rooms and returns the new snapshot; callers
order the calls.

- ``room_open``: an empty room per requesting user who does not host one yet
  (being a guest elsewhere is no bar).
- ``room_join``: seats a guest. Refusals, checked in order: the host is not a
  known account (``unknown_host``), the user joins their own room
  (``self_join``), the host has no room (``no_room``) or it is full
  (``room_full``), the user is already a guest (``already_guest``). Requests
  are applied in arrival order, so of two guests for one room the first wins.
- ``room_close``: deletes every room a given user hosts or is a guest in, with
  two equi anti-joins rather than one OR join (which would be a nested loop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.arrival import first_come

ROOM_COLUMNS = ("id", "host_id", "join_id")


def _next_ids(rooms: DataFrame, rows: DataFrame) -> DataFrame:
    """Give new rooms ids above the highest existing one, spaced by arrival order."""
    base = rooms.agg(F.max("id")).first()[0] or 0
    low = rows.agg(F.min("seq")).first()[0] or 0
    return rows.withColumn("id", F.lit(base - low + 1) + F.col("seq"))


def room_open(rooms: DataFrame, requests: DataFrame) -> DataFrame:
    """Rooms after opening one for each requesting user who hosts none."""
    first = requests.groupBy("user_id").agg(F.min("seq").alias("seq"))
    wanted = first.select("seq", F.col("user_id").cast("string").alias("host_id"))
    new = wanted.join(rooms.select("host_id"), "host_id", "left_anti")
    new = _next_ids(rooms, new).select("id", "host_id", F.lit(None).cast("string").alias(
        "join_id"))
    return rooms.select(*ROOM_COLUMNS).unionByName(new)


def room_join(rooms: DataFrame, requests: DataFrame, players: DataFrame
              ) -> tuple[DataFrame, DataFrame]:
    """(status and host name per request, rooms after the joins)."""
    req = requests.select("seq", "user_id", "target_host_id",
                          F.col("user_id").cast("string").alias("guest"))
    hosts = players.select(F.col("id").alias("_host"), F.col("player_name").alias("host_name"))
    snapshot = rooms.select(F.col("host_id").alias("_room"), F.col("join_id").alias("_seated"))
    guests = rooms.filter(F.col("join_id").isNotNull()).select(
        F.col("join_id").alias("_guest")).distinct()
    flagged = (req.join(hosts, F.col("target_host_id").try_cast("bigint") == hosts._host, "left")
               .join(snapshot, req.target_host_id == snapshot._room, "left")
               .join(guests, req.guest == guests._guest, "left"))
    # Refusals that do not depend on other requests of the batch. Being a guest
    # already is checked after a room filled earlier in the batch, as it comes later.
    static = (F.when(F.col("_host").isNull(), "unknown_host")
              .when(F.col("guest") == F.col("target_host_id"), "self_join")
              .when(F.col("_room").isNull(), "no_room")
              .when(F.col("_seated").isNotNull(), "room_full"))
    flagged = flagged.select("seq", "user_id", "target_host_id", "guest", "host_name",
                             static.alias("refusal"),
                             F.col("_guest").isNotNull().alias("seated_elsewhere"))
    candidates = flagged.filter(F.col("refusal").isNull() & ~F.col("seated_elsewhere")).select(
        "seq", "target_host_id", "guest")
    accepted = first_come(candidates, "target_host_id", "guest")
    by_room = accepted.select(F.col("target_host_id").alias("_ar"), F.col("seq").alias("_sr"))
    by_guest = accepted.select(F.col("guest").alias("_ag"), F.col("seq").alias("_sg"))
    joined = (flagged.join(by_room, flagged.target_host_id == by_room._ar, "left")
              .join(by_guest, flagged.guest == by_guest._ag, "left"))
    status = (F.coalesce(F.col("refusal"),
                         F.when(F.col("_sr") < F.col("seq"), "room_full")
                         .when(F.col("seated_elsewhere") | (F.col("_sg") < F.col("seq")),
                               "already_guest")
                         .otherwise("joined")))
    statuses = joined.select(
        "seq", "user_id", "target_host_id", status.alias("status"),
        (status == "joined").alias("success"),
        F.when(status == "joined", "success").otherwise("internal server error").alias("message"),
        "host_name")
    seated = accepted.select(F.col("target_host_id").alias("_r"), F.col("guest").alias("_new"))
    after = (rooms.select(*ROOM_COLUMNS)
             .join(seated, rooms.host_id == seated._r, "left")
             .select("id", "host_id", F.coalesce("join_id", "_new").alias("join_id")))
    return statuses, after


def room_close(rooms: DataFrame, users: DataFrame) -> DataFrame:
    """Rooms after deleting those where any given user is host or guest."""
    ids = users.select(F.col("user_id").cast("string").alias("_u")).distinct()
    kept = rooms.join(ids, rooms.host_id == ids._u, "left_anti")
    kept = kept.join(ids, kept.join_id == ids._u, "left_anti")
    return kept.select(*ROOM_COLUMNS)
