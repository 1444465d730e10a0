"""Recorded game frames: cleaning them, and replaying rounds to check submitted scores.

A recorder may send a frame several times, late or damaged. Cleaning keeps the
first usable recording of each frame; the others are no loss, or are set aside.
A round is replayed from its frames by the games' own rules (``motion``), which
shows scores that a browser submitted but nobody played.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import geometry as g
from starmart.functions.parsing import leading_integer, out_of_int_range
from starmart.functions.sequence import previous_value, running_count
from starmart.operators import motion

HAND_LANDMARKS = 21
POSE_LANDMARKS = 33
ROUND = ["session_id", "submission_seq"]


def _broken_landmark(lm: Column) -> Column:
    """Whether a landmark or one of its coordinates is NULL, NaN or infinite."""
    bad = lm.isNull()
    for c in (lm["x"], lm["y"], lm["z"]):
        bad = bad | c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return bad


def _broken_body(points: Column, count: int) -> Column:
    return (F.size(points) != count) | F.exists(points, _broken_landmark)


def usable_hands() -> Column:
    """Whether all hands and targets of a frame are whole; none at all is fine."""
    hands = F.exists("hands", lambda h: h.isNull() | _broken_body(h, HAND_LANDMARKS))
    targets = F.exists("targets", lambda t: t.isNull() | t["target_id"].isNull()
                       | t["x"].isNull() | t["y"].isNull())
    return ~(F.coalesce(hands, F.lit(False)) | F.coalesce(targets, F.lit(False)))


def usable_pose() -> Column:
    """Whether a frame has a known zone and a whole body or none."""
    known = F.coalesce(F.col("zone_id").isin([zone[0] for zone in motion.ZONES]), F.lit(False))
    body = F.col("landmarks").isNull() | ~_broken_body(F.col("landmarks"), POSE_LANDMARKS)
    return known & body


def first_recordings(frames: DataFrame) -> DataFrame:
    """Of each session's frame the recording with the lowest ``seq``, whole and without it."""
    first = Window.partitionBy("session_id", "frame_no").orderBy("seq")
    return (frames.withColumn("_nth", F.row_number().over(first)).filter("_nth = 1")
            .drop("_nth", "seq"))


def with_zones(frames: DataFrame, zones: DataFrame) -> DataFrame:
    """Pose frames with the kind and the centre of their active zone."""
    centres = zones.select(F.col("zone_id").cast("bigint").alias("zone_id"),
                           F.col("kind").alias("zone_kind"),
                           F.expr("int(x + width / 2)").alias("zone_x"),
                           F.expr("int(y + height / 2)").alias("zone_y"))
    # The zone list is a fixed handful of rows.
    return frames.join(F.broadcast(centres), "zone_id").select(
        "session_id", "frame_no", "ts", "submission_seq", "zone_id", "zone_kind", "zone_x",
        "zone_y", "landmarks")


def _audit(frames: DataFrame, events: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per round its submitted and its replayed score; ``events`` are points of single frames."""
    points = events.groupBy("session_id", "frame_no").agg(F.sum("points").alias("points"))
    rounds = (frames.filter("submission_seq is not null").select(*ROUND, "frame_no")
              .join(points, ["session_id", "frame_no"], "left").groupBy(*ROUND)
              .agg(F.coalesce(F.sum("points"), F.lit(0)).cast("int").alias("replayed")))
    value = F.when(~F.coalesce(out_of_int_range(F.col("raw_point")), F.lit(False)),
                   leading_integer(F.col("raw_point"))).cast("int")
    sent = submissions.select(F.col("seq").alias("submission_seq"), "users_id",
                              value.alias("submitted"))
    return rounds.join(sent, "submission_seq", "left").select(
        *ROUND, "users_id", "submitted", "replayed",
        (F.col("submitted") == F.col("replayed")).alias("agrees"))


def _tested_pointers(frames: DataFrame) -> DataFrame:
    """The pointer in every frame that the running round tests, with the frame's targets."""
    pointers = motion.hand_pointer_track(frames).filter("tested")
    return pointers.join(frames.filter("submission_seq is not null")
                         .select("session_id", "frame_no", "targets"), ["session_id", "frame_no"])


def _near(radius: int) -> Column:
    """Ids of the targets that the pointer touches."""
    near = F.filter("targets", lambda t: F.coalesce(
        g.dist2(F.col("px"), F.col("py"), t["x"], t["y"]) < radius, F.lit(False)))
    return F.coalesce(F.array_distinct(F.transform(near, lambda t: t["target_id"])),
                      F.array().cast("array<bigint>"))


def button_score_audit(hand_frames: DataFrame, submissions: DataFrame) -> DataFrame:
    """Submitted and replayed score of every recorded button round.

    A touched button scores in the session's next tested frame that doesn't touch it,
    for that frame's round.
    """
    frames = hand_frames.filter("game = 'button'").withColumn(
        "mode", F.when(F.col("mode") == "thumb", "thumb").otherwise("index"))
    buttons = F.array(*(F.struct(F.lit(target).alias("target_id"), F.lit(points).alias("points"),
                                 F.array_contains(_near(radius), F.lit(target).cast("bigint"))
                                 .alias("touch"))
                        for target, (radius, points) in motion.BUTTON_TARGETS.items()))
    touches = _tested_pointers(frames).select("session_id", "frame_no", F.inline(buttons))
    ordered = previous_value(touches, ["session_id", "target_id"], "frame_no", "touch", "_before")
    return _audit(frames, ordered.filter("_before and not touch"), submissions)


def bubble_score_audit(hand_frames: DataFrame, submissions: DataFrame) -> DataFrame:
    """Submitted and replayed score of every recorded bubble round.

    Of the frames that touch one bubble the first, third, fifth and so on score.
    """
    frames = hand_frames.filter("game = 'bubble'").withColumn(
        "mode", F.when(F.col("mode").isin("boxing", "kungfu"), F.col("mode")).otherwise("palm"))
    touches = _tested_pointers(frames).select(
        "session_id", "frame_no", F.explode(_near(motion.BUBBLE_RADIUS)).alias("target_id"))
    counted = running_count(touches, ["session_id", "target_id"], "frame_no", "_touch_no")
    return _audit(frames, counted.filter("_touch_no % 2 = 1").withColumn("points", F.lit(1)),
                  submissions)


def pushup_score_audit(pose_frames: DataFrame, zones: DataFrame,
                       submissions: DataFrame) -> DataFrame:
    """Submitted and replayed score of every recorded push-up round: push-ups and jumps.

    The features are checkpointed, since both kinds of points read them.
    """
    features = motion.pose_features(
        pose_frames.filter("submission_seq is not null").drop("zone_kind", "zone_x", "zone_y"),
        zones).checkpoint()
    events = motion.pushup_reps(features).unionByName(motion.jump_hits(features))
    return _audit(pose_frames, events, submissions)
