"""Jobs over the recorded frames of a folder: stored frame tables and score audits."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from starmart.operators import motion
from starmart.operators import recordings as rec
from starmart.session import scratch_root
from starmart.sources.tables import read_sources


def store_frames(recorded: DataFrame, usable: Column, path: str,
                 zones: DataFrame | None = None) -> DataFrame:
    """Write the first usable recording of each frame to ``{path}/frames``, and read it back.

    With ``zones`` each frame is stored with its active zone. Unusable recordings go to
    ``{path}/rejects`` as they are.
    """
    recorded.filter(~usable).write.parquet(f"{path}/rejects")
    frames = rec.first_recordings(recorded.filter(usable))
    if zones is not None:
        frames = rec.with_zones(frames, zones)
    frames.write.parquet(f"{path}/frames")
    return recorded.sparkSession.read.parquet(f"{path}/frames")


def _new_path(spark: SparkSession, name: str) -> str:
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def hand_frames_table(spark: SparkSession, base_dir: str) -> DataFrame:
    recorded = read_sources(spark, base_dir, ("hand_frames",))["hand_frames"]
    return store_frames(recorded, rec.usable_hands(), _new_path(spark, "hand-frames"))


def pose_frames_table(spark: SparkSession, base_dir: str) -> DataFrame:
    recorded = read_sources(spark, base_dir, ("pose_frames",))["pose_frames"]
    return store_frames(recorded, rec.usable_pose(), _new_path(spark, "pose-frames"),
                        motion.zones_frame(spark))


def _submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_sources(spark, base_dir, ("score_submissions",))["score_submissions"]


def button_score_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.button_score_audit(hand_frames_table(spark, base_dir),
                                  _submissions(spark, base_dir))


def bubble_score_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.bubble_score_audit(hand_frames_table(spark, base_dir),
                                  _submissions(spark, base_dir))


def pushup_score_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.pushup_score_audit(pose_frames_table(spark, base_dir), motion.zones_frame(spark),
                                  _submissions(spark, base_dir))
