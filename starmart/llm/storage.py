"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.session import scratch_root

#: Makes Spark remove a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the session's checkpoint folder that nothing else uses."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint folder and read it back.

    Later steps then start from shared files instead of recomputing ``df``, and
    read only the columns they need. Each call writes to a folder of its own. The
    shuffle files behind it aren't needed again and go at once, so that a job of
    many steps takes the disk of its largest one.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
