"""Session settings the jobs rely on.

The jobs compute calendar days in UTC without reading the session time zone, so
they give the same answer on any cluster. ``recommended_conf`` lists settings a
deployment should start from; ``build_session`` applies them for local use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings that matter for these jobs: adaptive execution for skewed joins
# (one post draws a tenth of all views) and for coalescing small shuffles,
# ANSI mode so that bad casts fail instead of silently turning NULL.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Narrow events that meet long texts in a join grow many times over after the shuffle whose
# size adaptive execution goes by; so a hot key is cut up from a smaller size on.
WIDENING_JOIN_CONF: dict[str, str] = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@contextmanager
def widening_joins(spark: SparkSession) -> Iterator[None]:
    """Run what is inside with the settings for joins whose rows grow much wider."""
    before = {key: spark.conf.get(key, None) for key in WIDENING_JOIN_CONF}
    try:
        for key, value in WIDENING_JOIN_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Enough for small writes to fill each other's gaps; each one's plan takes memory of the driver.
WRITES_AT_ONCE = 4


def run_together(spark: SparkSession, writes: Sequence[Callable[[], object]]) -> list:
    """The results of ``writes``, in their order; some of them run at the same time.

    Writes that don't need each other's rows so share the cluster: while one is planned or
    waits for its last task, the others go on.
    """
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]
        return [write.result() for write in running]


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(master: str = "local[*]", app_name: str = "starmart",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings and the web UI off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = recommended_conf(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def scratch_root(spark: SparkSession) -> str:
    """Where jobs may write intermediate tables: the session's checkpoint folder.

    On a cluster this must be a shared folder named by ``spark.checkpoint.dir``.
    Only a local-mode session without one gets a fresh local folder, which is
    then also set as its checkpoint folder.
    """
    root = checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    import tempfile

    local = tempfile.mkdtemp(prefix="starmart-")
    spark.sparkContext.setCheckpointDir(local)
    return (checkpoint_dir(spark) or local).rstrip("/")
