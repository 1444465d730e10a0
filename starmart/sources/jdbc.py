"""JDBC sources and sinks, configured from the environment.

Connection settings never appear in code: ``jdbc_settings`` reads
``STARMART_JDBC_URL``, ``STARMART_JDBC_USER``, ``STARMART_JDBC_PASSWORD`` and
``STARMART_JDBC_DRIVER`` (an optional prefix selects another set). A scan reads in
parallel when given a numeric partition column: the bounds come from one
``min``/``max`` query pushed to the database, then ``numPartitions`` range
queries run on the executors. A table without a numeric key is read in parallel by a list
of conditions instead, such as :func:`time_ranges` gives for its event time.
"""

from __future__ import annotations

import os
import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.schemas import SOURCE_SCHEMAS
from starmart.sources.tables import checked


def jdbc_settings(prefix: str = "STARMART_JDBC", env: Mapping[str, str] | None = None
                  ) -> dict[str, str]:
    env = os.environ if env is None else env
    url = env.get(f"{prefix}_URL")
    if not url:
        raise RuntimeError(f"{prefix}_URL is not set")
    opts = {"url": url}
    for key, name in (("user", "USER"), ("password", "PASSWORD"), ("driver", "DRIVER")):
        value = env.get(f"{prefix}_{name}")
        if value:
            opts[key] = value
    return opts


def jdbc_scan(spark: SparkSession, table: str, required: T.StructType | None = None,
              partition_column: str | None = None, num_partitions: int = 8,
              fetchsize: int = 10_000, settings: Mapping[str, str] | None = None) -> DataFrame:
    """Read a whole table, checked against its required columns."""
    opts = dict(settings or jdbc_settings())
    opts.update({"dbtable": table, "fetchsize": str(fetchsize)})
    if partition_column is not None:
        bounds = (spark.read.format("jdbc").options(**{k: v for k, v in opts.items()
                                                          if k != "dbtable"})
                  .option("query", f"SELECT MIN({partition_column}) AS lo, "
                                   f"MAX({partition_column}) AS hi FROM {table}")
                  .load().first())
        if bounds is not None and bounds["lo"] is not None:
            opts.update({"partitionColumn": partition_column, "lowerBound": str(bounds["lo"]),
                         "upperBound": str(bounds["hi"]), "numPartitions": str(num_partitions)})
    df = spark.read.format("jdbc").options(**opts).load()
    return checked(df, table, required)


def time_ranges(column: str, first: dt.date, last: dt.date, parts: int) -> list[str]:
    """SQL conditions that split a table by a time column; each row meets exactly one.

    Rows before ``first`` or without a time meet the first condition, rows after ``last``
    the last one.
    """
    parts = max(1, min(parts, (last - first).days))
    cuts = [first + (last - first) * k / parts for k in range(1, parts)]
    texts = [f"'{dt.datetime.combine(c, dt.time()):%Y-%m-%d %H:%M:%S}'" for c in cuts]
    if not texts:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(texts, texts[1:])]
    return [f"{column} < {texts[0]} OR {column} IS NULL", *between, f"{column} >= {texts[-1]}"]


def jdbc_sources(spark: SparkSession, tables: Sequence[str],
                 conditions: Mapping[str, Sequence[str]] | None = None,
                 settings: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """The named operational tables, checked, ready for the staging jobs.

    Tables in ``conditions`` are read by one query per condition; others by ranges of ``id``
    if their schema has one, else by a single query.
    """
    opts, out = dict(settings or jdbc_settings()), {}
    for table in tables:
        if split := (conditions or {}).get(table):
            url = opts["url"]
            rows = spark.read.jdbc(url, table, predicates=list(split),
                                   properties={k: v for k, v in opts.items() if k != "url"})
            out[table] = checked(rows, table)
        else:
            key = "id" if "id" in SOURCE_SCHEMAS[table].fieldNames() else None
            out[table] = jdbc_scan(spark, table, SOURCE_SCHEMAS[table], key, settings=opts)
    return out


def jdbc_append(df: DataFrame, table: str, batchsize: int = 10_000,
                settings: Mapping[str, str] | None = None) -> None:
    """Append rows by column name to an existing table; the database supplies ids."""
    opts = dict(settings or jdbc_settings())
    opts.update({"dbtable": table, "batchsize": str(batchsize)})
    df.write.format("jdbc").options(**opts).mode("append").save()
