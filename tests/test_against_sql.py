"""Jobs compared with their plain-SQL statements on the test tables.

DuckDB runs the SQL over the same Parquet files, registered under their names.
"""

import datetime as dt
import decimal
import glob
import os

import duckdb
import pytest

from starmart.plans import jobs


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approximate_distincts_within_five_percent(spark, scale):
    from pyspark.sql import functions as F
    from tests.conftest import data_dir
    folder = data_dir(scale)
    views = spark.read.parquet(os.path.join(folder, "post_views.parquet"))
    approx = jobs.approx_unique_viewers_by_post(spark, folder)
    exact = (views.filter(F.col("view_by_user_id").isNotNull()).groupBy("post_id")
             .agg(F.count_distinct("view_by_user_id").alias("n")))
    # NULL post ids form a group of their own on both sides.
    joined = approx.join(exact.withColumnRenamed("post_id", "_p"),
                         approx.post_id.eqNullSafe(F.col("_p")), "full")
    assert joined.filter(F.col("n").isNull() | F.col("unique_viewers").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("unique_viewers") - F.col("n")) > 0.05 * F.col("n")).count() == 0
    days = jobs.approx_unique_product_viewers_by_day(spark, folder)
    pv = spark.read.parquet(os.path.join(folder, "product_views.parquet"))
    exact_days = (pv.filter(F.col("user_id").isNotNull() & F.col("view_begin").isNotNull())
                  .groupBy(F.to_date("view_begin").alias("view_day"))
                  .agg(F.count_distinct("user_id").alias("n")))
    j = days.join(exact_days.withColumnRenamed("view_day", "_d"),
                  days.view_day.eqNullSafe(F.col("_d")), "full")
    assert j.filter(F.col("n").isNull() | F.col("unique_viewers").isNull()).count() == 0
    assert j.filter(F.abs(F.col("unique_viewers") - F.col("n")) > 0.05 * F.col("n")).count() == 0
