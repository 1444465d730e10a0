"""The batch store after crashes, repeated loads and changed session settings."""

from __future__ import annotations

import datetime as dt
import os
import threading

import pytest
from pyspark.sql import functions as F

from starmart.functions.keys import key_check, key_id
from starmart.operators import staging as st
from starmart.plans.star import FACT_BY_SUBJECT
from starmart.plans.store import BatchStore
from starmart.plans.warehouse import Warehouse, load_subject, with_key_tables
from starmart.session import WIDENING_JOIN_CONF, run_together, widening_joins
from tests.fixtures import shop


def test_half_written_marker_does_not_block_the_batch(spark, scratch):
    os.makedirs(f"{scratch}/_commits/batch=b1/attempt=crashed/_temporary/0")
    store = BatchStore(spark, scratch)
    assert not store.is_committed("b1")
    store.commit("b1", [store.write("t", "b1", spark.range(3).toDF("id"))])
    again = BatchStore(spark, scratch)
    assert again.is_committed("b1") and again.read("t").count() == 3
    with pytest.raises(ValueError):
        again.commit("b1", [])


def test_second_append_goes_on_above_the_first(spark, scratch):
    for batch in ("one", "two"):
        store = BatchStore(spark, scratch)
        store.commit(batch, [store.append_with_ids("t", batch, spark.range(5).toDF("value"))])
    ids = [r["id"] for r in BatchStore(spark, scratch).read("t").collect()]
    assert len(set(ids)) == 10


def test_failing_write_leaves_the_table_as_it_was(spark, scratch):
    store = BatchStore(spark, scratch)
    store.commit("one", [store.write("t", "one", spark.range(2).toDF("id"))])
    with pytest.raises(Exception):
        store.write("t", "two", spark.range(2).selectExpr("raise_error('stop') AS id"))
    assert BatchStore(spark, scratch).read("t").count() == 2


def test_ids_do_not_depend_on_session_settings(spark):
    frame = spark.createDataFrame([("a", None)], "x string, y string")
    setting, found = "spark.sql.jsonGenerator.ignoreNullFields", set()
    for value in ("true", "false"):
        spark.conf.set(setting, value)
        found.add(tuple(frame.select(key_id(["x", "y"]), key_check(["x", "y"])).first()))
    spark.conf.unset(setting)
    assert len(found) == 1


@pytest.mark.parametrize("subject", ["staging_product_sales", "staging_product_view",
                                     "staging_post_create", "staging_user_account_register"])
def test_loading_one_subject_gives_a_fact_per_accepted_row(spark, scratch, subject):
    load_subject(spark, shop(spark), subject, scratch, "b",
                 dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    warehouse = Warehouse(spark, scratch)
    staged, rejected = warehouse.staging(subject).count(), warehouse.rejects().count()
    assert warehouse.fact(FACT_BY_SUBJECT[subject].name).count() == staged - rejected > 0


def test_repeated_long_texts_are_stored_once(spark, scratch):
    # Made-up texts that don't compress, of 64 KB each, on 20 rows side by side.
    texts = spark.range(40, numPartitions=1).select("id", F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(512)), lambda n: F.sha2(F.concat_ws(" ", "id", n), 512)), "")
        .alias("text"))
    rows = texts.select("text", F.explode(F.sequence(F.lit(1), F.lit(20))).alias("n"))
    written = BatchStore(spark, scratch).write("posts", "b", rows)
    size = sum(os.path.getsize(f"{written.path}/{f}") for f in os.listdir(written.path))
    assert written.rows == 800 and size < 2 * 40 * 512 * 128


def test_row_ids_take_little_room(spark, scratch):
    rows = spark.range(500_000, numPartitions=1).select(F.lit("x").alias("value"))
    written = BatchStore(spark, scratch).append_with_ids("t", "b", rows)
    size = sum(os.path.getsize(f"{written.path}/{f}") for f in os.listdir(written.path))
    assert written.rows == 500_000 and size < 100_000


def test_writes_run_at_the_same_time_and_keep_their_order(spark):
    both = threading.Barrier(2, timeout=60)

    def write(n: int) -> int:
        both.wait()
        return spark.range(n).count()

    assert run_together(spark, [lambda: write(3), lambda: write(2)]) == [3, 2]


def test_settings_for_widening_joins_end_with_them(spark):
    key = next(iter(WIDENING_JOIN_CONF))
    before = spark.conf.get(key)
    with pytest.raises(KeyError), widening_joins(spark):
        assert spark.conf.get(key) == WIDENING_JOIN_CONF[key] != before
        raise KeyError
    assert spark.conf.get(key) == before


def test_a_post_with_most_views_is_spread_over_tasks(spark, scratch):
    src = with_key_tables(spark, shop(spark), ("staging_post_view",))
    # Made-up views: nearly all are of one post.
    src["post_views"] = spark.range(400_000, numPartitions=4).selectExpr(
        "if(id % 100 = 0, 1000, 1001) post_id", "2 view_by_user_id",
        "timestamp_seconds(id * 7919) view_begin")
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        st.staging_post_view(src).write.parquet(f"{scratch}/staged")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    per_task = [r["count"] for r in spark.read.parquet(f"{scratch}/staged")
                .groupBy(F.input_file_name()).count().collect()]
    assert sum(per_task) == 3 * 396_000
    assert max(per_task) < 600_000
