import datetime as dt

import pytest

from starmart.schemas import SOURCE_SCHEMAS, struct_of
from starmart.sources.tables import SchemaMismatch, checked, read_table


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([(1, 2)], "post_id bigint, view_by_user_id bigint")
    with pytest.raises(SchemaMismatch, match="view_begin"):
        checked(df, "post_views")


def test_incompatible_type_is_named(spark):
    df = spark.createDataFrame([("x", 2, dt.datetime(2024, 1, 1))],
                               "post_id string, view_by_user_id bigint, view_begin timestamp")
    with pytest.raises(SchemaMismatch, match="post_id"):
        checked(df, "post_views")


def test_narrower_types_widen_and_extra_columns_drop(spark):
    df = spark.createDataFrame([(1, 2, dt.datetime(2024, 1, 1), "x")],
                               "post_id int, view_by_user_id int, view_begin timestamp, e string")
    out = checked(df, "post_views")
    assert out.schema.simpleString() == SOURCE_SCHEMAS["post_views"].simpleString()
    assert [tuple(r) for r in out.collect()] == [(1, 2, dt.datetime(2024, 1, 1))]


def test_read_prunes_to_required_columns(spark, scratch):
    df = spark.createDataFrame([(1, 2, dt.datetime(2024, 1, 1), "wide text")],
                               "post_id bigint, view_by_user_id bigint, view_begin timestamp, "
                               "note string")
    df.write.parquet(f"{scratch}/post_views.parquet")
    out = read_table(spark, f"{scratch}/post_views.parquet", "post_views").select("post_id")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<post_id:bigint>" in plan


def test_struct_of_parses_decimals():
    schema = struct_of("a decimal(6,3), b bigint")
    assert schema.simpleString() == "struct<a:decimal(6,3),b:bigint>"
