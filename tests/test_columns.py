import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from starmart.functions.columns import conform_columns, date_parts, fill_unknown
from starmart.schemas import struct_of
from tests.conftest import rows

UTC = dt.timezone.utc


def test_date_parts_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 31, 23, 59, 59, tzinfo=UTC)),
         (2, dt.datetime(1969, 12, 31, 23, 0, 0, tzinfo=UTC)),
         (3, None)], "id bigint, pay_date timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = rows(date_parts(df, "pay_date"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(1, dt.date(2024, 3, 31), 2024, 3, 31),
                   (2, dt.date(1969, 12, 31), 1969, 12, 31),
                   (3, None, None, None, None)]


def test_fill_unknown_touches_only_null_text(spark):
    df = spark.createDataFrame([(None, None, "", " ", True), (1, "a", None, "b", None)],
                               "user_id bigint, area string, district string, g string, f boolean")
    got = rows(fill_unknown(df))
    assert got == [(None, "others", "", " ", True), (1, "a", "others", "b", None)]


def test_conform_columns_renames_adds_constants_drops_and_casts(spark):
    df = spark.createDataFrame([("mat", Decimal("8.5"), 3, "junk")],
                               "name string, order_size decimal(10,2), q int, extra string")
    schema = struct_of("type string, size decimal(6,3), quantity bigint, source string")
    out = conform_columns(df, schema, renames={"type": "name", "size": "order_size",
                                                "quantity": "q"}, constants={"source": "shop"})
    assert out.schema.simpleString() == schema.simpleString()
    assert rows(out) == [("mat", Decimal("8.500"), 3, "shop")]


def test_conform_columns_fails_on_decimal_overflow(spark):
    df = spark.createDataFrame([(Decimal("12345.5"),)], "order_size decimal(10,2)")
    out = conform_columns(df, struct_of("size decimal(6,3)"), renames={"size": "order_size"})
    with pytest.raises(ArithmeticException):
        out.collect()


def test_utc_day_of_timestamp_ntz(spark):
    df = spark.createDataFrame([(1,)], "id int").select(
        F.lit("2024-01-01 23:30:00").cast("timestamp_ntz").alias("ts"))
    assert rows(date_parts(df, "ts")) == [(dt.date(2024, 1, 1), 2024, 1, 1)]
