"""Small hand-built source tables for the warehouse tests.

The shop, its accounts and posts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import SOURCE_SCHEMAS

UTC = dt.timezone.utc


def ts(day: int, hour: int = 12, month: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, 0, tzinfo=UTC)


def frame(spark: SparkSession, table: str, data: list[tuple]) -> DataFrame:
    return spark.createDataFrame(data, SOURCE_SCHEMAS[table])


def shop(spark: SparkSession) -> dict[str, DataFrame]:
    """Users 1-4; user 2 has no profile, user 3 has two; user 9 is unknown."""
    users = [(1, False, False, ts(1)), (2, True, None, ts(2)), (3, False, True, ts(3)),
             (4, None, False, None)]
    info = [(1, "18-24", "beginner", "F", "fun", "North", "Millbrook"),
            (3, "25-34", "", None, "health", "South", "millbrook "),
            (3, "25-34", "advanced", "M", "health", "South", "Riverside"),
            (9, "45-54", "x", "x", "x", "x", "x")]
    products = [(10, "Mat"), (11, None), (12, "Mat"), (13, "X" * 300)]
    orders = [(100, 1, ts(5)), (101, 2, ts(6)), (102, 3, None), (103, 9, ts(7)),
              (104, None, ts(8))]
    details = [(100, 10, Decimal("8.000"), Decimal("10.00"), 2),
               (100, 10, Decimal("8.000"), Decimal("10.00"), 2),
               (101, 11, None, Decimal("5.50"), 0),
               (101, 12, Decimal("8.000"), None, -1),
               (102, 10, Decimal("1.000"), Decimal("3.00"), 1),
               (103, 13, Decimal("2.000"), Decimal("1.00"), 250),
               (104, 10, Decimal("8.000"), Decimal("10.00"), 1),
               (999, 10, Decimal("8.000"), Decimal("10.00"), 1)]
    views = [(10, 1, ts(9)), (10, 1, ts(9)), (11, 3, ts(10)), (12, None, ts(11)),
             (77, 1, ts(12)), (13, 2, ts(13, month=8))]
    posts = [(1000, 1, "untagged", None, None, None, "hello", False, ts(14)),
             (1001, 3, "three tags", "2024-02-01", "18:00", "Park", None, True, ts(15)),
             (1002, 9, "unknown author", None, None, None, "x", None, ts(16))]
    tags = [(1, "yoga"), (2, "Yoga"), (3, "run")]
    post_tags = [(1001, 1), (1001, 2), (1001, 3), (1001, 99), (1002, 1)]
    post_views = [(1000, 1, ts(17)), (1001, 2, ts(18)), (1001, None, ts(19)),
                  (1001, 3, ts(20, month=9))]
    logins = [(1, ts(21, 8)), (1, ts(21, 20)), (2, None), (5, ts(22))]
    out = {
        "users": frame(spark, "users", users),
        "user_info": frame(spark, "user_info", info),
        "products": frame(spark, "products", products),
        "order_history": frame(spark, "order_history", orders),
        "order_details": frame(spark, "order_details", details),
        "product_views": frame(spark, "product_views", views),
        "product_likes": frame(spark, "product_likes", views),
        "posts": frame(spark, "posts", posts),
        "tags": frame(spark, "tags", tags),
        "post_tags": frame(spark, "post_tags", post_tags),
        "post_views": frame(spark, "post_views", post_views),
        "post_likes": frame(spark, "post_likes", post_views),
        "login_records": frame(spark, "login_records", logins),
    }
    return out
