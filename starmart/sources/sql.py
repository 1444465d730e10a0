"""SQL over named source tables.

``source_sql`` registers DataFrames as temporary views and runs a SQL text over
them; Catalyst plans it exactly like the equivalent DataFrame code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def source_sql(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Register every table under its name, then run ``sql`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


# The first staging job written as SQL: order lines with product name, size,
# price, quantity and the UTC day of payment, inner-joined, nothing filled.
STAGING_PRODUCT_SALES_SQL = """
SELECT p.name AS type,
       d.order_size AS size,
       d.unit_price,
       d.order_quantity AS quantity,
       date_from_unix_date(CAST(floor(unix_micros(h.pay_date) / 86400000000D) AS INT)) AS full_day,
       year(date_from_unix_date(CAST(floor(unix_micros(h.pay_date) / 86400000000D) AS INT))) AS year,
       month(date_from_unix_date(CAST(floor(unix_micros(h.pay_date) / 86400000000D) AS INT))) AS month,
       day(date_from_unix_date(CAST(floor(unix_micros(h.pay_date) / 86400000000D) AS INT))) AS day
FROM order_details d
JOIN products p ON d.product_id = p.id
JOIN order_history h ON d.order_history_id = h.id
"""
