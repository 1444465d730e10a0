"""Fact loads: exactly one fact per accepted staged row.

Every dimension id is a hash of its natural key, so a fact is one projection of
its staged row: no join, no shuffle. Identical staged rows give identical facts
apart from their ids, and are never merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans.star import FACTS, fact_source, with_keys


def fact_columns(name: str) -> list[str]:
    fact = FACTS[name]
    return ["id"] + [c for c, _ in fact.columns] + ["data_input_at", "data_update_at"]


def build_fact(name: str, staged: DataFrame, loaded_at: dt.datetime,
               row_id: Column | None = None) -> DataFrame:
    """Facts of ``name`` for accepted staged rows, stamped with load time ``loaded_at``.

    ``row_id`` gives each fact its id; by default the staged row's own ``id``
    column when present, else ``monotonically_increasing_id()``.
    """
    fact = FACTS[name]
    if row_id is None:
        row_id = F.col("id") if "id" in staged.columns else F.monotonically_increasing_id()
    stamp = F.lit(loaded_at).cast("timestamp")
    staged = with_keys(staged, *(held for _, held in fact.columns if held.startswith("dim_")))
    return staged.select(
        row_id.cast("bigint").alias("id"),
        *(F.col(fact_source(held)).alias(column) for column, held in fact.columns),
        stamp.alias("data_input_at"), stamp.alias("data_update_at"))
