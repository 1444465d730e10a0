"""Erased accounts, restated sales and merged spellings, against fresh loads of changed sources."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from starmart.plans.star import DIMENSIONS, WAREHOUSE_TABLES
from starmart.plans.store import BatchStore
from starmart.plans.warehouse import REJECTS_TABLE, Warehouse
from starmart.schemas import STAGING_SCHEMAS
from tests.conftest import rows
from tests.fixtures import ts

T = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
STAMPS = ("id", "data_input_at", "data_update_at")


def contents(spark, path, tables=WAREHOUSE_TABLES, subjects=tuple(STAGING_SCHEMAS)
             ) -> dict[str, list]:
    """All rows of a warehouse; facts and staged rows without their ids and load times."""
    warehouse = Warehouse(spark, path)
    found = {t: rows(warehouse.dimension(t)) if t in DIMENSIONS
             else rows(warehouse.fact(t).drop(*STAMPS)) for t in tables}
    found |= {s: rows(warehouse.staging(s).drop("id")) for s in subjects}
    return found | {REJECTS_TABLE: rows(warehouse.rejects())}


def test_store_reads_what_replaced_a_table(spark, scratch):
    store = BatchStore(spark, scratch)
    store.commit("one", [store.append_with_ids("t", "one", spark.range(5).toDF("value"))])
    store.commit("two", [store.write("t", "two", store.read("t").where("value < 2"))], ["t"])
    again = BatchStore(spark, scratch)
    assert again.read("t").count() == again.row_counts(["t"])["t"] == 2
    assert again.committed_batches() == {"one", "two"} and len(again.unused_paths()) == 1
    assert again.next_id("t") >= 5


SALES = ("staging_product_sales", "staging_product_view")
