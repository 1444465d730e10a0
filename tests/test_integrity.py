"""Audits, reconciliation and colliding keys, against rows counted by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.keys import key_text
from starmart.operators.staging import reconcile
from starmart.plans import star
from starmart.plans.warehouse import Warehouse, load_subject
from tests.conftest import rows
from tests.fixtures import shop

T = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def tables(spark):
    parent = spark.createDataFrame(
        [(1, "a", None), (1, "b", None), (2, "a", None), (None, "a", "x")],
        "id long, name string, note string")
    child = spark.createDataFrame(
        [(1, 99.9, "é" * 3), (1, 1.25, None), (7, None, "long"), (7, 100.0, ""), (None, 5.0, "ab")],
        "parent int, price double, code string")
    return {"parent": parent, "child": child, "empty": child.limit(0)}


def test_warehouse_rules_cover_all_tables():
    names = [r.name for r in star.warehouse_rules()]
    assert len(set(names)) == len(names)
    assert sum(n.startswith("pk:") for n in names) == 16
    assert sum(n.startswith("unique:") for n in names) == 6
    assert {"fk:dim_users.location_id", "fk:fact_post_view.view_date_id"} <= set(names)


def test_reconciliation_counts_lost_and_extra_rows(spark):
    found = {r[0]: tuple(r[1:]) for r in reconcile(shop(spark)).collect()}
    assert found == {
        # Order 999 is unknown.
        "staging_product_sales": (8, 1, 0, 7),
        # So are buyer 9 and the missing one; buyer 3 has two profiles.
        "staging_product_customer": (8, 3, 1, 6),
        "staging_product_view": (6, 2, 1, 5),
        "staging_product_like": (6, 2, 1, 5),
        "staging_post_create": (3, 1, 1, 3),
        # One post has no tag; the other has three, and an author with two profiles.
        "staging_post_tag_user": (3, 2, 5, 6),
        "staging_post_view": (4, 2, 7, 9),
        "staging_post_like": (4, 2, 7, 9),
        "staging_user_account_register": (4, 0, 1, 5),
        "staging_user_account_login": (4, 1, 0, 3)}


def test_keys_that_share_a_hash_keep_their_own_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(star, "key_id", lambda cols: F.pmod(F.xxhash64(key_text(cols)), F.lit(2)))
    src, subject = shop(spark), "staging_user_account_register"
    ids = []
    for batch in ("one", "two"):
        load_subject(spark, src, subject, scratch, batch, T)
        warehouse = Warehouse(spark, scratch)
        ids.append(rows(warehouse.dimension("dim_users")))
    # The account without a creation date is set aside.
    assert ids[0] == ids[1] and len({r[0] for r in ids[0]}) == len(ids[0]) == 4
    places = warehouse.dimension("dim_location").withColumnRenamed("id", "location_id")
    users = warehouse.dimension("dim_users").withColumnRenamed("id", "user_id")
    back = warehouse.fact("fact_user_account_register").join(users, "user_id").join(
        places, "location_id")
    columns = ["original_user_id", "age_range", "learning_level", "reason", "area", "district"]
    accepted = warehouse.staging(subject).where("full_day is not null")
    assert rows(back, *columns) == rows(accepted, *columns)
