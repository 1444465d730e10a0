import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators import dimensions as dims
from starmart.operators.rejects import accepted, with_rule
from starmart.operators.staging import stage_all
from starmart.plans.star import DIMENSIONS, FACTS
from starmart.plans.warehouse import (RejectedRows, Warehouse, full_load, incremental_load,
                                      warehouse_load)
from starmart.schemas import STAGING_SCHEMAS
from tests.conftest import rows
from tests.fixtures import shop

T = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def counts(df):
    return {r["table_name"]: r["rows_total"] for r in df.collect()}


def test_product_sold_and_viewed_gives_two_sizes(spark):
    src = shop(spark)
    staged = stage_all(src, ("staging_product_sales", "staging_product_view"))
    dim = dims.build_dimension("dim_product", list(staged.values()))
    mats = sorted(str(r["size"]) for r in dim.filter("type = 'Mat'").collect())
    assert mats == ["0.000", "1.000", "8.000"]
    # The unnamed product is NULL in sales and 'others' in views: two rows.
    assert dim.filter("type IS NULL").count() == 1
    assert dim.filter("type = 'others'").count() == 1


def _user_rows(spark, district):
    schema = STAGING_SCHEMAS["staging_user_account_register"]
    return spark.createDataFrame([(False, None, "18-24", "x", "F", "fun", "North", district,
                                   dt.date(2024, 1, 1), 2024, 1, 1, 7)], schema)


def test_profile_versions_reuse_ids_across_loads(spark, scratch):
    for k, district in enumerate(["A", "B", "A"]):
        warehouse_load(spark, {"staging_user_account_register": _user_rows(spark, district)},
                       scratch, f"load-{k}", T)
    wh = Warehouse(spark, scratch)
    users = wh.dimension("dim_users")
    assert users.count() == 2
    facts = wh.fact("fact_user_account_register")
    # Three facts, pointing at two versions; the third reuses the first id.
    assert facts.count() == 3
    assert facts.select("user_id").distinct().count() == 2


def test_null_flag_twice_is_one_row(spark):
    df = _user_rows(spark, "A").unionByName(_user_rows(spark, "A"))
    assert dims.build_dimension("dim_users", [df]).count() == 1


def test_full_load_laws(spark, scratch):
    src = shop(spark)
    staged = stage_all(src)
    got = counts(full_load(spark, src, scratch, loaded_at=T))
    wh = Warehouse(spark, scratch)
    rejects = {(r["subject"], r["rule"]): r["n"] for r in
               wh.rejects().groupBy("subject", "rule").agg(F.count("*").alias("n")).collect()}
    for name, fact in FACTS.items():
        rejected = sum(n for (s, _), n in rejects.items() if s == fact.subject)
        assert got[name] + rejected == staged[fact.subject].count(), name
    # The over-long product name and the NULL pay date are rejected.
    assert rejects[("staging_product_sales", "too_long")] == 1
    assert rejects[("staging_product_sales", "null_day")] == 1
    # Every id column is unique and no fact points to a missing dimension row.
    for name in ("dim_product", "dim_location", "dim_users", "dim_post", "dim_post_tag"):
        d = wh.dimension(name)
        assert d.select("id").distinct().count() == d.count()
    posts = wh.dimension("dim_post_tag")
    assert wh.fact("fact_post_view").join(posts, F.col("post_tag_id") == posts.id,
                                          "left_anti").count() == 0
    assert wh.fact("fact_user_account_login").count() == 2
    assert got["dim_post_tag"] == 3  # yoga and Yoga are different tags


def test_sales_facts_join_back_to_accepted_rows(spark, scratch):
    src = shop(spark)
    full_load(spark, src, scratch, loaded_at=T)
    wh = Warehouse(spark, scratch)
    facts = wh.fact("fact_product_sales")
    products = wh.dimension("dim_product").withColumnRenamed("id", "_pid")
    back = (facts.join(products, facts.product_id == products._pid)
            .select("type", "size", "unit_price", "quantity", F.col("pay_date_id")))
    staged = stage_all(src, ("staging_product_sales",))["staging_product_sales"]
    accepted = staged.filter("full_day IS NOT NULL AND (type IS NULL OR length(type) <= 255)")
    assert rows(back) == rows(accepted, "type", "size", "unit_price", "quantity", "full_day")
    stamps = facts.select("data_input_at", "data_update_at").distinct().collect()
    assert len(stamps) == 1 and stamps[0][0] == stamps[0][1]


def test_every_fact_leads_back_to_its_staged_values(spark, scratch):
    full_load(spark, shop(spark), scratch, loaded_at=T)
    wh = Warehouse(spark, scratch)
    for name, fact in FACTS.items():
        back, values = wh.fact(name), []
        for column, held in fact.columns:
            if held not in DIMENSIONS:
                values.append(column)
            elif held == "dim_date":
                back, values = back.withColumnRenamed(column, "full_day"), [*values, "full_day"]
            else:
                dim, found = DIMENSIONS[held], wh.dimension(held).withColumnRenamed("id", column)
                back, values = back.join(found, column).drop(column), [*values, *dim.key]
                if dim.parent:
                    above, key = dim.parent
                    back = back.join(wh.dimension(above).withColumnRenamed("id", key), key).drop(key)
                    values += DIMENSIONS[above].key
        staged = accepted(with_rule(wh.staging(fact.subject)))
        assert rows(back, *values) == rows(staged, *values) != [], name


def test_replay_and_incremental_equal_full(spark, tmp_path):
    src = shop(spark)
    full = counts(full_load(spark, src, str(tmp_path / "full"), loaded_at=T))
    again = counts(full_load(spark, src, str(tmp_path / "full"), loaded_at=T))
    assert again == full
    inc = counts(incremental_load(spark, src, str(tmp_path / "inc"), dt.date(2024, 7, 1), T))
    assert inc == full


def test_reject_can_fail_the_load(spark, scratch):
    staged = stage_all(shop(spark), ("staging_product_sales",))
    with pytest.raises(RejectedRows):
        warehouse_load(spark, staged, scratch, "b1", T, fail_on_reject=True)
    assert not Warehouse(spark, scratch).store.is_committed("b1")
