"""Physical-plan checks: no Cartesian products, no Python UDFs, pruned scans, bounded top-k."""

import pytest
from starmart.operators import influence, reports
from starmart.operators import staging as st
from starmart.sources.tables import read_sources
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src(spark):
    base = data_dir("sf0.001")
    tables = ("users", "user_info", "products", "order_history", "order_details",
              "product_views", "posts", "tags", "post_tags", "post_views", "players",
              "score_submissions")
    return read_sources(spark, base, tables)


def test_staging_plans_have_no_cartesian_product_or_python(src):
    for name in ("staging_product_customer", "staging_post_view", "staging_post_tag_user"):
        text = plan(st.STAGING_JOBS[name](src))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_scan_reads_only_needed_columns(src):
    text = plan(reports.top_viewed_posts(src["post_views"], src["posts"]))
    assert "ReadSchema: struct<post_id:bigint>" in text
    assert "ReadSchema: struct<id:bigint,title:string>" in text


def test_approximate_distincts_use_sketches(src):
    text = plan(reports.approx_unique_viewers_by_post(src["post_views"]))
    assert "approx_count_distinct" in text or "HyperLogLogPlusPlus" in text


def test_authors_are_not_broadcast_in_every_step(src, monkeypatch):
    plans = []
    frame = type(src["posts"])

    def noted(df, *args, store=frame.checkpoint, **kwargs):
        plans.append(plan(df))
        return store(df, *args, **kwargs)

    monkeypatch.setattr(frame, "checkpoint", noted)
    influence.author_influence(src["posts"], src["post_views"], precision=0.1)
    assert len(plans) > 4
    assert not [text for text in plans if "Broadcast" in text]
