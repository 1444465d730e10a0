"""Runnable jobs over a folder of source tables.

Each function takes a session and ``base_dir``, the folder holding one Parquet
table per source (``{base_dir}/{table}.parquet``), and returns a DataFrame.
Staging jobs, facts and reports first load the one subject they are about into a new
warehouse in the session's scratch folder (``starmart.session.scratch_root``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.columns import conform_columns as _conform
from starmart.functions.columns import date_parts as _date_parts
from starmart.functions.columns import fill_unknown as _fill
from starmart.operators import community, constraints, reports
from starmart.operators import staging as st
from starmart.operators.influence import author_influence as _influence
from starmart.plans.star import FACT_BY_SUBJECT
from starmart.plans.store import BatchStore
from starmart.plans.warehouse import Warehouse, load_sources
from starmart.schemas import STAGING_SCHEMAS
from starmart.session import scratch_root
from starmart.sources.sql import STAGING_PRODUCT_SALES_SQL, source_sql as _source_sql
from starmart.sources.tables import read_sources, read_table

def load_subjects(spark: SparkSession, src: Mapping[str, DataFrame],
                  subjects: Sequence[str]) -> Warehouse:
    """Stage the subjects, append their rows and load their dimensions and facts.

    They go into a new warehouse in the session's scratch folder.
    """
    root = f"{scratch_root(spark)}/warehouse-{uuid.uuid4().hex[:8]}"
    load_sources(spark, src, root, "load", dt.datetime.now(dt.timezone.utc), tuple(subjects))
    return Warehouse(spark, root)


def staged_rows(spark: SparkSession, src: Mapping[str, DataFrame], subject: str) -> DataFrame:
    """Run one staging job whole and return the rows it appended to its staging table."""
    return load_subjects(spark, src, (subject,)).staging(subject).drop("id")


def _subject_warehouse(spark: SparkSession, base_dir: str, subject: str) -> Warehouse:
    return load_subjects(spark, read_sources(spark, base_dir, st.STAGING_SOURCES[subject]),
                         (subject,))


def _staging(subject: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return staged_rows(spark, read_sources(spark, base_dir, st.STAGING_SOURCES[subject]),
                           subject)
    job.__name__ = subject
    job.__doc__ = st.STAGING_JOBS[subject].__doc__
    return job


staging_product_sales = _staging("staging_product_sales")
staging_product_customer = _staging("staging_product_customer")
staging_product_view = _staging("staging_product_view")
staging_post_create = _staging("staging_post_create")
staging_post_tag_user = _staging("staging_post_tag_user")
staging_post_view = _staging("staging_post_view")
staging_user_account_register = _staging("staging_user_account_register")


def _fact(name: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        subject = next(s for s, fact in FACT_BY_SUBJECT.items() if fact.name == name)
        return _subject_warehouse(spark, base_dir, subject).fact(name)
    job.__name__ = name
    job.__doc__ = f"The stored {name} table after its subject was loaded from the folder."
    return job


fact_product_sales = _fact("fact_product_sales")
fact_product_customer = _fact("fact_product_customer")
fact_product_view = _fact("fact_product_view")
fact_post_create = _fact("fact_post_create")
fact_post_tag_user = _fact("fact_post_tag_user")
fact_post_view = _fact("fact_post_view")
fact_user_account_register = _fact("fact_user_account_register")


def sales_facts_with_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _subject_warehouse(spark, base_dir, "staging_product_sales")
    return reports.sales_facts_with_dimensions(
        wh.fact("fact_product_sales"), wh.dimension("dim_product"), wh.dimension("dim_date"))


def sales_by_product_day(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _subject_warehouse(spark, base_dir, "staging_product_sales")
    return reports.sales_by_product_day(
        wh.fact("fact_product_sales"), wh.dimension("dim_product"), wh.dimension("dim_date"))


def registrations_by_month_and_area(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _subject_warehouse(spark, base_dir, "staging_user_account_register")
    return reports.registrations_by_month_and_area(
        wh.fact("fact_user_account_register"), wh.dimension("dim_date"),
        wh.dimension("dim_users"), wh.dimension("dim_location"))


def buyer_profile_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _subject_warehouse(spark, base_dir, "staging_product_customer")
    return reports.buyer_profile_mix(wh.fact("fact_product_customer"), wh.dimension("dim_users"))


def top_viewed_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_sources(spark, base_dir, ("post_views", "posts"))
    return reports.top_viewed_posts(src["post_views"], src["posts"])


def approx_unique_viewers_by_post(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_sources(spark, base_dir, ("post_views",))
    return reports.approx_unique_viewers_by_post(src["post_views"])


def approx_unique_product_viewers_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_sources(spark, base_dir, ("product_views",))
    return reports.approx_unique_product_viewers_by_day(src["product_views"])


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_sources(spark, base_dir, ("order_details", "products"))
    return reports.bought_together(src["order_details"], src["products"])


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts count as active when they pay an order or view a product or post."""
    src = read_sources(spark, base_dir, ("users", "order_history", "product_views", "post_views"))
    return reports.cohort_retention(src["users"], [
        src["order_history"].select("user_id", "pay_date"),
        src["product_views"].select("user_id", "view_begin"),
        src["post_views"].select("view_by_user_id", "view_begin")])


def sales_after_view_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_sources(spark, base_dir,
                       ("order_details", "order_history", "products", "product_views"))
    return reports.sales_after_view_by_product(src["order_details"], src["order_history"],
                                               src["products"], src["product_views"])


def browsing_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    src = read_sources(spark, base_dir, ("product_views", "post_views", "order_history"))
    return community.browsing_visits(src["product_views"], src["post_views"],
                                     src["order_history"])


def event_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar as written to a table; events without a readable day go to another."""
    src = read_sources(spark, base_dir, ("posts", "post_views"))
    path = f"{scratch_root(spark)}/event-calendar-{uuid.uuid4().hex}"
    community.unreadable_events(src["posts"]).write.parquet(f"{path}/rejects")
    community.event_calendar(src["posts"], src["post_views"]).write.parquet(f"{path}/events")
    return spark.read.parquet(f"{path}/events")


def author_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How widely each author is read, by readers who are widely read themselves."""
    src = read_sources(spark, base_dir, ("posts", "post_views"))
    return _influence(src["posts"], src["post_views"])


def constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = {r.table for r in constraints.SOURCE_RULES}
    tables |= {r.parent[0] for r in constraints.SOURCE_RULES if r.parent}
    return constraints.constraint_check(read_sources(spark, base_dir, sorted(tables)))


def date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``order_history`` ids with the UTC day, year, month and day of ``pay_date``."""
    orders = read_sources(spark, base_dir, ("order_history",))["order_history"]
    return _date_parts(orders.select("id", "pay_date"), "pay_date")


def fill_unknown(spark: SparkSession, base_dir: str) -> DataFrame:
    """``user_info`` with NULL text replaced by ``'others'``."""
    return _fill(read_sources(spark, base_dir, ("user_info",))["user_info"])


def conform_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines conformed to the sales staging schema by rename, constant-free cast."""
    src = read_sources(spark, base_dir, ("order_details", "products", "order_history"))
    lines = (src["order_details"]
             .join(src["products"], src["order_details"].product_id == src["products"].id)
             .join(src["order_history"],
                   src["order_details"].order_history_id == src["order_history"].id))
    dated = _date_parts(lines.select("name", "order_size", "unit_price", "order_quantity",
                                     "pay_date"), "pay_date")
    return _conform(dated, STAGING_SCHEMAS["staging_product_sales"],
                    renames={"type": "name", "size": "order_size", "quantity": "order_quantity"})


def source_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales staging job run as SQL over the three registered source tables."""
    src = read_sources(spark, base_dir, ("order_details", "products", "order_history"))
    return _source_sql(spark, src, STAGING_PRODUCT_SALES_SQL)


def operational_table_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """``post_views`` read whole, checked against its required columns."""
    return read_table(spark, f"{base_dir.rstrip('/')}/post_views.parquet", "post_views")


def staging_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales staging rows appended to a new staging table, which gives each row its id."""
    store = BatchStore(spark, f"{scratch_root(spark)}/staging-{uuid.uuid4().hex[:8]}")
    written = store.append_with_ids("staging_product_sales", "append-1",
                                     st.staging_product_sales(read_sources(
                                         spark, base_dir,
                                         st.STAGING_SOURCES["staging_product_sales"])))
    store.commit("append-1", [written])
    cols = ["id"] + STAGING_SCHEMAS["staging_product_sales"].fieldNames()
    return store.read("staging_product_sales").select(*cols)
