"""The ten staging jobs: operational tables to wide, denormalized staging rows.

Each job is a handful of equi-joins, then the UTC day parts of its event time,
then (all but the sales job) the ``'others'`` fill of NULL text, then one
projection to its staging schema. None filters, aggregates or deduplicates, so
staged rows keep the multiplicity of their sources.

"With profile" means an inner join to ``users`` and a left join to
``user_info``: an unknown or NULL user drops the row, a user without a profile
keeps it with NULL (then ``'others'``) profile text, and a user with k profiles
gives k rows. Profiles are taken as they stand at load time.

Every function takes ``src``, a mapping from source table name to a checked
DataFrame (see ``starmart.sources.tables``), and returns a DataFrame with the
columns of ``starmart.schemas.STAGING_SCHEMAS[name]``. With ``internal=True`` it adds
the hashed keys of profiles, posts and products, computed where there is one row of
each, and the SOURCE_ROW column that its event table may carry. Joins are left to
Catalyst and adaptive execution: small sides such as ``tags`` are broadcast by
size statistics, large ones sort-merge joined, and the skew of a hot post or
product is split by the adaptive skew-join rule. Only events and their posts are always
sort-merge joined.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce, wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import day_columns, fill_unknown
from starmart.plans.star import with_keys
from starmart.schemas import STAGING_SCHEMAS

Sources = Mapping[str, DataFrame]

PROFILE_TEXT = ("age_range", "learning_level", "gender", "reason", "area", "district")
POST_TEXT = ("title", "event_date", "event_time", "event_location", "description", "is_event")


# A number for each row of an event table, which its staged rows carry if it is there.
SOURCE_ROW = "_source_row"
# Names under which ``src`` may hold the results of user_profiles, post_contents and tagged_posts.
PROFILES, CONTENTS, TAGGED = "_profiles", "_contents", "_tagged"


def _job(fill: bool = True) -> Callable:
    """Finish a job: fill NULL text if asked, and select the columns of its staging schema."""
    def of(build: Callable[[Sources], DataFrame]) -> Callable[..., DataFrame]:
        @wraps(build)
        def job(src: Sources, internal: bool = False) -> DataFrame:
            df = fill_unknown(build(src)) if fill else build(src)
            columns = [F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in STAGING_SCHEMAS[build.__name__].fields]
            extra = [c for c in df.columns if c.startswith("_dim_") or c == SOURCE_ROW]
            return df.select(*columns, *(extra if internal else []))
        return job
    return of


def _events(src: Sources, table: str, *columns) -> DataFrame:
    """Columns of an event table, with the number of the source row if it has one."""
    marked = [SOURCE_ROW] if SOURCE_ROW in src[table].columns else []
    return src[table].select(*columns, *marked)


def user_profiles(src: Sources) -> DataFrame:
    """Every account with its flags and each of its profiles (none gives unknown text)."""
    if PROFILES in src:
        return src[PROFILES]
    users = _events(src, "users",
                    F.col("id").alias("original_user_id"), F.col("is_admin").alias("is_official"),
                    "is_anonymous", F.col("created_at").alias("registered_at"))
    info = src["user_info"].select(F.col("user_id").alias("_profile_user"), *PROFILE_TEXT)
    profiles = users.join(info, users.original_user_id == info._profile_user, "left").drop(
        "_profile_user")
    return with_keys(fill_unknown(profiles), "dim_users")


def post_contents(src: Sources) -> DataFrame:
    """Every post with its content, unknown text filled, its author and its creation time."""
    if CONTENTS in src:
        return src[CONTENTS]
    posts = _events(src, "posts", F.col("id").alias("original_post_id"),
                    F.col("user_id").alias("_author"), *POST_TEXT, "created_at")
    return with_keys(fill_unknown(posts), "dim_post")


def _with_profile(events: DataFrame, user_col: str, src: Sources) -> DataFrame:
    profiles = user_profiles(src).drop("registered_at", SOURCE_ROW)
    joined = events.join(profiles, events[user_col] == profiles.original_user_id, "inner")
    return joined.drop(user_col)


def _order_lines(src: Sources) -> DataFrame:
    details = _events(src, "order_details", "order_history_id", "product_id",
                      F.col("order_size").alias("size"), "unit_price",
                      F.col("order_quantity").alias("quantity"))
    products = src["products"].select(F.col("id").alias("_product"), F.col("name").alias("type"))
    orders = src["order_history"].select(F.col("id").alias("_order"),
                                         F.col("user_id").alias("_buyer"), "pay_date")
    return (details
            .join(products, details.product_id == products._product, "inner")
            .join(orders, details.order_history_id == orders._order, "inner")
            .drop("_product", "_order", "order_history_id", "product_id"))


def _dated(df: DataFrame, ts_col: str) -> DataFrame:
    dtype = df.schema[ts_col].dataType
    return df.select(*[c for c in df.columns if c != ts_col], *day_columns(F.col(ts_col), dtype))


@_job(fill=False)
def staging_product_sales(src: Sources) -> DataFrame:
    """One row per order line with its product name, size, price, quantity and pay day.

    Inner joins to ``products`` and ``order_history``. This job fills nothing: a
    product without a name keeps a NULL type.
    """
    lines = _order_lines(src).drop("_buyer")
    return _dated(lines, "pay_date")


@_job()
def staging_product_customer(src: Sources) -> DataFrame:
    """Order lines with their pay day and the buyer's flags and profile; no price or quantity."""
    lines = _order_lines(src).drop("unit_price", "quantity")
    return _dated(_with_profile(lines, "_buyer", src), "pay_date")


def _product_event(src: Sources, table: str, user_col: str, ts_col: str) -> DataFrame:
    events = _events(src, table, "product_id", F.col(user_col).alias("_actor"), ts_col)
    products = src["products"].select(F.col("id").alias("_product"), F.col("name").alias("type"),
                                      F.lit(0).cast("decimal(6,3)").alias("size"))
    products = with_keys(fill_unknown(products), "dim_product")
    joined = events.join(products, events.product_id == products._product, "inner").drop(
        "_product", "product_id")
    return _dated(_with_profile(joined, "_actor", src), ts_col)


@_job()
def staging_product_view(src: Sources) -> DataFrame:
    """One row per product page view with the name, size 0, view day and viewer profile."""
    return _product_event(src, "product_views", "user_id", "view_begin")


@_job()
def staging_product_like(src: Sources) -> DataFrame:
    """One row per product like with the name, size 0, like day and liker profile."""
    return _product_event(src, "product_likes", "user_id", "like_at")


@_job()
def staging_post_create(src: Sources) -> DataFrame:
    """One row per post with its content, creation day and the author's flags and profile."""
    return _dated(_with_profile(post_contents(src), "_author", src), "created_at")


def tagged_posts(src: Sources) -> DataFrame:
    """Every post once per listed tag whose id is known; a pair listed twice gives two rows."""
    if TAGGED in src:
        return src[TAGGED]
    posts = post_contents(src)
    post_tags = src["post_tags"].select(F.col("post_id").alias("_tagged_post"), "tag_id")
    tags = fill_unknown(src["tags"].select(F.col("id").alias("_tag"), "tag"))
    pairs = post_tags.join(tags, post_tags.tag_id == tags._tag, "inner").select(
        "_tagged_post", "tag")
    tagged = posts.join(pairs, posts.original_post_id == pairs._tagged_post, "inner")
    return with_keys(tagged.drop("_tagged_post"), "dim_post_tag")


@_job()
def staging_post_tag_user(src: Sources) -> DataFrame:
    """One row per post and known tag, with the post, creation day and author profile.

    A post without a known tag drops out; a pair listed twice gives two rows.
    """
    return _dated(_with_profile(tagged_posts(src), "_author", src), "created_at")


def _post_event(src: Sources, table: str, user_col: str, ts_col: str) -> DataFrame:
    # Posts are expanded by their tags first (posts x tags is far smaller than the event
    # log), then each event meets its post's tag rows once.
    tagged = tagged_posts(src).drop("_author", "created_at", SOURCE_ROW)
    events = _events(src, table, F.col("post_id").alias("_event_post"),
                     F.col(user_col).alias("_actor"), ts_col)
    events = _with_profile(events, "_actor", src)
    # A merge join leaves the events of one post side by side. Its long texts then take little
    # room in a stored column; scattered, nearly every row would hold them in full.
    joined = events.join(tagged.hint("merge"), events._event_post == tagged.original_post_id,
                         "inner").drop("_event_post")
    return _dated(joined, ts_col)


@_job()
def staging_post_view(src: Sources) -> DataFrame:
    """One row per post view and tag of the viewed post, with the viewer's profile."""
    return _post_event(src, "post_views", "view_by_user_id", "view_begin")


@_job()
def staging_post_like(src: Sources) -> DataFrame:
    """One row per post like and tag of the liked post, with the liker's profile."""
    return _post_event(src, "post_likes", "like_by_user_id", "like_at")


@_job()
def staging_user_account_register(src: Sources) -> DataFrame:
    """One row per account and profile (left join), dated by the account's creation."""
    return _dated(user_profiles(src), "registered_at")


@_job()
def staging_user_account_login(src: Sources) -> DataFrame:
    """One row per login of a known account and profile, dated by the login time."""
    logins = _events(src, "login_records", F.col("user_id").alias("_actor"), "login_at")
    return _dated(_with_profile(logins, "_actor", src), "login_at")


STAGING_JOBS: dict[str, Callable[[Sources], DataFrame]] = {
    "staging_product_sales": staging_product_sales,
    "staging_product_customer": staging_product_customer,
    "staging_product_view": staging_product_view,
    "staging_product_like": staging_product_like,
    "staging_post_create": staging_post_create,
    "staging_post_tag_user": staging_post_tag_user,
    "staging_post_view": staging_post_view,
    "staging_post_like": staging_post_like,
    "staging_user_account_register": staging_user_account_register,
    "staging_user_account_login": staging_user_account_login,
}

# The source tables each job reads.
STAGING_SOURCES: dict[str, tuple[str, ...]] = {
    "staging_product_sales": ("order_details", "products", "order_history"),
    "staging_product_customer": ("order_details", "products", "order_history", "users",
                                 "user_info"),
    "staging_product_view": ("product_views", "products", "users", "user_info"),
    "staging_product_like": ("product_likes", "products", "users", "user_info"),
    "staging_post_create": ("posts", "users", "user_info"),
    "staging_post_tag_user": ("posts", "users", "user_info", "post_tags", "tags"),
    "staging_post_view": ("post_views", "users", "user_info", "posts", "post_tags", "tags"),
    "staging_post_like": ("post_likes", "users", "user_info", "posts", "post_tags", "tags"),
    "staging_user_account_register": ("users", "user_info"),
    "staging_user_account_login": ("login_records", "users", "user_info"),
}

# The table whose rows are each subject's events.
EVENT_TABLE: dict[str, str] = {
    "staging_product_sales": "order_details",
    "staging_product_customer": "order_details",
    "staging_product_view": "product_views",
    "staging_product_like": "product_likes",
    "staging_post_create": "posts",
    "staging_post_tag_user": "posts",
    "staging_post_view": "post_views",
    "staging_post_like": "post_likes",
    "staging_user_account_register": "users",
    "staging_user_account_login": "login_records",
}


def stage_all(src: Sources, subjects: tuple[str, ...] | None = None, internal: bool = False
              ) -> dict[str, DataFrame]:
    """Staged rows of every subject (or the named ones) from one set of sources."""
    return {name: STAGING_JOBS[name](src, internal) for name in subjects or STAGING_JOBS}


def reconcile(src: Sources, subjects: tuple[str, ...] | None = None) -> DataFrame:
    """What each staging job makes of its event table, row by row.

    Every source row gets a number that its staged rows carry through the joins. Returns
    per ``subject`` the ``source_rows``, ``lost_rows`` (without any staged row),
    ``extra_rows`` (staged rows beyond the first of a source row) and ``staged_rows``.
    The event tables must give their rows in the same order whenever they are read, as
    files do.
    """
    parts = []
    for subject in subjects or STAGING_JOBS:
        events = src[EVENT_TABLE[subject]].withColumn(SOURCE_ROW, F.monotonically_increasing_id())
        staged = STAGING_JOBS[subject]({**src, EVENT_TABLE[subject]: events}, internal=True)
        per_row = (events.select(SOURCE_ROW, F.lit(0).alias("n"))
                   .unionAll(staged.select(SOURCE_ROW, F.lit(1))).groupBy(SOURCE_ROW)
                   .agg(F.sum("n").alias("n")))
        extra = F.sum(F.when(F.col("n") > 0, F.col("n") - 1).otherwise(0))
        parts.append(per_row.agg(
            F.count("*").alias("source_rows"), F.count(F.when(F.col("n") == 0, 1)).alias("lost_rows"),
            F.coalesce(extra, F.lit(0)).alias("extra_rows"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("staged_rows"),
        ).select(F.lit(subject).alias("subject"), "*"))
    return reduce(DataFrame.unionByName, parts)
