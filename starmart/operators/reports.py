"""Reports read from the loaded warehouse, plus two approximate counts over raw logs.

Every report aggregates its fact on the fact's own id columns first (partial
aggregation on the map side, so a hot product or post is collapsed before any
shuffle), and only then joins the much smaller aggregate to its dimensions.
Metrics from different facts are combined with a union and one final group-by,
never with outer joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import utc_day


def _sum_of(cols: list[str]) -> list:
    return [F.sum(c).cast("bigint").alias(c) for c in cols]


def sales_facts_with_dimensions(fact_sales: DataFrame, dim_product: DataFrame,
                                dim_date: DataFrame) -> DataFrame:
    """One row per stored sales fact with product name, size, price, quantity and day."""
    products = dim_product.select(F.col("id").alias("_pid"), "type", "size")
    dates = dim_date.select("full_day", "year", "month", "day")
    joined = (fact_sales.join(products, fact_sales.product_id == products._pid, "inner")
              .join(dates, fact_sales.pay_date_id == dates.full_day, "inner"))
    return joined.select("type", "size", "unit_price", "quantity", "full_day", "year", "month",
                         "day")


def sales_by_product_day(fact_sales: DataFrame, dim_product: DataFrame,
                         dim_date: DataFrame) -> DataFrame:
    """Order lines, units and revenue per (day, product name); sizes of one name merge."""
    line_revenue = F.col("unit_price") * F.col("quantity")
    per_product = (fact_sales.groupBy("pay_date_id", "product_id")
                   .agg(F.count(F.lit(1)).alias("order_lines"),
                        F.sum("quantity").alias("units"),
                        F.sum(line_revenue).alias("revenue")))
    products = dim_product.select(F.col("id").alias("_pid"), "type")
    dates = dim_date.select("full_day")
    joined = (per_product.join(products, per_product.product_id == products._pid, "inner")
              .join(dates, per_product.pay_date_id == dates.full_day, "inner"))
    return (joined.groupBy("full_day", "type")
            .agg(F.sum("order_lines").cast("bigint").alias("order_lines"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))


def product_funnel_by_type(fact_view: DataFrame, fact_like: DataFrame, fact_customer: DataFrame,
                           dim_product: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Views, likes, purchases and distinct buyers per product name."""
    metrics = ["views", "likes", "purchases", "buyers"]

    def counted(fact: DataFrame, metric: str) -> DataFrame:
        per = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
        return per.select("product_id", *[
            (F.col("n") if m == metric else F.lit(0)).cast("bigint").alias(m) for m in metrics])

    buyer_pairs = fact_customer.select("product_id", "customer_id").distinct()
    users = dim_users.select(F.col("id").alias("_uid"), "original_user_id")
    products = dim_product.select(F.col("id").alias("_pid"), "type")
    buyers = (buyer_pairs.join(users, buyer_pairs.customer_id == users._uid, "inner")
              .join(products, buyer_pairs.product_id == products._pid, "inner")
              .select("type", "original_user_id").distinct()
              .groupBy("type").agg(F.count(F.lit(1)).alias("buyers"))
              .select("type", *[(F.col("buyers") if m == "buyers" else F.lit(0))
                                .cast("bigint").alias(m) for m in metrics]))
    counts = (counted(fact_view, "views").unionByName(counted(fact_like, "likes"))
              .unionByName(counted(fact_customer, "purchases")))
    by_type = (counts.join(products, counts.product_id == products._pid, "inner")
               .select("type", *metrics))
    return by_type.unionByName(buyers).groupBy("type").agg(*_sum_of(metrics))


def post_engagement_by_tag(fact_view: DataFrame, fact_like: DataFrame, dim_post_tag: DataFrame,
                           dim_post: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Per tag text: posts carrying it, views and likes of those posts, distinct viewers."""
    metrics = ["posts", "views", "likes", "viewers"]

    def shaped(df: DataFrame, metric: str, col: str) -> DataFrame:
        return df.select("tag", *[(F.col(col) if m == metric else F.lit(0))
                                  .cast("bigint").alias(m) for m in metrics])

    post_tags = dim_post_tag.select(F.col("id").alias("_ptid"), "tag", "post_id")
    posts = dim_post.select(F.col("id").alias("_post"), "original_post_id")
    tag_posts = (post_tags.join(posts, post_tags.post_id == posts._post, "inner")
                 .select("tag", "original_post_id").distinct()
                 .groupBy("tag").agg(F.count(F.lit(1)).alias("n")))

    def per_tag(fact: DataFrame) -> DataFrame:
        per = fact.groupBy("post_tag_id").agg(F.count(F.lit(1)).alias("n0"))
        return (per.join(post_tags, per.post_tag_id == post_tags._ptid, "inner")
                .groupBy("tag").agg(F.sum("n0").alias("n")))

    users = dim_users.select(F.col("id").alias("_uid"), "original_user_id")
    viewer_pairs = fact_view.select("post_tag_id", "view_by_user_id").distinct()
    viewers = (viewer_pairs.join(post_tags, viewer_pairs.post_tag_id == post_tags._ptid, "inner")
               .join(users, viewer_pairs.view_by_user_id == users._uid, "inner")
               .select("tag", "original_user_id").distinct()
               .groupBy("tag").agg(F.count(F.lit(1)).alias("n")))
    every_tag = post_tags.select("tag").distinct().select("tag", F.lit(0).alias("n"))
    parts = (shaped(every_tag, "posts", "n")
             .unionByName(shaped(tag_posts, "posts", "n"))
             .unionByName(shaped(per_tag(fact_view), "views", "n"))
             .unionByName(shaped(per_tag(fact_like), "likes", "n"))
             .unionByName(shaped(viewers, "viewers", "n")))
    return parts.groupBy("tag").agg(*_sum_of(metrics))


def top_viewed_posts(post_views: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed known posts, each view counted once, ties by post id."""
    views = post_views.groupBy("post_id").agg(F.count(F.lit(1)).alias("views"))
    known = posts.select(F.col("id").alias("_post"), "title")
    ranked = (views.join(known, views.post_id == known._post, "inner")
              .select("post_id", "title", "views")
              .orderBy(F.col("views").desc(), F.col("post_id").asc())
              .limit(k))
    # The window sees at most k rows, after the distributed top-k.
    order = Window.orderBy(F.col("views").desc(), F.col("post_id").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"),
                         "post_id", "title", "views")


def daily_active_users_by_area(fact_login: DataFrame, dim_users: DataFrame,
                               dim_location: DataFrame) -> DataFrame:
    """Distinct accounts and logins per (login day, area)."""
    per_user = fact_login.groupBy("login_date_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    users = dim_users.select(F.col("id").alias("_uid"), "original_user_id", "location_id")
    places = dim_location.select(F.col("id").alias("_loc"), "area")
    joined = (per_user.join(users, per_user.user_id == users._uid, "inner")
              .join(places, F.col("location_id") == places._loc, "inner"))
    return (joined.groupBy(F.col("login_date_id").alias("login_date"), "area")
            .agg(F.count_distinct("original_user_id").alias("active_users"),
                 F.sum("n").cast("bigint").alias("logins")))


def registrations_by_month_and_area(fact_register: DataFrame, dim_date: DataFrame,
                                    dim_users: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Distinct new accounts per (registration year, month, area)."""
    dates = dim_date.select("full_day", "year", "month")
    users = dim_users.select(F.col("id").alias("_uid"), "original_user_id", "location_id")
    places = dim_location.select(F.col("id").alias("_loc"), "area")
    pairs = fact_register.select("register_date_id", "user_id").distinct()
    joined = (pairs.join(dates, pairs.register_date_id == dates.full_day, "inner")
              .join(users, pairs.user_id == users._uid, "inner")
              .join(places, F.col("location_id") == places._loc, "inner"))
    return (joined.groupBy("year", "month", "area")
            .agg(F.count_distinct("original_user_id").alias("accounts")))


def buyer_profile_mix(fact_customer: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Purchases and distinct buyers per (age range, learning level)."""
    per_user = fact_customer.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    users = dim_users.select(F.col("id").alias("_uid"), "original_user_id", "age_range",
                             "learning_level")
    joined = per_user.join(users, per_user.customer_id == users._uid, "inner")
    return (joined.groupBy("age_range", "learning_level")
            .agg(F.sum("n").cast("bigint").alias("purchases"),
                 F.count_distinct("original_user_id").alias("buyers")))


# Relative standard deviation asked of the HyperLogLog++ sketches: a 5% bound
# is five standard errors away.
APPROX_RSD = 0.01


def approx_unique_viewers_by_post(post_views: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct non-NULL viewers per post, from mergeable sketches."""
    return (post_views.filter(F.col("view_by_user_id").isNotNull())
            .groupBy("post_id")
            .agg(F.approx_count_distinct("view_by_user_id", rsd).cast("double")
                 .alias("unique_viewers")))


def approx_unique_product_viewers_by_day(product_views: DataFrame,
                                         rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct non-NULL product viewers per UTC day of ``view_begin``."""
    dtype = product_views.schema["view_begin"].dataType
    rows = product_views.filter(F.col("user_id").isNotNull() & F.col("view_begin").isNotNull())
    return (rows.groupBy(utc_day(F.col("view_begin"), dtype).alias("view_day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("unique_viewers")))


def bought_together(order_details: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For every product name, the ``k`` other names that most orders also contain.

    Repeated lines and several products of one name count once per order.
    """
    names = products.filter(F.col("name").isNotNull()).select(F.col("id").alias("product_id"),
                                                              F.col("name").alias("type"))
    bought = (order_details.filter(F.col("order_history_id").isNotNull())
              .select("order_history_id", "product_id").join(names, "product_id")
              .select("order_history_id", "type").distinct())
    other = bought.withColumnRenamed("type", "companion")
    pairs = (bought.join(other, "order_history_id").filter("type <> companion")
             .groupBy("type", "companion").agg(F.count(F.lit(1)).alias("orders_together")))
    best = Window.partitionBy("type").orderBy(F.desc("orders_together"), "companion")
    return (pairs.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= k)
            .select("type", "position", "companion", "orders_together"))


def cohort_retention(users: DataFrame, activity: list[DataFrame]) -> DataFrame:
    """How many accounts registered in a month were active in it and in each later one.

    ``activity`` holds tables of (user_id, timestamp). Months are UTC months.
    """
    month = lambda ts: F.trunc(utc_day(ts), "month")
    cohorts = users.filter(F.col("created_at").isNotNull()).select(
        F.col("id").alias("user_id"), month(F.col("created_at")).alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # Each table is reduced to its accounts' months before they meet.
    active = [a.toDF("user_id", "at").filter("user_id is not null and at is not null")
              .select("user_id", month(F.col("at")).alias("active_month")).distinct()
              for a in activity]
    months = active[0]
    for more in active[1:]:
        months = months.unionAll(more)
    return (months.distinct().join(cohorts, "user_id").filter("active_month >= cohort_month")
            .groupBy("cohort_month", F.months_between("active_month", "cohort_month").cast("int")
                     .alias("months_after"))
            .agg(F.count(F.lit(1)).alias("active_users")).join(sizes, "cohort_month")
            .select("cohort_month", "months_after", "cohort_size", "active_users"))


def sales_after_view_by_product(order_details: DataFrame, orders: DataFrame, products: DataFrame,
                                product_views: DataFrame) -> DataFrame:
    """Per product name: purchases, those after a view by the buyer, and mean hours since it.

    A purchase looks back to the buyer's latest view of any product with the same name.
    """
    names = products.filter(F.col("name").isNotNull()).select(F.col("id").alias("product_id"),
                                                              F.col("name").alias("type"))
    paid = orders.filter("user_id is not null and pay_date is not null").select(
        F.col("id").alias("order_history_id"), "user_id", F.unix_micros("pay_date").alias("at"))
    lines = (order_details.select("order_history_id", "product_id").join(paid, "order_history_id")
             .join(names, "product_id").groupBy("type", "user_id", "at")
             .agg(F.count(F.lit(1)).alias("lines")))
    views = (product_views.filter("user_id is not null and view_begin is not null")
             .select("product_id", "user_id", F.unix_micros("view_begin").alias("at")).distinct()
             .join(names, "product_id").select("type", "user_id", "at", F.lit(0).alias("lines")))
    # A range frame takes in views at the very time of the payment.
    until = (Window.partitionBy("type", "user_id").orderBy("at")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    viewed = F.max(F.when(F.col("lines") == 0, F.col("at"))).over(until)
    hours = (F.col("at") - F.col("viewed")) / F.lit(3_600_000_000.0)
    before = F.sum(F.when(F.col("viewed").isNotNull(), F.col("lines")).otherwise(0))
    return (lines.unionAll(views).withColumn("viewed", viewed).filter(F.col("lines") > 0)
            .groupBy("type")
            .agg(F.sum("lines").alias("purchases"), before.alias("viewed_before"),
                 F.try_divide(F.sum(hours * F.col("lines")), before).alias("mean_hours")))
