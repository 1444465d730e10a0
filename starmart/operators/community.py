"""How people use the shop and its feed: visits, and the calendar of announced events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VISIT_GAP_MINUTES = 30
_DAY = 86_400


def browsing_visits(product_views: DataFrame, post_views: DataFrame, orders: DataFrame,
                    gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Runs of one account's activities in which each comes at most ``gap_minutes`` after the last.

    Returns ``user_id``, ``started_at``, ``ended_at`` and how many ``product_views``,
    ``post_views`` and ``orders`` each visit has; repeated rows count each, rows without an
    account or time are left out.

    Activities are ordered within each account's days, and what a day takes over from the
    days before comes from one summary row per day. So an account with a large share of all
    activities is spread over as many tasks as it has days.
    """
    kinds = {"product_views": (product_views, "user_id", "view_begin"),
             "post_views": (post_views, "view_by_user_id", "view_begin"),
             "orders": (orders, "user_id", "pay_date")}
    rows = [df.select(F.col(user).alias("user_id"), F.col(time).alias("at"),
                      *(F.lit(int(kind == own)).alias(kind) for kind in kinds))
            for own, (df, user, time) in kinds.items()]
    moments = (reduce(DataFrame.unionAll, rows).dropna(subset=["user_id", "at"])
               .groupBy("user_id", "at").agg(*(F.sum(kind).alias(kind) for kind in kinds))
               .withColumn("day", F.floor(F.unix_micros("at") / (_DAY * 1_000_000))))

    in_day = Window.partitionBy("user_id", "day").orderBy("at")
    days_before = Window.partitionBy("user_id").orderBy("day")
    last = (moments.groupBy("user_id", "day").agg(F.max("at").alias("last"))
            .select("user_id", "day", F.lag("last").over(days_before).alias("day_before")))
    before = F.coalesce(F.lag("at").over(in_day), "day_before")
    pause = F.unix_micros("at") - F.unix_micros(before)
    begins = before.isNull() | (pause > gap_minutes * 60_000_000)
    moments = moments.join(last, ["user_id", "day"]).withColumn("begun", F.when(begins, F.col("at")))

    running = days_before.rowsBetween(Window.unboundedPreceding, -1)
    open_visit = (moments.groupBy("user_id", "day").agg(F.max("begun").alias("latest"))
                  .select("user_id", "day", F.max("latest").over(running).alias("still_open")))
    started = F.coalesce(F.max("begun").over(in_day), "still_open")
    return (moments.join(open_visit, ["user_id", "day"]).withColumn("started_at", started)
            .groupBy("user_id", "started_at")
            .agg(F.max("at").alias("ended_at"), *(F.sum(kind).alias(kind) for kind in kinds)))


def event_day(text: Column) -> Column:
    """The day that ``YYYY-MM-DD`` or ``DD/MM/YYYY`` names, NULL for all else."""
    text = F.regexp_replace(F.trim(text), r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$2-$1")
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text).try_cast("date")


def event_minute(text: Column) -> Column:
    """Minutes after midnight of ``H:MM``, on 24 hours or 12 with am or pm, NULL for all else."""
    text = F.lower(F.trim(text))
    part = lambda n: F.regexp_extract(text, r"^(\d{1,2}):([0-5]\d)(?: ?([ap])m)?$", n)
    hour, half = part(1).try_cast("int"), part(3)
    hour = (F.when((half == "") & (hour <= 23), hour)
            .when((half != "") & hour.between(1, 12), hour % 12 + F.when(half == "p", 12).otherwise(0)))
    return hour * 60 + part(2).try_cast("int")


def event_calendar(posts: DataFrame, post_views: DataFrame) -> DataFrame:
    """Posts that announce an event on a readable day, with who saw them in time.

    Returns ``post_id``, ``event_day``, ``starts_at`` (UTC; NULL without a readable time),
    ``title``, ``event_location`` and ``viewers``, the accounts that viewed the post before
    the day began. Views are reduced to each account's first of each post before the join,
    so a post that everybody views is no heavier than others.
    """
    day, minute = event_day(F.col("event_date")), event_minute(F.col("event_time"))
    events = posts.where("is_event").select(
        F.col("id").alias("post_id"), day.alias("event_day"),
        F.timestamp_seconds(F.unix_date(day) * F.lit(_DAY).cast("long") + minute * 60)
        .alias("starts_at"), "title", "event_location").where("event_day is not null")
    first_views = (post_views.dropna(subset=["post_id", "view_by_user_id", "view_begin"])
                   .groupBy("post_id", "view_by_user_id").agg(F.min("view_begin").alias("first")))
    begins = F.timestamp_seconds(F.unix_date("event_day") * F.lit(_DAY).cast("long"))
    viewers = (first_views.join(events.select("post_id", "event_day").distinct(), "post_id")
               .where(F.col("first") < begins).groupBy("post_id", "event_day")
               .agg(F.count("*").alias("viewers")))
    return (events.join(viewers, ["post_id", "event_day"], "left")
            .select("post_id", "event_day", "starts_at", "title", "event_location",
                    F.coalesce("viewers", F.lit(0)).cast("long").alias("viewers")))


def unreadable_events(posts: DataFrame) -> DataFrame:
    """Event posts without a readable day, as they are."""
    return posts.where(F.col("is_event") & event_day(F.col("event_date")).isNull())
