"""Whom the social feed's readers follow: influence that passes from readers to authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import scratch_root

#: The share of an account's influence that goes to the authors it reads.
PASSED_ON = 0.85
PRECISION = 1e-4


def reading_pairs(posts: DataFrame, post_views: DataFrame) -> DataFrame:
    """Each ``reader`` and ``author`` of whom the first viewed a post of the second.

    Views are reduced to one per post and account before the join, so a post that everybody
    views again and again is no heavier than others. Nobody reads themselves.
    """
    read = post_views.select("post_id", F.col("view_by_user_id").alias("reader"))
    wrote = posts.select(F.col("id").alias("post_id"), F.col("user_id").alias("author"))
    return (read.dropna().distinct().join(wrote.dropna().hint("merge"), "post_id").where("reader <> author")
            .select("reader", "author").distinct())


def author_influence(posts: DataFrame, post_views: DataFrame,
                     precision: float = PRECISION) -> DataFrame:
    """``user_id``, ``readers`` and ``influence`` of every author whom somebody else reads.

    An account passes 85 % of its influence on, in equal parts to the authors it reads, or
    to all accounts if it reads nobody. The influences of all accounts add up to their number;
    each is within about twice ``precision`` of the exact solution, as a share of it.

    What accounts that read nobody pass on raises all influences by one factor, so it is left
    out at first and made up for by scaling. Without it an account weighs 1, plus what comes
    in over one reader, two readers in a row, and so on. Each step adds the next term. Once
    the terms shrink at a nearly even pace everywhere, all further ones are known closely
    enough from the slowest and the fastest pace, and the search ends.

    Every table here grows with the number of accounts, so joins merge: sent whole to every
    task, the authors would pass through the driver once per step.
    """
    scratch_root(posts.sparkSession)
    pairs = reading_pairs(posts, post_views).checkpoint()
    shares = pairs.groupBy("reader").agg((PASSED_ON / F.count("*")).alias("share"))
    links = pairs.join(shares.hint("merge"), "reader").checkpoint()
    accounts = links.select("reader").union(links.select("author")).distinct().count()
    authors = (links.groupBy("author")
               .agg(F.count("*").alias("readers"), F.sum("share").alias("term"))
               .withColumn("weight", 1 + F.col("term")).checkpoint())
    # Whoever isn't read has passed on all they have in the first step.
    links = links.join(authors.select(F.col("author").alias("reader")).hint("merge"), "reader",
                       "left_semi").checkpoint()

    further = 0.0
    while True:
        came = (links.join(authors.select(F.col("author").alias("reader"), "term").hint("merge"),
                           "reader")
                .groupBy("author").agg(F.sum(F.col("share") * F.col("term")).alias("next")))
        term = F.coalesce("next", F.lit(0.0))
        authors = authors.join(came.hint("merge"), "author", "left").select(
            "author", "readers", (F.col("weight") + term).alias("weight"), term.alias("term"),
            F.try_divide(term, "term").alias("pace")).checkpoint()
        left, slowest, fastest, share = authors.agg(
            F.sum("term"), F.max("pace"), F.min("pace"), F.max(F.col("term") / F.col("weight"))
        ).first()
        # No account can get more than everything that is still on its way.
        if not left or left * PASSED_ON / (1 - PASSED_ON) <= precision:
            break
        if slowest < 1:
            most, least = slowest / (1 - slowest), fastest / (1 - fastest)
            if share * (most - least) / 2 <= precision:
                further = (most + least) / 2
                break

    authors = authors.withColumn("weight", F.col("weight") + further * F.col("term"))
    gained = authors.agg(F.sum(F.col("weight") - 1)).first()[0] or 0.0
    scale = accounts / (accounts + gained) if accounts else 1.0
    return authors.select(F.col("author").alias("user_id"), "readers",
                          (F.col("weight") * scale).alias("influence"))
