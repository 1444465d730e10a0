"""Staged rows the warehouse cannot store.

A relational warehouse would refuse a staged row whose day is NULL (the date
dimension's key) or whose bounded text is longer than 255 characters. Those rows
are set aside with the rule they break, so the rest of a batch still loads.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from starmart.schemas import LIMITED_TEXT, MAX_TEXT, struct_of

RULE = "_rule"
REJECTS_SCHEMA = struct_of("subject string, rule string, rejected bigint")


def reject_rule(df: DataFrame) -> Column:
    """'null_day', else 'too_long', else NULL for a row that can be stored."""
    limited = [c for c in LIMITED_TEXT if c in df.columns]
    too_long = F.lit(False)
    for c in limited:
        too_long = too_long | F.coalesce(F.length(F.col(c)) > MAX_TEXT, F.lit(False))
    return (F.when(F.col("full_day").isNull(), F.lit("null_day"))
            .when(too_long, F.lit("too_long")))


def with_rule(df: DataFrame) -> DataFrame:
    return df.withColumn(RULE, reject_rule(df))


def accepted(df: DataFrame) -> DataFrame:
    """Rows of a ruled staging frame that can be stored, without the rule column."""
    return df.filter(F.col(RULE).isNull()).drop(RULE)


def rejected(df: DataFrame, subject: str) -> DataFrame:
    """Rejected rows as (subject, rule, row as JSON) for the rejects table."""
    row_cols = [c for c in df.columns if c != RULE]
    return df.filter(F.col(RULE).isNotNull()).select(
        F.lit(subject).alias("subject"), F.col(RULE).alias("rule"),
        F.to_json(F.struct(*row_cols)).alias("row"))


def reject_counts(staged_by_subject: Mapping[str, DataFrame]) -> DataFrame:
    """(subject, rule, rejected) for every subject and rule with at least one rejected row."""
    parts = []
    for subject, df in staged_by_subject.items():
        ruled = df.select(reject_rule(df).alias("rule")).filter(F.col("rule").isNotNull())
        parts.append(ruled.groupBy("rule").agg(F.count(F.lit(1)).alias("rejected"))
                     .select(F.lit(subject).alias("subject"), "rule", "rejected"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
