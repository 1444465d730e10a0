"""Insert-if-absent dimension loads.

A relational loader would upsert each staged row's keys one by one; here one
set operation per dimension per batch does the same: take the distinct keys of
the batch, drop the ones the dimension already holds, and append the rest.
Existing rows and ids never change, and a rerun adds nothing.

The search for new keys touches numbers only: every staged row carries a 64-bit
hash of its key and a second, 32-bit one. The texts of a dimension row are
fetched for new keys alone, from the table that was joined to the events if the
caller has it (one row per post, say, instead of one per view).

A row's id is the first hash. Should two different keys share it, the one that
came first keeps it and the other gets an id hashed from both numbers, in this
load and every later one.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.star import DIMENSIONS, check_column_name, id_column_name, with_keys

KEY = "_key_id"
CHECK = "_key_check"
PAIR = [KEY, CHECK]


def _new_days(staged: list[DataFrame], existing: DataFrame | None) -> DataFrame:
    days = reduce(DataFrame.unionByName, [df.select("full_day") for df in staged])
    days = days.where("full_day is not null").distinct()
    if existing is not None:
        days = days.join(existing.select("full_day"), "full_day", "left_anti")
    day = F.col("full_day")
    return days.select(day, F.year(day).alias("year"), F.month(day).alias("month"),
                       F.dayofmonth(day).alias("day"))


def _new_ids(pairs: DataFrame, existing: DataFrame | None) -> DataFrame:
    """The key pairs that ``existing`` lacks, each with its ``id``."""
    free = F.row_number().over(Window.partitionBy(KEY).orderBy(CHECK)) == 1
    pairs = pairs.distinct()
    if existing is not None:
        held = existing.where(F.col("id") == F.col(KEY)).select(KEY, F.lit(True).alias("_held"))
        pairs = pairs.join(existing.select(*PAIR), PAIR, "left_anti").join(held, KEY, "left")
        free = free & F.col("_held").isNull()
    return pairs.select(*PAIR, F.when(free, F.col(KEY)).otherwise(F.xxhash64(*PAIR)).alias("id"))


def new_dimension_rows(name: str, staged: Iterable[DataFrame], existing: DataFrame | None = None,
                       texts: DataFrame | None = None) -> DataFrame:
    """Rows to append to dimension ``name`` for a batch of accepted staged rows.

    ``texts`` may give a smaller table that holds the dimension's columns for every key
    of the staged rows; by default they are read from the staged rows.
    """
    dim = DIMENSIONS[name]
    if not dim.surrogate:
        return _new_days(list(staged), existing)
    pair = [F.col(id_column_name(name)).alias(KEY), F.col(check_column_name(name)).alias(CHECK)]
    stored = [F.col(source).alias(column) for column, source in dim.stored.items()]
    keyed = [with_keys(df, name) for df in staged]
    ids = _new_ids(reduce(DataFrame.unionByName, [df.select(*pair) for df in keyed]), existing)
    rows = reduce(DataFrame.unionByName, [df.select(*pair, *stored) for df in
                                          (keyed if texts is None else [texts])])
    if texts is None:
        # Very many events share a key: they are merged where they are read, before the join.
        rows = rows.distinct()
    return rows.join(ids, PAIR).distinct().select(*dim.columns, *PAIR)


def resolve_ids(df: DataFrame, name: str, moved: DataFrame) -> DataFrame:
    """``df`` with the ids of dimension ``name`` corrected for keys that share a hash.

    ``moved`` holds the dimension's rows whose id isn't their hash; it is all but always empty.
    """
    own = id_column_name(name)
    moved = moved.select(*PAIR, F.col("id").alias("_moved"))
    here = (F.col(own) == F.col(KEY)) & (F.col(check_column_name(name)) == F.col(CHECK))
    return (df.join(moved, here, "left").withColumn(own, F.coalesce("_moved", own))
            .drop("_moved", *PAIR))


def public(name: str, df: DataFrame) -> DataFrame:
    """A stored dimension with its bookkeeping columns dropped."""
    return df.select(*DIMENSIONS[name].columns)


def build_dimension(name: str, staged: Iterable[DataFrame]) -> DataFrame:
    """The dimension that a first load of ``staged`` gives."""
    return public(name, new_dimension_rows(name, staged))
