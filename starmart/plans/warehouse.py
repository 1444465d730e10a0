"""Loading staged batches into a stored star schema.

``warehouse_load`` is the set-based replacement for a row trigger per staging
table. For one batch it:

1. appends every subject's staged rows to its staging table, each with a fresh
   row id and the rule it breaks, if any (one pass over the staging plan);
2. sets the rejected rows aside in ``warehouse_rejects`` (when asked, any such row
   fails the load before anything is written);
3. appends the absent keys of each dimension, parents before children, found by
   the hashed keys of the accepted rows just written;
4. appends one fact per accepted staged row, a projection of the row that
   reuses its staging row id, stamped with the batch id and load time;
5. commits the batch by writing its marker last.

A batch id that is already committed is skipped, so replaying a load is a
no-op. Everything written before the marker is invisible to readers.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dimensions as dims
from starmart.operators.facts import build_fact, fact_columns
from starmart.operators.rejects import RULE, rejected, with_rule
from starmart.operators.staging import (CONTENTS, PROFILES, STAGING_JOBS, TAGGED, post_contents,
                                        stage_all, tagged_posts, user_profiles)
from starmart.plans.star import (DIMENSION_ORDER, DIMENSIONS, FACT_BY_SUBJECT, POST_SUBJECTS,
                                 TAG_SUBJECTS, USER_SUBJECTS, WAREHOUSE_TABLES, dimensions_of,
                                 with_keys)
from starmart.plans.store import BatchStore, Written, counts_frame
from starmart.schemas import STAGING_SCHEMAS
from starmart.session import run_together, scratch_root, widening_joins

REJECTS_TABLE = "warehouse_rejects"


class RejectedRows(ValueError):
    """Raised when a batch has rows the warehouse cannot store and rejects must fail."""


class Warehouse:
    """Reader of a stored warehouse: only committed batches are visible."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = BatchStore(spark, path)

    def dimension(self, name: str) -> DataFrame:
        return dims.public(name, self._table(name))

    def fact(self, name: str) -> DataFrame:
        return self._table(name).select(*fact_columns(name))

    def staging(self, subject: str) -> DataFrame:
        """The staging table: row id and staged values, rejected rows included."""
        cols = ["id"] + list(STAGING_SCHEMAS[subject].fieldNames())
        return self._table(subject).select(*cols)

    def rejects(self) -> DataFrame:
        df = self.store.read(REJECTS_TABLE)
        if df is None:
            return self.spark.createDataFrame([], "subject string, rule string, row string")
        return df.select("subject", "rule", "row")

    def _table(self, name: str) -> DataFrame:
        df = self.store.read(name)
        if df is None:
            raise LookupError(f"warehouse table {name} has no committed rows")
        return df

    def row_counts(self) -> DataFrame:
        return counts_frame(self.spark, self.store.row_counts(WAREHOUSE_TABLES))


def with_key_tables(spark: SparkSession, src: Mapping[str, DataFrame],
                    subjects: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """``src`` with the profiles, post contents and tagged posts the subjects need, stored once.

    Their long texts are then hashed once per profile and post, whatever the number of
    events and subjects, and dimensions fetch them from here. Joins of events with a stored
    table can also be split where one post has very many events.
    """
    out = dict(src)
    for name, build, readers in ((PROFILES, user_profiles, USER_SUBJECTS),
                                 (CONTENTS, post_contents, POST_SUBJECTS),
                                 (TAGGED, tagged_posts, TAG_SUBJECTS)):
        if name not in out and set(readers) & set(subjects or STAGING_JOBS):
            path = f"{scratch_root(spark)}/keys{name}-{uuid.uuid4().hex}"
            build(out).write.parquet(path)
            out[name] = spark.read.parquet(path)
    return out


def _key_texts(src: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The table that holds each dimension's texts, where ``src`` has one."""
    holders = {"dim_location": PROFILES, "dim_users": PROFILES, "dim_post": CONTENTS,
               "dim_post_tag": TAGGED}
    return {dim: src[name] for dim, name in holders.items() if name in src}


def warehouse_load(spark: SparkSession, staged_by_subject: Mapping[str, DataFrame], path: str,
                   batch_id: str, loaded_at: dt.datetime, fail_on_reject: bool = False,
                   src: Mapping[str, DataFrame] | None = None,
                   also: Sequence[Written] = ()) -> dict[str, int]:
    """Load one batch of staged rows; returns committed row counts per warehouse table.

    ``src`` may be the sources that they were staged from, as :func:`with_key_tables`
    gives them; texts are then fetched there and not from the staged rows. ``also`` names
    further tables of the batch, written already, that become visible with it.
    """
    store = BatchStore(spark, path)
    batch_id = str(batch_id)
    if store.is_committed(batch_id):
        return store.row_counts(WAREHOUSE_TABLES)
    ruled = {subject: with_rule(staged) for subject, staged in staged_by_subject.items()}
    if fail_on_reject:
        broken = [df.where(F.col(RULE).isNotNull()).select(RULE) for df in ruled.values()]
        if n_broken := reduce(DataFrame.unionAll, broken).count():
            raise RejectedRows(f"batch {batch_id}: {n_broken} staged rows cannot be stored")

    written: list[Written] = list(also)
    accepted: dict[str, DataFrame] = {}
    reject_parts = []
    accepted_rows: dict[str, int] = {}
    with widening_joins(spark):
        appended = run_together(spark, [
            partial(store.append_with_ids, subject, batch_id,
                    with_keys(staged, *dimensions_of(subject)),
                    stats={"accepted": F.count(F.when(F.col(RULE).isNull(), True))})
            for subject, staged in ruled.items()])
    for subject, w in zip(ruled, appended):
        written.append(w)
        accepted_rows[subject] = int(w.stats["accepted"])
        back = spark.read.parquet(w.path)
        accepted[subject] = back.filter(F.col(RULE).isNull()).drop(RULE)
        if accepted_rows[subject] < w.rows:
            reject_parts.append(rejected(
                back.select(*STAGING_SCHEMAS[subject].fieldNames(), RULE), subject))

    texts = _key_texts(src or {})
    feeders = {name: [s for s in DIMENSIONS[name].subjects if s in accepted]
               for name in DIMENSION_ORDER}
    for is_child in (False, True):
        names = [name for name in DIMENSION_ORDER
                 if feeders[name] and bool(DIMENSIONS[name].parent) == is_child]
        loaded = run_together(spark, [
            partial(write_dimension, store, name, batch_id, feeders[name], accepted, texts)
            for name in names])
        for name, rows in zip(names, loaded):
            written += rows
            correct_ids(store, name, rows, feeders[name], accepted, texts)

    last = []
    if reject_parts:
        n_rejected = sum(w.rows for w in appended) - sum(accepted_rows.values())
        last.append(partial(store.write, REJECTS_TABLE, batch_id,
                            reduce(DataFrame.unionByName, reject_parts), rows=n_rejected))
    for subject, rows in accepted.items():
        fact = FACT_BY_SUBJECT.get(subject)
        if fact is None:
            continue
        facts = build_fact(fact.name, rows, loaded_at).withColumn("_batch_id", F.lit(batch_id))
        last.append(partial(store.write, fact.name, batch_id, facts,
                            rows=accepted_rows[subject]))
    written += run_together(spark, last)

    store.commit(batch_id, written)
    return store.row_counts(WAREHOUSE_TABLES)


def write_dimension(store: BatchStore, name: str, batch_id: str, feeders: list[str],
                    accepted: Mapping[str, DataFrame],
                    texts: Mapping[str, DataFrame]) -> list[Written]:
    """Write a dimension's new rows, and apart those whose id isn't the hash of their key."""
    new = dims.new_dimension_rows(name, [accepted[s] for s in feeders], store.read(name),
                                  texts.get(name))
    if not DIMENSIONS[name].surrogate:
        return [store.write(name, batch_id, new)]
    moved = F.col("id") != F.col(dims.KEY)
    written = [store.write(name, batch_id, new, stats={"moved": F.count(F.when(moved, True))})]
    if written[0].stats["moved"]:
        rows = store.spark.read.parquet(written[0].path).where(moved).select("id", *dims.PAIR)
        written.append(store.write(f"moved_{name}", batch_id, rows))
    return written


def correct_ids(store: BatchStore, name: str, written: Sequence[Written], feeders: list[str],
                accepted: dict[str, DataFrame], texts: dict[str, DataFrame]) -> None:
    """Correct a written dimension's ids in ``accepted`` and ``texts`` if need be."""
    others = store.read(f"moved_{name}")
    for moved in written[1:]:
        rows = store.spark.read.parquet(moved.path)
        others = rows if others is None else others.unionByName(rows)
    if others is not None:
        for frames, keys in ((accepted, feeders), (texts, list(texts))):
            for key in keys:
                if dims.id_column_name(name) in frames[key].columns:
                    frames[key] = dims.resolve_ids(frames[key], name, others)


def load_dimension(store: BatchStore, name: str, batch_id: str, feeders: list[str],
                   accepted: dict[str, DataFrame], texts: dict[str, DataFrame]) -> list[Written]:
    """Write a dimension's new rows; corrects its ids in ``accepted`` and ``texts`` if need be."""
    written = write_dimension(store, name, batch_id, feeders, accepted, texts)
    correct_ids(store, name, written, feeders, accepted, texts)
    return written


def split_by_day(staged: DataFrame, boundary: dt.date) -> tuple[DataFrame, DataFrame]:
    """Rows dated before ``boundary`` (UTC), and all others including NULL days."""
    before = F.col("full_day") < F.lit(boundary)
    return staged.filter(before), staged.filter(~F.coalesce(before, F.lit(False)))


def load_sources(spark: SparkSession, src: Mapping[str, DataFrame], path: str, batch_id: str,
                 loaded_at: dt.datetime, subjects: Sequence[str] | None = None) -> dict[str, int]:
    """Stage the subjects (by default all) and load them as one batch."""
    src = with_key_tables(spark, src, subjects)
    return warehouse_load(spark, stage_all(src, subjects, internal=True), path, batch_id,
                          loaded_at, src=src)


def full_load(spark: SparkSession, src: Mapping[str, DataFrame], path: str,
              batch_id: str = "full", loaded_at: dt.datetime | None = None,
              subjects: tuple[str, ...] | None = None) -> DataFrame:
    """Stage every subject from ``src`` and load it as one batch; rows per warehouse table."""
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    load_sources(spark, src, path, batch_id, loaded_at, subjects)
    return Warehouse(spark, path).row_counts()


def incremental_load(spark: SparkSession, src: Mapping[str, DataFrame], path: str,
                     boundary: dt.date, loaded_at: dt.datetime | None = None,
                     subjects: tuple[str, ...] | None = None) -> DataFrame:
    """Load rows dated before ``boundary``, then the rest, then the rest again.

    The third load reuses the second batch id and is skipped, so the final
    counts equal one full load of all rows.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    src = with_key_tables(spark, src, subjects)
    staged = stage_all(src, subjects, internal=True)
    first = {s: split_by_day(df, boundary)[0] for s, df in staged.items()}
    second = {s: split_by_day(df, boundary)[1] for s, df in staged.items()}
    warehouse_load(spark, first, path, "before", loaded_at, src=src)
    warehouse_load(spark, second, path, "after", loaded_at, src=src)
    warehouse_load(spark, second, path, "after", loaded_at, src=src)
    return Warehouse(spark, path).row_counts()


def load_subject(spark: SparkSession, src: Mapping[str, DataFrame], subject: str, path: str,
                 batch_id: str, loaded_at: dt.datetime | None = None) -> dict[str, int]:
    """Run one staging job: stage it, append to its staging table, load its dimensions and fact."""
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    return load_sources(spark, src, path, batch_id, loaded_at, (subject,))
