"""A batch store of Parquet tables with all-or-nothing commits.

Plain Parquet has no transactions, so a commit works like this:

1. every table of a batch is written to a fresh directory of its own,
   ``{root}/{table}/batch={batch_id}/attempt={token}``;
2. once all of them are written and checked, one small marker listing those
   directories is written under ``{root}/_commits/batch={batch_id}/attempt={token}``.

Readers only ever read directories named by a marker, so a failed or
interrupted batch is invisible and a later attempt simply writes elsewhere.
A batch id whose marker exists is complete: loading it again is a no-op.
A marker may also take earlier directories of a table out of use, which is how
rows are corrected or removed. Nothing is ever deleted or overwritten here:
``unused_paths`` names the directories whose files may go. Row ids handed out by
``append`` grow from the table's high-water mark, recorded in the markers.

One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import struct_of

# Room for the distinct values of a stored column. Rows of one post lie side by side, so this
# holds each of its long texts once; beyond it, every row would store the text again.
DICTIONARY_BYTES = 32 << 20
# Row ids grow by one from row to row: the second page format stores the steps between them.
WRITE_OPTIONS = {"parquet.dictionary.page.size": DICTIONARY_BYTES,
                 "parquet.writer.version": "v2", "compression": "zstd"}

MARKER_SCHEMA = struct_of(
    "table_name string, path string, rows bigint, max_id bigint, committed_at timestamp, "
    "dropped boolean")
# The marker as read back: its folder name adds the batch id.
MARKER_READ_SCHEMA = struct_of(
    "table_name string, path string, rows bigint, max_id bigint, committed_at timestamp, "
    "dropped boolean, batch string")


@dataclass(frozen=True)
class Written:
    table: str
    path: str
    rows: int
    max_id: int | None
    stats: dict = field(default_factory=dict)


class BatchStore:
    """Tables under one root folder, committed batch by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._token = uuid.uuid4().hex[:12]
        self._cache: list[dict] | None = None

    # -- markers ---------------------------------------------------------
    def _markers(self) -> DataFrame | None:
        try:
            return (self.spark.read.schema(MARKER_READ_SCHEMA)
                    .json(f"{self.root}/_commits"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def markers(self) -> list[dict]:
        """Committed (batch, table, path, rows, max_id) rows; one per table per batch."""
        if self._cache is None:
            df = self._markers()
            self._cache = [] if df is None else [r.asDict() for r in df.collect()]
        return self._cache

    def committed_batches(self) -> set[str]:
        return {m["batch"] for m in self.markers()}

    def is_committed(self, batch_id: str) -> bool:
        return str(batch_id) in self.committed_batches()

    def unused_paths(self) -> list[str]:
        """Directories that later batches replaced; no reader that starts now needs them."""
        return sorted(m["path"] for m in self.markers() if m["dropped"])

    def _in_use(self) -> list[dict]:
        unused = set(self.unused_paths())
        return [m for m in self.markers() if m["path"] not in unused]

    def paths(self, table: str) -> list[str]:
        return sorted(m["path"] for m in self._in_use() if m["table_name"] == table)

    def next_id(self, table: str) -> int:
        ids = [m["max_id"] for m in self.markers()
               if m["table_name"] == table and m["max_id"] is not None]
        return (max(ids) + 1) if ids else 0

    # -- reads -----------------------------------------------------------
    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """Every committed row of ``table``, or None when it has none yet."""
        paths = self.paths(table)
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def read_or_empty(self, table: str, schema: T.StructType) -> DataFrame:
        df = self.read(table, schema)
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.select(*[F.col(f.name) for f in schema.fields])

    # -- writes ----------------------------------------------------------
    def stage_path(self, table: str, batch_id: str) -> str:
        return f"{self.root}/{table}/batch={batch_id}/attempt={self._token}"

    def write(self, table: str, batch_id: str, df: DataFrame, id_column: str | None = None,
              rows: int | None = None, stats: dict[str, Column] | None = None) -> Written:
        """Write one table of a batch to its own directory; not yet visible to readers.

        The row count (and the largest ``id_column`` value) is read back from
        the written files in one aggregate, unless the caller already knows
        ``rows``. ``stats`` adds further aggregates to that same pass; their
        values are in ``Written.stats``.
        """
        path = self.stage_path(table, batch_id)
        df.write.mode("errorifexists").options(**WRITE_OPTIONS).parquet(path)
        max_id, values = None, {}
        if rows is None or id_column is not None or stats:
            aggs = [F.count(F.lit(1)).alias("_rows")]
            if id_column is not None:
                aggs.append(F.max(id_column).alias("_max_id"))
            aggs += [c.alias(name) for name, c in (stats or {}).items()]
            row = self.spark.read.parquet(path).agg(*aggs).first().asDict()
            rows = row.pop("_rows") if rows is None else rows
            max_id = row.pop("_max_id", None)
            values = {k: v for k, v in row.items() if k != "_rows"}
        return Written(table, path, int(rows), max_id, values)

    def append_with_ids(self, table: str, batch_id: str, df: DataFrame, id_column: str = "id",
                        stats: dict[str, Column] | None = None) -> Written:
        """Write ``df`` with a fresh unique ``id`` per row, above the table's high-water mark.

        Ids are the offset plus ``monotonically_increasing_id``: unique within the
        write whatever the row order, so a retried task still yields unique ids.
        """
        offset = self.next_id(table)
        with_id = df.select((F.monotonically_increasing_id() + F.lit(offset)).alias(id_column), "*")
        return self.write(table, batch_id, with_id, id_column=id_column, stats=stats)

    def commit(self, batch_id: str, written: Iterable[Written],
               replaced: Iterable[str] = ()) -> None:
        """Make a batch visible: write its marker last.

        What the ``replaced`` tables held before is out of use from then on.

        Each attempt has a folder of its own, so a marker that a crash left half
        written is invisible and doesn't keep the batch from being committed.
        """
        if self.is_committed(batch_id):
            raise ValueError(f"batch {batch_id} is committed already")
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(w.table, w.path, int(w.rows), w.max_id, now, False) for w in written]
        rows += [(t, path, 0, None, now, True) for t in replaced for path in self.paths(t)]
        marker = self.spark.createDataFrame(rows, MARKER_SCHEMA)
        marker.coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/_commits/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}")
        self._cache = None

    def row_counts(self, tables: Iterable[str]) -> dict[str, int]:
        """Committed row count per table, summed from the markers."""
        totals = {t: 0 for t in tables}
        for m in self._in_use():
            if m["table_name"] in totals:
                totals[m["table_name"]] += m["rows"]
        return totals


def counts_frame(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Per-table row counts as a small DataFrame (table_name, rows_total)."""
    schema = struct_of("table_name string, rows_total bigint")
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], schema)
