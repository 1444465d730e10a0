"""Find benchmark items inside documents, however long the documents are.

A short item shares so few of a long document's shingles that their Jaccard
similarity says little. Items are therefore partitioned by size, and documents are
searched in overlapping windows fit for each partition, where an item that is
contained makes up a good part of the window and so shares MinHash values with
it. Items of few shingles are looked up by each of them instead, which misses none.
Each candidate is then verified against the whole document: the share of the
item's shingles that the document has must reach the threshold.

Items are sent to the tasks in blocks of bounded size, each compared with all
documents in one pass that shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.words import batch_slices, mix, shingle_hashes, word_hashes

SHINGLE = 5
THRESHOLD = 0.8
#: With this many values, a window that holds 80 % of an item is missed less than once in 100.
HASHES = 32
BLOCK_CHARS = 32_000_000
#: Items with fewer shingles are found by any single one.
FEW = 16
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) | np.uint64(1)


class ItemIndex:
    """MinHash values of a block of items, by size partition, and all shingles of short items."""

    def __init__(self, ids: list, texts: list[str], shingle: int):
        self.ids, self.sets = [], []
        self.partitions: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        words, start = word_hashes(texts)
        members: dict[int, list[int]] = {}
        short: list[int] = []
        runs, begin = shingle_hashes(words, start, shingle)
        for i, item in enumerate(ids):
            if start[i + 1] - start[i] >= shingle:
                run = runs[begin[i]:begin[i + 1]]
                self.sets.append(np.unique(run))
                rows = short if len(self.sets[-1]) < FEW else members.setdefault(
                    int(len(run)).bit_length(), [])
                rows.append(len(self.ids))
                self.ids.append(item)
        every = np.concatenate([self.sets[r] for r in short] or [np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.short = every[order], np.repeat(short, [len(self.sets[r]) for r in short])[order]
        for size, rows in members.items():
            least = np.array([[(self.sets[r] * f).min() for r in rows] for f in _FACTORS])
            order = np.argsort(least, axis=1, kind="stable")
            self.partitions[1 << size] = [(v[o], np.array(rows)[o]) for v, o in zip(least, order)]

    def candidates(self, run: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Pairs (document number, item number) that share a MinHash value in some window,
        or any shingle if the item is short.

        ``run`` has the shingles of all documents in order, ``start`` where each
        begins. A window is two neighbouring blocks, each as long as the longest
        item of the partition, so a contained item lies in one of them whole.
        """
        found = []
        length = np.diff(start)
        docs = np.flatnonzero(length)
        hashed = None
        values, items = self.short
        if len(values):
            low, high = (np.searchsorted(values, run, side) for side in ("left", "right"))
            for at in np.flatnonzero(low < high):
                doc = np.searchsorted(start, at, "right") - 1
                found += [(doc, item) for item in items[low[at]:high[at]]]
        for size, tables in self.partitions.items():
            blocks = -(-length[docs] // size)
            owner = np.repeat(docs, blocks)
            first = np.cumsum(blocks) - blocks
            at = start[owner] + (np.arange(len(owner)) - np.repeat(first, blocks)) * size
            joined = np.append(owner[1:] == owner[:-1], False)
            for factor, (values, items) in zip(_FACTORS, tables):
                hashed = np.multiply(run, factor, out=hashed)
                least = np.minimum.reduceat(hashed, at)
                least[joined] = np.minimum(least[joined], least[1:][joined[:-1]])
                low = np.searchsorted(values, least)
                hit = np.flatnonzero(values[np.minimum(low, len(values) - 1)] == least)
                high = np.searchsorted(values, least[hit], "right")
                for window, a, b in zip(hit, low[hit], high):
                    found += [(owner[window], item) for item in items[a:b]]
        return np.unique(np.array(found, dtype=np.int64).reshape(-1, 2), axis=0)


def _search(docs: DataFrame, index: ItemIndex, item_type: T.DataType, shingle: int,
            threshold: float) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(index)
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("item_id", item_type),
        T.StructField("n_shared", T.LongType()), T.StructField("n_item", T.LongType()),
        T.StructField("containment", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = sent.value
        for batch in batches:
            for part in batch_slices(batch, 1):
                ids = part.column(0)
                words, start = word_hashes(part.column(1).to_pylist())
                runs, begin = shingle_hashes(words, start, shingle)
                rows = []
                for doc, item in items.candidates(runs, begin):
                    wanted = items.sets[item]
                    shared = int(np.isin(wanted, runs[begin[doc]:begin[doc + 1]]).sum())
                    if shared >= threshold * len(wanted):
                        rows.append((ids[int(doc)].as_py(), items.ids[item], shared,
                                     len(wanted), shared / len(wanted)))
                if rows:
                    yield pa.RecordBatch.from_pydict(
                        {f.name: pa.array(c, ids.type if f.name == "doc_id" else None)
                         for f, c in zip(schema.fields, zip(*rows))})

    return docs.mapInArrow(run, schema)


def find_benchmark_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text", item_id_col: str = "item_id",
                         item_text_col: str = "text", shingle: int = SHINGLE,
                         threshold: float = THRESHOLD) -> DataFrame:
    """Documents that hold at least ``threshold`` of an item's word shingles.

    Returns ``doc_id``, ``item_id``, ``n_shared``, ``n_item`` (distinct shingles
    shared, and of the item) and ``containment``. Items of fewer than ``shingle``
    words are too short to tell a leak from chance and match nothing, like NULL
    and empty texts. Repeated rows give repeated matches; other columns are
    ignored; an empty table on either side gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    items = items.where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows], shingle)
        found.append(_search(docs, index, items.schema["item_id"].dataType, shingle, threshold))
    return reduce(DataFrame.unionAll, found)
