"""Pack tokenized documents into fixed-length training sequences without padding.

Minimum bin slack: each sequence takes the longest waiting piece and then the set
of other pieces that comes closest to filling it, found by a subset-sum search
over the lengths still waiting. Should a gap remain, a further piece is cut to
fill it. Documents are packed within the partition that reads them, holding at
most ``waiting`` pieces, so nothing is shuffled and no task holds more than that.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.tokens import text_encoder, vocabulary_path

END_OF_TEXT = 1
PIECE_COLUMNS = ("start long, length long, doc_tokens long, sequence_id long, offset long, "
                 "ids binary")
Piece = tuple[object, int, int, bytes]  # document, its ids before the piece, all its ids, ids


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length bring the sum closest to, but not over, ``capacity``.

    Bit s of a number says whether sum s can be reached. Counts are taken in
    powers of two, and the steps are walked back from the best sum.
    """
    mask = (1 << capacity + 1) - 1
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        left, chunk = min(counts[length], capacity // length), 1
        while left > 0:
            take = min(chunk, left)
            steps.append((length, take, reached))
            reached |= reached << length * take & mask
            left, chunk = left - take, chunk * 2
        if reached >> capacity & 1:
            break
    best = reached.bit_length() - 1
    chosen: dict[int, int] = defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> best & 1:
            chosen[length] += take
            best -= length * take
    return chosen


class Packer:
    """Fills sequences of ``capacity`` ids from a stream of documents."""

    def __init__(self, capacity: int, waiting: int, first_sequence: int):
        self.capacity, self.limit, self.sequence = capacity, waiting, first_sequence
        self.by_length: dict[int, list[Piece]] = defaultdict(list)
        self.pieces = self.tokens = 0

    def _wait(self, piece: Piece) -> None:
        self.by_length[len(piece[3]) // 4].append(piece)
        self.pieces += 1
        self.tokens += len(piece[3]) // 4

    def _take(self, length: int) -> Piece:
        piece = self.by_length[length].pop()
        if not self.by_length[length]:
            del self.by_length[length]
        self.pieces -= 1
        self.tokens -= length
        return piece

    def _cut(self, length: int) -> Piece:
        """The first ``length`` ids of the longest waiting piece; the rest goes on waiting."""
        doc, start, total, ids = self._take(max(self.by_length))
        if len(ids) > 4 * length:
            self._wait((doc, start + length, total, ids[4 * length:]))
        return doc, start, total, ids[:4 * length]

    def _emit(self, pieces: Iterable[Piece]) -> Iterator[tuple]:
        offset = 0
        for doc, start, total, ids in pieces:
            yield doc, start, len(ids) // 4, total, self.sequence, offset, ids
            offset += len(ids) // 4
        self.sequence += 1

    def _fill(self, size: int) -> Iterator[tuple]:
        """One sequence of exactly ``size`` ids; at least as many are waiting."""
        longest = max(self.by_length)
        chosen = [self._take(longest) if longest <= size else self._cut(size)]
        gap = size - len(chosen[0][3]) // 4
        if gap:
            counts = {n: len(p) for n, p in self.by_length.items() if n <= gap}
            for length, count in closest_fill(counts, gap).items():
                chosen += [self._take(length) for _ in range(count)]
                gap -= length * count
        while gap:
            chosen.append(self._cut(min(gap, max(self.by_length))))
            gap -= len(chosen[-1][3]) // 4
        yield from self._emit(chosen)

    def add(self, doc: object, ids: bytes) -> Iterator[tuple]:
        total, whole = len(ids) // 4, 4 * self.capacity
        for at in range(0, len(ids), whole):
            piece = (doc, at // 4, total, ids[at:at + whole])
            if len(piece[3]) == whole:
                yield from self._emit([piece])
            else:
                self._wait(piece)
        while self.pieces > self.limit and self.tokens >= self.capacity:
            yield from self._fill(self.capacity)

    def finish(self) -> Iterator[tuple]:
        """Fill what is left; the last ids go to sequences whose sizes are powers of two."""
        while self.tokens:
            yield from self._fill(min(self.capacity, 1 << self.tokens.bit_length() - 1))


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
         waiting: int = 256, vocabulary: str | None = None) -> DataFrame:
    """Tokenize every text, end it with id 1, and lay all ids out in sequences.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (where it begins
    in its sequence) and ``ids`` (little-endian unsigned 32-bit). Sequences hold
    ``capacity`` ids, a power of two; the last few of a partition hold a smaller
    power of two, so none needs padding. An end-of-text mark in a text is the vocabulary's
    special token. NULL and empty texts are the end id
    alone; repeated rows are packed each; other columns are ignored; an empty
    table gives no rows.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError("capacity must be a power of two")
    path = vocabulary or vocabulary_path()
    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("doc_id", kind)]
                          + T._parse_datatype_string(PIECE_COLUMNS).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(path).encode_marked
        end = END_OF_TEXT.to_bytes(4, "little")
        packer = Packer(capacity, waiting, TaskContext.get().partitionId() << 40)
        names, id_type = [f.name for f in schema.fields], None

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            doc, *rest, ids = zip(*rows)
            arrays = [pa.array(doc, id_type), *(pa.array(c, pa.int64()) for c in rest),
                      pa.array(ids, pa.binary())]
            return pa.RecordBatch.from_arrays(arrays, names)

        rows: list[tuple] = []
        for part in batches:
            id_type = part.schema.field(0).type
            for doc, text in zip(part.column(0).to_pylist(), part.column(1)):
                rows += packer.add(doc, encode(text.as_py()) + end)
                if len(rows) >= 2000:
                    yield batch(rows)
                    rows = []
        rows += packer.finish()
        if rows:
            yield batch(rows)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
