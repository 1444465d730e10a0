"""Group documents whose word shingles overlap, by a join on parity sketches.

Shingles are dealt over the words of a sketch by their hash, and each is XORed into its
word, so the places in which two sketches differ never outnumber the shingles in which
the documents differ. The similarity asked for bounds that number for documents of
a size band. Sketches have more words than differences allowed, so two similar
documents agree in some words, and words are what the join is on. Unrelated documents
agree in none but empty ones, which are joined on only if a document has so many that
it may agree with another in nothing else.

1. Documents with equal shingle sets become one.
2. Documents that share a sketch word with a smaller one join its group.
3. In each group, documents whose whole sketches rule out every other are dropped,
   and the rest are compared by exact shingle sets. Large groups are split into
   blocks, of which every two meet in one task.
4. Links found this way are reduced to connected components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.storage import stored
from starmart.llm.words import batch_slices, mix, shingle_hashes, word_hashes

SHINGLE = 5
PERCENT = 80
#: Sketch words that two documents at the threshold agree in on average, where the band
#: allows so many differences that this takes fewer words than differences. The chance
#: that such a pair agrees in none is about exp(-AGREEING), one in 8 million.
AGREEING = 16
#: Words that a sketch has beyond the differences allowed. So many are hardly ever empty.
SPARE = 8
#: Documents of a group that are compared in one task; larger groups are split.
BLOCK = 1024
#: 64-bit words of the sketch by which documents of a group are compared.
WHOLE = 32
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=64)
def bands(percent: int, largest: int, certain: bool = False) -> list[tuple[int, int, int, int]]:
    """Smallest size, largest size, sketch words and differences allowed of each band.

    Two documents whose similarity reaches ``percent`` share a band. Bands in which
    no difference is allowed are left out: there, similar means equal. Unless ``certain``,
    bands of large documents have only as many words as make a miss unlikely.
    """
    out, low = [], 1
    while low <= largest:
        high = max(low, low * 100 // percent)
        top = high * 100 // percent
        allowed = (high + top) * (100 - percent) // (100 + percent)
        if allowed:
            words, likely = allowed + SPARE, 1
            while not certain and likely < words and likely * np.exp(-allowed / likely) < AGREEING:
                likely += max(1, likely // 50)
            out.append((low, top, words if certain else min(words, likely), allowed))
        low = high + 1
    return out


def sketch(shingles: np.ndarray, words: int) -> np.ndarray:
    """The parity sketch: ``words`` 64-bit words with a bit flipped per shingle."""
    out = np.zeros(words, dtype=np.uint64)
    place = (shingles >> np.uint64(8)) % np.uint64(words)
    np.bitwise_xor.at(out, place.astype(np.int64), np.uint64(1) << (shingles & np.uint64(63)))
    return out


def sketch_keys(shingles: np.ndarray, percent: int, certain: bool = False) -> np.ndarray:
    """Join keys from the sketch words in each band that the document's size belongs to."""
    keys = []
    limits = bands(percent, 1 << len(shingles).bit_length(), certain)
    for number, (low, top, words, allowed) in enumerate(limits):
        if low <= len(shingles) <= top:
            held = np.zeros(words, dtype=np.uint64)
            place = (shingles >> np.uint64(8)) % np.uint64(words)
            np.bitwise_xor.at(held, place.astype(np.int64), shingles)
            filled = np.flatnonzero(held)
            place = filled.astype(np.uint64) + np.uint64((number << 32) + 2)
            keys.append(mix(held[filled] * _GOLDEN + mix(place)))
            if 0 < words - allowed <= words - len(filled):
                keys.append(mix(np.array([(number << 32) + 1], dtype=np.uint64)))
    return np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)


def _sets(texts: list[str | None], shingle: int) -> Iterator[np.ndarray]:
    runs, begin = shingle_hashes(*word_hashes(texts), shingle)
    for a, b in zip(begin, begin[1:]):
        yield np.unique(runs[a:b])


def _describe(docs: DataFrame, shingle: int, percent: int, certain: bool) -> DataFrame:
    """doc_id, n_shingles, digest (of the shingle set, NULL if empty), sketch and keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch, 1):
                sizes, digests, sketches, keys = [], [], [], []
                for own in _sets(part.column(1).to_pylist(), shingle):
                    sizes.append(len(own))
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                                   if len(own) else None)
                    sketches.append(sketch(own, WHOLE).tobytes())
                    keys.append(sketch_keys(own, percent, certain).view(np.int64))
                ends = np.cumsum([0] + [len(k) for k in keys]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(sketches, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))],
                    ["doc_id", "n_shingles", "digest", "sketch", "keys"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest binary, sketch binary, "
                                "keys array<long>")


def _shingle_sets(docs: DataFrame, shingle: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch, 1):
                sets = [s.tobytes() for s in _sets(part.column(1).to_pylist(), shingle)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())],
                                                 ["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles binary")


def links_within(ids: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect what the similar pairs among these documents connect.

    Each found document looks for more among those not yet found, so a group of
    copies takes about one comparison each.
    """
    size = np.array([len(s) for s in sets])
    words = max(4, int(size.max()) // 8)
    sketches = np.stack([sketch(s, words) for s in sets])
    left = np.argsort(size, kind="stable")
    while len(left):
        found, left = [left[0]], left[1:]
        while found and len(left):
            one = found.pop()
            both = size[left] + size[one]
            differ = np.bitwise_count(sketches[left] ^ sketches[one]).sum(axis=1, dtype=np.int64)
            maybe = np.flatnonzero(differ * (100 + percent) <= both * (100 - percent))
            linked = []
            for place in maybe:
                other = left[place]
                shared = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
                if 100 * shared >= percent * (both[place] - shared):
                    linked.append(place)
                    found.append(other)
                    yield ids[one], ids[other]
            left = np.delete(left, linked)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Runs of rows with equal (hub, part), and the other columns of their rows."""
    now, rows = None, []
    for batch in batches:
        hub, part, *others = (c.to_pylist() for c in batch.columns)
        for key, row in zip(zip(hub, part), zip(*others)):
            if key != now:
                if len(rows) > 1:
                    yield now, rows
                now, rows = key, []
            rows.append(row)
    if len(rows) > 1:
        yield now, rows


def _batched(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    def as_batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int32() if n == "part" else pa.int64())
             for n, c in zip(names, zip(*held))], names)

    held = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield as_batch(held)
            held = []
    if held:
        yield as_batch(held)


def _in_groups(rows: DataFrame) -> DataFrame:
    return rows.repartition("hub", "part").sortWithinPartitions("hub", "part", "doc_id")


def _plausible(grouped: DataFrame, percent: int) -> DataFrame:
    """The rows whose sketch leaves it open that another of their group is similar."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (hub, part), group in _groups(batches):
            ids, size, sketches = zip(*group)
            size = np.array(size)
            bits = np.frombuffer(b"".join(sketches), dtype=np.uint64).reshape(len(ids), -1)
            for i, doc in enumerate(ids):
                differ = np.bitwise_count(bits ^ bits[i]).sum(axis=1, dtype=np.int64)
                likely = differ * (100 + percent) <= (size + size[i]) * (100 - percent)
                if likely.sum() > 1:
                    yield hub, part, doc

    names = ["hub", "part", "doc_id"]
    return grouped.select(*names, "n_shingles", "sketch").mapInArrow(
        lambda batches: _batched(rows(batches), names), "hub long, part int, doc_id long")


def _links(grouped: DataFrame, percent: int) -> DataFrame:
    """Links within groups, from the documents' exact shingle sets."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, group in _groups(batches):
            ids, sets = zip(*group)
            yield from links_within(list(ids), [np.frombuffer(s, dtype=np.uint64) for s in sets],
                                    percent)

    return grouped.select("hub", "part", "doc_id", "shingles").mapInArrow(
        lambda batches: _batched(rows(batches), ["a", "b"]), "a long, b long")


def _comparisons(keys: DataFrame) -> DataFrame:
    """hub, part and doc_id: which documents to compare with each other in one task.

    A document's hubs are the smallest documents that share one of its keys. Of a
    hub's documents, numbered blocks are formed where there are more than BLOCK,
    and a part is made of each two blocks. The keys are shuffled once for both the
    search for hubs and the join with them. A document has a hundred keys or more,
    so even a key that every document has is a small part of the rows.
    """
    keys = keys.repartition("key")
    shared = (keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
              .where("hub < last").select("key", "hub"))
    members = stored(keys.join(shared, "key").select("hub", "doc_id").distinct(), "groups")
    blocks = (members.groupBy("hub").count().where(F.col("count") > BLOCK)
              .select("hub", F.ceil(F.col("count") / (BLOCK // 2)).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    parts = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(others, lambda o: F.least(o, own) * F.col("blocks") + F.greatest(o, own)))
    return (members.join(blocks, "hub", "left")
            .select("hub", F.explode(parts).alias("part"), "doc_id"))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = SHINGLE, percent: int = PERCENT,
                          certain: bool = False) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their sets of ``shingle``-word runs have a Jaccard
    similarity of at least ``percent`` hundredths; a component is named after its
    smallest document. A text with fewer words has one shingle, all its words; a
    NULL or wordless text has none and links with nothing. Ids are integers;
    repeated rows are given each; other columns are ignored; an empty table gives
    no rows.

    A pair of large documents just at the threshold is missed about once in 8 million
    times; ``certain`` rules that out for more sketch words.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = stored(_describe(docs, shingle, percent, certain), "shingles")
    equal = (described.where("digest is not null").groupBy("digest")
             .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")))
    copies = (described.join(equal.where("first < last"), "digest").where("doc_id > first")
              .select("doc_id", "first").distinct())
    keys = (described.join(copies, "doc_id", "left_anti")
            .select("doc_id", F.explode("keys").alias("key")))
    compared = _comparisons(keys).join(
        described.select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"]), "doc_id")
    compared = stored(_plausible(_in_groups(compared), percent), "comparisons")
    sets = _shingle_sets(docs.join(compared.select("doc_id").distinct(), "doc_id", "left_semi"),
                         shingle)
    links = _links(_in_groups(compared.join(sets, "doc_id")), percent).unionAll(
        copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    components = connected_components(links)
    return (described.join(components, described["doc_id"] == components["node"], "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id")))
