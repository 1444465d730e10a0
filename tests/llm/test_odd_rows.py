"""Repeated rows, special marks and short items, which once gave wrong results.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from starmart.llm import decontaminate, near_duplicates, nearest, packing, warc
from starmart.llm.tokens import vocabulary_path


def test_repeated_vectors_count_once(spark):
    rng = random.Random(1)
    rows = [(i, [float(rng.randint(-9, 9)) for _ in range(4)]) for i in range(60)]
    again = [*rows, rows[0], rows[0], rows[5]]
    schema = "vec_id long, embedding array<double>"

    def ask(data: list) -> set:
        vectors = spark.createDataFrame(data, schema)
        found = nearest.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), scale=1.0)
        return {tuple(r) for r in found.collect()}

    assert ask(again) == ask(rows) and len(ask(rows)) == 60


def test_end_of_text_marks_are_the_special_token(spark):
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(vocabulary_path().replace(".tiktoken", ".json"))
    texts = ["one <|endoftext|> two  <|endoftext|><|endoftext|>", "<|endoftext|>", "none", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces: dict[int, list[int]] = {}
    for r in sorted(packing.pack(docs, capacity=4).collect(), key=lambda r: r["start"]):
        pieces.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert pieces == {i: whole.encode(t, add_special_tokens=False).ids + [1]
                      for i, t in enumerate(texts)}


def test_pages_repeated_under_one_id_keep_their_payloads(spark, tmp_path):
    same, other = "<p>same</p>" * 20, "<p>other</p>" * 20
    pages = [(1, "u", same), (2, "u", same), (2, "u", other), (3, "u", other)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"),
                        str(tmp_path / "w"), "2024-01-01T00:00:00Z")
    found = sorted((r["record_type"], r["record_id"], bytes(r["payload"]).decode())
                   for r in warc.read_records(spark, str(tmp_path / "w")).collect()
                   if r["record_type"] in ("response", "revisit"))
    assert found == [("response", "urn:capture:1", same), ("response", "urn:capture:2", other),
                     ("revisit", "urn:capture:2", ""), ("revisit", "urn:capture:3", "")]


def test_whole_copies_of_short_items_are_always_found(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [(n * 100 + k, " ".join(word() for _ in range(n))) for n in range(5, 24) for k in range(8)]
    docs = []
    for item, text in items:
        own = [word() for _ in range(2000)]
        own.insert(rng.randrange(2000), text)
        docs.append((item, " ".join(own)))
    found = decontaminate.find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
        spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i, _ in items}


def test_unrelated_documents_share_no_keys():
    rng = np.random.default_rng(2)
    for size in (5, 12, 100, 200, 1000):
        keys = np.concatenate([near_duplicates.sketch_keys(
            rng.integers(1, 2 ** 63, size).astype(np.uint64), 80) for _ in range(3000)])
        assert np.unique(keys, return_counts=True)[1].max() <= 6, size


@pytest.mark.parametrize("certain", [False, True])
def test_documents_at_the_threshold_share_keys(certain):
    rng = np.random.default_rng(3)
    for size in (5, 9, 40, 200, 900):
        for _ in range(300):
            one = rng.integers(1, 2 ** 63, size).astype(np.uint64)
            swapped = size // 9
            other = np.concatenate([one[swapped:], rng.integers(1, 2 ** 63, swapped).astype(np.uint64)])
            if swapped == 0:
                other = one[1:]
            keys = [near_duplicates.sketch_keys(x, 80, certain) for x in (one, other)]
            assert len(np.intersect1d(*keys)), size
