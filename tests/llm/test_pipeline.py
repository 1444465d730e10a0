"""The pipeline's stages on a small corpus with odd rows.

All texts, labels and addresses below are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, source string, n_chars long"


def _lines(draw: random.Random, ending: str = "") -> str:
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(3, 8)))
    return "\n".join(" ".join(word() + ending for _ in range(12)).capitalize() + "."
                     for _ in range(6))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents by what should become of them, and the folder with all tables."""
    draw = random.Random(4)
    texts = {i: _lines(draw) for i in range(40)}
    texts |= {i: _lines(draw, "###") for i in range(100, 140)}
    item = " ".join(_lines(draw).split()[:30])
    texts |= {200: texts[3], 201: texts[4] + " More.", 210: _lines(draw) + "\n" + item,
              220: _lines(draw) + "\nWrite to jane@example.com today."}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "web", len(t)) for i, t in texts.items()]
    # A tilde sorts after all letters, so document 6 keeps its own text and 7 isn't its copy.
    rows += [rows[5], (6, "~ " + texts[7], None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 100)) for i in texts if i < 140] + [(1, None), (None, 1), (999, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (None, "")], "item_id long, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")
    return texts, folder


def test_all_stages_keep_what_is_clean(spark, corpus):
    texts, folder = corpus
    packed = pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == \
        set(range(40)) | {220}


def test_personal_data_is_replaced_and_lengths_follow(spark, corpus):
    texts, folder = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r["doc_id"]: r for r in pipeline.redact_personal_data(spark, docs, folder).collect()}
    assert kept[220]["text"] == texts[220].replace("jane@example.com", "<email>")
    assert kept[220]["n_chars"] == len(kept[220]["text"])
    assert kept[8]["text"] == texts[8]


def test_rows_with_one_id_become_one(spark, corpus):
    texts, folder = corpus
    rows = [(1, "b", "x", 1), (1, "a", "y", 1), (1, None, "z", None), (2, "c", None, 1),
            (2, "c", None, 1), (3, None, None, None), (3, "", "s", 0), (4, None, None, None),
            (5, "", None, 0), (None, "d", None, 1), (None, "d", None, 1)]
    kept = pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCS), folder)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [rows[1], rows[3], rows[6], rows[7], rows[8], rows[9], rows[10]], key=str)


def test_odd_and_no_documents_pass_every_stage(spark, corpus):
    _, folder = corpus
    odd = [(1, None, None, None), (2, "", "s", 0), (3, " \n", "s", 2), (4, "word " * 50_000, "s", 1)]
    for rows in (odd, []):
        docs = spark.createDataFrame(rows, DOCS)
        for name, stage in pipeline.STAGES[1:-1]:
            docs = stage(spark, docs, folder)
            assert docs.columns == ["doc_id", "text", "source", "n_chars"], name
        packed = pipeline.pack_sequences(spark, docs, folder)
        assert {r[0] for r in packed.select("doc_id").collect()} == {r[0] for r in rows}
        assert pipeline.keep_good_documents(spark, docs, folder).count() <= len(rows)
