"""Linear-time encoding gives the ids that merging gives, and decoding gives the bytes back."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import ByteBpe, byte_bpe, decoder, encoder, round_trip
from starmart.llm.tokens import text_encoder, vocabulary_path

if not os.environ.get("TOKENIZER_DIR"):
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

TEXTS = ["", " ", "it's  he'll\n\n\tgo   ", "naïve café 東京 🎉🎉", "x" * 3000, "ab" * 2000,
         "<|endoftext|>", "!?" * 500 + " " * 300, "1234567890" * 30, "\r\n\x00\x1f  　é",
         "antidisestablishmentarianismantidisestablishment" * 20]


@pytest.mark.parametrize("text", TEXTS)
def test_ids_equal_those_of_the_merging_encoder(text):
    codec = byte_bpe(vocabulary_path())
    ids = list(codec.encode(text))
    assert ids == text_encoder(vocabulary_path()).vocabulary.encode_ordinary(text)
    assert codec.decode(ids).decode() == text


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=60) | st.text("aeinrst ", max_size=200) | st.text("ab-= \n", max_size=80))
def test_random_texts_equal_the_merging_encoder(text):
    ids = list(byte_bpe(vocabulary_path()).encode(text))
    assert ids == text_encoder(vocabulary_path()).vocabulary.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=12),
       st.binary(min_size=1, max_size=40).map(lambda b: bytes(97 + x % 3 for x in b)))
def test_made_up_vocabularies_need_exchanged_tokens(pairs, piece):
    ranks = {bytes([97 + i]): i for i in range(3)}
    for a, b in pairs:
        known = list(ranks)
        ranks.setdefault(known[a % len(known)] + known[b % len(known)], len(ranks))
    codec = ByteBpe(ranks)
    own = [codec.ranks[piece]] if piece in ranks else [ranks[p] for p in codec.merged(piece)]
    assert list(codec.encode_piece(piece)) == own


def test_columns_of_texts_and_ids(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "id int, text string")
    back = docs.select("id", "text", encoder()("text").alias("ids"),
                       round_trip()("text").alias("both")).select(
        "*", decoder()("ids").cast("string").alias("back"))
    rows = back.collect()
    assert all(r["both"]["ids"] == r["ids"] for r in rows)
    assert all(r["both"]["decoded"].decode() == r["back"] for r in rows)
    assert all(r["back"] == (r["text"] or "") for r in rows) and len(rows) == len(docs.collect())
    assert [r["ids"] for r in rows if not r["text"]] == [[], []]
    empty = spark.createDataFrame([], "text string")
    assert empty.select(F.size(encoder()("text"))).count() == 0
