"""Corpus operators against brute force, round trips and held-out rows.

All texts, addresses, numbers and chat turns below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from starmart.llm import (chat, components, decontaminate, near_duplicates, nearest, packing,
                          personal, quality, token_counts, warc)
from starmart.llm.tokens import text_encoder, vocabulary_path

DOCS = "doc_id long, text string, start string, score double"


def _words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
            for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Originals, exact and edited copies, shared passages, and odd texts."""
    rng = random.Random(3)
    out: list[str | None] = [None, "", " \n\t ", "one", "One", "two words", "ä" * 80, "x" * 5000]
    passage = " ".join(_words(rng, 60))
    for _ in range(12):
        own = _words(rng, rng.randint(20, 250))
        out += [" ".join(own), " ".join(own)]
        for edits in (1, 2, 5):
            changed = own[:]
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = "edited"
            out.append(" ".join(changed))
        out.append(" ".join(own[:10]) + "\n" + passage + "\n" + " ".join(own[-5:]))
    order = list(range(len(out)))
    rng.shuffle(order)
    return [(3 * number + 1, out[i]) for number, i in enumerate(order)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", 0.5) for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def _shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


@pytest.mark.parametrize("size,percent,block", [(3, 90, 1024), (5, 80, 1024), (3, 70, 4)])
def test_near_duplicates_equal_brute_force(docs, texts, size, percent, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    sets = {i: _shingles(t, size) for i, t in texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.group_near_duplicates(docs, shingle=size, percent=percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == \
        {(i, len(s), group[i]) for i, s in sets.items()}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 99)], "a long, b long")
    found = {tuple(r) for r in components.connected_components(edges).collect()}
    assert found == {(i, 0) for i in range(41)} | {(90, 90), (99, 90)}


def test_packing_round_trip_without_padding(docs, texts):
    pieces = packing.pack(docs, capacity=64, waiting=8).collect()
    encode = text_encoder(vocabulary_path()).encode
    by_doc, by_sequence = {}, {}
    for piece in pieces:
        assert len(piece.ids) == 4 * piece.length > 0
        by_doc.setdefault(piece.doc_id, []).append((piece.start, bytes(piece.ids)))
        by_sequence.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for doc, text in texts:
        assert b"".join(ids for _, ids in sorted(by_doc[doc])) == encode(text) + b"\1\0\0\0"
    for parts in by_sequence.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 64 and total & total - 1 == 0


def test_closest_fill():
    assert dict(packing.closest_fill({7: 2, 5: 1, 3: 4}, 16)) in ({7: 1, 3: 3}, {5: 1, 3: 1, 7: 1})
    assert sum(n * c for n, c in packing.closest_fill({9: 3}, 20).items()) == 18
    assert not packing.closest_fill({}, 5)


def test_ids_equal_those_of_the_whole_text():
    tokenizers = pytest.importorskip("tokenizers")
    path = vocabulary_path()
    whole = tokenizers.Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    whole.encode_special_tokens = True
    for text in ["a b", "a  b", "a   b ", " \n x\n\n y \t", "it's 12 o'clock", "<|endoftext|> é  ü",
                 "  ", "x ", "x  ", "　 　a"]:
        ids = np.frombuffer(text_encoder(path).encode(text), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_token_counts_add_up(docs, texts, rule):
    found = token_counts.count_tokens(docs, text_cols=("start", "text"), rule=rule).collect()
    encode = text_encoder(vocabulary_path()).encode
    for doc, text in texts:
        own = [r for r in found if r.doc_id == doc]
        assert sum(r.n_tokens for r in own) == len(encode("clash\n" + (text or ""))) // 4
        assert sum(r.n_chars for r in own if r.field == "text") == len(text or "")


def test_tokens_that_cross_a_boundary():
    ends, parts = np.array([4, 10]), np.array([5, 10])
    assert token_counts.tokens_per_part(ends, parts, "first").tolist() == [2, 0]
    assert token_counts.tokens_per_part(ends, parts, "most").tolist() == [1, 1]


def test_chat_snapshots_collapse(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows = [(1, n, *t) for n, t in enumerate(turns[:2])] + [(2, n, *t) for n, t in enumerate(turns)]
    rows += [(3, n, *t) for n, t in enumerate(turns)] + [(4, 0, "user", "bye"), (5, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r.text for r in chat.format_chats(frame).collect()}
    assert set(found) == {2, 4, 5}
    assert found[2] == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                        "<|im_start|>user\nbye<|im_end|>\n")


def test_benchmark_items_in_long_documents(spark):
    rng = random.Random(5)
    items = [(n, " ".join(_words(rng, size))) for n, size in enumerate([8, 20, 60, 200, 3])]
    long = _words(rng, 9000)
    rows = [(n, " ".join(long[:at] + t.upper().split() + long[at:]))
            for n, (_, t) in enumerate(items) for at in [rng.randrange(9000)]]
    rows += [(10, " ".join(items[3][1].split()[:100])), (11, None), (12, " ".join(long))]
    found = decontaminate.find_benchmark_items(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(items + [(9, None)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(n, n) for n in range(4)}


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", (60, 100))
    monkeypatch.setattr(nearest, "LEAF", 8)
    rng = np.random.default_rng(2)
    vectors = np.round(rng.standard_normal((300, 6)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.top_inner_products(frame, frame.where("vec_id % 20 = 0"), k=7).collect()
    whole = np.floor(64 * vectors)
    want = set()
    for query in range(0, 300, 20):
        scores = sorted((-int(s), i) for i, s in enumerate(whole @ whole[query]) if i != query)
        want |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)}
    assert {tuple(r) for r in found} == want


def test_warc_round_trip(spark, tmp_path):
    page = "<html>" + "é\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(5, "http://a.test/x y", page), (3, None, page), (9, "u", page), (1, "u", "short"),
            (2, "u", "short"), (4, "u", None)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(frame, str(tmp_path / "out"), "2024-01-01T00:00:00Z")
    found = {int(r.record_id.split(":")[-1]): r for r in warc.assemble(
        warc.read_records(spark, str(tmp_path / "out"))).collect()}
    assert {k: r.response.record_type for k, r in found.items()} == {
        3: "response", 5: "revisit", 9: "revisit", 1: "response", 2: "response", 4: "response"}
    assert bytes(found[3].response.payload).decode() == page
    assert found[5].response.refers_to.endswith(":3")
    assert found[5].response.payload_digest == "sha256:" + hashlib.sha256(page.encode()).hexdigest()
    assert all(r.request and r.metadata for r in found.values())


def _plain_spans(text: str) -> list[tuple[int, int, int]]:
    """The base rules with plain patterns, which take quadratic time on long runs."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    out = [(*m.span(), 0) for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(*m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    out += [(*m.span(), 2) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
            if 12 <= len(digits(m[0])) <= 19 and personal.passes_luhn(digits(m[0]))]
    out += [(*m.span(), 3) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 9 <= len(digits(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], s[2]))


def test_pattern_spans_equal_plain_patterns():
    rng = random.Random(4)
    parts = ["a@b.c", "@", ".", "x", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", " ", "-", "+1",
             "(416) 555-0100", "0", "12", "é", "@a.b@c.d", "..5"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        assert personal.pattern_spans(text) == _plain_spans(text), text


def test_tagger_adds_spans_and_keeps_the_base(spark):
    rng = random.Random(6)
    made = [" ".join(_words(rng, 6)) + f" +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} "
            + " ".join(_words(rng, 5)) + f" {rng.choice('xyz')}@mail.test" for _ in range(150)]
    tagger = personal.train(made)
    national = [re.sub(r"\+1 ", "", t) for t in made[:40]]
    found = personal.all_spans(national, tagger)
    assert all(set(base) <= set(every) for base, every in found)
    assert sum(any(kind == 3 for *_, kind in every) for _, every in found) >= 30
    frame = spark.createDataFrame([(1, "mail x@mail.test now"), (2, None)], "doc_id long, text string")
    rows = frame.select(personal.personal_data(None)("text").alias("p")).select("p.*").collect()
    assert [r.redacted for r in rows] == ["mail <email> now", ""]


def test_quality_on_held_out_documents(spark):
    rng = random.Random(8)
    good = lambda: "\n".join(" ".join(_words(rng, 12)).capitalize() + "." for _ in range(5))
    bad = lambda: "\n".join(" ".join(w + "###" for w in _words(rng, 12)) for _ in range(5))
    rows = [(i, good() if i % 2 else bad()) for i in range(200)]
    frame = spark.createDataFrame(rows + [(500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(501, None)],
                                   "doc_id long, quality int")
    model = quality.train(frame, labels, labels["doc_id"] < 100)
    scores = {r[0]: r[1] for r in frame.select("doc_id", quality.quality_score(model)("text"))
              .collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(100, 200))
    assert 0 <= scores[500] == scores[501] <= 1
    assert quality.fit([], []).score(["a", None]).tolist() == [0.5, 0.5]


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(9)
    good, change = rng.standard_normal(4), rng.standard_normal((2, 2))
    weights, likely = 0.0, np.zeros(4)
    for code in range(16):
        labels = [code >> i & 1 for i in range(4)]
        weight = np.exp(sum(g for g, l in zip(good, labels) if l)
                        + sum(change[a, b] for a, b in zip(labels, labels[1:])))
        weights += weight
        likely += weight * np.array(labels)
    found, pairs = quality.marginals(good, change, np.array([0, 4]))
    assert np.allclose(found, likely / weights) and np.isclose(pairs.sum(), 3)
