"""Runs found by suffix trees equal those found by trying every start and period."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.periodic_runs import find_runs, periodic_runs, stretches


def every_run(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=500, deadline=None)
@given(st.text("ab", max_size=60) | st.text("abc", max_size=90))
def test_runs_equal_brute_force(letters):
    assert find_runs(list(letters)) == every_run(list(letters))


def planted(rng: random.Random) -> list[str]:
    """Made-up words with passages said several times in a row."""
    words = []
    while len(words) < 400:
        part = [rng.choice("abcdefghijklmnop") * rng.randint(1, 2) for _ in range(rng.randint(1, 12))]
        words += part * rng.choice([1, 1, 1, 3, 4, 5, 9]) + part[:rng.randint(0, len(part))]
    return words


def test_column_equals_brute_force_on_whole_texts(spark):
    rng = random.Random(5)
    texts = ["\t".join(planted(rng)) for _ in range(40)]
    texts += [None, "", " \n ", "one", "a b " * 3000, "no no no no no", "no no no no no no",
              "No no No no No no", "é é é é é é é é é é é é", texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = docs.select("id", periodic_runs()("text").alias("found")).select("id", "found.*").collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row["id"]] or "").encode().split()
        runs = every_run(words)
        assert [tuple(r) for r in row["runs"]] == runs
        kept = [w for i, w in enumerate(words)
                if not any(s + p <= i < s + n for s, n, p in runs)]
        assert row["collapsed"].encode() == b" ".join(kept)


def test_passages_said_twice_far_apart_need_no_tree():
    rng = random.Random(3)
    passage = " ".join(rng.choices("abcdefghijk", k=40))
    between = " ".join(str(i) for i in range(500))
    assert stretches([f"{passage} {between} {passage}", "x " * 9]) == {1: [(0, 9)]}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(periodic_runs()("text").alias("found")).count() == 0
