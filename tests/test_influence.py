"""Influence of authors against the solved equations; accounts and views are made up."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from starmart.operators.influence import author_influence
from starmart.schemas import SOURCE_SCHEMAS

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def solved(pairs: set[tuple[int, int]]) -> dict[int, float]:
    """The influence of every account in ``pairs`` of reader and author, by linear algebra."""
    names = sorted({account for pair in pairs for account in pair})
    place = {name: i for i, name in enumerate(names)}
    passed = np.zeros((len(names), len(names)))
    for reader, author in pairs:
        passed[place[author], place[reader]] = 1
    reads = passed.sum(axis=0)
    passed = np.where(reads > 0, passed / np.maximum(reads, 1), 1 / len(names))
    found = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15))
    return dict(zip(names, found))


def frames(spark, wrote, views):
    posts = [(p, a, "t", None, None, None, "d", False, NOW) for p, a in wrote]
    return (spark.createDataFrame(posts, SOURCE_SCHEMAS["posts"]),
            spark.createDataFrame([(p, r, NOW) for p, r in views], SOURCE_SCHEMAS["post_views"]))


def crowd():
    draw = random.Random(2)
    wrote = [(p, draw.randrange(12)) for p in range(30)] + [(90, None)]
    return wrote, [(draw.randrange(32), draw.randrange(60)) for _ in range(300)] + [
        (1, None), (None, 3), (90, 4)]


@pytest.mark.parametrize("wrote,views", [
    crowd(),
    # A chain that ends, beside two who read each other unevenly.
    ([(1, 1), (2, 2), (3, 3), (11, 11), (12, 12)],
     [(1, 2), (1, 2), (2, 3), (3, 4), (3, 3), (11, 12), (12, 11), (12, 20), (12, 21)]),
])
def test_influence_solves_the_equations(spark, wrote, views):
    author = dict(wrote)
    pairs = {(r, author[p]) for p, r in views if r is not None and author.get(p) is not None
             and author[p] != r}
    want = solved(pairs)
    rows = author_influence(*frames(spark, wrote, views)).collect()
    assert {r["user_id"]: r["readers"] for r in rows} == {
        a: sum(b == a for _, b in pairs) for _, a in pairs}
    for row in rows:
        assert row["influence"] == pytest.approx(want[row["user_id"]], rel=5e-4)


def test_nobody_reads_anybody(spark):
    assert author_influence(*frames(spark, [(1, 1)], [(1, 1)])).count() == 0
