"""The folded audit equals removing documents filter by filter, in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

from starmart.llm.filter_audit import FILTERS, MEASURES, audit_filters


def one_by_one(docs: list[tuple], good: set, toxic: set) -> dict:
    """(part, order, step) -> measures and shapley, from plain loops over the documents."""
    fails = []
    for doc, text, lang, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copies = [d for d, t, *_ in docs if (t or "") == text and d is not None]
        earlier = any(doc is None or d < doc for d in copies)
        fails.append({"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                      "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                      "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier})
    out = {}
    for part in {lang or "" for _, _, lang, _ in docs}:
        own = [i for i, d in enumerate(docs) if (d[2] or "") == part]
        removed_by = dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = set(own)
            for step, name in enumerate(order, 1):
                now = {i for i in left if fails[i][name]}
                failing = {i for i in own if fails[i][name]}
                redundant = len(failing - left)
                left -= now
                removed_by[name] += len(now)
                out[part, "".join(order), step] = [
                    len(left), len(now), redundant,
                    sum(sum(fails[i].values()) == 1 for i in failing),
                    sum(docs[i][0] in good for i in now), sum(docs[i][0] in toxic for i in now)]
        for (where, order, step), row in out.items():
            if where == part:
                row.append(removed_by[order[step - 1]])
    return out


def test_audit_equals_plain_loops(spark):
    rng = random.Random(9)
    texts = [None, "", "Short", "A B C # d", " ".join(f"w{i}" for i in range(250)),
             "again " * 300, "again \n" * 300 + "%", " ".join(f"W{i}" for i in range(220)),
             "é " * 40, " ".join(f"w{i}" for i in range(199)) + "\tlast"]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "x") for i in range(120)]
    docs += [(7, "Short", "en", "x"), (7, "Short", "en", "x"), (None, "Short", "en", "x"),
             (None, "only here", "fr", "x")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None]), "clash") for i in range(0, 120, 2)]
    labels += [(4, 0, 0, "clash"), (None, 1, 1, "clash"), (999, 1, 1, "clash")]
    got = audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, lang string, quality string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string"))
    rows = {(r["part"], r["filter_order"], r["step"]): [r[m] for m in (*MEASURES, "shapley")]
            for r in got.collect()}
    good = {d for d, q, *_ in labels if q == 1 and d is not None}
    toxic = {d for d, _, t, *_ in labels if t == 1 and d is not None}
    assert rows == one_by_one(docs, good, toxic)
    assert len(rows) == 600 * len({lang or "" for _, _, lang, _ in docs})


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels).count() == 0
    one = spark.createDataFrame([(1, "x", "en")], docs.schema)
    assert audit_filters(one, labels).count() == 600
