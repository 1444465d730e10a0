"""Find stretches of a document that say the same thing over and over.

A run is a stretch of consecutive words in which words ``period`` apart are equal, for the
smallest such period, and which can't be extended either way. Reported are runs of at least
LEAST_TIMES periods and LEAST_WORDS words.

Every run holds a Lyndon word (one smaller than all its suffixes, in the order of words or
in the reverse order) that is the longest to begin at its place. So there are at most two
candidates a word, and each is extended in both directions by longest common extensions
from the suffix trees of the words and of their reversal.

Trees are only built over stretches that can hold a run. In a reported run every five words
in a row come again within one period, that is, within a quarter of the stretch; words
where that fails are left out beforehand, which no run can be lost by.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.suffix_tree import SuffixTree, least_between
from starmart.llm.words import mix, shingle_hashes, text_slices, word_hashes

LEAST_TIMES = 4
LEAST_WORDS = 6
#: Words in a row that come again in every reported run. A run of period 1 has five such.
ROW = 5
Run = tuple[int, int, int]  # start, length, period


def longest_lyndon(order: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at every place, from the suffixes in order.

    It reaches to the next suffix that is smaller.
    """
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    ranks, lengths, later = rank.tolist(), [0] * (len(order) - 1), []
    later.append(len(order) - 1)
    for i in range(len(order) - 2, -1, -1):
        own = ranks[i]
        while ranks[later[-1]] > own:
            later.pop()
        lengths[i] = later[-1] - i
        later.append(i)
    return np.array(lengths, dtype=np.int64)


def find_runs(words: list) -> list[Run]:
    """The reported runs of a sequence of words, by start and period."""
    if len(words) < LEAST_WORDS:
        return []
    codes = {word: code for code, word in enumerate(dict.fromkeys(words), 1)}
    values = [codes[w] for w in words]
    size, tree = len(values), SuffixTree(values)
    depths, place, order = tree.tour()
    downwards = tree.tour(descending=True)[2]
    del tree
    back_depths, back_place, _ = SuffixTree(values[::-1]).tour()
    start = np.tile(np.arange(size), 2)
    period = np.concatenate([longest_lyndon(order), longest_lyndon(downwards)])
    right = least_between(depths, place[start], place[start + period])
    left = least_between(back_depths, back_place[size - start], back_place[size - start - period])
    length = left + period + right
    kept = (length >= LEAST_WORDS) & (length >= LEAST_TIMES * period)
    found = np.stack([start - left, length, period], axis=1)[kept]
    return sorted({tuple(r) for r in found.tolist()}, key=lambda r: (r[0], r[2]))


def stretches(texts: list[str]) -> dict[int, list[tuple[int, int]]]:
    """Per text the stretches of words (first, end) that can hold a run; others are left out."""
    words, first_word = word_hashes(texts)
    rows, begin = shingle_hashes(words, first_word, ROW)
    owner = np.repeat(np.arange(len(texts)), np.diff(begin))
    keys = mix(rows ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    gap = order[again + 1] - order[again]
    nearest = np.full(len(rows), len(rows), dtype=np.int64)
    nearest[order[again]] = gap
    nearest[order[again + 1]] = np.minimum(nearest[order[again + 1]], gap)
    at = np.unique(order[np.concatenate([again, again + 1])])
    while True:
        cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(owner[at]) != 0)) + 1
        lengths = np.diff(np.concatenate([[0], cut, [len(at)]]))
        reach = np.repeat(lengths + ROW - 1, lengths)
        kept = LEAST_TIMES * nearest[at] <= reach
        if kept.all():
            break
        at = at[kept]
    out: dict[int, list[tuple[int, int]]] = {}
    for part in np.split(at, cut) if len(at) else []:
        text = int(owner[part[0]])
        out.setdefault(text, []).append((int(part[0] - begin[text]),
                                         int(part[-1] - begin[text]) + ROW))
    return out


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that no run holds behind its first period."""
    drop = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    return [w for w, dropped in zip(words, np.cumsum(drop).tolist()) if not dropped]


FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUNS = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))


def periodic_runs() -> Callable[[Column], Column]:
    """A column function: a text's ``runs``, and the text ``collapsed`` to one period of each.

    Words are runs of bytes other than ASCII white space and are numbered from 0; upper and
    lower case differ. Runs go by start and period. The collapsed text has its words joined
    by one space. NULL, empty and wordless texts have no runs and collapse to an empty text.
    """
    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for part in text_slices(texts):
            part = [t or "" for t in part.to_pylist()]
            likely = stretches(part)
            for number, text in enumerate(part):
                words = text.encode().split()
                own = [(start + first, length, period) for first, end in likely.get(number, [])
                       for start, length, period in find_runs(words[first:end])]
                runs.append([dict(zip(("start", "length", "period"), r)) for r in own])
                collapsed.append(b" ".join(without_repeats(words, own) if own else words).decode())
        return pa.StructArray.from_arrays([pa.array(runs, _RUNS), pa.array(collapsed, pa.string())],
                                          ["runs", "collapsed"])

    return find
