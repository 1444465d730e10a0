"""Suffix trees of sequences of whole numbers, and how far two suffixes agree.

A tree is built in one pass (Ukkonen). A walk around it that notes the depth of each node
whenever it is met (an Euler tour) turns the deepest common ancestor of two leaves into
the least value between two places, and its depth is the length of the longest common
extension (LCE) of the two suffixes. All questions are answered together, by doubling the
stretch that each minimum covers, so memory stays proportional to the sequence.
"""

from __future__ import annotations

import numpy as np

END = 0


class SuffixTree:
    """The suffix tree of ``values`` (all above 0) with END behind them."""

    def __init__(self, values: list[int]):
        self.text = text = [*values, END]
        # Per node: where its edge begins and ends in the text, and its children by first
        # value. A leaf has no children and its edge reaches the end of the text.
        self.begin, self.finish = [0], [0]
        self.children: list[dict[int, int] | None] = [{}]
        link = [0]
        begin, finish, children, size = self.begin, self.finish, self.children, len(text)

        def node(first: int, last: int, below: dict[int, int] | None) -> int:
            begin.append(first)
            finish.append(last)
            children.append(below)
            link.append(0)
            return len(begin) - 1

        at, edge, length, waiting = 0, 0, 0, 0
        for i, value in enumerate(text):
            waiting += 1
            split_before = 0
            while waiting:
                if not length:
                    edge = i
                below = children[at]
                child = below.get(text[edge])
                if child is None:
                    below[text[edge]] = node(i, size, None)
                    if split_before:
                        link[split_before] = at
                    split_before = 0
                else:
                    first = begin[child]
                    span = min(finish[child], i + 1) - first
                    if length >= span:
                        at, edge, length = child, edge + span, length - span
                        continue
                    if text[first + length] == value:
                        if split_before:
                            link[split_before] = at
                        length += 1
                        break
                    middle = node(first, first + length, {text[first + length]: child})
                    below[text[edge]] = middle
                    begin[child] = first + length
                    children[middle][value] = node(i, size, None)
                    if split_before:
                        link[split_before] = middle
                    split_before = middle
                waiting -= 1
                if at:
                    at = link[at]
                elif length:
                    length -= 1
                    edge = i - waiting + 1

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Depths along an Euler tour, each suffix's place in it, and suffixes in order.

        Children are taken by value, END always first, others downwards if asked.
        """
        begin, finish, children, size = self.begin, self.finish, self.children, len(self.text)
        depths, place, order = [0], [0] * size, []
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if node < 0:  # back at a parent
                depths.append(depth)
                continue
            below = children[node]
            depth += finish[node] - begin[node]
            if below is None:
                place[size - depth] = len(depths)
                order.append(size - depth)
                depths.append(depth)
                continue
            depths.append(depth)
            last_first = sorted(below, reverse=not descending)
            if descending and last_first[0] == END:
                last_first.append(last_first.pop(0))
            for value in last_first:
                stack.append((-1, depth))
                stack.append((below[value], depth))
        return np.array(depths), np.array(place), np.array(order)


def least_between(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least of ``values`` between each two places, both included."""
    low, high = np.minimum(a, b), np.maximum(a, b)
    level = np.frexp(high - low + 1)[1] - 1
    out = np.zeros(len(a), dtype=np.int64)
    for k in range(int(level.max(initial=-1)) + 1):
        asked = np.flatnonzero(level == k)
        out[asked] = np.minimum(values[low[asked]], values[high[asked] - (1 << k) + 1])
        values = np.minimum(values[:-(1 << k)], values[1 << k:])
    return out
