"""Byte-level BPE encoding in linear time, and decoding.

Merging bytes pair by pair takes longer than linear time on long pieces. Here an
Aho-Corasick automaton finds the longest token at every byte of a piece (bytes stand
as Latin-1 characters, which the automaton can hold). Tokens are then laid end to end,
longest first. Two neighbours are compatible if merging their joined bytes gives these
two tokens again; a row of tokens whose neighbours are all compatible is exactly what
merging gives for the whole piece. Where no token fits, the last one is exchanged for a
shorter one. At most one such row ends at each byte, so a byte that led nowhere is never
visited again.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.tokens import SPLIT, WordEncoder, vocabulary_path

NONE = -1


class ByteBpe:
    """A vocabulary of byte strings and their ranks, which are also their ids.

    A token ranks behind the two that it is merged from, as in every vocabulary that was
    made by merging.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.tokens = dict(zip(ranks.values(), ranks))
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.shorter = lru_cache(maxsize=None)(self._shorter)
        self.halves = lru_cache(maxsize=None)(self._halves)
        self.compatible = lru_cache(maxsize=1 << 19)(self._compatible)
        self.pieces = regex.compile(split).findall

    def merged(self, piece: bytes, until: int = 1) -> list[bytes]:
        """Merge the adjacent pair of lowest rank, leftmost first, until so many parts are left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > until:
            joined = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best == len(self.ranks):
                break
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _shorter(self, token: int) -> int:
        """The longest token that this one begins with, apart from itself."""
        own = self.tokens[token]
        return next((self.ranks[own[:n]] for n in range(len(own) - 1, 0, -1)
                     if own[:n] in self.ranks), NONE)

    def _halves(self, token: int) -> tuple[int, ...]:
        """The two tokens merged last to give this one; none for a byte or if merging can't."""
        parts = self.merged(self.tokens[token], until=2)
        return tuple(self.ranks[p] for p in parts) if len(parts) == 2 else ()

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens leaves them as they are.

        Their merges are undone, latest first. At no time may the two parts that meet in
        the middle have been next in line to be merged.
        """
        latest = len(self.ranks)
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], latest) < latest:
                return False
            if left > right and (halves := self.halves(left)):
                latest, left = left, halves[1]
            elif halves := self.halves(right):
                latest, right = right + 1, halves[0]  # of equal pairs the left one goes first
            elif halves := self.halves(left):
                latest, left = left, halves[1]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece; a piece that is a token itself is always that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        sizes, shorter, compatible = self.sizes, self.shorter, self.compatible
        longest = [NONE] * (len(piece) + 1)
        for last, (size, token) in self.automaton.iter(piece.decode("latin-1")):
            longest[last + 1 - size] = token  # longer ones come later
        row: list[int] = []
        at, token, dead = 0, longest[0], set()
        while at < len(piece):
            while token != NONE:
                end = at + sizes[token]
                if end not in dead and (not row or compatible(row[-1], token)):
                    break
                token = shorter(token)
            if token != NONE:
                row.append(token)
                at, token = end, longest[end]
            else:
                dead.add(at)
                at -= sizes[row[-1]]
                token = shorter(row.pop())
        return row

    def encode(self, text: str) -> list[int]:
        """The ids of a text, as ordinary text throughout."""
        return [i for piece in self.pieces(text) for i in self.encode_piece(piece.encode())]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """This Python process's codec for a file of base64 tokens and their ranks."""
    with open(path, "rb") as file:
        return ByteBpe({base64.b64decode(t): int(rank) for t, rank in map(bytes.split, file)})


@lru_cache(maxsize=2)
def _words(path: str) -> WordEncoder:
    return WordEncoder(byte_bpe(path).encode, remember=300_000)


def _encoded(path: str, texts: pa.Array) -> pa.ListArray:
    encoded = [_words(path).encode(text.as_py()) for text in texts]
    ends = np.cumsum([0] + [len(ids) // 4 for ids in encoded])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))


def _decoded(path: str, ids: pa.ListArray) -> pa.Array:
    decode = byte_bpe(path).decode
    return pa.array([decode(row.values.to_numpy(zero_copy_only=False).tolist())
                     if row.is_valid else b"" for row in ids], pa.binary())


def encoder(vocabulary: str | None = None) -> Callable[[Column], Column]:
    """A column function from texts to arrays of ids.

    NULL and empty texts have no ids; texts are encoded whole, whatever their length.
    ``vocabulary`` is a rank file, by default the one in the folder TOKENIZER_DIR names.
    """
    path = vocabulary or vocabulary_path()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(path, texts)

    return encode


def decoder(vocabulary: str | None = None) -> Callable[[Column], Column]:
    """A column function from arrays of ids to the bytes they stand for; NULL gives none.

    An id outside the vocabulary, or a NULL one, fails the job.
    """
    path = vocabulary or vocabulary_path()

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decoded(path, ids)

    return decode


def round_trip(vocabulary: str | None = None) -> Callable[[Column], Column]:
    """A column function from texts to their ``ids`` and the bytes ``decoded`` from these.

    It encodes once, where ``decoder()(encoder()(text))`` beside ``encoder()(text)`` makes
    Spark encode twice.
    """
    path = vocabulary or vocabulary_path()

    @F.arrow_udf("ids array<int>, decoded binary")
    def there_and_back(texts: pa.Array) -> pa.Array:
        ids = _encoded(path, texts)
        return pa.StructArray.from_arrays([ids, _decoded(path, ids)], ["ids", "decoded"])

    return there_and_back
