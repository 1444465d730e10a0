"""Token ids of whole texts from a byte-level BPE vocabulary.

Encoding is dominated by rare words, and most rare words come back, so each
Python worker remembers the ids of words it has met. The vocabulary's split
rules always cut before a space that follows a letter, digit or sign, so the ids
of a text are those of its words, each with the space before it, strung together.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text before merging bytes; it belongs to the vocabulary.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The vocabulary's one special token and its id.
END_MARK = ("<|endoftext|>", 50256)
# A space inside or at the end of a longer gap: there the ids depend on the whole gap.
_LONG_GAP = re.compile(r"\s (?:\s|\Z)")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordIds(dict):
    """Maps a word to the ids of a space and that word; keeps the first ``limit`` words."""

    def __init__(self, encode, limit: int):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encode(" " + word)).tobytes()
        if len(self) < self.limit:
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts word by word to little-endian unsigned 32-bit ids.

    ``encode_ordinary`` gives the ids of a text as a list. It is only asked about words
    not met before, and about whole texts where a gap's length matters.
    """

    def __init__(self, encode_ordinary: Callable[[str], list[int]], remember: int = 600_000):
        self.encode_ordinary = encode_ordinary
        self.words = WordIds(encode_ordinary, remember)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _LONG_GAP.search(text):
            return array("I", self.encode_ordinary(text)).tobytes()
        first, *rest = text.split(" ")
        start = array("I", self.encode_ordinary(first)).tobytes()
        return start + b"".join(map(self.words.__getitem__, rest))


class TextEncoder(WordEncoder):
    """A word encoder for a vocabulary file; texts are ordinary text throughout."""

    def __init__(self, path: str, remember: int = 600_000):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.vocabulary = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks,
                                            special_tokens={})
        super().__init__(self.vocabulary.encode_ordinary, remember)

    def encode_marked(self, text: str | None) -> bytes:
        """As ``encode``, but the text's end-of-text marks become END_MARK's id."""
        mark, number = END_MARK
        parts = (text or "").split(mark)
        return number.to_bytes(4, "little").join(map(self.encode, parts))

    def token_bytes(self) -> list[int]:
        """The number of bytes each id stands for."""
        size = self.vocabulary.max_token_value + 1
        known = self.vocabulary.token_byte_values()
        lengths = [0] * size
        for token in known:
            lengths[self.vocabulary.encode_single_token(token)] = len(token)
        return lengths


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """This Python process's encoder for a vocabulary file."""
    return TextEncoder(path)
