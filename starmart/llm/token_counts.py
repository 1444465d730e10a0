"""Count the tokens of each part of a document as they fall in the whole document.

Encoding parts on their own gives other tokens than encoding the document they
belong to. So each document is encoded once, every token is mapped to the
characters it covers, and the token intervals are joined with the intervals of the
parts. A token that crosses a boundary is counted by a stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.tokens import text_encoder, vocabulary_path

#: "first": the part that holds the token's first byte. "most": the part that holds most of
#: its bytes, the earlier one on a tie.
RULES = ("first", "most")


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line break included; an empty text has one empty line."""
    ends = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10) + 1
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def tokens_per_part(token_ends: np.ndarray, part_ends: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens each part gets; both kinds of interval cover the text without gaps."""
    if not len(token_ends):
        return np.zeros(len(part_ends), dtype=np.int64)
    starts = np.concatenate([[0], token_ends[:-1]])
    part = np.searchsorted(part_ends, starts, "right")
    if rule == "most":
        for token in np.flatnonzero(token_ends > part_ends[part]):
            low, high, best = starts[token], token_ends[token], 0
            for p in range(part[token], len(part_ends)):
                size = min(high, part_ends[p]) - low
                if size > best:
                    best, part[token] = size, p
                low = part_ends[p]
                if low >= high:
                    break
    return np.bincount(part, minlength=len(part_ends))


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_cols: tuple[str, ...] = ("text",),
                 rule: str = "first", vocabulary: str | None = None) -> DataFrame:
    """Tokens per field and line of each document.

    The fields named by ``text_cols`` are joined with line breaks and encoded as
    one text; each line of each field is a part. Returns ``doc_id``, ``field``,
    ``line`` (from 0 in its field), ``n_chars``, ``n_bytes`` and ``n_tokens``; a
    document's counts add up to the tokens of its whole text. A line's break
    belongs to it. NULL fields are empty ones; an empty field has one line of its
    break or nothing. Repeated rows are counted each; other columns are ignored;
    an empty table gives no rows.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    path = vocabulary or vocabulary_path()
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType)]
                          + T._parse_datatype_string(
                              "field string, line long, n_chars long, n_bytes long, n_tokens long"
                          ).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        width = np.array(encoder.token_bytes())
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                owners, fields, lines, chars, sizes, tokens = [], [], [], [], [], []
                for row, texts in enumerate(zip(*(c.to_pylist() for c in part.columns[1:]))):
                    texts = [t or "" for t in texts]
                    texts[:-1] = [t + "\n" for t in texts[:-1]]
                    raw = [t.encode("utf-8") for t in texts]
                    ends = [line_ends(r) for r in raw]
                    shift = np.cumsum([0] + [len(r) for r in raw])
                    edges = np.concatenate([e + s for e, s in zip(ends, shift)])
                    ids = np.frombuffer(encoder.encode("".join(texts)), dtype="<u4")
                    tokens.append(tokens_per_part(np.cumsum(width[ids]), edges, rule))
                    sizes.append(np.diff(edges, prepend=0))
                    data = np.frombuffer(b"".join(raw), dtype=np.uint8)
                    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    chars.append(np.diff(letters[edges], prepend=0))
                    for name, own in zip(text_cols, ends):
                        owners.append(np.full(len(own), row))
                        fields += [name] * len(own)
                        lines.append(np.arange(len(own)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.concatenate(owners))), pa.array(fields),
                     *(pa.array(np.concatenate(c).astype(np.int64))
                       for c in (lines, chars, sizes, tokens))], [f.name for f in schema.fields])

    return docs.select(F.col(id_col), *(F.col(c) for c in text_cols)).mapInArrow(run, schema)
