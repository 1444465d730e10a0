"""Hashed surrogate keys.

A dimension row's id is a 64-bit hash of its natural key, so any job can compute
the id of a key with a projection instead of a join against the dimension. The
key is serialized as JSON of a named struct before hashing: field names keep
NULL positions apart, so ``('a', NULL)`` and ``(NULL, 'a')`` differ. A second,
independent 32-bit hash of the same text travels with each new key so that two
different keys landing on one id are detected and the load fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(cols: Sequence[str | Column], names: Sequence[str] | None = None) -> Column:
    """Canonical text of a composite key (JSON of a struct with fixed field names)."""
    fields = []
    for i, c in enumerate(cols):
        column = F.col(c) if isinstance(c, str) else c
        name = names[i] if names is not None else (c if isinstance(c, str) else f"k{i}")
        fields.append(column.alias(name))
    # Said outright, so that a session setting can't change ids.
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def key_id(cols: Sequence[str | Column], names: Sequence[str] | None = None) -> Column:
    """64-bit surrogate id of a composite key; never NULL."""
    return F.xxhash64(key_text(cols, names))


def key_check(cols: Sequence[str | Column], names: Sequence[str] | None = None) -> Column:
    """An independent 32-bit hash of the same key, used to detect id collisions."""
    return F.hash(key_text(cols, names))
