"""Checked reads of source tables.

A job declares the columns it needs (``starmart.schemas.SOURCE_SCHEMAS``). A read
fails before producing any row when a required column is missing or has a type
that cannot hold the declared values; extra columns are pruned so they never
reach the scan. Values are never filtered, cast lossily or deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a required column or stores it in an incompatible type."""


_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def _integral_digits(dtype: T.DataType) -> int | None:
    digits = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}
    for kind, n in digits.items():
        if isinstance(dtype, kind):
            return n
    return None


def can_hold(actual: T.DataType, wanted: T.DataType) -> bool:
    """True when every value of ``actual`` is representable, unchanged, as ``wanted``."""
    if actual == wanted:
        return True
    if isinstance(wanted, tuple(_INTEGRAL_WIDTH)) and isinstance(actual, tuple(_INTEGRAL_WIDTH)):
        return _INTEGRAL_WIDTH[type(actual)] <= _INTEGRAL_WIDTH[type(wanted)]
    if isinstance(wanted, T.DecimalType):
        if isinstance(actual, T.DecimalType):
            return (actual.scale <= wanted.scale
                    and actual.precision - actual.scale <= wanted.precision - wanted.scale)
        digits = _integral_digits(actual)
        return digits is not None and digits <= wanted.precision - wanted.scale
    if isinstance(wanted, T.TimestampType) and isinstance(actual, T.TimestampNTZType):
        return True
    if isinstance(wanted, T.DoubleType) and isinstance(actual, (T.FloatType, T.IntegerType,
                                                                T.ShortType, T.ByteType)):
        return True
    return False


def check_columns(df: DataFrame, required: T.StructType, table: str = "table") -> None:
    """Raise ``SchemaMismatch`` naming the first required column that is absent or unfit."""
    present = {f.name: f.dataType for f in df.schema.fields}
    for field in required.fields:
        if field.name not in present:
            raise SchemaMismatch(f"{table}: required column {field.name!r} is missing")
        if not can_hold(present[field.name], field.dataType):
            raise SchemaMismatch(
                f"{table}: column {field.name!r} is {present[field.name].simpleString()}, "
                f"which cannot hold {field.dataType.simpleString()}")


def conform_to(df: DataFrame, required: T.StructType) -> DataFrame:
    """Select the required columns in declared order, widening compatible types.

    A ``TIMESTAMP_NTZ`` column is taken as UTC wall-clock time, whatever the
    session time zone.
    """
    cols = []
    present = {f.name: f.dataType for f in df.schema.fields}
    for field in required.fields:
        c = F.col(field.name)
        actual = present[field.name]
        if actual != field.dataType:
            if isinstance(actual, T.TimestampNTZType):
                # Shift the UTC wall clock into the session zone, whose cast
                # back to an instant then lands on the intended UTC time.
                c = F.convert_timezone(F.lit("UTC"), F.current_timezone(), c).cast(
                    T.TimestampType())
            else:
                c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def checked(df: DataFrame, table: str, required: T.StructType | None = None) -> DataFrame:
    """Check ``df`` against the declared schema of ``table`` and prune it to it."""
    schema = required if required is not None else SOURCE_SCHEMAS[table]
    check_columns(df, schema, table)
    return conform_to(df, schema)


def read_table(spark: SparkSession, path: str, table: str,
               required: T.StructType | None = None, fmt: str = "parquet",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a whole table in parallel file splits, checked against its required columns."""
    reader = spark.read.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return checked(reader.load(path), table, required)


def read_sources(spark: SparkSession, base_dir: str, tables: Iterable[str],
                 fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read ``{base_dir}/{table}.{fmt}`` for every named table, each checked."""
    return {t: read_table(spark, f"{base_dir.rstrip('/')}/{t}.{fmt}", t, fmt=fmt) for t in tables}
