"""Column transforms shared by the staging jobs.

- ``date_parts``: a timestamp becomes its UTC calendar day and the day's year,
  month and day numbers, independent of the session time zone.
- ``fill_unknown``: NULL in every string column becomes ``'others'``.
- ``conform_columns``: one ``select`` that renames, adds constants, drops and
  casts to a declared schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "others"
_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column, dtype: T.DataType | None = None) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone.

    An instant is reduced to whole days since the epoch (floored, so times
    before 1970 land on the right day); a ``TIMESTAMP_NTZ`` value is already a
    UTC wall-clock time and only drops its time of day.
    """
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(ts)
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def day_columns(ts: Column, dtype: T.DataType | None = None, prefix: str = "") -> list[Column]:
    """``full_day, year, month, day`` for a timestamp; all four NULL for a NULL time."""
    day = utc_day(ts, dtype)
    return [day.alias(f"{prefix}full_day"), F.year(day).alias(f"{prefix}year"),
            F.month(day).alias(f"{prefix}month"), F.dayofmonth(day).alias(f"{prefix}day")]


def date_parts(df: DataFrame, ts_col: str, keep: bool = False) -> DataFrame:
    """Replace ``ts_col`` by ``full_day, year, month, day`` in UTC."""
    dtype = df.schema[ts_col].dataType
    others = [F.col(c) for c in df.columns if keep or c != ts_col]
    return df.select(*others, *day_columns(F.col(ts_col), dtype))


def fill_unknown(df: DataFrame, value: str = UNKNOWN) -> DataFrame:
    """NULL in every string column becomes ``value``; other types and '' stay as they are."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.coalesce(c, F.lit(value)).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def conform_columns(df: DataFrame, schema: T.StructType,
                    renames: Mapping[str, str] | None = None,
                    constants: Mapping[str, object] | None = None) -> DataFrame:
    """Select exactly ``schema``: rename, add constants, drop the rest and cast.

    ``renames`` maps an output column to the input column it comes from and
    ``constants`` maps an output column to a literal. Casts run in ANSI mode, so
    a decimal that does not fit fails the job instead of turning NULL.
    """
    renames = dict(renames or {})
    constants = dict(constants or {})
    cols = []
    for field in schema.fields:
        if field.name in constants:
            c = F.lit(constants[field.name])
        else:
            c = F.col(renames.get(field.name, field.name))
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)
