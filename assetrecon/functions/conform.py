"""Type conforming: text to typed columns, with failures becoming null.

Every converter here returns SQL NULL instead of raising, so a bad cell never
loses its row.  All of them are built-in expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Install-time layouts accepted by the device feed, tried in this order:
# year-month-day, the same with hour:minute:second, the same with a fraction
# of up to six digits, and fourteen packed digits yyyyMMddHHmmss.
_DASHED_LAYOUT = (
    r"^(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?: (\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.\d{1,6})?)?$"
)
_PACKED_LAYOUT = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})$"


def blank_to_null(c: Column) -> Column:
    """'' becomes null; every other value, blanks included, is kept as is."""
    return F.when(c != F.lit(""), c)


def to_long(c: Column) -> Column:
    """Whole-number text to bigint: ' 12 ' is 12, '12.0', '' and junk are null."""
    return c.try_cast(T.LongType())


def to_double(c: Column) -> Column:
    """Decimal text to double; blanks around it are ignored, junk and infinities are null."""
    value = c.try_cast(T.DoubleType())
    return F.when(F.abs(value) != float("inf"), value)


def _group(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).try_cast(T.IntegerType())


def whole_second_timestamp(
    years: Column, months: Column, days: Column, hours: Column, mins: Column, secs: Column
) -> Column:
    """A timestamp without zone from parts, null unless the day and clock exist.

    Second 60 would roll over to the next minute, so it is rejected explicitly.
    """
    return F.when(
        (secs >= 0) & (secs < 60),
        F.try_make_timestamp_ntz(years, months, days, hours, mins, secs),
    )


def parse_install_time(c: Column) -> Column:
    """Normalise mixed timestamp text to a whole-second ``timestamp_ntz``.

    Accepts ``yyyy-M-d``, ``yyyy-M-d H:m:s``, ``yyyy-M-d H:m:s.ffffff`` (the
    fraction dropped, not rounded) and ``yyyyMMddHHmmss``.  Anything else,
    including impossible days or clocks, is null.  Built from parts so the
    session time zone cannot shift a wall-clock value.
    """
    dashed = whole_second_timestamp(
        _group(c, _DASHED_LAYOUT, 1),
        _group(c, _DASHED_LAYOUT, 2),
        _group(c, _DASHED_LAYOUT, 3),
        F.coalesce(_group(c, _DASHED_LAYOUT, 4), F.lit(0)),
        F.coalesce(_group(c, _DASHED_LAYOUT, 5), F.lit(0)),
        F.coalesce(_group(c, _DASHED_LAYOUT, 6), F.lit(0)),
    )
    packed = whole_second_timestamp(*(_group(c, _PACKED_LAYOUT, i) for i in range(1, 7)))
    return (
        F.when(c.rlike(_DASHED_LAYOUT), dashed)
        .when(c.rlike(_PACKED_LAYOUT), packed)
        .cast(T.TimestampNTZType())
    )


def conform_column(c: Column, dtype: T.DataType) -> Column:
    """Coerce one text column to ``dtype`` with the converters above."""
    text = blank_to_null(c.cast(T.StringType()))
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return to_long(text).cast(dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return to_double(text).cast(dtype)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return parse_install_time(text).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.to_date(parse_install_time(text))
    raise TypeError(f"no converter for {dtype.simpleString()}")


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Coerce a table of text columns to a declared schema in one projection.

    Columns are resolved by name and returned in schema order; no row is lost.
    """
    return df.select(
        *(conform_column(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields)
    )


def conform_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace each named text column by its parsed whole-second timestamp."""
    return df.withColumns({c: parse_install_time(F.col(c)) for c in columns})


def blanks_to_null(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Turn '' into null in every string column of ``df`` (except ``exclude``)."""
    skip = set(exclude)
    return df.withColumns(
        {
            f.name: blank_to_null(F.col(f.name))
            for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in skip
        }
    )


def all_text(schema: T.StructType) -> T.StructType:
    """The same field names, every one typed as nullable string."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
