"""Assignment casts from a feed's physical types to the stored types.

Monthly files do not promise their physical types: codes may be integers,
strings or even floating point, prices floats or decimals, and dates may be
dates or midnight timestamps.  These functions turn any of them into the
stored form with built-in expressions only:

* codes become decimal-digit strings (``2.0`` becomes ``'2'``, ``' 007'``
  becomes ``'7'``), so keys compare alike whatever a file used;
* prices are rounded half away from zero to cents; NaN and null become null;
* a price whose rounded size reaches ``PRICE_LIMIT`` cannot be stored and is
  flagged by ``price_unstorable`` so a load can refuse it before writing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedload.errors import SchemaMismatch
from feedload.spec import PRICE_LIMIT, TableSpec

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def code_digits(c: Column, dtype: T.DataType) -> Column:
    """A code as text: decimal digits for numbers, text codes as they are."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, _INTEGRAL):
        return c.cast("string")
    if isinstance(dtype, _FRACTIONAL):
        whole = (c == F.floor(c)) & ~F.isnan(c)
        return F.when(whole, c.try_cast("bigint").cast("string")).otherwise(c.cast("string"))
    if isinstance(dtype, T.DecimalType):
        if dtype.scale == 0:
            return c.cast("string")
        return F.when(c == F.floor(c), F.floor(c).cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def _numeric_price(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.trim(c).try_cast("double")
    if isinstance(dtype, (T.DecimalType, *_FRACTIONAL, *_INTEGRAL)):
        return c
    return c.cast("double")


def _price_type(dtype: T.DataType) -> T.DataType:
    return T.DoubleType() if isinstance(dtype, T.StringType) else dtype


def rounded_price(c: Column, dtype: T.DataType = T.DoubleType()) -> Column:
    """The price rounded half away from zero to cents, NaN as null, in its own type."""
    p = _numeric_price(c, dtype)
    if isinstance(_price_type(dtype), _FRACTIONAL):
        p = F.when(F.isnan(p), F.lit(None)).otherwise(p)
    return F.round(p, 2)


def price_unstorable(c: Column, dtype: T.DataType = T.DoubleType()) -> Column:
    """True where the cent-rounded price is too large for DECIMAL(10,2), infinities included, or text is no number."""
    too_large = F.coalesce(F.abs(rounded_price(c, dtype)) >= F.lit(PRICE_LIMIT), F.lit(False))
    if isinstance(dtype, T.StringType):
        return too_large | (c.isNotNull() & _numeric_price(c, dtype).isNull())
    return too_large


def cents(c: Column, dtype: T.DataType = T.DoubleType(), precision: int = 10, scale: int = 2) -> Column:
    """The stored price: rounded to cents, NaN and null as null.

    Call only on rows that passed ``price_unstorable``; under ANSI mode an
    overflow still raises rather than storing a wrong value.
    """
    return rounded_price(c, dtype).cast(T.DecimalType(precision, scale))


def as_data_date(c: Column, dtype: T.DataType) -> Column:
    """A date column from a date, a midnight timestamp or ISO text."""
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, T.StringType):
        return F.to_date(F.trim(c))
    return c.cast("date")


def conform_column(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Assignment cast of one column to its stored type."""
    if isinstance(target, T.StringType):
        return code_digits(c, source)
    if isinstance(target, T.DecimalType):
        return cents(c, source, target.precision, target.scale)
    if isinstance(target, T.DateType):
        return as_data_date(c, source)
    return c.cast(target)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Positional projection of ``df`` onto the stored schema.

    Columns are taken by position, as an insert without a column list does,
    so a file with the wrong number of columns fails the load.
    """
    names = spec.names
    if len(df.columns) != len(names):
        raise SchemaMismatch(
            f"expected {len(names)} columns {names}, got {len(df.columns)}: {df.columns}"
        )
    fields = df.schema.fields
    return df.select(
        *[
            conform_column(F.col(f"`{src.name}`"), src.dataType, dst.dataType).alias(dst.name)
            for src, dst in zip(fields, spec.schema.fields)
        ]
    )
