"""Exact decimal means and ratios.

Spark's `avg` on decimals rounds to 6 places and on integers returns a
double, so a value rounded afterwards can be off by one cent.  These helpers
divide exact sums by counts in wide decimals and round half away from zero
once, at the requested scale.  A zero divisor yields null (`try_divide`).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_int(flag: Column) -> Column:
    """Boolean flag as 1/0, null kept."""
    return flag.cast("int")


def sum_or_zero(col: Column, dtype: T.DataType) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0).cast(dtype)).cast(dtype)


def exact_ratio(
    numerator: Column,
    denominator: Column,
    places: int,
    scale: int = 0,
    factor: int = 1,
    dtype: T.DecimalType | None = None,
) -> Column:
    """round(numerator * factor / denominator, places), computed exactly.

    `scale` is the decimal scale of the numerator (0 for counts, 2 for money).
    """
    whole = T.DecimalType(38, 0)
    scaled = numerator.cast(T.DecimalType(24, scale)) * F.lit(factor * 10 ** (places + scale)).cast(T.DecimalType(10, 0))
    num = scaled.cast(whole)
    den = F.nullif(denominator.cast(T.DecimalType(18, 0)), F.lit(0).cast(T.DecimalType(18, 0))) * F.lit(10**scale).cast(T.DecimalType(4, 0))
    # Half away from zero in whole numbers: a quotient with decimals would be rounded before.
    size = F.call_function("div", (F.abs(num) * 2 + den).cast(whole), (den * 2).cast(whole))
    signed = F.when(num < 0, -size).otherwise(size).cast(T.DecimalType(20, 0))
    out = (signed * F.lit(Decimal(1).scaleb(-places))).cast(T.DecimalType(20 + places, places))
    return out.cast(dtype) if dtype is not None else out


def exact_mean(col: Column, places: int, scale: int = 0, dtype: T.DecimalType | None = None) -> Column:
    """Mean of the non-null values rounded once from the exact value; null if none."""
    return exact_ratio(F.sum(col), F.count(col), places, scale=scale, dtype=dtype)


def mean_double(col: Column) -> Column:
    """Unrounded mean of the non-null values as a double; null if none."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))
