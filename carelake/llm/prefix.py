"""Running totals over groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_total_before(
    rows: DataFrame, key: str, part: str, order: list[Column], value: str, name: str
) -> DataFrame:
    """Adds `name`: the sum of `value` over the rows of the same `key` that come earlier.

    `part` cuts each key's order into consecutive parts: rows of a smaller part come
    first, `order` rules within a part. One task sorts one part, never a whole key;
    between parts only one sum a part is added up. Neither `key` nor `part` is null.
    """
    sums = rows.groupBy(key, part).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col(key).alias("_key"), F.col(part).alias("_part"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = reduce(Column.__and__, [F.col(key) == F.col("_key"), F.col(part) == F.col("_part")])
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(offsets, same)
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_key", "_part", "_offset", "_inside")
    )
