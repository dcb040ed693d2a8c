"""Keep-first deduplication by business key.

The first-arriving row (smallest order value) of each key wins; all null keys
form one key.  Expressed as `row_number() == 1` over the key, which Spark
plans as a partial WindowGroupLimit before the shuffle and a final one after
it: each map task forwards at most one row per key, so a hot key (or the
null key) costs at most one row per input partition in the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__carelake_rank"


def dedup_first(df: DataFrame, key: str, order_by: str = "ingest_seq") -> DataFrame:
    """One row per `key`: the one with the smallest `order_by`."""
    w = Window.partitionBy(key).orderBy(F.col(order_by).asc_nulls_last())
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
