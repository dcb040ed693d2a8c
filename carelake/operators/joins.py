"""Lookup of dimension attributes by a key that may be null or very frequent.

The plan is the same at every size: a shuffle join that run-time adaptation may turn
into a broadcast join, or split where one key owns a large share of the facts. Null keys
match nothing, yet would all be sent to one task; they are dealt out by a second join
column instead, which is 0 for every other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_SHARES = 1000


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "left") -> DataFrame:
    """facts JOIN dim USING key, where `dim` holds at most one row per key."""
    if how == "inner":
        return facts.where(F.col(key).isNotNull()).join(dim, key)
    share = 1 + F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in facts.columns]), F.lit(NULL_SHARES))
    dealt = facts.withColumn("_share", F.when(F.col(key).isNull(), share).otherwise(0))
    return dealt.join(dim.withColumn("_share", F.lit(0).cast("long")), [key, "_share"], how).drop("_share")
