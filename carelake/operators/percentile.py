"""Cost percentiles and the high-cost encounter view.

`exact_percentile` is exact for any input size without holding the values
in one task.  Money columns are fixed-point, so each value is an integer
number of cents.  The values are first counted per distinct cent (a
partial-aggregated group-by that stays distributed), then per coarse bucket
(the cents shifted right by 20 bits), whose result has one row per bucket:
at most about two million rows even over the full decimal(12,2) range.  A
running count over the buckets locates the one or two buckets holding the
ranks the interpolation needs, and only their distinct cents (at most 2^20
per bucket) are ranked exactly.  Everything stays one lazy plan; the two ordered
windows without a partition key each see at most those bounded counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.joins import lookup_join

BUCKET_BITS = 20
APPROX_ACCURACY = 10000


def exact_percentile(df: DataFrame, column: str, q: float, scale: int = 2) -> DataFrame:
    """One row, `value` double: the continuous percentile q of the non-null values.

    With the n values sorted as x[0..n-1] and h = q * (n - 1), the result is
    x[floor h] + (h - floor h) * (x[ceil h] - x[floor h]); null when n is 0.
    """
    units = (F.col(column).cast(T.DecimalType(18, scale)) * F.lit(10**scale)).cast("bigint")
    vals = df.select(units.alias("u")).where(F.col("u").isNotNull())
    # Count per distinct value once; every later step reads this histogram.
    hist = vals.groupBy("u").agg(F.count(F.lit(1)).alias("c")).withColumn("b", F.shiftright("u", BUCKET_BITS))

    counted = hist.groupBy("b").agg(F.sum("c").alias("c"))
    upto = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = counted.select("b", "c", (F.sum("c").over(upto) - F.col("c")).alias("before"))

    h = F.lit(q) * (F.col("n") - 1).cast("double")
    ranks = counted.agg(F.sum("c").alias("n")).select(
        F.struct(
            F.col("n"),
            h.alias("h"),
            F.floor(h).cast("bigint").alias("k_lo"),
            F.ceil(h).cast("bigint").alias("k_hi"),
        ).alias("r")
    )
    r = ranks.scalar()
    k_lo, k_hi = r.getField("k_lo"), r.getField("k_hi")

    def holds(k, start="before"):
        return (F.col(start) <= k) & (k < F.col(start) + F.col("c"))

    # At most two buckets hold the wanted ranks: the broadcast side is two rows.
    wanted = buckets.where(holds(k_lo) | holds(k_hi)).select("b", "before")
    per_value = hist.join(F.broadcast(wanted), "b", "inner")
    within = Window.partitionBy("b").orderBy("u").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_value = per_value.select("u", "c", (F.col("before") + F.sum("c").over(within) - F.col("c")).alias("at"))
    x = F.col("u").cast("double") / float(10**scale)
    picked = per_value.agg(
        F.struct(
            F.max(F.when(holds(k_lo, "at"), x)).alias("lo"),
            F.max(F.when(holds(k_hi, "at"), x)).alias("hi"),
        ).alias("x")
    ).scalar()
    lo, hi = picked.getField("lo"), picked.getField("hi")
    frac = F.col("r.h") - F.floor(F.col("r.h"))
    return ranks.select(F.when(F.col("r.n") > 0, lo + frac * (hi - lo)).cast("double").alias("value"))


def cost_percentile(encounters: DataFrame, q: float = 0.9) -> DataFrame:
    """cost_p90: exact continuous percentile of encounter cost, orphans included."""
    return exact_percentile(encounters, "cost_per_encounter", q).select(F.col("value").alias("cost_p90"))


def approx_cost_percentile(encounters: DataFrame, q: float = 0.9, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """cost_p90_approx: a cost value whose rank is within 1/accuracy of q (quantile sketch)."""
    return encounters.agg(
        F.percentile_approx("cost_per_encounter", q, accuracy).cast(T.DecimalType(12, 2)).alias("cost_p90_approx")
    )


def high_cost_encounters(encounters: DataFrame, patients: DataFrame, q: float = 0.9) -> DataFrame:
    """Encounters of known patients costing strictly more than the q cost percentile."""
    threshold = cost_percentile(encounters, q).scalar()
    costly = encounters.where(F.col("cost_per_encounter").cast("double") > threshold)
    attrs = patients.select("patient_id", "age", "age_group", "primary_condition", "payer_type")
    return (
        lookup_join(costly, attrs, "patient_id", "inner")
        .select(
            "encounter_id",
            "patient_id",
            "age",
            "age_group",
            "primary_condition",
            "payer_type",
            "department",
            "admit_date",
            "length_of_stay",
            "cost_per_encounter",
            "readmitted_30d",
        )
        .orderBy(F.desc("cost_per_encounter"), "encounter_id")
    )
