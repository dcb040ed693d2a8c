"""Monthly series: per-month claim and encounter activity and the KPI summary.

Both facts are reduced to one row per month before they meet, so the full
outer join that builds the summary only ever sees a few dozen rows, however
large the facts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions import as_int, exact_ratio, mean_double, sum_or_zero
from carelake.schemas import MONEY_TOTAL

AVG = T.DecimalType(12, 2)
RATE = T.DecimalType(6, 4)
PCT = T.DecimalType(6, 2)


def claim_month_partials(claims: DataFrame) -> DataFrame:
    return (
        claims.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count("claim_id").alias("total_claims"),
            sum_or_zero(F.col("claim_amount"), MONEY_TOTAL).alias("total_billed"),
            sum_or_zero(F.col("approved_amount"), MONEY_TOTAL).alias("total_approved"),
            sum_or_zero(F.col("denial_rate"), T.LongType()).alias("denial_count"),
        )
    )


def claims_monthly(claims: DataFrame) -> DataFrame:
    """Per non-null service month: claims, billed and approved dollars, denied claims."""
    return claim_month_partials(claims).orderBy("month")


def encounter_month_partials(encounters: DataFrame) -> DataFrame:
    return (
        encounters.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("total_encounters"),
            F.sum("length_of_stay").alias("los_sum"),
            F.count("length_of_stay").alias("los_n"),
            F.count_if(F.col("readmitted_30d")).alias("readmission_count"),
            F.sum(as_int(F.col("readmitted_30d"))).alias("flag_sum"),
            F.count("readmitted_30d").alias("flag_n"),
            F.sum("cost_per_encounter").alias("cost_sum"),
            F.count("cost_per_encounter").alias("cost_n"),
        )
    )


def encounters_monthly(encounters: DataFrame) -> DataFrame:
    """Per non-null admit month: volume, mean stay, readmissions, mean cost (unrounded)."""
    p = encounter_month_partials(encounters)
    return p.select(
        "month",
        "total_encounters",
        F.try_divide(F.col("los_sum").cast("double"), F.col("los_n").cast("double")).alias("avg_los"),
        "readmission_count",
        F.try_divide(F.col("cost_sum").cast("double"), F.col("cost_n").cast("double")).alias(
            "avg_cost_per_encounter"
        ),
    ).orderBy("month")


def fold_partials(partials: DataFrame) -> DataFrame:
    """Sums per month of month partials computed over separate slices of a fact table."""
    measures = [c for c in partials.columns if c != "month"]
    return partials.groupBy("month").agg(*[F.sum(c).alias(c) for c in measures])


def summary_from_partials(claim_partials: DataFrame, encounter_partials: DataFrame) -> DataFrame:
    """kpi_monthly_summary from per-month claim and encounter partials."""
    joined = claim_partials.join(encounter_partials, "month", "full")
    zero_money = F.lit(0).cast(MONEY_TOTAL)
    zero_avg = F.lit(0).cast(AVG)
    total_claims = F.coalesce(F.col("total_claims"), F.lit(0)).cast("bigint")
    total_enc = F.coalesce(F.col("total_encounters"), F.lit(0)).cast("bigint")
    readm = F.coalesce(F.col("readmission_count"), F.lit(0)).cast("bigint")
    denials = F.coalesce(F.col("denial_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "month",
        total_claims.alias("total_claims"),
        F.coalesce(F.col("total_billed"), zero_money).cast(MONEY_TOTAL).alias("total_billed"),
        F.coalesce(F.col("total_approved"), zero_money).cast(MONEY_TOTAL).alias("total_approved"),
        denials.alias("denial_count"),
        total_enc.alias("total_encounters"),
        F.coalesce(exact_ratio(F.col("los_sum"), F.col("los_n"), 2, dtype=AVG), zero_avg).alias("avg_los"),
        readm.alias("readmission_count"),
        F.coalesce(exact_ratio(F.col("cost_sum"), F.col("cost_n"), 2, scale=2, dtype=AVG), zero_avg).alias(
            "avg_cost_per_encounter"
        ),
        exact_ratio(readm, total_enc, 4, dtype=RATE).alias("readmission_rate"),
        exact_ratio(denials, total_claims, 4, dtype=RATE).alias("denial_rate_pct"),
    ).orderBy("month")


def monthly_summary(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """kpi_monthly_summary: both facts per month side by side, zero-filled, with rates."""
    return summary_from_partials(claim_month_partials(claims), encounter_month_partials(encounters))


def denial_trend(summary: DataFrame) -> DataFrame:
    """Monthly denial trend: denials as a percent and the billed-minus-approved gap."""
    return summary.select(
        "month",
        "total_claims",
        "denial_count",
        F.round(F.col("denial_rate_pct") * 100, 2).cast(PCT).alias("denial_rate_pct"),
        "total_billed",
        "total_approved",
        (F.col("total_billed") - F.col("total_approved")).cast(T.DecimalType(23, 2)).alias("revenue_gap"),
    ).orderBy("month")


def rolling_avg_los(summary: DataFrame, rows: int = 3) -> DataFrame:
    """Mean of avg_los over this and the preceding `rows - 1` summary rows.

    The window has no partition key; it runs over the summary, which holds
    one row per month, so the single task sees a few dozen rows.
    """
    w = Window.orderBy("month").rowsBetween(-(rows - 1), 0)
    return summary.select(
        "month",
        "total_encounters",
        "avg_los",
        exact_ratio(F.sum("avg_los").over(w), F.count("avg_los").over(w), 2, scale=2, dtype=AVG).alias(
            "rolling_avg_los"
        ),
    ).orderBy("month")


def monthly_encounter_trend(encounters: DataFrame, benchmark_pct: int = 15) -> DataFrame:
    """Per admit month: volume, mean stay, readmission fraction and percent, benchmark."""
    flag = as_int(F.col("readmitted_30d"))
    out = (
        encounters.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            mean_double(F.col("length_of_stay")).alias("avg_los"),
            mean_double(flag).alias("readmit_rate"),
        )
    )
    return out.select(
        "*",
        (F.col("readmit_rate") * 100).alias("readmit_rate_pct"),
        F.lit(benchmark_pct).cast("int").alias("benchmark_pct"),
    ).orderBy("month")


def monthly_trends_report(summary: DataFrame) -> DataFrame:
    """Monthly trends dataset of the management report, both rates as percents."""
    return summary.select(
        "month",
        "total_encounters",
        "total_claims",
        "avg_los",
        "readmission_count",
        F.round(F.col("readmission_rate") * 100, 2).cast(PCT).alias("readmission_rate"),
        "total_billed",
        "total_approved",
        F.round(F.col("denial_rate_pct") * 100, 2).cast(PCT).alias("denial_rate_pct"),
    ).orderBy("month")
