"""Monthly trends by claim type and payer, and the delay of claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.exact import exact_ratio, sum_or_zero
from carelake.operators.dedup import dedup_first

MONEY = T.DecimalType(22, 2)
DAY_MICROS = 86_400_000_000


def denial_by_claim_type(claims: DataFrame) -> DataFrame:
    """Denial percent and revenue gap of each claim type and month; claims without a month are left out."""
    sums = claims.where("month is not null").groupBy("claim_type", "month").agg(
        F.count("claim_id").alias("total_claims"),
        F.count_if(~F.col("approved")).alias("denial_count"),
        sum_or_zero(F.col("claim_amount"), MONEY).alias("total_billed"),
        sum_or_zero(F.col("approved_amount"), MONEY).alias("total_approved"),
    )
    rate = exact_ratio(F.col("denial_count"), F.col("total_claims"), 2, factor=100, dtype=T.DecimalType(6, 2))
    gap = (F.col("total_billed") - F.col("total_approved")).cast(T.DecimalType(23, 2))
    return sums.select(
        "claim_type", "month", "total_claims", "denial_count", rate.alias("denial_rate_pct"), "total_billed", "total_approved", gap.alias("revenue_gap")
    )


def readmission_by_payer_month(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Readmission percent of each payer type and month, over encounters of known patients.

    Encounters are added up by patient before the join, so a patient with very many is a
    few rows there.
    """
    flag = F.col("readmitted_30d")
    by_patient = encounters.where("month is not null and patient_id is not null").groupBy("patient_id", "month").agg(
        F.count("*").alias("n"), F.count_if(flag).alias("yes"), F.count(flag).alias("known")
    )
    sums = by_patient.join(patients.select("patient_id", "payer_type"), "patient_id").groupBy("payer_type", "month").agg(
        F.sum("n").alias("total_encounters"), F.sum("yes").alias("readmissions"), F.sum("known").alias("known")
    )
    rate = exact_ratio(F.col("readmissions"), F.col("known"), 2, factor=100, dtype=T.DecimalType(5, 2))
    return sums.select("payer_type", "month", "total_encounters", "readmissions", rate.alias("readmission_rate_pct"))


def claims_lag_profile(raw: DataFrame) -> DataFrame:
    """Days from service to the first receipt (UTC) of claims: counts and cumulative share per service month."""
    first = dedup_first(raw, "claim_id").where("claim_date is not null")
    received = F.floor(F.unix_micros("received_at") / DAY_MICROS)
    lag = (received - F.unix_date("claim_date")).cast("int")
    counts = first.groupBy(F.date_format("claim_date", "yyyy-MM").alias("month"), lag.alias("lag_days")).agg(F.count("*").alias("claims"))
    month = Window.partitionBy("month")
    share = F.sum("claims").over(month.orderBy("lag_days")) / F.sum("claims").over(month)
    return counts.withColumn("cumulative_share", share)
