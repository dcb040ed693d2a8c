"""Hospital stays together with the stays and claims that belong to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.exact import sum_or_zero
from carelake.operators.dedup import dedup_first
from carelake.operators.joins import lookup_join
from carelake.schemas import MONEY_TOTAL

EPISODE_GAP = 30


def care_episodes(encounters: DataFrame, gap: int = EPISODE_GAP) -> DataFrame:
    """One row for each run of a patient's stays that begin `gap` days or less after an earlier discharge.

    Stays without a patient, an admission day or a length, or with a negative length, are
    left out. Stays are added up by patient and day first, so a patient has one row a day
    at most when days are put in order, however many stays it has.
    """
    stays = encounters.where("patient_id is not null and admit_date is not null and length_of_stay >= 0")
    days = stays.groupBy("patient_id", "admit_date").agg(
        F.max(F.date_add("admit_date", F.col("length_of_stay"))).alias("discharge"), F.count("*").alias("stays"),
        F.sum("length_of_stay").alias("stay_days"), F.sum("cost_per_encounter").alias("cost"),
    )
    in_order = Window.partitionBy("patient_id").orderBy("admit_date")
    before = F.max("discharge").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = before.isNull() | (F.date_diff("admit_date", before) > gap)
    numbered = days.withColumn("starts", starts.cast("int")).withColumn("episode", F.sum("starts").over(in_order))
    return numbered.groupBy("patient_id", "episode").agg(
        F.min("admit_date").alias("episode_start"), F.max("discharge").alias("episode_end"), F.sum("stays").alias("stays"),
        F.sum("stay_days").alias("total_stay_days"), sum_or_zero(F.col("cost"), MONEY_TOTAL).alias("total_cost"),
    ).drop("episode")


def billed_stays(links: DataFrame, claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """The first link of each claim, with the claim's amounts and whether it is `usable`.

    A link is usable when its claim and its stay exist and are the same patient's.
    """
    first = dedup_first(links, "claim_id").select("claim_id", "encounter_id")
    amounts = claims.where("claim_id is not null").select("claim_id", "patient_id", "approved", "claim_amount", "approved_amount")
    owners = encounters.where("encounter_id is not null").select("encounter_id", F.col("patient_id").alias("stay_patient"))
    linked = lookup_join(first.join(amounts, "claim_id", "left"), owners, "encounter_id")
    usable = F.coalesce(F.col("patient_id") == F.col("stay_patient"), F.lit(False))
    return linked.withColumn("usable", usable).drop("stay_patient")


def stay_costs(encounters: DataFrame, billed: DataFrame) -> DataFrame:
    """Every stay with the usable claims billed for it, and what they leave over its cost.

    Claims are added up by stay before the join.
    """
    sums = billed.where("usable").groupBy("encounter_id").agg(
        F.count("*").alias("total_claims"), F.count_if(~F.col("approved")).alias("denial_count"),
        F.sum("claim_amount").alias("total_billed"), F.sum("approved_amount").alias("total_approved"),
    )
    joined = lookup_join(encounters.select("encounter_id", "patient_id", "department", "cost_per_encounter"), sums, "encounter_id")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total_claims", "denial_count")]
    money = [F.coalesce(c, F.lit(0)).cast(MONEY_TOTAL).alias(c) for c in ("total_billed", "total_approved")]
    made = joined.select("encounter_id", "patient_id", "department", "cost_per_encounter", *counts, *money)
    return made.withColumn("margin", (F.col("total_approved") - F.col("cost_per_encounter")).cast(T.DecimalType(23, 2)))
