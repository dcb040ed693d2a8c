"""Patients over time: their use of care, and readmissions derived from their own stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.exact import sum_or_zero
from carelake.operators.joins import lookup_join
from carelake.schemas import MONEY_TOTAL

READMISSION_DAYS = 30


def patient_utilization(patients: DataFrame, claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """One row a patient: claims, denials, stays, readmissions, dollars, first and last service.

    Each fact table is added up by patient before the joins, so neither multiplies the
    other. Patients without facts have zeros; facts of unknown patients belong to nobody.
    """
    of_claims = claims.where("patient_id is not null").groupBy("patient_id").agg(
        F.count("*").alias("total_claims"),
        F.count_if(~F.col("approved")).alias("denial_count"),
        sum_or_zero(F.col("claim_amount"), MONEY_TOTAL).alias("total_billed"),
        sum_or_zero(F.col("approved_amount"), MONEY_TOTAL).alias("total_approved"),
        F.min("claim_date").alias("first_claim"),
        F.max("claim_date").alias("last_claim"),
    )
    of_stays = encounters.where("patient_id is not null").groupBy("patient_id").agg(
        F.count("*").alias("total_encounters"),
        F.count_if("readmitted_30d").alias("readmission_count"),
        F.sum("length_of_stay").alias("total_stay_days"),
        sum_or_zero(F.col("cost_per_encounter"), MONEY_TOTAL).alias("total_cost"),
        F.min("admit_date").alias("first_stay"),
        F.max("admit_date").alias("last_stay"),
    )

    def amount(name: str, kind: str = "bigint"):
        return F.coalesce(name, F.lit(0)).cast(kind).alias(name)

    money = MONEY_TOTAL.simpleString()
    known = patients.select("patient_id", "payer_type", "age_group", "is_chronic")
    return known.join(of_claims, "patient_id", "left").join(of_stays, "patient_id", "left").select(
        *known.columns,
        amount("total_claims"),
        amount("denial_count"),
        amount("total_billed", money),
        amount("total_approved", money),
        amount("total_encounters"),
        amount("readmission_count"),
        amount("total_stay_days"),
        amount("total_cost", money),
        F.least("first_claim", "first_stay").alias("first_service"),
        F.greatest("last_claim", "last_stay").alias("last_service"),
    )


def readmission_audit(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """The delivered readmission flag of each stay beside one derived from the patient's next admission.

    The next admission is the earliest on a later day that isn't before the discharge.
    Patients are looked up by their distinct admission days, so a patient with very many
    stays brings one short list to the join and needs no sort of all stays.
    """
    admissions = encounters.where("patient_id is not null").groupBy("patient_id").agg(F.collect_set("admit_date").alias("admissions"))
    stays = encounters.select("encounter_id", "patient_id", "readmitted_30d", "admit_date", "length_of_stay")
    left = F.when(F.col("length_of_stay") >= 0, F.date_add("admit_date", F.col("length_of_stay")))
    earliest = F.greatest(F.date_add("admit_date", 1), "discharge_date")
    following = F.array_min(F.filter("admissions", lambda day: day >= earliest))
    derived = F.coalesce(F.col("days_to_next") <= days, F.lit(False))
    return (
        lookup_join(stays, admissions, "patient_id")
        .withColumn("discharge_date", left)
        .withColumn("next_admit_date", F.when(F.col("discharge_date").isNotNull(), following))
        .withColumn("days_to_next", F.date_diff("next_admit_date", "discharge_date"))
        .withColumn("derived_readmitted", F.when(F.col("patient_id").isNotNull() & F.col("discharge_date").isNotNull(), derived))
        .select(
            "encounter_id", "patient_id", "readmitted_30d", "discharge_date", "next_admit_date", "days_to_next", "derived_readmitted",
            (F.col("derived_readmitted") == F.col("readmitted_30d")).alias("agrees"),
        )
    )
