"""Transforms from raw extracts to the star schema, and the dimension lookups.

Each transform keeps the first-arriving row per business key and adds derived
columns in one projection; no value is trimmed, recased or dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake import schemas
from carelake.functions import age_group, denial_flag, high_los, is_chronic, month_key
from carelake.operators.dedup import dedup_first
from carelake.operators.joins import lookup_join


def transform_patients(raw: DataFrame) -> DataFrame:
    """dim_patients: first record per patient, with age band and chronic flag."""
    first = dedup_first(raw, "patient_id")
    return first.select(
        "patient_id",
        "age",
        "gender",
        "primary_condition",
        "payer_type",
        "enrollment_date",
        age_group(F.col("age")).alias("age_group"),
        is_chronic(F.col("primary_condition")).alias("is_chronic"),
    )


def transform_claims(raw: DataFrame) -> DataFrame:
    """fact_claims: first record per claim, with service month, denial flag, net amount."""
    return enrich_claims(dedup_first(raw, "claim_id"))


def enrich_claims(first: DataFrame) -> DataFrame:
    """The fact_claims columns of claim rows already unique per claim."""
    return first.select(
        "claim_id",
        "patient_id",
        "claim_type",
        "claim_amount",
        "approved_amount",
        "approved",
        "claim_date",
        month_key(F.col("claim_date")).alias("month"),
        "diagnosis_code",
        denial_flag(F.col("approved")).alias("denial_rate"),
        F.col("approved_amount").alias("net_amount"),
    )


def transform_encounters(raw: DataFrame) -> DataFrame:
    """fact_encounters: first record per encounter, with admit month and long-stay flag."""
    return enrich_encounters(dedup_first(raw, "encounter_id"))


def enrich_encounters(first: DataFrame) -> DataFrame:
    """The fact_encounters columns of encounter rows already unique per encounter."""
    return first.select(
        "encounter_id",
        "patient_id",
        "admit_date",
        "length_of_stay",
        "readmitted_30d",
        "discharge_disposition",
        "department",
        "cost_per_encounter",
        month_key(F.col("admit_date")).alias("month"),
        high_los(F.col("length_of_stay")).alias("high_los"),
    )


def claims_with_payer(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Every claim with its patient's payer type; null for orphan or null patients."""
    payer = patients.select("patient_id", "payer_type")
    joined = lookup_join(claims, payer, "patient_id", "left")
    return joined.select(*[f.name for f in schemas.FACT_CLAIMS.fields], "payer_type")


def encounters_with_patient(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Every encounter with its patient's chronic flag, age band and payer type."""
    attrs = patients.select("patient_id", "is_chronic", "age_group", "payer_type")
    joined = lookup_join(encounters, attrs, "patient_id", "left")
    return joined.select(
        *[f.name for f in schemas.FACT_ENCOUNTERS.fields], "is_chronic", "age_group", "payer_type"
    )
