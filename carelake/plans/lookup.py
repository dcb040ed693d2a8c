"""Lookups in the stored fact tables by date and category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources import curve
from carelake.sources.layout import read_partitioned


def lookup_facts(spark: SparkSession, root: str, first_day: date, last_day: date, claim_type: str, department: str) -> DataFrame:
    """Claims of a type and encounters of a department between two days, both included.

    `root` holds the fact tables in their layout by month. Folders of other months are
    never opened, and files are sorted by day, so little else is read.
    """
    def between(table: str, key: str, day: str, kind: str, wanted: str, amount: str) -> DataFrame:
        rows = read_partitioned(spark, table, f"{root}/{table}")
        rows = rows.where(F.col("month").between(f"{first_day:%Y-%m}", f"{last_day:%Y-%m}"))
        rows = rows.where(F.col(day).between(F.lit(first_day), F.lit(last_day)) & (F.col(kind) == wanted))
        return rows.select(
            F.lit(table).alias("table_name"), F.col(key).alias("record_id"), "patient_id", F.col(day).alias("service_date"), F.col(amount).alias("amount")
        )

    claims = between("fact_claims", "claim_id", "claim_date", "claim_type", claim_type, "claim_amount")
    stays = between("fact_encounters", "encounter_id", "admit_date", "department", department, "cost_per_encounter")
    return claims.unionByName(stays)


def lookup_patient(spark: SparkSession, root: str, patient_id: str, first_day: date, last_day: date, claim_type: str) -> DataFrame:
    """A patient's claims of a type, and stays in any department, between two days, both included.

    `root` holds the fact tables along the curve, so a patient with very many records is
    read in part only.
    """
    def found(table: str, category: str | None, amount: str) -> DataFrame:
        day, _, key = curve.COLUMNS[table]
        rows = curve.find(spark, table, f"{root}/{table}", patient_id, (first_day, last_day), category)
        return rows.select(F.lit(table).alias("table_name"), F.col(key).alias("record_id"), F.col(day).alias("service_date"), F.col(amount).alias("amount"))

    return found("fact_claims", claim_type, "claim_amount").unionByName(found("fact_encounters", None, "cost_per_encounter"))
