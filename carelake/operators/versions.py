"""Versions of claims: what payers sent first, what they corrected later, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.exact import sum_or_zero
from carelake.schemas import MONEY_TOTAL

# A claim gets a new version when one of these changes.
TRACKED = ["patient_id", "claim_type", "claim_amount", "approved_amount", "approved", "claim_date", "diagnosis_code"]


def claims_history(raw: DataFrame) -> DataFrame:
    """Every version of each claim, with the time from which and until which it was valid.

    Rows are taken in order of arrival. A row like the one before it, such as a copy, opens
    no version; a value that returns after a change does. Claims without an id are left out.
    """
    arrival = Window.partitionBy("claim_id").orderBy("ingest_seq")
    state = F.struct(*TRACKED)
    opened = (
        raw.where("claim_id is not null")
        .withColumn("opens", ~state.eqNullSafe(F.lag(state).over(arrival)))
        .where("opens")
        .withColumn("version", F.row_number().over(arrival))
        .withColumn("valid_to", F.lead("received_at").over(arrival))
    )
    # The next version's time is never null, so a null marks the last version.
    return opened.select(
        "claim_id", "version", *TRACKED, F.col("received_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def claims_restatement(raw: DataFrame) -> DataFrame:
    """Denials and approved dollars per month, as first received and as last corrected.

    A claim counts in the month of its first row; claims without an id or a first date
    are left out.
    """
    state = F.struct("approved", "approved_amount", "claim_date")
    claims = raw.where("claim_id is not null").groupBy("claim_id").agg(
        F.min_by(state, "ingest_seq").alias("first"), F.max_by(state, "ingest_seq").alias("final")
    )
    first, final = F.col("first.approved"), F.col("final.approved")
    months = claims.where("first.claim_date is not null").groupBy(F.date_format("first.claim_date", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("total_claims"),
        F.count_if(~first).alias("first_denials"),
        F.count_if(~final).alias("final_denials"),
        F.count_if(~first & final).alias("overturned_denials"),
        F.count_if(first & ~final).alias("reversed_approvals"),
        sum_or_zero(F.col("first.approved_amount"), MONEY_TOTAL).alias("first_approved"),
        sum_or_zero(F.col("final.approved_amount"), MONEY_TOTAL).alias("final_approved"),
    )
    return months.withColumn("approved_change", (F.col("final_approved") - F.col("first_approved")).cast(T.DecimalType(23, 2)))
