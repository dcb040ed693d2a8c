"""Streaming upkeep of the monthly KPI table.

Claims and encounters each stream through the insert-only load of
`carelake.streaming.ingest`.  Every batch also appends the month partials
(counts and exact sums) of the rows it inserted to a partials folder of its
own, replaced on replay like the fact folders.  Because only first arrivals
are ever inserted, the partials are an exact, additive record of the
stored facts: the summary is the month-wise sum of all partials, finished
with the same rounding and rates as the batch summary.  A late claim
counts in its claim_date's month whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake import schemas
from carelake.operators.monthly import (
    claim_month_partials,
    encounter_month_partials,
    fold_partials,
    summary_from_partials,
)
from carelake.operators.transforms import enrich_claims, enrich_encounters
from carelake.streaming.ingest import BATCH_COLUMN, _path_exists, raw_stream, run_insert_only


def _partials_writer(folder: str, make):
    def write(inserted: DataFrame, batch_id: int) -> None:
        make(inserted).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def start_monthly_streams(
    spark: SparkSession,
    claims_source: str,
    encounters_source: str,
    root: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start both streams under `root` (facts, partials, checkpoints); returns the two queries."""
    claims = run_insert_only(
        spark,
        raw_stream(spark, claims_source, schemas.CLAIMS_RAW, max_files),
        "claim_id",
        enrich_claims,
        schemas.FACT_CLAIMS,
        f"{root}/fact_claims",
        f"{root}/_checkpoints/claims",
        on_inserted=_partials_writer(f"{root}/claim_partials", claim_month_partials),
        available_now=available_now,
    )
    encounters = run_insert_only(
        spark,
        raw_stream(spark, encounters_source, schemas.ENCOUNTERS_RAW, max_files),
        "encounter_id",
        enrich_encounters,
        schemas.FACT_ENCOUNTERS,
        f"{root}/fact_encounters",
        f"{root}/_checkpoints/encounters",
        on_inserted=_partials_writer(f"{root}/encounter_partials", encounter_month_partials),
        available_now=available_now,
    )
    return claims, encounters


def current_summary(spark: SparkSession, root: str) -> DataFrame:
    """kpi_monthly_summary as of the batches processed so far."""
    def partials(name: str) -> DataFrame:
        path = f"{root}/{name}"
        if not _path_exists(spark, path):
            return None
        return spark.read.parquet(path).drop(BATCH_COLUMN)

    c, e = partials("claim_partials"), partials("encounter_partials")
    if c is None:
        c = claim_month_partials(spark.createDataFrame([], schemas.FACT_CLAIMS))
    if e is None:
        e = encounter_month_partials(spark.createDataFrame([], schemas.FACT_ENCOUNTERS))
    return summary_from_partials(fold_partials(c), fold_partials(e))


def stream_monthly_summary(
    spark: SparkSession, claims_source: str, encounters_source: str, root: str, max_files: int | None = None
) -> DataFrame:
    """Process everything available on both streams, then return the current summary."""
    for query in start_monthly_streams(spark, claims_source, encounters_source, root, max_files):
        query.awaitTermination()
    return current_summary(spark, root)
