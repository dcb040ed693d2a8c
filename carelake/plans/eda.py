"""Exploratory analysis of the stored tables, loaded from their CSV exports.

Produces the notebook's checks and measures as one long result of
(section, item, metric, value) rows: row counts, nulls per column,
duplicate keys, the dashboard KPIs, and the four breakdowns that feed its
charts (monthly encounter trend, department cost profile, claims by payer,
chronic engagement).  The chart series are also written as CSV datasets
beside the result for any plotting tool.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.breakdowns import chronic_engagement, claims_by_payer, department_cost_profile
from carelake.operators.kpis import dashboard_kpis
from carelake.operators.monthly import monthly_encounter_trend
from carelake.operators.quality import null_profile, table_row_counts
from carelake.sources.csv import read_tables_csv

EDA_COLUMNS = "section string, item string, metric string, value string"


def _long(df: DataFrame, section: str, item_col: str | None) -> DataFrame:
    """Melt every non-key column of `df` into (section, item, metric, value) rows."""
    metrics = [c for c in df.columns if c != item_col]
    item = F.col(item_col).cast("string") if item_col else F.lit(section)
    structs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics]
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.inline(F.array(*structs)))


def chart_series(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four breakdowns behind the notebook's charts."""
    enc, claims, patients = tables["fact_encounters"], tables["fact_claims"], tables["dim_patients"]
    return {
        "monthly_encounter_trend": monthly_encounter_trend(enc),
        "department_cost_profile": department_cost_profile(enc),
        "claims_by_payer": claims_by_payer(claims, patients),
        "chronic_engagement": chronic_engagement(enc, patients),
    }


def explore(spark: SparkSession, csv_root: str, charts_root: str | None = None) -> DataFrame:
    """Checks, KPIs and breakdowns of the CSV-exported warehouse as long rows."""
    tables = read_tables_csv(spark, csv_root)
    base = {k: tables[k] for k in ("dim_patients", "fact_claims", "fact_encounters")}
    keys = {"dim_patients": "patient_id", "fact_claims": "claim_id", "fact_encounters": "encounter_id"}
    dup_frames = [
        df.agg((F.count(F.lit(1)) - F.count_distinct(keys[n]) - F.max(F.col(keys[n]).isNull().cast("int"))).alias("duplicates"))
        .select(F.lit(n).alias("table_name"), "duplicates")
        for n, df in base.items()
    ]
    parts = [
        _long(table_row_counts(tables), "row_counts", "table_name"),
        _long(null_profile(base).select(F.concat_ws(".", "table_name", "column_name").alias("column"), "null_count"), "nulls", "column"),
        _long(reduce(DataFrame.unionByName, dup_frames), "duplicates", "table_name"),
        _long(dashboard_kpis(tables["fact_encounters"], tables["fact_claims"], tables["dim_patients"]), "kpis", None),
    ]
    series = chart_series(tables)
    keys_of = {
        "monthly_encounter_trend": "month",
        "department_cost_profile": "department",
        "claims_by_payer": "payer_type",
        "chronic_engagement": "is_chronic",
    }
    for name, df in series.items():
        if charts_root:
            df.coalesce(1).write.mode("overwrite").option("header", "true").csv(f"{charts_root.rstrip('/')}/{name}")
        parts.append(_long(df, name, keys_of[name]))
    return reduce(DataFrame.unionByName, parts)
