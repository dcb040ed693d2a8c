"""Every job of the warehouse as a function of (spark, folder of raw extracts).

Each function reads the three raw extracts from `folder`, derives what it
needs lazily and returns the result as a DataFrame.  Nothing is collected;
jobs that store data write under the session's shared folder
(`spark.checkpoint.dir`) and return a summary of what they stored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import monthly, patients, percentile, stays, transforms, trends, versions
from carelake.plans.warehouse import Warehouse


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, folder)


# Raw extracts and transforms


def ingest_patients(spark: SparkSession, folder: str) -> DataFrame:
    """The raw patient extract read with its declared schema."""
    return _wh(spark, folder).patients_raw


def ingest_claims(spark: SparkSession, folder: str) -> DataFrame:
    """The raw claims feed read with its declared schema."""
    return _wh(spark, folder).claims_raw


def ingest_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """The raw encounter extract read with its declared schema."""
    return _wh(spark, folder).encounters_raw


def transform_patients(spark: SparkSession, folder: str) -> DataFrame:
    """dim_patients."""
    return _wh(spark, folder).dim_patients


def transform_claims(spark: SparkSession, folder: str) -> DataFrame:
    """fact_claims."""
    return _wh(spark, folder).fact_claims


def transform_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """fact_encounters."""
    return _wh(spark, folder).fact_encounters


def claims_with_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Claims with their patient's payer type."""
    wh = _wh(spark, folder)
    return transforms.claims_with_payer(wh.fact_claims, wh.dim_patients)


def encounters_with_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters with their patient's chronic flag, age band and payer type."""
    wh = _wh(spark, folder)
    return transforms.encounters_with_patient(wh.fact_encounters, wh.dim_patients)


# Breakdowns


# Percentiles


def cost_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 90th percentile of encounter cost."""
    return percentile.cost_percentile(_wh(spark, folder).fact_encounters)


def approx_cost_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 90th percentile of encounter cost."""
    return percentile.approx_cost_percentile(_wh(spark, folder).fact_encounters)


def high_cost_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """High-cost encounter view."""
    wh = _wh(spark, folder)
    return percentile.high_cost_encounters(wh.fact_encounters, wh.dim_patients)


# Monthly series


def claims_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per service month."""
    return monthly.claims_monthly(_wh(spark, folder).fact_claims)


def encounters_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters per admit month."""
    return monthly.encounters_monthly(_wh(spark, folder).fact_encounters)


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """kpi_monthly_summary."""
    return _wh(spark, folder).kpi_monthly_summary


def denial_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly denial trend view."""
    return monthly.denial_trend(_wh(spark, folder).kpi_monthly_summary)


def rolling_avg_los(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean stay with its three-row rolling mean."""
    return monthly.rolling_avg_los(_wh(spark, folder).kpi_monthly_summary)


def monthly_encounter_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly encounter trend against the readmission benchmark."""
    return monthly.monthly_encounter_trend(_wh(spark, folder).fact_encounters)


def monthly_trends_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trends dataset of the management report."""
    return monthly.monthly_trends_report(_wh(spark, folder).kpi_monthly_summary)


# KPIs and report datasets


# Data quality


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each stored table."""
    from carelake.operators import quality

    return quality.table_row_counts(_wh(spark, folder).tables())


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts per column of the three base tables."""
    from carelake.operators import quality

    t = _wh(spark, folder).tables()
    return quality.null_profile({k: t[k] for k in ("dim_patients", "fact_claims", "fact_encounters")})


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows per business key of each raw extract."""
    from carelake.operators import quality

    return quality.duplicate_counts(_wh(spark, folder).raw())


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary key rules of the four stored tables."""
    from carelake.operators import quality

    return quality.check_primary_keys(_wh(spark, folder).tables())


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows referencing no known patient."""
    from carelake.operators import quality

    return quality.check_foreign_keys(_wh(spark, folder).tables())


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Declared not-null columns."""
    from carelake.operators import quality

    return quality.check_not_null(_wh(spark, folder).tables())


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Declared value ranges."""
    from carelake.operators import quality

    return quality.check_ranges(_wh(spark, folder).tables())


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Declared text lengths."""
    from carelake.operators import quality

    return quality.check_type_bounds(_wh(spark, folder).tables())


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Claims and encounters of unknown patients."""
    from carelake.operators import quality

    return quality.orphan_facts(_wh(spark, folder).tables())


def validate_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """All constraint checks, stored as a validation table and read back."""
    from carelake.plans.checks import store_validation
    from carelake.session import run_folder

    return store_validation(_wh(spark, folder).tables(), run_folder(spark, "validation"))


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking declared constraints, set aside in a quarantine table and read back."""
    from carelake.plans.checks import load_with_quarantine
    from carelake.session import run_folder

    return load_with_quarantine(_wh(spark, folder).tables(), run_folder(spark, "quarantine"))


# Stores and connectors


def write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Both facts stored by month, and the per-month row counts read back."""
    from carelake.session import run_folder
    from carelake.sources import layout

    return layout.partition_counts(spark, _store_facts(spark, folder, run_folder(spark, "partitioned")))


def _store_facts(spark: SparkSession, folder: str, root: str) -> dict[str, str]:
    """Both facts stored by month under `root`; their paths by name."""
    from carelake.sources import layout

    wh = _wh(spark, folder)
    return {name: layout.write_partitioned(getattr(wh, name), name, f"{root}/{name}") for name in layout.LAYOUT}


def lookup_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Emergency claims and cardiology stays of one week, looked up in the stored facts."""
    from carelake.plans import lookup
    from carelake.session import run_folder

    root = run_folder(spark, "lookup")
    _store_facts(spark, folder, root)
    return lookup.lookup_facts(spark, root, date(2023, 3, 6), date(2023, 3, 12), "ER", "Cardiology")


def lookup_patient(spark: SparkSession, folder: str) -> DataFrame:
    """One patient's outpatient claims and stays of a quarter, looked up in facts stored along a curve."""
    from carelake.plans import lookup
    from carelake.session import run_folder
    from carelake.sources import curve

    root, wh = run_folder(spark, "curve"), _wh(spark, folder)
    for name, raw in (("fact_claims", wh.claims_raw), ("fact_encounters", wh.encounters_raw)):
        curve.write_by_curve(getattr(wh, name), name, f"{root}/{name}", raw.count())
    return lookup.lookup_patient(spark, root, "P000000001", date(2023, 4, 1), date(2023, 6, 30), "Outpatient")


def clean_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The base tables stored with standard category texts, and every text found with its standard."""
    from carelake.plans import clean
    from carelake.session import run_folder

    return clean.clean_categories(_wh(spark, folder).tables(), run_folder(spark, "clean"))


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Tables and analytical views registered for SQL users."""
    from carelake.plans import views

    return views.publish_views(spark, _wh(spark, folder).tables())


def deploy_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Permanent typed tables and views, loaded, with the non-null values of every column."""
    from carelake.plans import deploy
    from carelake.session import run_folder

    return deploy.deploy_warehouse(_wh(spark, folder), run_folder(spark, "tables"))


def publish_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The whole warehouse as a new version that all names change over to at once."""
    from carelake.plans import snapshots
    from carelake.session import run_folder

    return snapshots.publish_snapshot(_wh(spark, folder), run_folder(spark, "tables"))


# Streams


def stream_ingest_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claims fact table kept by the streaming load, after all available rows."""
    from carelake.plans.warehouse import extract_path
    from carelake.session import run_folder
    from carelake.streaming import ingest
    from carelake import schemas

    root = run_folder(spark, "stream-claims")
    q = ingest.stream_ingest_claims(spark, extract_path(folder, "claims_raw"), f"{root}/fact_claims", f"{root}/_checkpoint")
    q.awaitTermination()
    return ingest.read_stored(spark, f"{root}/fact_claims", schemas.FACT_CLAIMS)


def stream_ingest_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters fact table kept by the streaming load, after all available rows."""
    from carelake.plans.warehouse import extract_path
    from carelake.session import run_folder
    from carelake.streaming import ingest
    from carelake import schemas

    root = run_folder(spark, "stream-encounters")
    q = ingest.stream_ingest_encounters(
        spark, extract_path(folder, "encounters_raw"), f"{root}/fact_encounters", f"{root}/_checkpoint"
    )
    q.awaitTermination()
    return ingest.read_stored(spark, f"{root}/fact_encounters", schemas.FACT_ENCOUNTERS)


def stream_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly KPI table kept current by the two streams, after all available rows."""
    from carelake.plans.warehouse import extract_path
    from carelake.session import run_folder
    from carelake.streaming import monthly as smonthly

    return smonthly.stream_monthly_summary(
        spark,
        extract_path(folder, "claims_raw"),
        extract_path(folder, "encounters_raw"),
        run_folder(spark, "stream-summary"),
    )


# Trends


def denial_by_claim_type(spark: SparkSession, folder: str) -> DataFrame:
    """Denial percent and revenue gap per claim type and month."""
    return trends.denial_by_claim_type(_wh(spark, folder).fact_claims)


def readmission_by_payer_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly readmission percent per payer type."""
    wh = _wh(spark, folder)
    return trends.readmission_by_payer_month(wh.fact_encounters, wh.dim_patients)


def rolling_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly, quarterly and yearly rolling figures per payer type, from stored monthly summaries."""
    from carelake.operators import rolling
    from carelake.session import run_folder

    wh = _wh(spark, folder)
    return rolling.rolling_kpis(rolling.store_summaries(wh.fact_encounters, wh.dim_patients, run_folder(spark, "monthly-summaries")))


def claims_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of the days between service and receipt of claims."""
    return trends.claims_lag_profile(_wh(spark, folder).claims_raw)


# Patients and claims over time


def claims_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each claim and when it was valid."""
    return versions.claims_history(_wh(spark, folder).claims_raw)


def claims_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Denials and approved dollars per month, as first received and as last corrected."""
    return versions.claims_restatement(_wh(spark, folder).claims_raw)


def patient_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Claims, stays and dollars of every patient."""
    wh = _wh(spark, folder)
    return patients.patient_utilization(wh.dim_patients, wh.fact_claims, wh.fact_encounters)


def readmission_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered readmission flags beside those derived from the patients' next admissions."""
    return patients.readmission_audit(_wh(spark, folder).fact_encounters)


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's stays joined to episodes of care."""
    return stays.care_episodes(_wh(spark, folder).fact_encounters)


def stay_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Every hospital stay with the claims billed for it, and its margin."""
    from carelake.plans import billing
    from carelake.session import run_folder

    wh = _wh(spark, folder)
    return billing.store_stay_costs(wh.claim_stays_raw, wh.fact_claims, wh.fact_encounters, run_folder(spark, "billed-stays"))
