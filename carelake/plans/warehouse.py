"""The warehouse as DataFrames built from a folder of raw extracts.

A folder holds one dataset per extract: `patients_raw`, `claims_raw` and
`encounters_raw` (Parquet by default), and `claim_stays_raw` for jobs on billing.  `Warehouse` reads them with their
declared schemas and derives the four stored tables lazily, once per
instance, so several outputs of one job share the same plan fragments.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.monthly import monthly_summary
from carelake.operators.transforms import transform_claims, transform_encounters, transform_patients
from carelake.sources.raw import ingest_claim_stays, ingest_claims, ingest_encounters, ingest_patients

RAW_NAMES = ("patients_raw", "claims_raw", "encounters_raw")
TABLE_NAMES = ("dim_patients", "fact_claims", "fact_encounters", "kpi_monthly_summary")


def extract_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of extract `name` inside `folder`."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


class Warehouse:
    """Raw extracts of one folder and the star schema derived from them."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt

    @cached_property
    def patients_raw(self) -> DataFrame:
        return ingest_patients(self.spark, extract_path(self.folder, "patients_raw", self.fmt), self.fmt)

    @cached_property
    def claims_raw(self) -> DataFrame:
        return ingest_claims(self.spark, extract_path(self.folder, "claims_raw", self.fmt), self.fmt)

    @cached_property
    def encounters_raw(self) -> DataFrame:
        return ingest_encounters(self.spark, extract_path(self.folder, "encounters_raw", self.fmt), self.fmt)

    @cached_property
    def claim_stays_raw(self) -> DataFrame:
        return ingest_claim_stays(self.spark, extract_path(self.folder, "claim_stays_raw", self.fmt), self.fmt)

    @cached_property
    def dim_patients(self) -> DataFrame:
        return transform_patients(self.patients_raw)

    @cached_property
    def fact_claims(self) -> DataFrame:
        return transform_claims(self.claims_raw)

    @cached_property
    def fact_encounters(self) -> DataFrame:
        return transform_encounters(self.encounters_raw)

    @cached_property
    def kpi_monthly_summary(self) -> DataFrame:
        return monthly_summary(self.fact_claims, self.fact_encounters)

    def raw(self) -> dict[str, DataFrame]:
        """The three raw extracts by name."""
        return {name: getattr(self, name) for name in RAW_NAMES}

    def tables(self) -> dict[str, DataFrame]:
        """The four stored tables by name, in load order."""
        return {name: getattr(self, name) for name in TABLE_NAMES}
