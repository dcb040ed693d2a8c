"""Month-partitioned Parquet layout of the fact tables.

Each fact table is stored in one folder per month (nulls in a folder of
their own), so a month filter prunes whole folders.  Rows are range
partitioned by (month, day, category, record key) and sorted the same way
within each file: every month spreads over many tasks, whatever one
patient or category holds of it.  Parquet min/max statistics let lookups by
day and category skip most row groups, and a bloom filter on patient_id
does the same for lookups by patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import schemas

# Sort order of each fact table.
LAYOUT = {
    "fact_claims": ["month", "claim_date", "claim_type", "claim_id"],
    "fact_encounters": ["month", "admit_date", "department", "encounter_id"],
}


def write_partitioned(df: DataFrame, table: str, path: str, partitions: int | None = None) -> str:
    """Store fact `table` under `path`, one folder per month; returns the path."""
    order = LAYOUT[table]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("parquet.bloom.filter.enabled#patient_id", "true")
        .partitionBy("month")
        .parquet(path)
    )
    return path


def read_partitioned(spark: SparkSession, table: str, path: str) -> DataFrame:
    """A month-partitioned fact table with its declared columns and types."""
    declared = schemas.STORED_SCHEMAS[table]
    return spark.read.schema(declared).parquet(path).select(*[f.name for f in declared.fields])


def partition_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """table_name, month, row_count of month-partitioned tables stored at the given paths."""
    frames = [
        read_partitioned(spark, name, path).groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "month", "row_count")
        for name, path in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
