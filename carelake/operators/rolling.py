"""Rolling figures per payer type from monthly summaries that can be merged.

A month and payer are summed up once, with sketches in place of patient ids and costs. The
sketches of any months merge into that of the whole period, where a patient seen in several
months counts once, so figures of every period come from a few small rows, not from the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.exact import exact_ratio
from carelake.operators.joins import lookup_join

# Lengths of the periods, in months.
SPANS = (1, 3, 12)
# 2^14 registers estimate distinct patients with a standard error of 0.8 percent.
PATIENT_BITS = 14
# Costs that each level of a quantile sketch keeps; ranks are then off by 0.2 percent at most, 99 times in 100.
COST_LEVEL = 2000
CENTS = T.DecimalType(12, 2)


def _known(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Encounters with a month and a known patient, with the patient's payer type."""
    return lookup_join(encounters.where("month is not null"), patients.select("patient_id", "payer_type"), "patient_id", "inner")


def monthly_summaries(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per payer type and month: counts, and sketches of the patients and costs."""
    flag, cents = F.col("readmitted_30d"), (F.col("cost_per_encounter") * 100).cast("bigint")
    return _known(encounters, patients).groupBy("payer_type", "month").agg(
        F.count("*").alias("total_encounters"), F.count_if(flag).alias("readmissions"), F.count(flag).alias("known_flags"),
        F.count(cents).alias("costs"), F.hll_sketch_agg("patient_id", PATIENT_BITS).alias("patients"), F.kll_sketch_agg_bigint(cents, COST_LEVEL).alias("cost_cents"),
    )


def month_digests(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """(month, digest): a sum of row hashes that changes with any value the summaries are made of."""
    row = F.xxhash64("encounter_id", "patient_id", "payer_type", "readmitted_30d", "cost_per_encounter").cast(T.DecimalType(38, 0))
    return _known(encounters, patients).groupBy("month").agg(F.sum(row).alias("digest"))


def store_summaries(encounters: DataFrame, patients: DataFrame, path: str) -> DataFrame:
    """Write the summaries of all months to `path`, in a folder for each month, and return them."""
    rows = monthly_summaries(encounters, patients).join(month_digests(encounters, patients), "month")
    rows.repartition("month").write.mode("overwrite").partitionBy("month").parquet(path)
    return read_summaries(encounters.sparkSession, path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries; a month that has lost its last encounter has none."""
    month = "month string"
    stored = spark.read.schema(f"""{month}, payer_type string, total_encounters bigint, readmissions bigint, known_flags bigint, costs bigint,
        patients binary, cost_cents binary, digest decimal(38,0)""").parquet(path)
    return stored.where("total_encounters > 0")


def refresh_summaries(encounters: DataFrame, patients: DataFrame, path: str) -> list[str]:
    """Bring stored summaries up to date with changed facts; returns the months that were written.

    Only months whose facts or payers differ from those stored are summed up and replaced.
    """
    spark = encounters.sparkSession
    digests = month_digests(encounters, patients)
    stored = read_summaries(spark, path).groupBy("month").agg(F.max("digest").alias("before"))
    differ = digests.join(stored, "month", "full").where(~F.col("digest").eqNullSafe(F.col("before")))
    changed = sorted(row.month for row in differ.select("month").collect())
    if changed:
        months = spark.createDataFrame([(m,) for m in changed], "month string")
        made = monthly_summaries(encounters.where(F.col("month").isin(changed)), patients)
        made = months.join(made, "month", "left").join(digests, "month", "left")
        made = made.withColumn("total_encounters", F.coalesce("total_encounters", F.lit(0)))
        made.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    return changed


def _later(month: Column, months: Column) -> Column:
    return F.date_format(F.add_months(F.to_date(month, "yyyy-MM"), months), "yyyy-MM")


def rolling_kpis(summaries: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Figures of each payer type for the periods of `spans` months that end with a month of the data.

    Encounters and the readmission percent are exact, distinct patients and the 90th cost
    percentile estimates; a percentile is one of the costs.
    """
    ends = summaries.select(F.col("month").alias("last_month")).distinct()
    periods = F.explode(F.array(*map(F.lit, spans))).alias("months")
    parts = summaries.select("*", periods).withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("months") - 1)))
    parts = parts.withColumn("last_month", _later(F.col("month"), F.col("ahead"))).join(ends, "last_month")
    merged = parts.groupBy("payer_type", "last_month", "months").agg(
        F.sum("total_encounters").alias("total_encounters"), F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("unique_patients_approx"),
        F.sum("readmissions").alias("readmissions"), F.sum("known_flags").alias("known_flags"), F.sum("costs").alias("costs"),
        F.kll_merge_agg_bigint("cost_cents").alias("cost_cents"),
    )
    p90 = F.when(F.col("costs") > 0, (F.kll_sketch_get_quantile_bigint("cost_cents", F.lit(0.9)) / 100).cast(CENTS))
    rate = exact_ratio(F.col("readmissions"), F.col("known_flags"), 2, factor=100, dtype=T.DecimalType(5, 2))
    return merged.select(
        "payer_type", "last_month", "months", "total_encounters", "unique_patients_approx", rate.alias("readmission_rate_pct"), p90.alias("cost_p90_approx")
    )
