"""Fact tables along a space-filling curve, for lookups by any one of several columns.

Month, patient and category of a row give a few bits each, which are interleaved to a
position on a Z-order curve. The first bits of the position name the folder that the row
is stored in. A lookup fixes the bits of the columns that it knows, wherever they stand, so
each column alone rules out most folders, and several together nearly all. Within a
folder rows are sorted by patient and day, and row groups that can't match are skipped.
"""

from __future__ import annotations

import math
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake import schemas

# Day, category and key of each fact table.
COLUMNS = {
    "fact_claims": ("claim_date", "claim_type", "claim_id"),
    "fact_encounters": ("admit_date", "department", "encounter_id"),
}
# What each bit of a position is taken from: patient, month or category.
CURVE = "pmcpmcpmcpmppppp"
# Rows that a folder should hold at least.
FOLDER_ROWS = 1_000_000


def _month_number(day: date) -> int:
    return day.year * 12 + day.month


def _bits(number: Column, kind: str) -> Column:
    """As many of a number's lowest bits, as text, as the curve takes of that kind."""
    size = CURVE.count(kind)
    return F.lpad(F.bin(F.pmod(number, F.lit(1 << size))), size, "0")


def _hashed(value: Column, kind: str) -> Column:
    return _bits(F.xxhash64(F.lit(kind), value), kind)


def _place(bits: dict[str, Column], length: int = len(CURVE)) -> Column:
    """The first `length` bits of a position; those of other kinds than in `bits` are '_'."""
    taken = [CURVE[:i].count(kind) + 1 for i, kind in enumerate(CURVE)]
    parts = [F.substring(bits[kind], n, 1) if kind in bits else F.lit("_") for kind, n in zip(CURVE[:length], taken, strict=False)]
    return F.concat(F.lit("z"), *parts)


def write_by_curve(facts: DataFrame, table: str, path: str, rows: int) -> str:
    """Store a fact table under `path`; `rows` is about how many it has, which gives the number of folders."""
    day, category, key = COLUMNS[table]
    length = min(len(CURVE), max(6, math.ceil(math.log2(max(rows, 1) / FOLDER_ROWS))))
    month = F.coalesce(F.year(day) * 12 + F.month(day), F.lit(0))
    place = _place({"p": _hashed(F.col("patient_id"), "p"), "m": _bits(month, "m"), "c": _hashed(F.col(category), "c")}, length)
    order = ["place", "patient_id", day, category, key]
    parts = max(8, math.ceil(rows / FOLDER_ROWS))
    (
        facts.withColumn("place", place)
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("parquet.bloom.filter.enabled#patient_id", "true")
        .partitionBy("place")
        .parquet(path)
    )
    return path


def find(
    spark: SparkSession, table: str, path: str, patient_id: str | None = None, days: tuple[date, date] | None = None, category: str | None = None
) -> DataFrame:
    """Rows of a stored fact table with that patient, between those days (both included) and of that category.

    What is None isn't asked for. Only folders whose place on the curve can hold such rows are read.
    """
    day, kind, _ = COLUMNS[table]
    declared = schemas.STORED_SCHEMAS[table]
    rows = spark.read.schema(T.StructType([*declared.fields, T.StructField("place", T.StringType())])).parquet(path)

    def holds(bits: Column, letter: str) -> Column:
        return F.like(F.col("place"), F.left(_place({letter: bits}), F.length("place")))

    if patient_id is not None:
        rows = rows.where((F.col("patient_id") == patient_id) & holds(_hashed(F.lit(patient_id), "p"), "p"))
    if category is not None:
        rows = rows.where((F.col(kind) == category) & holds(_hashed(F.lit(category), "c"), "c"))
    if days is not None:
        first, last = map(_month_number, days)
        months = range(first, min(last + 1, first + (1 << CURVE.count("m"))))  # after so many, places repeat
        wanted = reduce(Column.__or__, [holds(_bits(F.lit(n), "m"), "m") for n in months], F.lit(False))
        rows = rows.where(F.col(day).between(*map(F.lit, days)) & wanted)
    return rows.select(*declared.names)
