"""Constraint jobs that store their results.

`store_validation` keeps one pass-or-fail row per declared rule as a
validation table.  `load_with_quarantine` enforces the rules at load: rows
that break any rule are set aside in a folder of their own with the rules
they break, apart from the clean rows of the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake import schemas
from carelake.operators.quality import tag_violations, validate_warehouse


def store_validation(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the validation result to `path` and return it read back."""
    spark = next(iter(tables.values())).sparkSession
    validate_warehouse(tables).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_with_quarantine(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Store the base tables under `root/<table>`; return the rows that break rules, with those rules.

    Every row is written once: to the folder `valid=true`, which is the warehouse table
    that `valid_rows` reads, or to `valid=false`, its quarantine.
    """
    spark = next(iter(tables.values())).sparkSession
    broken = []
    for name, tagged in tag_violations(tables).items():
        split = tagged.withColumn("valid", F.size("rules") == 0)
        split.write.mode("overwrite").partitionBy("valid").parquet(f"{root}/{name}")
        invalid = spark.read.schema(split.schema).parquet(f"{root}/{name}").where("not valid")
        broken.append(invalid.select(F.lit(name).alias("table_name"), F.col(schemas.PRIMARY_KEYS[name]).alias("record_key"), "rules"))
    return reduce(DataFrame.unionByName, broken)


def valid_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of a base table stored by `load_with_quarantine` that break no rule."""
    declared = schemas.STORED_SCHEMAS[name]
    stored = spark.read.schema(T.StructType([*declared.fields, T.StructField("valid", T.BooleanType())])).parquet(f"{root}/{name}")
    return stored.where("valid").select(*declared.names)
