"""The warehouse as permanent catalog objects: four typed tables and four views over them.

Temporary views end with their session; these objects stay in the catalog, so later
sessions and BI tools query them by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.snapshots import load_version, published_names
from carelake.plans.warehouse import Warehouse


def describe_columns(spark: SparkSession, database: str, name: str, kind: str) -> DataFrame:
    """One row per column of a table or view, with the number of its non-null values."""
    table = spark.table(f"{database}.{name}")
    columns = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count(F.col(f"`{field.name}`")).alias("value_count"),
        )
        for position, field in enumerate(table.schema.fields, 1)
    ]
    described = table.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))
    return described.select(F.lit(name).alias("object_name"), F.lit(kind).alias("kind"), "*")


def deploy_warehouse(warehouse: Warehouse, location: str, database: str | None = None) -> DataFrame:
    """Create what is absent, load a new version of the tables, define the views, and describe all columns.

    New tables store their files under `location`; tables that exist stay where they are.
    """
    spark = warehouse.spark
    database = database or spark.catalog.currentDatabase()
    load_version(warehouse, location, database)
    return reduce(DataFrame.unionByName, [describe_columns(spark, database, *item) for item in published_names(database).items()])
