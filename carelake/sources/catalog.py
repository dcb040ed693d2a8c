"""Typed warehouse tables in the Spark catalog.

`create_tables` declares the four stored tables (with their audit columns)
as Parquet tables at a location, if they do not exist yet, so loads can
append to or overwrite a fixed, typed layout instead of an inferred one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from carelake import schemas


def table_ddl(name: str) -> str:
    """Column list of a stored table, audit column included, as SQL DDL."""
    fields = list(schemas.STORED_SCHEMAS[name].fields)
    fields.append(T.StructField(schemas.AUDIT_COLUMNS[name], T.TimestampType()))
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def create_tables(spark: SparkSession, location: str, database: str | None = None) -> list[str]:
    """CREATE TABLE IF NOT EXISTS for the four stored tables under `location`; returns their names."""
    names = []
    for name in schemas.STORED_SCHEMAS:
        qualified = f"{database}.{name}" if database else name
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({table_ddl(name)}) "
            f"USING parquet LOCATION '{location.rstrip('/')}/{name}'"
        )
        names.append(qualified)
    return names
