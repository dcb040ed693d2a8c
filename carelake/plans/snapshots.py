"""The whole warehouse as numbered versions that readers change over to at once.

A load writes all tables as partitions of a new version beside the old ones. The names that
readers use are views of the version that one more view, `current`, names. Changing that
view is a single step in the catalog: before it every name shows the old version, after it
the new one, and a query over several names sees one of the two. A load that stops before
has changed nothing that readers see. Spark reads only the partition of the version.

Row rules are counted while the rows are written, so the extracts are read once for the
load and its checks; unique keys and foreign keys are checked on the stored keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake import schemas
from carelake.operators import quality
from carelake.operators.monthly import monthly_summary
from carelake.plans.view_sql import view_queries
from carelake.plans.warehouse import Warehouse
from carelake.sources.catalog import table_ddl

VIOLATIONS = "`check` string, table_name string, column_name string, rule string, violations bigint"
# Tables of a version: the warehouse's own, and how often each rule is broken.
STORED = (*schemas.STORED_SCHEMAS, "violations")


def _store(database: str) -> str:
    """The database that holds the versions of the tables of `database`."""
    return f"{database}_versions"


def _define(spark: SparkSession, view: str, query: str) -> None:
    """Create a view or change what it shows, which is one step for readers."""
    spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")
    spark.sql(f"ALTER VIEW {view} AS {query}")


def prepare(spark: SparkSession, database: str, location: str) -> None:
    """Create the versioned tables where absent, with their files under `location`, and define the readers' names."""
    store = _store(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {store} LOCATION '{location}'")
    for name in STORED:
        columns = VIOLATIONS if name == "violations" else table_ddl(name)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {store}.{name} ({columns}, version bigint) USING parquet PARTITIONED BY (version)")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {store}.current AS SELECT 0L AS version")
    for name in schemas.STORED_SCHEMAS:
        columns = ", ".join(c for c in spark.table(f"{store}.{name}").columns if c != "version")
        _define(spark, f"{database}.{name}", f"SELECT {columns} FROM {store}.{name} WHERE version = (SELECT version FROM {store}.current)")
    for name, query in view_queries(database).items():
        _define(spark, f"{database}.{name}", query)


def current_version(spark: SparkSession, database: str) -> int:
    """The version that readers see; 0 before the first load."""
    return spark.table(f"{_store(database)}.current").first().version


def stored_versions(spark: SparkSession, database: str) -> dict[str, set[int]]:
    """Versions that have rows, by table; those of stopped loads may lack some tables."""
    listed = {name: spark.sql(f"SHOW PARTITIONS {_store(database)}.{name}").collect() for name in STORED}
    return {name: {int(row.partition.removeprefix("version=")) for row in rows} for name, rows in listed.items()}


def _insert(spark: SparkSession, database: str, name: str, version: int, rows: DataFrame) -> None:
    """Store the rows of one table and version, in place of any that a stopped load left there."""
    spark.sql(f"INSERT OVERWRITE {_store(database)}.{name} PARTITION (version = {version}) SELECT * FROM {{rows}}", rows=rows)


def store_version(warehouse: Warehouse, database: str, version: int) -> None:
    """Write all tables of a version and how often each rule is broken in them."""
    spark = warehouse.spark

    def stored(name: str) -> DataFrame:
        return spark.table(f"{_store(database)}.{name}").where(F.col("version") == version)

    found = []
    for name in schemas.STORED_SCHEMAS:
        rows = monthly_summary(stored("fact_claims"), stored("fact_encounters")) if name == "kpi_monthly_summary" else getattr(warehouse, name)
        counts = Observation(f"{name} {version}")
        watched = rows.observe(counts, *quality.rule_counts(name))
        _insert(spark, database, name, version, watched.withColumn(schemas.AUDIT_COLUMNS[name], F.current_timestamp()))
        found += quality.named_counts(name, counts.get)
    tables = {name: stored(name) for name in schemas.STORED_SCHEMAS}
    keys = quality.check_primary_keys(tables).where("rule = 'unique'").withColumn("check", F.lit("check_primary_keys"))
    keys = keys.unionByName(quality.check_foreign_keys(tables).withColumn("check", F.lit("check_foreign_keys")))
    checked = spark.createDataFrame(found, VIOLATIONS)
    _insert(spark, database, "violations", version, checked.unionByName(keys).coalesce(1))


def remove_outdated(spark: SparkSession, database: str, keep: set[int]) -> None:
    """Drop all versions but those in `keep`, with what stopped loads left."""
    for name, versions in stored_versions(spark, database).items():
        for version in versions - keep:
            spark.sql(f"ALTER TABLE {_store(database)}.{name} DROP IF EXISTS PARTITION (version = {version})")


def load_version(warehouse: Warehouse, location: str, database: str) -> int:
    """Load the extracts as a new version, change readers over to it, and return its number.

    The version before stays until the next load, for queries that are still reading it.
    Loads into one database run one at a time.
    """
    spark = warehouse.spark
    prepare(spark, database, location)
    before = current_version(spark, database)
    version = 1 + max({before}.union(*stored_versions(spark, database).values()))
    store_version(warehouse, database, version)
    spark.sql(f"ALTER VIEW {_store(database)}.current AS SELECT {version}L AS version")
    remove_outdated(spark, database, {before, version})
    return version


def published_names(database: str) -> dict[str, str]:
    """The readers' names with their kind."""
    return dict.fromkeys(schemas.STORED_SCHEMAS, "table") | dict.fromkeys(view_queries(database), "view")


def publish_snapshot(warehouse: Warehouse, location: str, database: str | None = None) -> DataFrame:
    """Load a new version; for each name its kind, version, rows, and for tables how often rules are broken."""
    spark = warehouse.spark
    database = database or spark.catalog.currentDatabase()
    version = load_version(warehouse, location, database)
    rows = [
        spark.table(f"{database}.{name}").agg(F.count("*").alias("row_count")).select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count")
        for name, kind in published_names(database).items()
    ]
    broken = spark.table(f"{_store(database)}.violations").where(F.col("version") == version)
    broken = broken.groupBy(F.col("table_name").alias("name")).agg(F.sum("violations").alias("violations"))
    counted = reduce(DataFrame.unionByName, rows).join(broken, "name", "left")
    return counted.select("name", "kind", F.lit(version).cast("bigint").alias("version"), "row_count", "violations")
