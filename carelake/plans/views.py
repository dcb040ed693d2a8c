"""Publishing the warehouse to SQL users.

The four stored tables and the four analytical views are registered as
temporary views, so `spark.sql("SELECT ... FROM vw_denial_trend")` works
for analysts and dashboards.  Views stay lazy: each query of a view plans
the underlying DataFrame function afresh, with filters pushed into it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.breakdowns import engagement_by_payer, readmission_by_dept
from carelake.operators.monthly import denial_trend
from carelake.operators.percentile import high_cost_encounters


def analytical_views(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four vw_* views over the stored tables."""
    return {
        "vw_denial_trend": denial_trend(tables["kpi_monthly_summary"]),
        "vw_readmission_by_dept": readmission_by_dept(tables["fact_encounters"]),
        "vw_engagement_by_payer": engagement_by_payer(tables["fact_encounters"], tables["dim_patients"]),
        "vw_high_cost_encounters": high_cost_encounters(tables["fact_encounters"], tables["dim_patients"]),
    }


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Register tables and views by name; returns name -> kind."""
    kinds = {}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        kinds[name] = "table"
    for name, df in analytical_views(tables).items():
        df.createOrReplaceTempView(name)
        kinds[name] = "view"
    return kinds


def publish_views(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Register everything and report name, kind and the rows a full query returns."""
    kinds = register_views(spark, tables)
    frames = [
        spark.sql(f"SELECT '{name}' AS name, '{kind}' AS kind, COUNT(*) AS row_count FROM {name}")
        for name, kind in kinds.items()
    ]
    return reduce(DataFrame.unionByName, frames).select("name", "kind", F.col("row_count").cast("bigint"))
