"""Claims set against the hospital stays they were billed for."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelake.operators.stays import billed_stays, stay_costs


def store_stay_costs(links: DataFrame, claims: DataFrame, encounters: DataFrame, path: str) -> DataFrame:
    """Write the first link of every claim to `path`, in the folders `usable=true` and `usable=false`; return the costs of all stays.

    Links in the second folder name no such claim or stay, or one of another patient.
    """
    billed = billed_stays(links, claims, encounters)
    billed.write.mode("overwrite").partitionBy("usable").parquet(path)
    return stay_costs(encounters, links.sparkSession.read.schema(billed.schema).parquet(path))
