"""Jobs that store data, and the sketch-based estimates, checked against exact answers."""

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from carelake import queries
from carelake.operators import percentile
from carelake.plans.warehouse import Warehouse
from fixtures import write_extracts


def _derby():
    return f"jdbc:derby:memory:carelake_jobs_{uuid.uuid4().hex};create=true"


def test_approx_percentile_within_rank_error(spark, sf001):
    enc = Warehouse(spark, sf001).fact_encounters
    v = percentile.approx_cost_percentile(enc).first().cost_p90_approx
    stats = enc.agg(
        F.count("cost_per_encounter").alias("n"),
        F.count_if(F.col("cost_per_encounter") < v).alias("below"),
        F.count_if(F.col("cost_per_encounter") <= v).alias("upto"),
    ).first()
    assert stats.below <= (0.9 + 0.001) * stats.n
    assert stats.upto >= (0.9 - 0.001) * stats.n


def test_publish_views_registers_names(spark, scratch):
    folder = write_extracts(spark, f"{scratch}/in")
    got = {r.name: (r.kind, r.row_count) for r in queries.publish_views(spark, folder).collect()}
    assert got["vw_high_cost_encounters"] == ("view", 1)
    assert got["dim_patients"] == ("table", 4)
    assert spark.sql("SELECT count(*) AS n FROM vw_readmission_by_dept").first().n == 2
