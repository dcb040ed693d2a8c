"""Properties checked against brute force or by hand: percentile, dedup, lookups, rounding, CSV."""

import random
from decimal import Decimal as M

import numpy as np
import pytest
from pyspark.sql import functions as F
from carelake.functions.exact import exact_ratio
from carelake.operators.dedup import dedup_first
from carelake.operators.joins import lookup_join
from carelake.operators.percentile import BUCKET_BITS, exact_percentile


def _brute(values, q):
    xs = sorted(values)
    if not xs:
        return None
    h = q * (len(xs) - 1)
    lo, hi = int(np.floor(h)), int(np.ceil(h))
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_percentile_matches_sorting(spark, seed):
    rnd = random.Random(seed)
    # Spread values over many 2^20-cent buckets, with repeats and nulls.
    cents = [rnd.choice([rnd.randint(-5000, 5000), rnd.randint(0, 50 << BUCKET_BITS), 123456]) for _ in range(3000)]
    rows = [(M(c) / 100,) for c in cents] + [(None,)] * 7
    df = spark.createDataFrame(rows, "v decimal(12,2)").repartition(5)
    for q in (0.0, 0.1, 0.5, 0.9, 0.999, 1.0):
        got = exact_percentile(df, "v", q).first().value
        assert got == pytest.approx(_brute([c / 100 for c in cents], q), rel=1e-12, abs=1e-9)


def test_exact_percentile_single_and_empty(spark):
    one = spark.createDataFrame([(M("5.00"),), (None,)], "v decimal(12,2)")
    assert exact_percentile(one, "v", 0.9).first().value == 5.0
    none = spark.createDataFrame([(None,)], "v decimal(12,2)")
    assert exact_percentile(none, "v", 0.9).first().value is None


def test_dedup_keeps_smallest_sequence_with_null_key_group(spark):
    rows = [("a", 3, "late"), ("a", 1, "first"), (None, 5, "n2"), (None, 2, "n1"), ("b", 7, "only")]
    df = spark.createDataFrame(rows, "k string, ingest_seq long, v string").repartition(3)
    got = sorted((r.k or "", r.v) for r in dedup_first(df, "k").collect())
    assert got == [("", "n1"), ("a", "first"), ("b", "only")]


def test_lookup_with_one_dominant_patient_and_many_null_ids(spark):
    facts = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [("cold1", 1), ("orphan", 2)] + [(None, i) for i in range(100)], "patient_id string, n int"
    )
    dim = spark.createDataFrame([("hot", "A"), ("cold1", "B"), ("cold2", "C")], "patient_id string, payer string")
    found = lookup_join(facts, dim, "patient_id")
    plain = facts.join(dim, "patient_id", "left")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert lookup_join(facts, dim, "patient_id", "inner").count() == 301
    plan = found.hint("merge")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "_share" in plan


@pytest.mark.parametrize(
    ("part", "whole", "percent"),
    [(1_000, 20_000_001, "0.00"), (1_000, 20_000_000, "0.01"), (1_000, 19_999_999, "0.01"), (-1_000, 20_000_000, "-0.01"), (1, 3, "33.33"), (1, 0, None)],
)
def test_percent_is_rounded_once(spark, part, whole, percent):
    df = spark.createDataFrame([(part, whole)], "part long, whole long")
    got = df.select(exact_ratio(F.col("part"), F.col("whole"), 2, factor=100)).first()[0]
    assert got == (None if percent is None else M(percent))
