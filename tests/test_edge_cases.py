"""Edge cases of the derived columns, rounding, ties, checks and defaults."""

import datetime as dt
from decimal import Decimal as M

from pyspark.sql import functions as F

from carelake import schemas
from carelake.functions import age_group, exact_ratio
from carelake.operators import  monthly, percentile, quality, transforms
from fixtures import CLAIMS, ENCOUNTERS, PATIENTS, raw_claims, raw_encounters, raw_patients


def test_age_bands_are_right_closed(spark):
    ages = [0, 1, 45, 46, 60, 61, 120, 121, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r.g for r in df.select(age_group(F.col("age")).alias("g")).collect()]
    assert got == [None, "18-30", "31-45", "46-60", "46-60", "61-75", "75+", None, None]


def test_chronic_flag_is_exact(spark):
    base = PATIENTS[0]
    rows = [("P%05d" % i, 40, "Male", cond, "Medicare", base[5]) for i, cond in enumerate(["Diabetes", "diabetes", " COPD", None, "None", "CHF"])]
    got = [r.is_chronic for r in transforms.transform_patients(raw_patients(spark, rows)).orderBy("patient_id").collect()]
    assert got == [True, False, False, False, False, True]


def test_ratio_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 32)], "a long, b long")
    got = df.select(exact_ratio(F.col("a"), F.col("b"), 4).alias("r")).first().r
    assert got == M("0.0313")


def test_range_and_length_violations(spark):
    rows = [("P1", -1, "Male", "CHF", "Medicare", None), ("P2", 131, "Nonbinary x", "CHF", "Medicare", None), ("P3", None, "Male", None, None, None)]
    dim = transforms.transform_patients(raw_patients(spark, rows))
    enc = transforms.transform_encounters(raw_encounters(spark, [ENCOUNTERS[0][:3] + (-1,) + ENCOUNTERS[0][4:]]))
    tables = {"dim_patients": dim, "fact_encounters": enc, "fact_claims": transforms.transform_claims(raw_claims(spark))}
    ranges = {(r.table_name, r.column_name): r.violations for r in quality.check_ranges(tables).collect()}
    assert ranges == {("dim_patients", "age"): 2, ("fact_encounters", "length_of_stay"): 1}
    bounds = {(r.table_name, r.column_name): r.violations for r in quality.check_type_bounds(tables).collect()}
    assert bounds[("dim_patients", "gender")] == 1
    assert len(bounds) == 15


def test_defaults_supply_absent_columns_only(spark):
    claims = transforms.transform_claims(raw_claims(spark)).drop("approved", "denial_rate")
    as_of = dt.datetime(2024, 1, 1, 8, 30)
    out = quality.apply_defaults(claims, "fact_claims", as_of)
    assert out.columns == [f.name for f in schemas.FACT_CLAIMS.fields] + ["created_at"]
    assert {(r.approved, r.denial_rate, r.created_at) for r in out.collect()} == {(True, 0, as_of)}
    explicit = transforms.transform_claims(raw_claims(spark, [CLAIMS[0][:5] + (None,) + CLAIMS[0][6:]]))
    kept = quality.apply_defaults(explicit, "fact_claims", as_of).first()
    assert kept.approved is None and kept.denial_rate is None


def test_equal_costs_give_no_high_cost_rows(spark):
    rows = [e[:7] + (M("100.00"),) for e in ENCOUNTERS]
    enc = transforms.transform_encounters(raw_encounters(spark, rows))
    dim = transforms.transform_patients(raw_patients(spark))
    assert percentile.high_cost_encounters(enc, dim).count() == 0


def test_month_missing_from_both_facts_is_skipped_by_rolling_mean(spark):
    rows = [("ENC1", "P1", dt.date(2023, 1, 5), 2, False, "Home", "Oncology", M("1.00")),
            ("ENC2", "P1", dt.date(2023, 3, 5), 4, False, "Home", "Oncology", M("1.00"))]
    e = transforms.transform_encounters(raw_encounters(spark, rows))
    c = spark.createDataFrame([], schemas.FACT_CLAIMS)
    got = [(r.month, r.rolling_avg_los) for r in monthly.rolling_avg_los(monthly.monthly_summary(c, e)).collect()]
    assert got == [("2023-01", M("2.00")), ("2023-03", M("3.00"))]
