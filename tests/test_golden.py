"""Hand-worked results on the small fixture."""

from decimal import Decimal as M

import pytest

from carelake import queries
from carelake.operators import  monthly, percentile, quality, transforms
from fixtures import raw_claims, raw_encounters, raw_patients, rows


@pytest.fixture(scope="module")
def tables(spark):
    p = transforms.transform_patients(raw_patients(spark))
    c = transforms.transform_claims(raw_claims(spark))
    e = transforms.transform_encounters(raw_encounters(spark))
    return {"dim_patients": p, "fact_claims": c, "fact_encounters": e, "kpi_monthly_summary": monthly.monthly_summary(c, e)}


def test_patient_dimension_keeps_first_arrival(tables):
    got = {r.patient_id: (r.age, r.age_group, r.is_chronic) for r in tables["dim_patients"].collect()}
    assert got == {
        "P00001": (30, "18-30", True),
        "P00002": (31, "31-45", False),
        "P00003": (75, "61-75", True),
        "P00004": (76, "75+", False),
    }


def test_claim_re_send_is_discarded(tables):
    first = tables["fact_claims"].where("claim_id = 'CLM000001'").collect()
    assert len(first) == 1 and first[0].claim_amount == M("1000.00") and first[0].denial_rate == 0


def test_monthly_summary(tables):
    got = rows(tables["kpi_monthly_summary"])
    assert got == [
        ("2023-01", 2, M("1200.00"), M("800.00"), 1, 2, M("4.50"), 1, M("2500.00"), M("0.5000"), M("0.5000")),
        ("2023-02", 2, M("350.00"), M("270.00"), 1, 0, M("0.00"), 0, M("0.00"), None, M("0.5000")),
        ("2023-03", 0, M("0.00"), M("0.00"), 0, 2, M("4.50"), 0, M("1500.00"), M("0.0000"), None),
    ]


def test_denial_trend_and_rolling_mean(tables):
    trend = rows(monthly.denial_trend(tables["kpi_monthly_summary"]).select("denial_rate_pct", "revenue_gap"))
    assert trend == [(M("50.00"), M("400.00")), (M("50.00"), M("80.00")), (None, M("0.00"))]
    roll = [r.rolling_avg_los for r in monthly.rolling_avg_los(tables["kpi_monthly_summary"]).collect()]
    assert roll == [M("4.50"), M("2.25"), M("3.00")]


def test_percentile_and_high_cost(tables):
    p = percentile.cost_percentile(tables["fact_encounters"]).first().cost_p90
    assert p == pytest.approx(3550.0)
    high = rows(percentile.high_cost_encounters(tables["fact_encounters"], tables["dim_patients"]).select("encounter_id"))
    assert high == [("ENC000001",)]


def test_quality_on_fixture(spark, tables):
    base = {k: tables[k] for k in ("dim_patients", "fact_claims", "fact_encounters")}
    nulls = rows(quality.null_profile(base))
    assert sorted(nulls) == [("dim_patients", "payer_type", 1), ("dim_patients", "primary_condition", 1)]
    raw = {"patients_raw": raw_patients(spark), "claims_raw": raw_claims(spark), "encounters_raw": raw_encounters(spark)}
    assert sorted(rows(quality.duplicate_counts(raw))) == [("claims_raw", 1), ("encounters_raw", 0), ("patients_raw", 1)]
    fk = {r.table_name: r.violations for r in quality.check_foreign_keys(tables).collect()}
    assert fk == {"fact_claims": 1, "fact_encounters": 0}
    orphans = rows(quality.orphan_facts(tables))
    assert orphans == [("fact_claims", "CLM000004", "P00099")]
