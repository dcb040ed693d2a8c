"""Hand-worked results with unknown flags, missing ids and unknown patients.

Encounters E1 and E2 are one patient's, E3 and E4 another's with an unknown flag and cost, E5
has no patient and E6 one that isn't in the extract.
"""

from decimal import Decimal

import pytest

from carelake.operators import  monthly, patients, quality, stays, transforms, trends
from fixtures import D, M, raw_claims, raw_encounters, raw_patients, rows

PEOPLE = [("P1", 40, "Male", "CHF", "Medicare", D(2022, 1, 1)), ("P2", None, "Female", None, None, D(2022, 1, 1)), ("P3", 131, None, "None", "Medicare", None)]
STAYS = [
    ("E1", "P1", D(2023, 1, 1), 7, True, "Home", "Oncology", M("100.00")),
    ("E2", "P1", D(2023, 1, 9), 6, False, "Home", "Oncology", M("300.00")),
    ("E3", "P2", D(2023, 2, 1), 0, None, "Home", None, None),
    ("E4", "P2", D(2023, 3, 3), -1, None, None, "Oncology", M("20.00")),
    ("E5", None, D(2023, 2, 2), 3, True, "Home", "Emergency", M("10.00")),
    ("E6", "P9", None, None, False, "Home", "Emergency", M("30.00")),
    ("E1", "P1", D(2023, 5, 1), 1, False, "Home", "Oncology", M("999.00")),
]
BILLS = [
    ("C1", "P1", "Lab", M("100.00"), M("80.00"), True, D(2023, 1, 1), "I10"),
    ("C2", "P1", "Lab", M("50.00"), M("0.00"), False, D(2023, 1, 2), "I10"),
    ("C3", "P2", "ER", M("10.00"), None, None, None, "I10"),
    (None, "P9", None, None, M("5.00"), False, D(2023, 2, 1), None),
]


@pytest.fixture(scope="module")
def tables(spark):
    made = {
        "dim_patients": transforms.transform_patients(raw_patients(spark, PEOPLE)), "fact_claims": transforms.transform_claims(raw_claims(spark, BILLS)),
        "fact_encounters": transforms.transform_encounters(raw_encounters(spark, STAYS)),
    }
    made["kpi_monthly_summary"] = monthly.monthly_summary(made["fact_claims"], made["fact_encounters"])
    return {name: df.cache() for name, df in made.items()}


def test_transforms(tables):
    assert sorted(rows(tables["fact_encounters"].select("encounter_id", "admit_date", "month", "high_los")), key=str) == [
        ("E1", D(2023, 1, 1), "2023-01", True), ("E2", D(2023, 1, 9), "2023-01", False), ("E3", D(2023, 2, 1), "2023-02", False),
        ("E4", D(2023, 3, 3), "2023-03", False), ("E5", D(2023, 2, 2), "2023-02", False), ("E6", None, None, None),
    ]
    net = {r.claim_id: (r.net_amount, r.denial_rate) for r in tables["fact_claims"].collect()}
    assert {k: net[k][0] for k in net} == {"C1": M("80.00"), "C2": M("0.00"), "C3": None, None: M("5.00")}
    assert (net["C1"][1], net["C2"][1]) == (0, 1)


def test_checks(tables):
    assert {r.table_name: r.row_count for r in quality.table_row_counts(tables).collect()} == {"dim_patients": 3, "fact_claims": 4, "fact_encounters": 6, "kpi_monthly_summary": 3}
    keys = {(r.table_name, r.rule): r.violations for r in quality.check_primary_keys(tables).collect()}
    assert {k: n for k, n in keys.items() if n} == {("fact_claims", "not_null"): 1}
    missing = {(r.table_name, r.column_name): r.violations for r in quality.check_not_null(tables).collect()}
    assert {k: n for k, n in missing.items() if n} == {
        ("dim_patients", "age"): 1, ("dim_patients", "gender"): 1, ("fact_claims", "claim_type"): 1, ("fact_claims", "claim_amount"): 1,
        ("fact_claims", "claim_date"): 1, ("fact_encounters", "admit_date"): 1, ("fact_encounters", "length_of_stay"): 1,
    }


def test_trends_and_profiles(spark, tables):
    by_type = {(r.claim_type, r.month): r[2:] for r in trends.denial_by_claim_type(tables["fact_claims"]).collect()}
    assert by_type["Lab", "2023-01"] == (2, 1, M("50.00"), M("150.00"), M("80.00"), M("70.00"))
    assert by_type[None, "2023-02"] == (0, 1, None, M("0.00"), M("5.00"), M("-5.00"))
    by_payer = {(r.payer_type, r.month): r[2:] for r in trends.readmission_by_payer_month(tables["fact_encounters"], tables["dim_patients"]).collect()}
    assert by_payer == {("Medicare", "2023-01"): (2, 1, M("50.00")), (None, "2023-02"): (1, 0, None), (None, "2023-03"): (1, 0, None)}
    use = {r.patient_id: r for r in patients.patient_utilization(tables["dim_patients"], tables["fact_claims"], tables["fact_encounters"]).collect()}
    assert set(use) == {"P1", "P2", "P3"} and (use["P1"].total_claims, use["P1"].total_encounters, use["P3"].total_claims) == (2, 2, 0)
    lags = trends.claims_lag_profile(raw_claims(spark, BILLS)).collect()
    assert {(r.month, r.claims) for r in lags} == {("2023-01", 1), ("2023-02", 1)} and max(r.cumulative_share for r in lags) == 1


def test_episodes_join_stays_through_others(spark):
    def stay(n, day, days, cost="1.00", patient="P1"):
        return (f"E{n}", patient, day, days, None, None, None, cost and M(cost))

    raw = raw_encounters(spark, [
        stay(1, D(2023, 1, 1), 60), stay(2, D(2023, 1, 5), 1), stay(3, D(2023, 4, 1), 0, None), stay(4, D(2023, 5, 2), 2, None), stay(5, D(2023, 5, 2), 0, None),
        stay(6, D(2023, 1, 1), -1), stay(7, D(2023, 1, 1), 1, patient=None), stay(8, None, 1),
    ])
    assert sorted(rows(stays.care_episodes(transforms.transform_encounters(raw)))) == [
        ("P1", D(2023, 1, 1), D(2023, 4, 1), 3, 61, M("2.00")), ("P1", D(2023, 5, 2), D(2023, 5, 4), 2, 2, M("0.00")),
    ]


def test_only_links_within_a_patient_count(spark, tables):
    links = spark.createDataFrame([
        ("C1", "E1", 1), ("C1", "E2", 2), ("C2", None, 3), ("C2", "E1", 4), ("C3", "E1", 5), ("C9", "E1", 6),
    ], "claim_id string, encounter_id string, ingest_seq long")
    billed = stays.billed_stays(links, tables["fact_claims"], tables["fact_encounters"])
    assert {r.claim_id: r.usable for r in billed.collect()} == {"C1": True, "C2": False, "C3": False, "C9": False}
    got = {r.encounter_id: r[4:] for r in stays.stay_costs(tables["fact_encounters"], billed).collect()}
    assert got["E1"] == (1, 0, M("100.00"), M("80.00"), M("-20.00")) and got["E3"] == (0, 0, Decimal(0), Decimal(0), None) and len(got) == 6
