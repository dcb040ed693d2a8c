"""Claim versions, readmissions from admissions, category texts and lookups, with hand-worked results."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.operators import categories, patients, transforms, versions
from carelake.plans import checks, clean, lookup
from carelake.plans.warehouse import Warehouse
from carelake.sources import layout
from fixtures import D, M, raw_claims, raw_encounters, rows, write_extracts


def _claim(approved, amount, day=D(2023, 1, 5), claim_id="C1"):
    return (claim_id, "P1", "Lab", M("100.00"), amount, approved, day, None)


def test_a_value_that_returns_is_a_new_version(spark):
    raw = raw_claims(spark, [
        _claim(False, M("0.00")), _claim(False, M("0.00")), _claim(True, M("90.00")), _claim(False, M("0.00")), _claim(None, None, claim_id=None),
    ])
    got = versions.claims_history(raw.unionByName(raw)).orderBy("version").collect()
    assert [(r.version, r.approved, r.is_current) for r in got] == [(1, False, False), (2, True, False), (3, False, True)]
    assert [r.valid_to for r in got] == [got[1].valid_from, got[2].valid_from, None]


def test_restatement_counts_in_the_month_of_the_first_row(spark):
    raw = raw_claims(spark, [
        _claim(False, M("0.00")), _claim(True, M("90.00"), D(2023, 2, 5)), _claim(True, M("50.00"), claim_id="C2"), _claim(False, None, claim_id="C2"),
        _claim(True, M("7.00"), None, "C3"),
    ])
    assert rows(versions.claims_restatement(raw)) == [("2023-01", 2, 1, 1, 1, 1, M("50.00"), M("90.00"), M("40.00"))]


def test_next_admission_is_later_and_not_before_discharge(spark):
    def stay(n, day, days, flag=False, patient="P1"):
        return (f"E{n}", patient, day, days, flag, "Home", "Oncology", M("1.00"))

    raw = raw_encounters(spark, [
        stay(1, D(2023, 1, 1), 10, True), stay(2, D(2023, 1, 5), 0), stay(3, D(2023, 1, 11), 1), stay(4, D(2023, 2, 12), 2, None),
        stay(5, D(2023, 3, 1), -1), stay(6, D(2023, 1, 1), 1, True, None), stay(7, None, 1),
    ])
    got = {r[0]: r[5:] for r in rows(patients.readmission_audit(transforms.transform_encounters(raw)))}
    assert got == {
        "E1": (0, True, True), "E2": (6, True, False), "E3": (31, False, True), "E4": (15, True, None),
        "E5": (None, None, None), "E6": (None, None, None), "E7": (None, None, None),
    }


def test_standard_texts_ignore_case_and_outer_space_only(spark):
    texts = ["Self-Pay", " self-PAY \n", "Self Pay", "self-paу", "", " ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(categories.standard_text(F.col("t"), ["Medicare", "Self-Pay"])).collect()]
    assert got == ["Self-Pay", "Self-Pay", None, None, None, None, None]


def test_cleaning_keeps_other_texts_and_counts_every_text(spark, odd, scratch):
    tables = Warehouse(spark, odd).tables()
    found = clean.clean_categories(tables, scratch).collect()
    for name, columns in categories.STANDARD.items():
        stored = spark.read.parquet(f"{scratch}/{name}")
        assert stored.dtypes == tables[name].dtypes
        for column in columns:
            own = [r for r in found if (r.table_name, r.column_name) == (name, column)]
            assert sum(r.row_count for r in own) == tables[name].where(F.col(column).isNotNull()).count()
            assert {r.clean_value or r.raw_value for r in own} == {r[0] for r in stored.select(column).dropna().distinct().collect()}


def test_lookup_opens_only_the_months_asked_for(spark, scratch):
    wh = Warehouse(spark, write_extracts(spark, f"{scratch}/in"))
    for name in layout.LAYOUT:
        layout.write_partitioned(getattr(wh, name), name, f"{scratch}/{name}")
    found = lookup.lookup_facts(spark, scratch, dt.date(2023, 2, 1), dt.date(2023, 3, 3), "ER", "Cardiology")
    assert sorted(r[1] for r in rows(found)) == ["CLM000003", "ENC000003"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "PushedFilters: [IsNotNull(claim_date)" in plan


def test_load_sets_invalid_rows_apart_and_loses_none(spark, odd, scratch):
    tables = Warehouse(spark, odd).tables()
    broken = checks.load_with_quarantine(tables, scratch).groupBy("table_name").count()
    broken = {r.table_name: r["count"] for r in broken.collect()}
    assert broken
    for name in categories.STANDARD:
        valid = checks.valid_rows(spark, scratch, name)
        assert valid.dtypes == tables[name].dtypes
        assert valid.count() + broken.get(name, 0) == tables[name].count()
