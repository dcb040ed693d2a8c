"""Permanent tables and views: same rows as the DataFrame jobs, for every later session, one version at a time."""

import pytest

from carelake.operators.quality import validate_warehouse
from carelake.plans import snapshots
from carelake.plans.deploy import deploy_warehouse
from carelake.plans.views import analytical_views
from carelake.plans.warehouse import Warehouse
from fixtures import ENCOUNTERS, M, rows, write_extracts

HIGH = "SELECT encounter_id FROM deployed.vw_high_cost_encounters"


@pytest.fixture()
def database(spark, scratch):
    spark.sql(f"CREATE DATABASE deployed LOCATION '{scratch}/names'")
    yield "deployed"
    spark.sql("DROP DATABASE deployed CASCADE")
    spark.sql("DROP DATABASE IF EXISTS deployed_versions CASCADE")


def dearer(spark, folder):
    """Extracts in which another encounter is the most expensive, and one is new."""
    changed = [e[:7] + (M("90000.00") if e[0] == "ENC000003" else e[7],) for e in ENCOUNTERS]
    return Warehouse(spark, write_extracts(spark, folder, encounters=[*changed, ("ENC000009", *changed[0][1:])]))


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_views_equal_the_jobs(spark, database, scratch, request, source):
    wh = Warehouse(spark, request.getfixturevalue(source))
    described = deploy_warehouse(wh, f"{scratch}/tables", database).collect()
    assert {r.kind for r in described} == {"table", "view"} and len({r.object_name for r in described}) == 8
    later = spark.newSession()
    for name, df in (analytical_views(wh.tables()) | wh.tables()).items():
        stored = later.table(f"{database}.{name}")
        types = [(f.name, f.dataType) for f in stored.schema.fields if f.name not in ("created_at", "updated_at")]
        assert types == [(f.name, f.dataType) for f in df.schema.fields], name
        assert sorted(rows(stored.select(df.columns)), key=str) == sorted(rows(df), key=str), name


def test_views_follow_later_loads(spark, database, scratch):
    folder = write_extracts(spark, f"{scratch}/first")
    first = deploy_warehouse(Warehouse(spark, folder), f"{scratch}/tables", database)
    counts = {(r.object_name, r.column_name): r.value_count for r in first.collect()}
    assert counts["dim_patients", "payer_type"] == 3 and counts["dim_patients", "created_at"] == 4
    assert rows(spark.sql(HIGH)) == [("ENC000001",)]
    deploy_warehouse(dearer(spark, f"{scratch}/next"), f"{scratch}/tables", database)
    assert rows(spark.sql(HIGH)) == [("ENC000003",)]


def test_payer_without_known_flags(spark, database, scratch):
    unknown = [e[:4] + (None if e[1] == "P00002" else e[4],) + e[5:] for e in ENCOUNTERS]
    wh = Warehouse(spark, write_extracts(spark, f"{scratch}/raw", encounters=unknown))
    deploy_warehouse(wh, f"{scratch}/tables", database)
    for view in (spark.table(f"{database}.vw_engagement_by_payer"), analytical_views(wh.tables())["vw_engagement_by_payer"]):
        assert {r.payer_type: r.total_readmissions for r in view.collect()} == {"Medicare": 1, "Commercial": None, None: 0}


def test_published_rows_and_violations(spark, database, scratch, odd):
    wh = Warehouse(spark, odd)
    made = {r.name: r for r in snapshots.publish_snapshot(wh, f"{scratch}/tables", database).collect()}
    expected = {}
    for r in validate_warehouse(wh.tables()).collect():
        expected[r.table_name] = expected.get(r.table_name, 0) + r.violations
    assert {n: r.violations for n, r in made.items() if r.kind == "table"} == expected and sum(expected.values()) > 0
    kept = spark.table("deployed_versions.violations").drop("version")
    assert sorted(rows(kept)) == sorted(rows(validate_warehouse(wh.tables()).drop("passed")))
    for name, df in (analytical_views(wh.tables()) | wh.tables()).items():
        assert made[name].row_count == df.count() and made[name].version == 1


@pytest.mark.parametrize("stop_before", ["fact_encounters", "violations", "ALTER VIEW"])
def test_stopped_load_changes_nothing(spark, database, scratch, monkeypatch, stop_before):
    wh = Warehouse(spark, write_extracts(spark, f"{scratch}/first"))
    snapshots.publish_snapshot(wh, f"{scratch}/tables", database)
    names = snapshots.published_names(database)
    before = {name: sorted(rows(spark.table(f"{database}.{name}")), key=str) for name in names}

    def stop(*args):
        raise KeyboardInterrupt

    insert, store = snapshots._insert, snapshots.store_version
    with monkeypatch.context() as patch:
        if stop_before == "ALTER VIEW":
            patch.setattr(snapshots, "store_version", lambda *args: (store(*args), stop()))
        else:
            patch.setattr(snapshots, "_insert", lambda *args: stop() if args[2] == stop_before else insert(*args))
        with pytest.raises(KeyboardInterrupt):
            snapshots.publish_snapshot(dearer(spark, f"{scratch}/next"), f"{scratch}/tables", database)
    assert {name: sorted(rows(spark.table(f"{database}.{name}")), key=str) for name in names} == before
    assert snapshots.stored_versions(spark, database)["fact_claims"] == {1, 2}

    made = snapshots.publish_snapshot(dearer(spark, f"{scratch}/next"), f"{scratch}/tables", database).collect()
    assert {r.version for r in made} == {3} and rows(spark.sql(HIGH)) == [("ENC000003",)]
    assert set(map(frozenset, snapshots.stored_versions(spark, database).values())) == {frozenset({1, 3})}
    snapshots.publish_snapshot(wh, f"{scratch}/tables", database)
    assert {name: sorted((r[:-1] for r in rows(spark.table(f"{database}.{name}"))), key=str) for name in ("dim_patients", "fact_claims")} == {
        name: sorted((r[:-1] for r in before[name]), key=str) for name in ("dim_patients", "fact_claims")
    }
    assert set(map(frozenset, snapshots.stored_versions(spark, database).values())) == {frozenset({3, 4})}

