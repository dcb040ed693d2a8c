"""Rolling figures against the facts of each period, and stored summaries after changes."""

import datetime as dt
from collections import defaultdict

import pytest

from carelake import queries
from carelake.operators import rolling
from carelake.plans.warehouse import Warehouse
from fixtures import ENCOUNTERS, M, PATIENTS, rows, write_extracts


def months_back(month, n):
    at = int(month[:4]) * 12 + int(month[5:]) - 1
    return {f"{(at - i) // 12}-{(at - i) % 12 + 1:02d}" for i in range(n)}


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_periods_against_the_facts(spark, request, source):
    folder = request.getfixturevalue(source)
    wh = Warehouse(spark, folder)
    payer = {r.patient_id: r.payer_type for r in wh.dim_patients.collect()}
    by_month = defaultdict(list)
    for r in wh.fact_encounters.collect():
        if r.month and r.patient_id in payer:
            by_month[r.month].append((payer[r.patient_id], r))
    got = {(r.payer_type, r.last_month, r.months): r for r in queries.rolling_kpis(spark, folder).collect()}
    expected = defaultdict(list)
    for last in by_month:
        for n in (1, 3, 12):
            for month in months_back(last, n) & set(by_month):
                for kind, r in by_month[month]:
                    expected[kind, last, n].append(r)
    assert set(got) == set(expected)
    for key, own in expected.items():
        r, costs, flags = got[key], sorted(x.cost_per_encounter for x in own if x.cost_per_encounter is not None), [x.readmitted_30d for x in own if x.readmitted_30d is not None]
        assert r.total_encounters == len(own)
        patients = len({x.patient_id for x in own})
        assert abs(r.unique_patients_approx - patients) <= 0.05 * patients
        assert (r.readmission_rate_pct is None) == (not flags)
        if flags:
            assert abs(float(r.readmission_rate_pct) - 100 * sum(flags) / len(flags)) <= 0.005001
        if costs:
            assert r.cost_p90_approx in costs
            assert sum(c < r.cost_p90_approx for c in costs) <= 0.91 * len(costs) and sum(c <= r.cost_p90_approx for c in costs) >= 0.89 * len(costs)
        else:
            assert r.cost_p90_approx is None


def test_changed_extract_updates_only_its_months(spark, scratch):
    def facts(name, **changed):
        wh = Warehouse(spark, write_extracts(spark, f"{scratch}/{name}", **changed))
        return wh.fact_encounters, wh.dim_patients

    def answers(summaries):
        return sorted(rows(rolling.rolling_kpis(summaries)), key=str)

    rolling.store_summaries(*facts("first"), f"{scratch}/store")
    assert rolling.refresh_summaries(*facts("first"), f"{scratch}/store") == []
    dearer = [(*e[:7], M("9.00")) if e[0] == "ENC000003" else e for e in ENCOUNTERS]
    moved = [(*e[:2], dt.date(2023, 5, 1), *e[3:]) if e[1] == "P00001" else e for e in ENCOUNTERS]
    payer = [(*p[:4], "Medicaid", p[5]) if p[0] == "P00002" else p for p in PATIENTS]
    for name, changed, months in (
        ("cost", {"encounters": dearer}, ["2023-03"]), ("payer", {"encounters": dearer, "patients": payer}, ["2023-03"]), ("moved", {"encounters": moved}, ["2023-01", "2023-03", "2023-05"]),
    ):
        assert rolling.refresh_summaries(*facts(name, **changed), f"{scratch}/store") == months
        whole = rolling.store_summaries(*facts(name, **changed), f"{scratch}/{name}-store")
        assert answers(rolling.read_summaries(spark, f"{scratch}/store")) == answers(whole)
