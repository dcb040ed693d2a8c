"""Facts stored along the curve: every lookup finds its rows and opens few files."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from carelake.plans.warehouse import Warehouse
from carelake.sources import curve

SPRING = (date(2023, 4, 1), date(2023, 4, 30))


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    wh, root = Warehouse(spark, sf001), str(tmp_path_factory.mktemp("curve"))
    yield {name: (getattr(wh, name).cache(), curve.write_by_curve(getattr(wh, name), name, f"{root}/{name}", 10**9)) for name in curve.COLUMNS}
    for name in curve.COLUMNS:
        getattr(wh, name).unpersist()


@pytest.mark.parametrize("table", curve.COLUMNS)
@pytest.mark.parametrize("asked", [{"patient_id": "P000000001"}, {"days": SPRING}, {"category": "Outpatient"}, {"patient_id": "P000000001", "days": SPRING}, {}])
def test_lookup_reads_few_files(spark, stored, table, asked):
    facts, path = stored[table]
    if table == "fact_encounters" and "category" in asked:
        asked = {"category": "Cardiology"}
    day, kind, key = curve.COLUMNS[table]
    expected = facts
    for name, value in asked.items():
        column = F.col({"patient_id": "patient_id", "days": day, "category": kind}[name])
        expected = expected.where(column.between(*value) if name == "days" else column == value)
    found = curve.find(spark, table, path, **asked)
    assert sorted(r[0] or "" for r in found.select(key).collect()) == sorted(r[0] or "" for r in expected.select(key).collect())
    assert found.schema == facts.schema
    if asked:
        assert 0 < _files_read(found) < len(spark.read.parquet(path).inputFiles()) / 2


def _files_read(found):
    """Files that the only scan of a query was given, by its own count."""
    plan = found._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return plan.collectLeaves().head().metrics().apply("numFiles").value()
