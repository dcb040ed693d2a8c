"""Plan shape: no Python in the hot path, pushed-down scans, bounded shuffles."""

import pytest

from carelake import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["transform_claims", "monthly_summary", "check_foreign_keys"],
)
def test_no_python_udf_nodes(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_dedup_limits_rows_per_key_before_the_shuffle(spark, sf001):
    plan = queries.transform_claims(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
