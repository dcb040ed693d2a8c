"""Every job with reference SQL equals that SQL, on a scale folder and on odd rows."""

import pytest

from carelake import queries
from carelake.reference_sql import reference_sql
from parity import compare

SQL = reference_sql()
NAMES = sorted(n for n in SQL if hasattr(queries, n))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    problems = compare(getattr(queries, name)(spark, sf001), sf001, SQL[name])
    assert not problems, problems


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    problems = compare(getattr(queries, name)(spark, odd), odd, SQL[name])
    assert not problems, problems
