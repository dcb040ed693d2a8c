"""Reference SQL of the jobs whose result plain SQL can state.

Each `<job>.sql` file beside the job's module is a DuckDB query over the raw
extracts, registered as views named patients_raw, claims_raw and
encounters_raw.  The test suite runs them and compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent
SQL_DIRS = ("operators", "sources", "plans", "streaming")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every .sql file in the package."""
    out = {}
    for sub in SQL_DIRS:
        for path in sorted((PACKAGE_DIR / sub).glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
