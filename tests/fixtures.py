"""Small hand-made extracts (values invented for the tests) and helpers to build them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carelake import schemas

D = dt.date
M = Decimal

# Rows in arrival order; ingest_seq is the position.
PATIENTS = [
    ("P00001", 30, "Male", "Diabetes", "Medicare", D(2022, 1, 1)),
    ("P00002", 31, "Female", "None", "Commercial", D(2022, 2, 1)),
    ("P00003", 75, "Other", "CHF", "Medicare", D(2022, 3, 1)),
    ("P00004", 76, "Female", None, None, D(2022, 4, 1)),
    ("P00001", 99, "Male", "COPD", "Medicaid", D(2022, 5, 1)),
]

CLAIMS = [
    ("CLM000001", "P00001", "Inpatient", M("1000.00"), M("800.00"), True, D(2023, 1, 5), "E11.9"),
    ("CLM000002", "P00002", "Lab", M("200.00"), M("0.00"), False, D(2023, 1, 31), "I10"),
    ("CLM000003", "P00003", "ER", M("300.00"), M("270.00"), True, D(2023, 2, 1), "I10"),
    ("CLM000004", "P00099", "Pharmacy", M("50.00"), M("0.00"), False, D(2023, 2, 10), "I10"),
    ("CLM000001", "P00001", "Inpatient", M("9999.00"), M("0.00"), False, D(2023, 3, 1), "E11.9"),
]

ENCOUNTERS = [
    ("ENC000001", "P00001", D(2023, 1, 2), 7, True, "Home", "Cardiology", M("4000.00")),
    ("ENC000002", "P00001", D(2023, 1, 20), 2, False, "SNF", "Cardiology", M("1000.00")),
    ("ENC000003", "P00002", D(2023, 3, 3), 6, False, "Home", "Cardiology", M("2500.00")),
    ("ENC000004", "P00004", D(2023, 3, 15), 3, False, "Rehab", "Oncology", M("500.00")),
]

RECEIVED = dt.datetime(2024, 2, 1, 0, 0, 0)


def raw_patients(spark, rows=PATIENTS):
    return spark.createDataFrame([r + (i,) for i, r in enumerate(rows, 1)], schemas.PATIENTS_RAW)


def raw_claims(spark, rows=CLAIMS):
    return spark.createDataFrame(
        [r + (RECEIVED + dt.timedelta(seconds=i), i) for i, r in enumerate(rows, 1)], schemas.CLAIMS_RAW
    )


def raw_encounters(spark, rows=ENCOUNTERS):
    return spark.createDataFrame([r + (i,) for i, r in enumerate(rows, 1)], schemas.ENCOUNTERS_RAW)


def write_extracts(spark, folder, patients=None, claims=None, encounters=None):
    """Write the three extracts as Parquet under `folder` (one file each)."""
    raw_patients(spark, patients or PATIENTS).coalesce(1).write.mode("overwrite").parquet(f"{folder}/patients_raw.parquet")
    raw_claims(spark, claims or CLAIMS).coalesce(1).write.mode("overwrite").parquet(f"{folder}/claims_raw.parquet")
    raw_encounters(spark, encounters or ENCOUNTERS).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/encounters_raw.parquet"
    )
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]
