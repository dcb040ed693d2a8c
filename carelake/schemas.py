"""Declared schemas, keys and constraints of the hospital analytics warehouse.

Everything a job needs to know about a table's shape lives here as data: the
typed layout of the three raw extracts, the four stored tables, their keys,
the declared text lengths, the required columns, the value ranges and the
column defaults.  Readers always apply these types; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_TOTAL = T.DecimalType(22, 2)

PATIENTS_RAW = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("primary_condition", T.StringType()),
        T.StructField("payer_type", T.StringType()),
        T.StructField("enrollment_date", T.DateType()),
        T.StructField("ingest_seq", T.LongType()),
    ]
)

CLAIMS_RAW = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("claim_type", T.StringType()),
        T.StructField("claim_amount", MONEY),
        T.StructField("approved_amount", MONEY),
        T.StructField("approved", T.BooleanType()),
        T.StructField("claim_date", T.DateType()),
        T.StructField("diagnosis_code", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ingest_seq", T.LongType()),
    ]
)

ENCOUNTERS_RAW = T.StructType(
    [
        T.StructField("encounter_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("admit_date", T.DateType()),
        T.StructField("length_of_stay", T.IntegerType()),
        T.StructField("readmitted_30d", T.BooleanType()),
        T.StructField("discharge_disposition", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("cost_per_encounter", MONEY),
        T.StructField("ingest_seq", T.LongType()),
    ]
)

CLAIM_STAYS_RAW = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("encounter_id", T.StringType()),
        T.StructField("ingest_seq", T.LongType()),
    ]
)

DIM_PATIENTS = T.StructType(
    [f for f in PATIENTS_RAW.fields if f.name != "ingest_seq"]
    + [
        T.StructField("age_group", T.StringType()),
        T.StructField("is_chronic", T.BooleanType()),
    ]
)

FACT_CLAIMS = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("claim_type", T.StringType()),
        T.StructField("claim_amount", MONEY),
        T.StructField("approved_amount", MONEY),
        T.StructField("approved", T.BooleanType()),
        T.StructField("claim_date", T.DateType()),
        T.StructField("month", T.StringType()),
        T.StructField("diagnosis_code", T.StringType()),
        T.StructField("denial_rate", T.ShortType()),
        T.StructField("net_amount", MONEY),
    ]
)

FACT_ENCOUNTERS = T.StructType(
    [f for f in ENCOUNTERS_RAW.fields if f.name != "ingest_seq"]
    + [
        T.StructField("month", T.StringType()),
        T.StructField("high_los", T.BooleanType()),
    ]
)

KPI_MONTHLY_SUMMARY = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("total_claims", T.LongType()),
        T.StructField("total_billed", MONEY_TOTAL),
        T.StructField("total_approved", MONEY_TOTAL),
        T.StructField("denial_count", T.LongType()),
        T.StructField("total_encounters", T.LongType()),
        T.StructField("avg_los", T.DecimalType(12, 2)),
        T.StructField("readmission_count", T.LongType()),
        T.StructField("avg_cost_per_encounter", T.DecimalType(12, 2)),
        T.StructField("readmission_rate", T.DecimalType(6, 4)),
        T.StructField("denial_rate_pct", T.DecimalType(6, 4)),
    ]
)

# Raw extract name -> (declared schema, business key).
RAW_TABLES = {
    "patients_raw": (PATIENTS_RAW, "patient_id"),
    "claims_raw": (CLAIMS_RAW, "claim_id"),
    "encounters_raw": (ENCOUNTERS_RAW, "encounter_id"),
}

# Stored table name -> declared schema, in load order.
STORED_SCHEMAS = {
    "dim_patients": DIM_PATIENTS,
    "fact_claims": FACT_CLAIMS,
    "fact_encounters": FACT_ENCOUNTERS,
    "kpi_monthly_summary": KPI_MONTHLY_SUMMARY,
}

# Declared primary key of each stored table.
PRIMARY_KEYS = {
    "dim_patients": "patient_id",
    "fact_claims": "claim_id",
    "fact_encounters": "encounter_id",
    "kpi_monthly_summary": "month",
}

# Columns declared NOT NULL in the warehouse DDL (keys aside).
NOT_NULL_COLUMNS = [
    ("dim_patients", "age"),
    ("dim_patients", "gender"),
    ("fact_claims", "claim_type"),
    ("fact_claims", "claim_amount"),
    ("fact_claims", "claim_date"),
    ("fact_encounters", "admit_date"),
    ("fact_encounters", "length_of_stay"),
]

# Declared value ranges: (table, column, rule label, low, high); None is open.
RANGE_RULES = [
    ("dim_patients", "age", "between 0 and 130", 0, 130),
    ("fact_encounters", "length_of_stay", ">= 0", 0, None),
]

# Declared VARCHAR(n) lengths of the three base tables, in table order.
TEXT_LENGTHS = [
    ("dim_patients", "patient_id", 10),
    ("dim_patients", "gender", 10),
    ("dim_patients", "primary_condition", 50),
    ("dim_patients", "payer_type", 30),
    ("dim_patients", "age_group", 10),
    ("fact_claims", "claim_id", 12),
    ("fact_claims", "patient_id", 10),
    ("fact_claims", "claim_type", 20),
    ("fact_claims", "month", 7),
    ("fact_claims", "diagnosis_code", 10),
    ("fact_encounters", "encounter_id", 12),
    ("fact_encounters", "patient_id", 10),
    ("fact_encounters", "discharge_disposition", 20),
    ("fact_encounters", "department", 50),
    ("fact_encounters", "month", 7),
]

# Foreign keys: (fact table, column, referenced table).
FOREIGN_KEYS = [
    ("fact_claims", "patient_id", "dim_patients"),
    ("fact_encounters", "patient_id", "dim_patients"),
]

# Declared column defaults, supplied only when a column is absent.
COLUMN_DEFAULTS = {
    "dim_patients": {"is_chronic": (False, T.BooleanType())},
    "fact_claims": {
        "approved": (True, T.BooleanType()),
        "denial_rate": (0, T.ShortType()),
    },
    "fact_encounters": {
        "readmitted_30d": (False, T.BooleanType()),
        "high_los": (False, T.BooleanType()),
    },
    "kpi_monthly_summary": {},
}

# Audit column stamped on each stored table.
AUDIT_COLUMNS = {
    "dim_patients": "created_at",
    "fact_claims": "created_at",
    "fact_encounters": "created_at",
    "kpi_monthly_summary": "updated_at",
}
