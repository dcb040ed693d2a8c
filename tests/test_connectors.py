"""Round trips and fallbacks of the readers and writers."""

import datetime as dt
import uuid
from decimal import Decimal as M

import pytest
from pyspark.sql import functions as F

from carelake import schemas
from carelake.operators import monthly, transforms
from carelake.sources import  layout
from carelake.sources.raw import SchemaMismatchError, read_typed
from fixtures import CLAIMS, raw_claims, raw_encounters, raw_patients, rows


def _tables(spark):
    p = transforms.transform_patients(raw_patients(spark))
    c = transforms.transform_claims(raw_claims(spark))
    e = transforms.transform_encounters(raw_encounters(spark))
    return {"dim_patients": p, "fact_claims": c, "fact_encounters": e, "kpi_monthly_summary": monthly.monthly_summary(c, e)}


def _derby():
    return f"jdbc:derby:memory:carelake_test_{uuid.uuid4().hex};create=true"


def test_ingest_fails_on_missing_column_or_type(spark, scratch):
    raw = raw_claims(spark)
    raw.drop("diagnosis_code").write.parquet(f"{scratch}/missing")
    raw.withColumn("claim_amount", F.col("claim_amount").cast("double")).write.parquet(f"{scratch}/typed")
    with pytest.raises(SchemaMismatchError):
        read_typed(spark, f"{scratch}/missing", schemas.CLAIMS_RAW)
    with pytest.raises(SchemaMismatchError):
        read_typed(spark, f"{scratch}/typed", schemas.CLAIMS_RAW)


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_ingest_checks_every_file(spark, scratch, fmt):
    raw = raw_claims(spark).coalesce(1)
    raw.write.format(fmt).save(f"{scratch}/feed")
    raw.write.format(fmt).mode("append").save(f"{scratch}/feed")
    assert read_typed(spark, f"{scratch}/feed", schemas.CLAIMS_RAW, fmt).count() == 2 * len(CLAIMS)
    raw.drop("diagnosis_code").write.format(fmt).mode("append").save(f"{scratch}/feed")
    with pytest.raises(SchemaMismatchError, match="missing column diagnosis_code"):
        read_typed(spark, f"{scratch}/feed", schemas.CLAIMS_RAW, fmt)


def test_partitioned_layout_prunes_months(spark, scratch):
    claims = transforms.transform_claims(raw_claims(spark, CLAIMS + [("CLM9", "P1", "Lab", M("1.00"), M("1.00"), True, None, "I10")]))
    path = layout.write_partitioned(claims, "fact_claims", f"{scratch}/fc")
    back = layout.read_partitioned(spark, "fact_claims", path)
    assert sorted(rows(back), key=str) == sorted(rows(claims), key=str)
    counts = {r.month: r.row_count for r in layout.partition_counts(spark, {"fact_claims": path}).collect()}
    assert counts == {"2023-01": 2, "2023-02": 2, None: 1}
    one_month = back.where(F.col("month") == "2023-01")
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2023-01" in plan.split("PartitionFilters: [")[1].split("]")[0], plan
    assert one_month.count() == 2


def test_create_tables_declares_typed_tables(spark, scratch):
    from carelake.sources.catalog import create_tables

    names = create_tables(spark, f"{scratch}/warehouse")
    try:
        assert names == list(schemas.STORED_SCHEMAS)
        claims = spark.table("fact_claims")
        declared = [(f.name, f.dataType) for f in schemas.FACT_CLAIMS.fields]
        assert [(f.name, f.dataType) for f in claims.schema.fields][:-1] == declared
        assert claims.schema.fields[-1].name == "created_at" and claims.count() == 0
        create_tables(spark, f"{scratch}/warehouse")
    finally:
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
