"""Streaming loads in several batches: first arrival wins, restarts repeat nothing."""

import datetime as dt
from decimal import Decimal as M

from carelake import schemas
from carelake.operators import monthly, transforms
from carelake.streaming import ingest
from carelake.streaming import monthly as smonthly
from fixtures import raw_claims, raw_encounters, rows

# Made-up claim rows in arrival order: re-sends, an exact copy, a null id, a late row.
CLAIM_ROWS = [
    ("C1", "P1", "Lab", M("10.00"), M("10.00"), True, dt.date(2023, 1, 3), "I10"),
    ("C2", "P2", "ER", M("20.00"), M("0.00"), False, dt.date(2023, 1, 9), "E11.9"),
    (None, "P3", "Lab", M("5.00"), M("5.00"), True, dt.date(2023, 2, 1), "I10"),
    ("C1", "P1", "Lab", M("99.00"), M("0.00"), False, dt.date(2023, 3, 3), "I10"),
    ("C3", "P1", "Lab", M("30.00"), M("30.00"), True, dt.date(2022, 11, 30), "Z00.00"),
    (None, "P4", "ER", M("7.00"), M("7.00"), True, dt.date(2023, 2, 2), "I10"),
    ("C2", "P2", "ER", M("21.00"), M("21.00"), True, dt.date(2023, 1, 9), "E11.9"),
]
ENC_ROWS = [
    ("E1", "P1", dt.date(2023, 1, 2), 3, True, "Home", "Oncology", M("100.00")),
    ("E2", "P2", dt.date(2023, 2, 2), 8, False, "SNF", "Cardiology", M("200.00")),
    ("E1", "P1", dt.date(2023, 1, 2), 9, False, "Home", "Oncology", M("999.00")),
]


def _write_batches(df, folder, cuts):
    """Split rows by ingest_seq ranges into one file per future batch."""
    for i, (lo, hi) in enumerate(cuts):
        df.where(f"ingest_seq >= {lo} AND ingest_seq < {hi}").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def _stage(spark, scratch):
    claims, encs = raw_claims(spark, CLAIM_ROWS), raw_encounters(spark, ENC_ROWS)
    claims = claims.unionByName(claims.where("ingest_seq = 2"))  # exact re-delivered copy
    src_c, src_e = f"{scratch}/in/claims", f"{scratch}/in/encounters"
    _write_batches(claims, src_c, [(1, 3), (3, 5), (5, 100)])
    _write_batches(encs, src_e, [(1, 2), (2, 100)])
    return claims, encs, f"{src_c}/*", f"{src_e}/*"


def test_stream_ingest_equals_batch_transform(spark, scratch):
    claims, _, src_c, _ = _stage(spark, scratch)
    target, ckpt = f"{scratch}/fact_claims", f"{scratch}/ckpt"
    ingest.stream_ingest_claims(spark, src_c, target, ckpt, max_files=1).awaitTermination()
    got = ingest.read_stored(spark, target, schemas.FACT_CLAIMS)
    expected = transforms.transform_claims(claims)
    assert sorted(rows(got), key=str) == sorted(rows(expected), key=str)
    assert got.where("claim_id = 'C1'").first().claim_amount == M("10.00")
    # A restart on the same checkpoint processes nothing again.
    ingest.stream_ingest_claims(spark, src_c, target, ckpt, max_files=1).awaitTermination()
    assert ingest.read_stored(spark, target, schemas.FACT_CLAIMS).count() == expected.count()


def test_stream_monthly_summary_equals_batch_summary(spark, scratch):
    claims, encs, src_c, src_e = _stage(spark, scratch)
    got = smonthly.stream_monthly_summary(spark, src_c, src_e, f"{scratch}/summary", max_files=1)
    expected = monthly.monthly_summary(transforms.transform_claims(claims), transforms.transform_encounters(encs))
    assert rows(got) == rows(expected)
    assert "2022-11" in {r.month for r in got.collect()}
