"""The whole corpus pipeline over a small folder."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from carelake.llm import decontamination, quality, simhash


def test_packed_documents_passed_every_stage(spark, data_root):
    folder = str(data_root / "sf0.001")
    packed = corpus_pipeline.run(spark, folder).collect()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = simhash.keep_one_each(quality.keep_good(docs))
    kept = decontamination.drop_contaminated(kept, spark.read.parquet(f"{folder}/benchmark.parquet"))
    allowed = {r.doc_id for r in kept.select("doc_id").collect()}
    assert packed and {d for r in packed for d in r.doc_ids} <= allowed < {r.doc_id for r in docs.select("doc_id").collect()}
    assert len({len(np.frombuffer(r.input_ids, "<u2")) for r in packed}) == 1
