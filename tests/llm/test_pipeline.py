"""The corpus pipeline end to end, and on rows with gaps."""

from __future__ import annotations

import os

import corpus_pipeline as p


def test_run(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    before = {r.doc_id: r for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    rows = p.run(spark, data).collect()
    assert 0.3 * len(before) < len(rows) < len(before)
    assert all(r.round_trip and r.doc_id in before for r in rows)


def test_odd_tables(spark, data_root):
    data = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    for _, stage in p.STAGES[:-1]:
        out = stage(spark, docs, data)
        assert out.columns == docs.columns and out.dtypes == docs.dtypes
        docs = p.stored(out, "odd_rows")
        assert docs.count() > 0
    assert p.STAGES[-1][1](spark, docs, data).where("not round_trip").count() == 0
