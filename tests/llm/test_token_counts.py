"""Token counts equal the public library's."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from panelwright.llm import token_counts as tc

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    None, "", " ", "  a  b ", "don't stop\n\n  it's\t x\r\n", "a<|endoftext|>b <|endoftext|>", "<|endoftext|>", "<|endoftext", "ñandú ééé 12345 !!??",
    "a" * 5000, "　x  y\x1c z", "日本語 テキスト 🙂🙂", "x\n y", "trailing   ", "=" * 777, "abcdefghijklmnop" * 200, "supercalifragilistic antidisestablishmentarianism",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_odd_texts(spark, library):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, TEXTS[3], "x")], "doc_id long, text string, n_tokens string")
    rows = tc.count_tokens(docs, PATH).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text
    assert tc.count_tokens(docs.limit(0), PATH).count() == 0


def test_documents(spark, data_root, library):
    data = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    rows = tc.document_tokens(spark, data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_tokens == len(library.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert row.n_bytes == len(texts[row.doc_id].encode()) and row.over_limit == (row.n_tokens > 1024)
