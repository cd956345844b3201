"""Byte-pair encoding equals the public library's, word table or not."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import tiktoken

from panelwright.llm import byte_pairs as bp
from panelwright.llm.common import slices

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TEXTS = [
    None, "", " ", "  a  b ", "don't stop\n\n  it's\t x\r\n", "ééé ñandú 12345 !!??", "a" * 3000, "　x  y\x1c z",
    "one two two two", "one two two two", "日本語 テキスト 🙂🙂", "x\n y", "trailing   ", "\x00 nul", "ab" * 700 + " end",
]


def library():
    return tiktoken.Encoding("own", pat_str=bp.SPLIT_PATTERN, mergeable_ranks=bp.read_ranks(PATH), special_tokens={})


def check(spark, most):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, TEXTS[3], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = bp.decode(bp.encode(docs, PATH, most), PATH).collect()
    assert len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, bp.encode(docs, PATH, most, decoded=True).collect()))
    for row in got:
        want = library().encode_ordinary(row.text or "")
        assert bytes(row.token_ids) == b"".join(i.to_bytes(4, "little") for i in want), row.text
        assert bytes(row.decoded) == (row.text or "").encode()


def test_with_word_table(spark):
    check(spark, bp.TABLE_WORDS)


def test_without_room_in_the_word_table(spark):
    check(spark, 0)


def test_word_table_stays_in_columns(spark):
    words = ["one", " two", " ééé", " 🙂🙂", " 12345"]
    docs = spark.createDataFrame([("".join(words),), (None,)], "text string")
    table = bp.word_table(docs, bp.read_ranks(PATH))
    assert isinstance(table, pa.Table)
    want = {w: b"".join(i.to_bytes(4, "little") for i in library().encode_ordinary(w)) for w in words}
    assert dict(zip(*(column.to_pylist() for column in table.columns), strict=True)) == want
    assert bp.word_table(docs.where("text is null"), bp.read_ranks(PATH)).num_rows == 0


def test_whole_table(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    got = {r.doc_id: r for r in bp.token_digests(spark, data).collect()}
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(docs)
    for doc in docs:
        ids = library().encode_ordinary(doc.text)
        assert got[doc.doc_id].n_tokens == len(ids)
        assert got[doc.doc_id].ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert got[doc.doc_id].decoded_sha256 == hashlib.sha256(doc.text.encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bp.encode(docs, PATH).count() == 0


def test_slices_bound_what_is_held_at_once():
    batch = pa.RecordBatch.from_pydict({"text": ["x" * n for n in (10, 5000, 0, 30, 30, 2000)]})
    parts = list(slices(batch, 1000))
    assert pa.Table.from_batches(parts).to_pylist() == batch.to_pylist()
    assert all(part.num_rows == 1 or part.nbytes <= 1000 for part in parts)
    assert list(slices(batch.slice(0, 0))) == []


def test_both_ways_of_merging_agree():
    ranks, rng = bp.read_ranks(PATH), random.Random(2)
    for _ in range(500):
        word = "".join(rng.choice("aaabnée ts1🙂") for _ in range(rng.randrange(1, 60))).encode()
        assert bp._merge_short(word, ranks) == bp._merge_long(word, ranks)
