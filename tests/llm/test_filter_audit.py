"""Filter counts against applying the filters one after the other."""

from __future__ import annotations

import os
import re
from itertools import permutations

from panelwright.llm import filter_audit as fa

DOCS = "doc_id long, text string, lang string, part string, cell string"


def failures(rows):
    first = {}
    for doc, text, *_ in rows:
        if doc is not None:
            first[text or ""] = min(first.get(text or "", doc), doc)
    out = []
    for doc, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc is not None and first[text] < doc,
        })
    return out


def one_by_one(rows, labels):
    """Every part, order and step, by filtering lists of documents."""
    good, toxic = ({d for d, *x in labels if x[i] == 1 and d is not None} for i in (0, 1))
    failed = failures(rows)
    want = {}
    for part in {r[2] or "" for r in rows}:
        members = [(r[0], f) for r, f in zip(rows, failed, strict=True) if (r[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if m[1][name]]
                left = [m for m in left if not m[1][name]]
                removed_by[name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(f[name] for _, f in members) - len(gone), sum(f[name] and sum(f.values()) == 1 for _, f in members),
                    len([d for d, _ in gone if d in good]), len([d for d, _ in gone if d in toxic]),
                ]
        for key in want:
            if key[0] == part:
                want[key].append(removed_by[key[1][key[2] - 1]])
    return want


def check(spark, rows, labels):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)
    got = fa.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    found = {(r["part"], r["filter_order"], r["step"]): [r[c] for c in fa.COUNTS] for r in got}
    assert len(found) == len(got)
    assert found == one_by_one(rows, labels)


def test_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(120))
    rows = [
        (1, None, "en"), (2, "", "en"), (3, long, "en"), (4, long, "de"), (5, long, None), (5, long, None), (None, long, ""), (None, "short", "en"),
        (6, "a " * 50_000, "de"), (7, "ABC def", "en"), (8, "10 % & more", "en"), (9, "ÄÖ \x1f x\ty", "de"), (10, long.upper() + " #", "en"),
    ]
    check(spark, rows, [(1, 1, 0), (4, 1, 1), (4, 1, 1), (5, None, 1), (6, 0, None), (99, 1, 1), (None, 1, 1)])


def test_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    check(spark, rows, [(r.doc_id, r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()])


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert fa.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
