"""Boilerplate lines against a plain count in Python."""

from __future__ import annotations

from collections import defaultdict

from panelwright.llm.line_dedup import remove_boilerplate

ROWS = (
    [(i, f"Accept all cookies\nown line {i}\n\nshared by two {i // 2}", f"s{i % 12}") for i in range(40)]
    + [(100 + i, "on nine sites\r\nx", f"s{i}") for i in range(9)]
    + [(200 + i, "  on ten sites\nx\nx", f"s{i}") for i in range(10)]
    + [(300, None, "s1"), (301, "", None), (302, "Accept all cookies", None), (None, "Accept all cookies\nno id", "s3")]
    + [(303, "Accept all cookies\ntwice", "s4")] * 2
)


def plain(rows, min_sites):
    sites, first = defaultdict(set), {}
    for doc, text, site in rows:
        for place, line in enumerate((text or "").split("\n")):
            if key := line.strip():
                sites[key] |= {site} - {None}
                at = (doc is None, doc or 0, place)
                first[key] = min(first.get(key, at), at)
    out = []
    for doc, text, _ in rows:
        kept = [
            line for place, line in enumerate((text or "").split("\n"))
            if not (key := line.strip()) or len(sites[key]) < min_sites or first[key] == (doc is None, doc or 0, place)
        ]
        out.append((doc or -1, "\n".join(kept), len((text or "").split("\n")) - len(kept)))
    return sorted(out)


def test_equals_plain_count(spark):
    docs = spark.createDataFrame([(*r, "clash") for r in ROWS], "doc_id long, text string, source string, line string")
    got = sorted((r.doc_id or -1, r.text, r.lines_removed) for r in remove_boilerplate(docs).collect())
    assert got == plain(ROWS, 10)
    assert sum(r[2] for r in got) > 40


def test_empty_table(spark):
    assert remove_boilerplate(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
