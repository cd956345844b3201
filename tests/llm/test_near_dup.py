"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import re

from panelwright.llm import near_dup
from panelwright.llm.near_dup import link_near_duplicates, unique_documents


def plain(rows, words, percent):
    """Components by comparing every pair: id -> (set size, smallest id)."""
    sets, root = [], list(range(len(rows)))
    for _, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                root[find(i)] = find(j)
    lowest = {}
    for i, (doc, _) in enumerate(rows):
        lowest[find(i)] = min(lowest.get(find(i), doc), doc)
    return {doc: (len(sets[i]), lowest[find(i)]) for i, (doc, _) in enumerate(rows)}


def check(spark, rows, words, percent):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, node string")
    got = {r.doc_id: r for r in link_near_duplicates(docs, words, percent).collect()}
    want = plain(rows, words, percent)
    assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_made_up_groups(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(900, None), (901, ""), (902, " \t"), (903, "One"), (904, "one"), (905, "one two"), (906, "ÀB c d"), (907, "Àb C D"), (908, "x " * 60_000)]
    base = [rng.choice(vocabulary) for _ in range(150)]
    for i in range(150):  # one crowded group of near copies around the limit
        copy = list(base)
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(150)] = rng.choice(vocabulary)
        rows.append((i, " ".join(copy)))
    rows += [(500 + i, " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 40)))) for i in range(100)]
    rows += [(700 + i, rows[20 + i // 9][1]) for i in range(40)]
    check(spark, rows, 3, 85)
    check(spark, rows, 5, 80)


def test_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    check(spark, [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 3, 85)


def test_one_of_each_group_stays(spark):
    text = "a b c d e f g h i j"
    docs = spark.createDataFrame([(None, "alone in the world of words"), (3, text), (2, text.upper()), (5, None), (6, "")], "doc_id long, text string")
    assert {r.doc_id for r in unique_documents(docs).collect()} == {None, 2, 5, 6}
    assert unique_documents(docs.limit(0)).count() == 0


def test_missing_and_repeated_ids(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(12)) for x in "abc")
    rows = [
        (1, one), (None, one), (None, two), (None, two), (None, "a text that stands alone"),
        (4, one), (4, three), (5, "a row that occurs twice"), (5, "a row that occurs twice"), (None, None), (None, ""),
    ]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, row int")
    got = unique_documents(docs)
    assert got.columns == docs.columns
    want = [(1, one), (None, two), (None, "a text that stands alone"), (4, three), (5, "a row that occurs twice"), (None, None), (None, "")]
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(want, key=str)
    links = link_near_duplicates(docs).collect()
    assert len(links) == len(rows) and sum(r.kept for r in links) == len(want)


def test_large_regions_are_cut(spark, monkeypatch):
    monkeypatch.setattr(near_dup, "SWEPT", 30)
    main, others = [("one", f"m{i}", "m", 300) for i in range(300)], [("one", f"a{i}", f"a{i // 2}", 2) for i in range(150)]
    small = [("two", "m0", "m", 300), ("two", "a0", "a0", 2), ("three", "m0", "m", 300), ("three", "m1", "m", 300)]
    tiles = {}
    for r in near_dup.region_tiles(spark.createDataFrame([*main, *others, *small], "region string, node string, root string, size long")).collect():
        tiles.setdefault(r.tile, ([], []))[r.held].append(r.node)
    assert max(len(side) for tile in tiles.values() for side in tile) <= 60
    assert sorted(map(sorted, tiles.values())).count([["a0"], ["m0"]]) == 1
    met = {frozenset((a, b)) for rest, held in tiles.values() for a in held for b in held + rest}
    assert all(frozenset((a[1], b[1])) in met for a in others for b in main + others)
