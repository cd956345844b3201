"""Benchmark matches against a comparison of every item with every document."""

from __future__ import annotations

import os
import random

import numpy as np

from panelwright.llm import decontaminate as d


def test_block_maxima_lose_nothing():
    rng = random.Random(7)
    words = [f"w{min(int(rng.expovariate(0.05)), 199)}" for _ in range(8000)]
    items = [(i, " ".join(rng.sample(words, rng.randrange(1, 12))), " ".join(rng.sample(words, 5))) for i in range(150)]
    index = d.ItemIndex(items)
    found = 0
    for _ in range(300):
        terms = np.array(sorted({index.terms[w] for w in rng.sample(words, rng.randrange(1, 60)) if w in index.terms}))
        want = np.concatenate([
            sum((weights[np.searchsorted(known, t)] for t in terms if t in known), np.zeros(d.BLOCK_ITEMS)) for known, weights in index.blocks
        ])
        got = dict(index.above(terms, index.most[terms].sum(0)))
        assert set(got) == set(np.flatnonzero(want >= 1 - 1e-5).tolist())
        found += len(got)
    assert found > 100


def test_documents(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    docs = {r.doc_id: d.shingles(r.text.lower().split()) for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    items = {r.item_id: d.shingles(r.text.lower().split()) for r in spark.read.parquet(f"{data}/benchmark.parquet").collect()}
    want = {(a, b) for a, x in docs.items() for b, y in items.items() if len(x & y) >= 0.8 * len(y)}
    got = d.contaminated_documents(spark, data).collect()
    assert want and {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)


def test_odd_rows(spark):
    item = " ".join(f"word{i}" for i in range(30))
    rows = [(1, None, 1), (2, "", 1), (None, f"x {item} y", 1), (3, "pad " * 100_000 + item.upper(), 1), (4, item.replace("word9 ", ""), 1), (5, item[:120], 1)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, item_id long")
    bench = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "short item")], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.item_id) for r in d.benchmark_matches(docs, bench).collect()) == [(0, 7), (3, 7), (3, 7), (4, 7)]
    assert sorted(r.doc_id for r in d.without_benchmark(docs, bench).collect()) == [1, 2, 5]
    assert d.without_benchmark(docs, bench.limit(0)).count() == 7 and d.benchmark_matches(docs.limit(0), bench).count() == 0
    parts = bench.selectExpr("item_id", "substring(text, 1, 100) question", "substring(text, 101) answer")
    assert {r.item_id for r in d.benchmark_matches(docs, parts).collect()} <= {7}


def test_short_items(spark):
    docs = spark.createDataFrame([(1, "we read of blue whales in the sea today"), (2, "whales blue and of the"), (3, "Blue  whales"), (4, "blue")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "blue whales"), (2, "of blue whales in"), (3, "today"), (4, "the sea of blue")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in d.benchmark_matches(docs, bench).collect()) == [(1, 1), (1, 2), (1, 3), (3, 1)]
    assert sorted(r.doc_id for r in d.without_benchmark(docs, bench).collect()) == [2, 4]


def test_question_and_answer_apart(spark):
    # Made-up questions and answers.
    question, answer = "which river runs through the old town of green hills", "silver brook"
    long_answer = " ".join(f"reason{i}" for i in range(40))
    texts = [
        f"{question} answer: {answer}", f"{answer} {'pad ' * 500} {question}", f"{question} {answer}",
        f"{question} answer: silver and brook", f"answer: {answer}", f"why so {'pad ' * 300} {long_answer}", long_answer[:150],
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, question, answer), (2, "why so", long_answer), (3, None, None)], "item_id long, question string, answer string")
    got = {(r.doc_id, r.item_id): r for r in d.benchmark_matches(docs, bench).collect()}
    assert set(got) == {(0, 1), (1, 1), (2, 1), (5, 2)}
    assert all(r.question_overlap == r.answer_overlap == 1 for r in got.values()) and got[0, 1].overlap < 0.8
    assert sorted(r.doc_id for r in d.without_benchmark(docs, bench).collect()) == [3, 4, 6]


def test_copies_are_found_wherever_they_start(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [" ".join(word() for _ in range(rng.randrange(24, 51))) for _ in range(30)]
    texts = []
    for start in range(0, 120, 3):
        words = items[start % 30].split()
        half = len(words) // 2
        words[half:half] = [word() for _ in range(30)]  # text put into the middle of the copy
        texts.append(" ".join([*(word() for _ in range(start)), *words, *(word() for _ in range(60))]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    share = lambda text, item: len(d.shingles(text.split()) & d.shingles(item.split())) / len(d.shingles(item.split()))
    want = {(a, b): text.split().index(items[b].split()[0]) for a, text in enumerate(texts) for b, item in enumerate(items) if share(text, item) >= 0.8}
    got = {(r.doc_id, r.item_id): r.first_word for r in d.benchmark_matches(docs, bench).collect()}
    assert len(want) >= 40 and got.keys() == want.keys()
    assert sum(got[x] == want[x] for x in want) > 0.9 * len(want)
