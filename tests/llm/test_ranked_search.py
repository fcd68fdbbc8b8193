"""Ranked search against scoring every document in full, on small invented texts."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from veloledger.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def scored_in_full(documents, items, k):
    counts = {i: collections.Counter(terms(t)) for i, t in documents}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    n, length = sum(v > 0 for v in lengths.values()), sum(lengths.values())
    held = collections.Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 75 + 25 * lengths[i] * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def invented(seed):
    pick = random.Random(seed)
    # a few words are in nearly every text, most are rare
    words = [f"Word{i}" for i in range(300)] + ["Éa", "über", "x1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [pick.choice((" ", ", ", "-")).join(pick.choices(words, weights, k=pick.randint(1, 60))) for _ in range(400)]
    documents = list(enumerate(texts + texts[:30] + [None, "", "...", "word0 " * 3000]))
    items = [(i, " ".join(pick.choices(words, k=pick.randint(1, 12)))) for i in range(25)]
    return documents, items + [(100, None), (101, ""), (102, "unknown"), (103, "word0 word0 WORD0"), (104, texts[0])]


@pytest.mark.parametrize("k, passes", [(20, 1), (3, 1), (5, 3)])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, k, passes):
    documents, items = invented(k)
    size = sum(len((t or "").encode()) for _, t in items)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", size // passes + 1)
    rows = spark.createDataFrame(documents, "id long, text string").repartition(5)
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    found = ranked_search.rank_documents(rows, asked, k)
    assert found.columns == ["item_id", "rank", "id", "score"]
    assert sorted(map(tuple, found.collect())) == scored_in_full(documents, items, k)


def test_common_terms_make_no_accumulators():
    # 1000 documents hold the common term, ten of them the rare one as well
    holder = np.concatenate([np.arange(10), np.arange(1000)])
    query = ranked_search.Query(0, np.array([0, 1]), np.array([5000, 10]))
    docs, score = ranked_search.best(query, np.array([0, 10, 1010]), holder, np.full(1010, 100), np.array([100, 100]), 1000, 5)
    assert docs.tolist() == list(range(10)) and (score == 501_000).all()


def test_report_on_empty_tables(spark, tmp_path):
    documents, items = invented(1)
    rows = spark.createDataFrame([(i, t, 0, 0) for i, t in documents] + [(None, "word1", 0, 0)],
                                 "doc_id long, text string, rank int, score int")
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int")
    for name, some_rows, some_items in (("full", rows, asked), ("no-documents", rows.limit(0), asked),
                                        ("no-items", rows, asked.limit(0))):
        some_rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        some_items.write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    found = ranked_search.benchmark_search_report(spark, f"{tmp_path}/full")
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == scored_in_full(documents, items, 20)
    for name in ("no-documents", "no-items"):
        empty = ranked_search.benchmark_search_report(spark, f"{tmp_path}/{name}")
        assert (empty.collect(), empty.columns) == ([], found.columns)
