"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from orderlake.llm import ranked_search
from orderlake.sources.tables import Lake

from .conftest import ODD_TEXTS

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def scored(docs, items, k):
    """All pairs scored the plain way; rows without an id count but aren't ranked."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        found = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * n_docs // max(total, 1)
            score = sum(
                floor(1000 * log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text) if c[t]
            )
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("cells, long_query", [(4_000_000, 1), (300, 1), (300, 100_000)])
def test_results_equal_those_of_scoring_all_pairs(spark, make_docs, monkeypatch, cells, long_query):
    monkeypatch.setattr(ranked_search, "MATRIX_CELLS", cells)
    rng = random.Random(5)
    words = [f"W{i}" for i in range(60)] + ["é漢", "x1", "İ"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(1, 60))) for _ in range(300)]
    rows = [*enumerate([*ODD_TEXTS, *texts, *texts[:20]]), (None, "w1 w2"), (3, "w1 w1")]
    items = [(f"q{i}", " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(40)]
    items += [("none", None), ("empty", "?!"), ("unknown", "nowhere"), ("q1", "w1-W1"), (None, "long " * long_query)]
    docs = make_docs(rows).repartition(3)
    queries = spark.createDataFrame([(*i, "x") for i in items], "item_id string, text string, score string")
    got = ranked_search.rank_documents(docs, queries, Lake.fresh(spark), k=7).collect()
    assert sorted(map(tuple, got), key=str) == scored(rows, items, 7)


def test_blocks_of_queries_and_empty_tables(spark, make_docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 2)
    rows, items = list(enumerate(["a b", "b c", "c c"])), [(i, t) for i, t in enumerate("abcab")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = ranked_search.rank_documents(make_docs(rows), queries, Lake.fresh(spark)).collect()
    assert sorted(map(tuple, got), key=str) == scored(rows, items, 10)
    assert ranked_search.rank_documents(make_docs([]), queries, Lake.fresh(spark)).count() == 0
    assert ranked_search.rank_documents(make_docs(rows), queries.limit(0), Lake.fresh(spark)).count() == 0
