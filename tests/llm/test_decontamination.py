"""Benchmark phrases found by the index against a search of every position."""

from __future__ import annotations

import random

import pytest

from orderlake.llm import decontamination as dc

from .conftest import ODD_TEXTS


def plain_search(items: list, texts: list) -> list:
    phrases: dict[tuple, set] = {}
    for item, text in items:
        words = dc.words_of(text)
        size = min(len(words), 10)
        for i in range(len(words) - size + 1 if words else 0):
            phrases.setdefault(tuple(words[i : i + size]), set()).add(item)
    found = []
    for text in texts:
        words, hit, own = dc.words_of(text), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in phrases:
                    hit |= set(range(i, i + size))
                    own |= phrases[tuple(words[i : i + size])]
        found.append((len(words), len(hit), sorted(own)))
    return found


@pytest.mark.parametrize("seed", range(30))
def test_index_finds_what_a_plain_search_finds(seed, monkeypatch):
    draw = random.Random(seed)
    monkeypatch.setattr(dc, "SHARD_WORDS", draw.choice([64, 1000]))
    monkeypatch.setattr(dc, "BLOCK_WORDS", draw.choice([16, 40]))
    alphabet = [b"a", b"B", b"cc", b"d1"][: draw.randint(1, 4)]

    def text(size: int) -> bytes:
        return b" ".join(draw.choice(alphabet) for _ in range(size))

    items = [(i, text(draw.choice([0, 1, 3, 9, 10, 14]))) for i in range(draw.randint(0, 6))]
    texts = [draw.choice([None, b"", text(draw.randint(0, 300)), b"zz " * 40]) for _ in range(8)]
    found = dc.search_documents(dc.Phrases(items), texts)
    assert [(n, sum(b - a for a, b in s), i) for n, s, i in found] == plain_search(items, texts)


def test_short_documents_against_a_large_vocabulary():
    words = [b"w%d" % i for i in range(4000)]
    phrases = dc.Phrases([(5, b" ".join(words))])
    for begin in range(0, 3990, 7):
        text = b" ".join(words[begin : begin + 10])
        assert dc.search_documents(phrases, [text]) == [(10, [(0, 10)], [5])]


@pytest.mark.parametrize("pass_bytes", [1 << 20, 40])
def test_tables(spark, make_docs, monkeypatch, pass_bytes):
    """Also with a benchmark that takes several passes."""
    monkeypatch.setattr(dc, "PASS_BYTES", pass_bytes)
    long = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11"
    benchmark = spark.createDataFrame(
        [(7, long), (10, "Short item!"), (9, None), (None, "same text"), (8, "")],
        "item_id long, text string",
    )
    texts = [*ODD_TEXTS, f"Before, {long.upper()}; after.", f"x {long[3:]} short ITEM y", long[:20]]
    docs = make_docs(texts).withColumnRenamed("source", "n_words")
    rows = dc.find_contamination(docs, benchmark).orderBy("doc_id").collect()
    assert [r["item_ids"] for r in rows] == [[]] * len(ODD_TEXTS) + [[7], [7, 10], []]
    assert [r["clean_text"] for r in rows[-3:]] == ["Before, ; after.", "x  y", None]
    cleaned = dc.remove_contamination(docs, benchmark)
    assert cleaned.columns == docs.columns
    assert cleaned.count() == len(texts)
    assert dc.remove_contamination(docs, benchmark.limit(0)).count() == len(texts)
    assert dc.remove_contamination(make_docs([long, "short item", None]), benchmark).count() == 1
    assert dc.find_contamination(docs.limit(0), benchmark).count() == 0
