"""SimHash fingerprints and their components against a brute-force version."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from orderlake.llm import near_duplicates as nd

from .conftest import ODD_TEXTS


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    """Smallest reachable id, by comparing all pairs again and again."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_components_equal_brute_force(make_docs):
    draw = random.Random(5)
    words = "alpha beta gamma delta eps zeta eta theta".split()
    base = [draw.choice(words) for _ in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(60):  # near copies, some of them linked only through others
        base[draw.randrange(400)] = draw.choice(words)
        texts.append(" ".join(base))
    texts += [" ".join(draw.choice(words) for _ in range(5)) for _ in range(60)]
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    rows = nd.near_duplicate_components(make_docs(texts)).collect()
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_components(prints)


@pytest.mark.parametrize("crowd", [3, 40])
def test_crowded_bands_are_cut_again_without_losing_a_link(spark, monkeypatch, crowd):
    """A chain of near copies and scattered fingerprints, with bands cut up to four times."""
    monkeypatch.setattr(nd, "CROWD", crowd)
    draw = random.Random(2)
    prints, at = {}, draw.getrandbits(64)
    for i in range(150):
        at ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
        prints[at if i % 10 else draw.getrandbits(64)] = i
    rows = [(p - (1 << 64) if p >> 63 else p, i) for p, i in prints.items()]
    links = nd.links_between(spark.createDataFrame(rows, "fingerprint long, node long"))
    root = {r["node"]: r["root"] for r in nd.smallest_reachable(links).collect()}
    expected = plain_components({i: p for p, i in prints.items()})
    assert {i: root.get(i, i) for i in expected} == expected


@pytest.mark.parametrize("seed", range(5))
def test_tiles_lose_no_link(seed, monkeypatch):
    """Fingerprints of one band, in tiles of four, are connected as all pairs connect them."""
    monkeypatch.setattr(nd, "TILE", 4)
    random = np.random.default_rng(seed)
    prints = np.unique(random.integers(0, 1 << 9, 60).astype(np.uint64))
    band = np.sort(random.integers(0, 2, len(prints)))
    order = np.lexsort([np.bitwise_count(prints), band])
    prints, band = prints[order], band[order]
    links = nd.link_tiles(band, prints, np.arange(len(prints)))
    root = list(range(len(prints)))

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for a, b in np.concatenate(links):
        root[find(a)] = find(b)
    for a in range(len(prints)):
        for b in range(a):
            if band[a] == band[b] and int(prints[a] ^ prints[b]).bit_count() <= 2:
                assert find(a) == find(b)


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(40).selectExpr("(id * 7) % 41 AS node", "((id + 1) * 7) % 41 AS other")
    assert {r["root"] for r in nd.smallest_reachable(chain).collect()} == {0}


def test_one_document_of_each_group_stays(make_docs):
    docs = make_docs([(None, "a b c"), (3, "a b c"), (1, "a b c"), (2, None), (9, ""), (1, "a b c")])
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or -1) for r in kept.collect()) == [-1, 1, 1, 2]
    assert nd.drop_near_duplicates(docs.limit(0)).count() == 0
