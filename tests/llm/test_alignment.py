"""Alignment of two tokenizers against a plain comparison of all token pairs."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import reduce

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlake.llm import alignment, bpe, token_counts
from orderlake.sources.tables import Lake
from .conftest import ODD_TEXTS

WORDS = ["international", "é漢字", "x", "don't", "1234567", "\n\nnew", "<|endoftext|>", "<0x0A>", "😀😀", "a\t b"]
TEXTS = [*ODD_TEXTS, "text ▁ with a mark", "ends in blanks  ", "  starts", "a \n b  c", "漢" * 9_000,
         " ".join(random.Random(3).choices(WORDS, k=4_000))]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def plain(files):
    """Groups and links of a text by comparing the byte ranges of the libraries' tokens."""
    a_side, b_side = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a_side.encode_special_tokens = True
    alphabet = bpe.byte_alphabet()

    def spans(tokens):
        end, out = 0, []
        for i, size in tokens:
            out.append((i, end, end + size))
            end += size
        return out

    def align(text):
        a = [(i, bytes(alphabet[c] for c in a_side.id_to_token(i)))
             for i in a_side.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode())
             for i in b_side.encode(text or "") for p in [b_side.id_to_piece(i)]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            return 0, 0, [], []
        a, b = (spans([(i, len(x)) for i, x in side]) for side in (a, b))
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, links, i, j = [], [], 0, 0
        for end in ends:
            from_i, from_j = i, j
            while i < len(a) and a[i][2] <= end:
                i += 1
            while j < len(b) and b[j][2] <= end:
                j += 1
            ga, gb = a[from_i:i], b[from_j:j]
            groups.append(",".join(str(x[0]) for x in ga) + "|" + ",".join(str(x[0]) for x in gb))
            links += [(x[0], y[0]) for x in ga for y in gb if x[1] < y[2] and y[1] < x[2]]
        return len(a), len(b), groups, links

    return align


@pytest.mark.parametrize("size", [65_536, 700])
def test_alignment_and_link_counts_equal_a_plain_comparison(spark, make_docs, files, plain, size):
    lake = Lake.fresh(spark)
    docs = make_docs([t if t is None else t[:20_000] for t in TEXTS]).withColumnRenamed("lang", "N_A")
    aligned = alignment.align_texts(
        docs, bpe.read_definition(files[0]), token_counts.read_model(files[1]), lake, size=size
    )
    got = {r.doc_id: r for r in alignment.weigh_links(aligned, lake, frequent=5).collect()}
    want = {r.doc_id: plain(r.text) for r in docs.collect()}
    counts = Counter(link for *_, links in want.values() for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    assert got.keys() == want.keys()
    for doc_id, (n_a, n_b, groups, links) in want.items():
        row = got[doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.groups) == (n_a, n_b, len(groups), ";".join(groups)), doc_id
        assert (row.n_links, row.count_sum) == (len(links), sum(counts[x] for x in links))
        assert row.n_best == sum(counts[x] == best[x[1]] for x in links)


def test_fragments_join_in_any_grouping(files):
    aligner = alignment.Aligner(bpe.read_definition(files[0]), token_counts.read_model(files[1]))
    word = "antidisestablishmentarianism漢字"
    whole = aligner.whole([word])[0]
    size = len(word.encode())
    for cut in range(size + 2):
        assert aligner.join(*aligner.halves(word, cut)) == whole
    left, right = aligner.halves(word, 9)
    parts = [aligner.whole(["some words"])[0], left, right, aligner.whole(["and more"])[0]]
    from_left = reduce(aligner.join, parts)
    assert from_left == aligner.join(parts[0], aligner.join(parts[1], aligner.join(*parts[2:])))


def test_common_words_are_aligned_once_however_many_rare_ones_pass(files, monkeypatch):
    monkeypatch.setattr(alignment, "CACHE_ENTRIES", 50)
    aligner = alignment.Aligner(bpe.read_definition(files[0]), token_counts.read_model(files[1]))
    pieces, encoded = aligner._pieces, Counter()

    class Counting:
        def encode(self, words, **options):
            encoded.update(words)
            return pieces.encode(words, **options)

    aligner._pieces = Counting()
    for i in range(10):
        aligner.whole([" ".join(["common", *(f"rare{i}x{j}" for j in range(40)), "words"])])
    assert encoded["common"] == encoded["words"] == 1
    assert len(aligner._words) <= 50 + 42


def test_an_empty_table_has_no_alignment(spark, make_docs, files):
    lake = Lake.fresh(spark)
    aligned = alignment.align_texts(
        make_docs([]), bpe.read_definition(files[0]), token_counts.read_model(files[1]), lake
    )
    assert alignment.weigh_links(aligned, lake).count() == 0
