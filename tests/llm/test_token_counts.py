"""Token counts against the sentencepiece library."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from orderlake.llm import token_counts

from .conftest import ODD_TEXTS

MODEL = token_counts.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
LIBRARY = SentencePieceProcessor(model_proto=MODEL)
LENGTHS = token_counts.Lengths({}, MODEL)
PIECES = [" ", "   ", "\n", "a", "the", "12", "é", "漢", "　", "\x00", "<s>", "▁", "▁▁", "<0x0A>"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PIECES), st.text(max_size=4)), max_size=10).map("".join))
def test_pre_token_lengths_add_up(text):
    counted = sum(LENGTHS[w] for w in token_counts.pre_tokens(text))
    assert counted == len(LIBRARY.encode(text))


def test_tables(make_docs):
    docs = make_docs(ODD_TEXTS)
    rows = token_counts.count_tokens(docs, MODEL).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == [len(LIBRARY.encode(t or "")) for t in ODD_TEXTS]
    assert token_counts.count_tokens(docs.limit(0), MODEL).count() == 0
