"""Byte-pair encoding against the tokenizers library, and exact round trips."""

from __future__ import annotations

import json
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = [" ", "  ", "\n", "\t ", "a", "the", "'s", "12", "é", "漢字", "　", "\x85", "\x1c", "\x00",
          "<|endoftext|>", "<|", "!", "😀", "٣", "​", "supercalifragilistic"]


@pytest.fixture(scope="module")
def encoder():
    return bpe.BytePairEncoder(json.loads(bpe.read_definition(PATH)))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PIECES), st.text(max_size=5)), max_size=12).map("".join))
def test_ids_equal_the_librarys(encoder, library, text):
    ids = encoder.encode_batch([text])[0].tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert encoder.decode(ids) == text


def test_long_words_merge_as_short_ones_do(encoder, library):
    draw = random.Random(1)
    for text in ["a" * 3000, "ab" * 500 + "the" * 500, "=" * 999,
                 "".join(draw.choice("abcdefghij") for _ in range(5000))]:
        ids = encoder.encode_batch([text])[0].tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids


def test_any_ids_decode_as_in_the_library(encoder, library):
    draw = random.Random(2)
    ids = [draw.randrange(50257) for _ in range(3000)]  # mostly not whole characters
    assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_tables(spark, make_docs):
    definition = bpe.read_definition(PATH)
    docs = make_docs([None, "", "two words", "two words"]).withColumnRenamed("source", "TOKEN_IDS")
    rows = bpe.decode_ids(bpe.encode_texts(docs, definition), definition).collect()
    assert [len(r["token_ids"]) for r in rows] == [0, 0, 2, 2]
    assert [r["decoded_text"] for r in rows] == ["", "", "two words", "two words"]
    assert "TOKEN_IDS" not in rows[0].asDict()  # replaced by the new column
    assert bpe.encode_texts(docs.limit(0), definition).count() == 0
