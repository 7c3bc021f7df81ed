"""Token counts of whole texts for a SentencePiece BPE model.

Such a model never merges across the start of a white-space run, so the length
of a text is the sum of the lengths of its pre-tokens: a run of blanks with
the word behind it. Lengths are looked up in two tiers without any shuffle of
pre-tokens: a compact table of frequent ones, broadcast once, then a bounded
cache per worker, which encodes what it hasn't seen.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from orderlake.llm.columns import add_columns

#: Documents whose pre-tokens are counted for the frequent table, the longest of them, and
#: the table's entries. They only set the speed: every count is the same without the table.
SAMPLE_DOCUMENTS, SAMPLE_TEXT_BYTES, FREQUENT_ENTRIES = 1_000, 20_000, 50_000
#: Entries of a worker's cache before it is emptied, and the longest pre-token kept.
CACHE_ENTRIES, CACHED_CHARS = 800_000, 64

#: What the model writes for a blank; in a text it counts as one.
BLANK = "▁"
_PRE_TOKEN = re.compile(r" +[^ ]*")


def pre_tokens(text: str | None) -> list[str]:
    """The pre-tokens of a text, without the one blank that every pre-token starts with."""
    if not text:
        return []
    text = text.replace(BLANK, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [p[1:] for p in _PRE_TOKEN.findall(" " + text)]
    return text.split(" ")


@lru_cache(maxsize=2)
def _processor(model: bytes) -> SentencePieceProcessor:
    """One processor per worker process, kept between tasks."""
    return SentencePieceProcessor(model_proto=model)


class Lengths(dict):
    """Token counts by pre-token: the worker's own cache behind the frequent table.

    The model puts a blank before whatever it encodes, which is the blank that
    a pre-token starts with. A blank alone is one token.
    """

    def __init__(self, frequent: dict[str, int], model: bytes) -> None:
        super().__init__(frequent)
        self.frequent = frequent
        self.encode = _processor(model).encode

    def __missing__(self, word: str) -> int:
        length = len(self.encode(word)) if word else 1
        if len(word) <= CACHED_CHARS:
            if len(self) > CACHE_ENTRIES + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[word] = length
        return length


#: The worker's lengths, by the job they were made for.
_lengths: dict[str, Lengths] = {}


def frequent_lengths(docs: DataFrame, text: str, model: bytes) -> dict[str, int]:
    """Lengths of the most frequent pre-tokens in a bounded sample of the documents."""
    short = docs.select(F.col(text).alias("text")).where(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    seen: Counter = Counter()
    for row in short.take(SAMPLE_DOCUMENTS):
        seen.update(w for w in pre_tokens(row["text"]) if len(w) <= CACHED_CHARS)
    lengths = Lengths({}, model)
    return {w: lengths[w] for w, _ in seen.most_common(FREQUENT_ENTRIES)}


def read_model(path: str) -> bytes:
    """The bytes of a model file, read where the job is planned."""
    with open(path, "rb") as file:
        return file.read()


def count_tokens(
    docs: DataFrame, model: bytes, text: str = "text", count: str = "n_tokens"
) -> DataFrame:
    """Add the number of tokens of every whole text, without begin or end tokens.

    ``model`` is the content of a SentencePiece BPE model file. NULL and empty
    texts have none. All rows and other columns are kept.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((model, frequent_lengths(docs, text, model)))
    job = uuid.uuid4().hex

    def start():
        own = _lengths.get(job)
        if own is None:
            _lengths.clear()
            proto, frequent = shared.value
            own = _lengths[job] = Lengths(frequent, proto)
        find = own.__getitem__
        return lambda texts: [[sum(map(find, pre_tokens(t))) for t in texts]]

    return add_columns(docs, text, StructType([StructField(count, LongType())]), start)
