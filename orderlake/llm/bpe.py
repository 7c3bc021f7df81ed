"""Byte-pair encoding and decoding of whole texts.

A text is cut into pre-tokens, and each pre-token is merged on its own. A
short word holds its parts in one contiguous array and the rank of every
adjacent pair in another: the smallest rank is found by a scan, its boundary is
deleted, and the two neighbouring ranks are refreshed, until no pair has a
rank. Many words are merged at a time, one per row of a matrix. The rare long
pre-token is merged with a heap instead, whose cost doesn't grow with the
square of the length. Merged words are kept in a bounded cache per worker.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from orderlake.llm.columns import add_columns

#: How byte-level vocabularies split a text before merging.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: A blank that doesn't stand right before a visible character.
_BLANK_RUN = re.compile(r" (?:\s|\Z)")
#: Pre-tokens of more bytes are merged with a heap.
LONG_WORD = 64
#: Words merged side by side, and entries of a worker's cache before it is emptied.
MERGED_AT_ONCE, CACHE_ENTRIES = 4096, 800_000

_ID_BITS = 24
_NO_RANK, _NO_KEY = 1 << 30, 1 << 62


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class BytePairEncoder:
    """Encodes and decodes with the vocabulary, merges and special tokens of a tokenizer."""

    def __init__(self, definition: dict) -> None:
        to_byte = byte_alphabet()
        vocabulary = definition["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in definition["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in definition.get("added_tokens", [])}
        self.bytes_of = {i: bytes(to_byte[c] for c in t) for t, i in vocabulary.items()}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.bytes_of = _TokenBytes(self.bytes_of)
        self.byte_ids = np.zeros(256, np.int32)
        for char, byte in to_byte.items():
            self.byte_ids[byte] = vocabulary[char]
        # Sorted keys of all pairs that merge, their ranks, and the token each rank makes.
        keys = np.array([vocabulary[a] << _ID_BITS | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = np.append(keys[order], _NO_KEY), np.append(order, _NO_RANK).astype(np.int32)
        self._made = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self._byte_ranks = self._rank(*np.broadcast_arrays(self.byte_ids[:, None], self.byte_ids))
        longest_first = sorted(self.special, key=len, reverse=True)
        self._specials = (
            regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")
            if longest_first else None
        )
        # Ids are kept as the bytes of 32-bit integers: compact, and joined in one call.
        self._cache: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens; a padding token (-1) on either side has none."""
        key = left.astype(np.int64) << _ID_BITS | right
        at = np.searchsorted(self._keys, key)
        at[at == len(self._keys)] = -1
        return np.where(self._keys[at] == key, self._ranks[at], np.int32(_NO_RANK))

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each pre-token, as 32-bit integers."""
        done = [b""] * len(words)
        by_length = sorted(range(len(words)), key=lambda i: len(words[i]))
        short = [i for i in by_length if len(words[i]) <= LONG_WORD]
        for begin in range(0, len(short), MERGED_AT_ONCE):
            block = short[begin : begin + MERGED_AT_ONCE]
            for i, ids in zip(block, self._merge_block([words[i] for i in block]), strict=True):
                done[i] = ids
        for i in by_length[len(short):]:
            done[i] = self._merge_long(words[i])
        return done

    def _merge_block(self, words: list[bytes]) -> list[bytes]:
        size = np.array([len(w) for w in words])
        width = int(size.max()) + 1  # one column of padding at least
        written = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        columns = np.arange(width)
        inside = columns < size[:, None]
        parts = np.where(inside, self.byte_ids[written], np.int32(-1))
        ranks = np.full(parts.shape, _NO_RANK, np.int32)
        np.copyto(ranks[:, :-1], self._byte_ranks[written[:, :-1], written[:, 1:]], where=inside[:, 1:])
        result, open_rows = parts.copy(), np.arange(len(words))
        while True:
            best = ranks.argmin(axis=1)
            least = ranks[np.arange(len(best)), best]
            going = least < _NO_RANK
            if not going.all():
                result[open_rows[~going]] = parts[~going]
                open_rows, parts, ranks = open_rows[going], parts[going], ranks[going]
                best, least = best[going], least[going]
            if not len(best):
                break
            row = np.arange(len(best))
            after = columns[:-1] > best[:, None]
            for held, padding in ((parts, -1), (ranks, _NO_RANK)):
                np.copyto(held[:, :-1], held[:, 1:].copy(), where=after)
                held[:, -1] = padding
            parts[row, best] = self._made[least]
            ranks[row, best] = self._rank(parts[row, best], parts[row, best + 1])
            inner = best > 0
            row, before = row[inner], best[inner] - 1
            ranks[row, before] = self._rank(parts[row, before], parts[row, before + 1])
        ends = 4 * ((result >= 0).sum(axis=1) + width * np.arange(len(words)))
        ids = result.tobytes()
        return [ids[4 * width * i : end] for i, end in enumerate(ends.tolist())]

    def _merge_long(self, word: bytes) -> bytes:
        """The same merges for a long pre-token, found through a heap."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)]
        first = self._rank(parts[:-1], parts[1:])
        heap = [(int(first[i]), i) for i in np.flatnonzero(first < _NO_RANK).tolist()]
        heapq.heapify(heap)
        token = parts.tolist()
        n = len(token)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank_of = self._rank_table

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n:
                rank = rank_of.get(token[i] << _ID_BITS | token[after[i]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i))

        while heap:
            rank, i = heapq.heappop(heap)
            right = after[i]
            if token[i] < 0 or right >= n or (
                rank_of.get(token[i] << _ID_BITS | token[right]) != rank
            ):
                continue  # one of its parts has been merged since
            token[i], token[right], after[i] = int(self._made[rank]), -1, after[right]
            if after[i] < n:
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return np.array([t for t in token if t >= 0], np.int32).tobytes()

    @cached_property
    def _rank_table(self) -> dict[int, int]:
        return dict(zip(self._keys[:-1].tolist(), self._ranks[:-1].tolist(), strict=True))

    def _chunks(self, text: str | None) -> list[str]:
        """A text in pieces that start and end at pre-token boundaries."""
        if not text:
            return []
        if self._specials is not None and any(s in text for s in self.special):
            parts = self._specials.split(text)
            return [c for p in parts for c in ([p] if p in self.special else self._cut(p))]
        return self._cut(text)

    def _cut(self, text: str) -> list[str]:
        # A blank before a visible character always starts a pre-token, so the
        # text can be cut there and each piece looked up; a run of blanks can't.
        if _BLANK_RUN.search(text):
            return PRE_TOKEN.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + r for r in rest]] if first else [" " + r for r in rest]

    def encode_batch(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of whole texts; special tokens written in a text count as such."""
        cache = self._cache
        if len(cache) > CACHE_ENTRIES:
            cache.clear()
        cache.update((t, np.int32(i).tobytes()) for t, i in self.special.items())
        cut = [self._chunks(t) for t in texts]
        new = {c: PRE_TOKEN.findall(c) for c in set().union(*cut).difference(cache)}
        words = list(set(chain.from_iterable(new.values())).difference(cache))
        cache.update(zip(words, self.merge_words([w.encode() for w in words]), strict=True))
        find = cache.__getitem__
        cache.update([(c, b"".join(map(find, inside))) for c, inside in new.items()])
        encoded = [np.frombuffer(b"".join(map(find, chunks)), np.int32) for chunks in cut]
        if long := [c for c in new if len(c) > LONG_WORD]:
            for chunk in chain(long, [w for w in words if len(w) > LONG_WORD]):
                cache.pop(chunk, None)
        return encoded

    def encode_once(self, texts: list[str]) -> np.ndarray:
        """Token ids of texts without special tokens, end to end; nothing is kept for later texts."""
        cut = list(chain.from_iterable(map(PRE_TOKEN.findall, texts)))
        words = list(set(cut))
        merged = dict(zip(words, self.merge_words([w.encode() for w in words]), strict=True))
        return np.frombuffer(b"".join(map(merged.__getitem__, cut)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that aren't UTF-8 become U+FFFD, unknown ids nothing."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", errors="replace")


class _TokenBytes(dict):
    """Bytes by token id."""

    def __missing__(self, token: int | None) -> bytes:
        return b""


@lru_cache(maxsize=2)
def _encoder(definition: str) -> BytePairEncoder:
    """One encoder per worker process, kept between tasks."""
    return BytePairEncoder(json.loads(definition))


def read_definition(path: str) -> str:
    """The text of a tokenizer's JSON file, read where the job is planned."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(
    df: DataFrame, definition: str, text: str = "text", ids: str = "token_ids"
) -> DataFrame:
    """Add the token ids of every whole text.

    ``definition`` is the JSON of a byte-level BPE tokenizer (see
    :func:`read_definition`). NULL and empty texts have no tokens (an empty
    array). Rows keep their order and number; repeated rows stay repeated.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)  # about 1.5 MB

    def start():
        encoder = _encoder(shared.value)

        def compute(texts: list) -> list:
            encoded = encoder.encode_batch(texts)
            offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
            values = np.concatenate([np.empty(0, np.int32), *encoded])
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))]

        return compute

    return add_columns(df, text, StructType([StructField(ids, ArrayType(IntegerType()))]), start)


def decode_ids(
    df: DataFrame, definition: str, ids: str = "token_ids", text: str = "decoded_text"
) -> DataFrame:
    """Add the text that token ids stand for; NULL or empty ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def start():
        encoder = _encoder(shared.value)

        def compute(rows: pa.ListArray) -> list:
            sizes = rows.value_lengths().fill_null(0).to_numpy()
            tokens = rows.flatten().to_numpy(zero_copy_only=False).tolist()
            ends = np.cumsum(sizes).tolist()
            return [[encoder.decode(tokens[a:b]) for a, b in zip([0, *ends], ends)]]

        return compute

    return add_columns(df, ids, StructType([StructField(text, StringType())]), start, arrow=True)
