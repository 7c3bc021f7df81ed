"""Find and remove benchmark passages in training documents.

Each task gathers its documents in shards and builds an FM-index over the words
of a shard: the Burrows-Wheeler transform of the word sequence, held in a
wavelet matrix that counts a word's occurrences before any position. Benchmark
phrases are searched backwards, word by word, all at once; where one occurs is
found by stepping back to the next sampled suffix position. The hits of a
document are merged into spans, which can be cut out of its text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from orderlake.llm.columns import without

#: Words per phrase. An item with fewer words is one phrase.
PHRASE_WORDS = 10
#: Words that a shard's index covers, and words per block of it. Blocks overlap
#: by a phrase less a word, so that no phrase is lost between two of them.
SHARD_WORDS, BLOCK_WORDS = 1 << 19, 256
#: Every so many words one suffix position is kept.
SAMPLED_EVERY = 8
#: Bytes of benchmark text searched for in one pass over the documents. What is
#: broadcast is bounded by it; a larger benchmark takes more passes.
PASS_BYTES = 8 << 20

#: Words are runs of ASCII digits, letters and anything beyond ASCII; A-Z are lower-cased.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
_WORD = re.compile(rb"[^ ]+")

#: Symbols of the index: a block's end, a word of no benchmark item, then the benchmark's.
_END, _OTHER, _FIRST = 0, 1, 2


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


class Phrases:
    """The distinct phrases of benchmark items, as rows of word numbers."""

    def __init__(self, items: list[tuple[int, bytes | None]]) -> None:
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + _FIRST) for w in words_of(text)]
            size = min(len(words), PHRASE_WORDS)
            for i in range(len(words) - size + 1 if words else 0):
                owners[tuple(words[i : i + size])].add(item)
        self.items = [sorted(v) for v in owners.values()]
        self.sizes = np.array([len(p) for p in owners], np.int64)
        # Aligned at their last word, where the search begins.
        self.words = np.zeros((len(owners), PHRASE_WORDS), np.int64)
        for row, phrase in enumerate(owners):
            self.words[row, PHRASE_WORDS - len(phrase):] = phrase


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of a shard's suffixes in sorted order.

    Every block end counts as a symbol of its own, smaller than all words, so
    no comparison runs on into the next block. Ranks by the first 1, 2, 4, ...
    words are refined until all differ. Two ranks and the position are packed
    into one integer, which makes each round one plain sort.
    """
    size = len(text)
    bits = max(int(size).bit_length(), 1)
    ends = text == _END
    symbol = np.where(ends, np.cumsum(ends), text + np.int64(ends.sum()))
    # Word numbers can exceed the shard's size, from which the packed widths are taken.
    rank = np.unique(symbol, return_inverse=True)[1]
    position, step = np.arange(size, dtype=np.int64), 1
    while True:
        following = np.zeros(size, np.int64)
        following[:-step] = rank[step:] + 1
        following[ends] = 0
        packed = np.sort(((rank << (bits + 1) | following) << bits) | position)
        order = packed & ((1 << bits) - 1)
        fresh = np.diff(packed >> bits, prepend=-1) != 0
        rank[order] = np.cumsum(fresh) - 1
        step *= 2
        if fresh.all() or step >= size:
            return order


class FMIndex:
    """Counts and locates word sequences in one shard."""

    def __init__(self, text: np.ndarray) -> None:
        order = suffix_order(text)
        last = text[order - 1]  # the word before each suffix; before the first, the last end
        counts = np.bincount(text)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.levels = []  # per bit of a symbol: zeros before each position
        for bit in reversed(range(max(int(text.max()).bit_length(), 1))):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~ones, dtype=np.int32)]), ones))
            last = np.concatenate([last[~ones], last[ones]])
        block_start = np.concatenate([[True], text[:-1] == _END])
        sampled = (order % SAMPLED_EVERY == 0) | block_start[order]
        self.sampled, self.kept = sampled, order[sampled]
        self.place = np.cumsum(sampled) - 1

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each row."""
        start = np.zeros_like(row)
        for bit, zeros, _ in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            row = np.where(one, zeros[-1] + row - zeros[row], zeros[row])
        return row - start

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The word before the suffix in each row."""
        found = np.zeros_like(row)
        for bit, zeros, ones in self.levels:
            one = ones[row]
            found |= one.astype(row.dtype) << bit
            row = np.where(one, zeros[-1] + row - zeros[row], zeros[row])
        return found

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: phrase numbers and the positions where they start."""
        alive = np.arange(len(phrases.sizes))
        low = np.zeros(len(alive), np.int64)
        high = np.full(len(alive), self.first[-1])
        found_phrase, found_row = [], []
        for step in range(PHRASE_WORDS + 1):
            whole = phrases.sizes[alive] == step
            if whole.any():
                size = high[whole] - low[whole]
                rows = np.arange(size.sum()) + np.repeat(low[whole] - np.cumsum(size) + size, size)
                found_phrase.append(np.repeat(alive[whole], size))
                found_row.append(rows)
                alive, low, high = alive[~whole], low[~whole], high[~whole]
            if not len(alive):
                break
            word = phrases.words[alive, PHRASE_WORDS - 1 - step]
            known = word < len(self.first) - 1
            alive, low, high, word = alive[known], low[known], high[known], word[known]
            low = self.first[word] + self.rank(word, low)
            high = self.first[word] + self.rank(word, high)
            there = low < high
            alive, low, high = alive[there], low[there], high[there]
        if not found_row:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(found_phrase), self.locate(np.concatenate(found_row))

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: steps back to a sampled one, plus the steps taken."""
        position, row = np.zeros(len(row), np.int64), row.copy()
        waiting, steps = np.arange(len(row)), 0
        while len(waiting):
            here = self.sampled[row[waiting]]
            done = waiting[here]
            position[done] = self.kept[self.place[row[done]]] + steps
            waiting, steps = waiting[~here], steps + 1
            if len(waiting):
                word = self.symbol(row[waiting])
                row[waiting] = self.first[word] + self.rank(word, row[waiting])
        return position


def merge_spans(starts: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching [start, end) spans merged, in order."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts.tolist(), (starts + sizes).tolist(), strict=True)):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """A text without the words of the spans and what stands between them."""
    at = [m.span() for m in _WORD.finditer(text.translate(_WORD_BYTES))]
    kept, begin = [], 0
    for start, end in spans:
        kept.append(text[begin : at[start][0]])
        begin = at[end - 1][1]
    return b"".join([*kept, text[begin:]])


def search_documents(phrases: Phrases, texts: list[bytes | None]) -> list[tuple[int, list, list]]:
    """Per text: its number of words, merged hit spans in words, and the items found."""
    hits: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
    number, sizes = phrases.numbers, [0] * len(texts)
    blocks: list[np.ndarray] = []
    origin: list[tuple[int, int]] = []  # document and first word of each block
    held = 0

    def flush() -> None:
        nonlocal blocks, origin, held
        if blocks and len(phrases.sizes):
            begins = np.cumsum([0, *map(len, blocks)])
            found, position = FMIndex(np.concatenate(blocks)).search(phrases)
            block = np.searchsorted(begins, position, side="right") - 1
            document, first = np.array(origin, np.int64)[block].T.reshape(2, -1)
            start = position - begins[block] + first
            order = np.argsort(document, kind="stable")
            cuts = np.flatnonzero(np.diff(document[order])) + 1
            for rows in np.split(order, cuts) if len(order) else []:
                hits[int(document[rows[0]])].append((found[rows], start[rows]))
        blocks, origin, held = [], [], 0

    for i, text in enumerate(texts):
        words = words_of(text)
        sizes[i] = len(words)
        numbers = np.fromiter(map(number.get, words, repeat(_OTHER)), np.int32, len(words))
        for begin in range(0, len(words), BLOCK_WORDS - PHRASE_WORDS + 1):
            block = np.append(numbers[begin : begin + BLOCK_WORDS], np.int32(_END))
            blocks.append(block)
            origin.append((i, begin))
            held += len(block)
            if held >= SHARD_WORDS:
                flush()
            if begin + BLOCK_WORDS >= len(words):
                break
    flush()

    results = []
    for i, size in enumerate(sizes):
        if i not in hits:
            results.append((size, [], []))
            continue
        found, start = (np.concatenate(part) for part in zip(*hits[i], strict=True))
        items = set(chain.from_iterable(phrases.items[p] for p in np.unique(found).tolist()))
        results.append((size, merge_spans(start, phrases.sizes[found]), sorted(items)))
    return results


_SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
_ADDED = StructType([
    StructField("n_words", LongType()),
    StructField("hit_spans", ArrayType(_SPAN)),
    StructField("item_ids", ArrayType(LongType())),
    StructField("clean_text", StringType()),
])


def _benchmark_passes(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list]:
    """The benchmark's items in groups whose text is bounded, one group at a time."""
    items = benchmark.where(F.col(item_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(item_id).cast("long").alias("item"), F.col(text).cast("binary").alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    for i in range(passes):
        group = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i)
        yield [(r["item"], bytes(r["text"])) for r in group.collect()]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add what each document shares with the benchmark.

    New columns: ``n_words``; ``hit_spans``, the merged spans of word positions
    inside any benchmark phrase; ``item_ids``, the sorted items with a phrase
    in the document; and ``clean_text``, the text without the spans, or NULL
    where there is nothing to cut. A phrase is any ten consecutive words of an
    item, or all words of a shorter one. NULL and empty texts have no words;
    items without id or text are passed over; an empty benchmark hits nothing.

    A large benchmark is searched in several passes. Each but the last is checkpointed,
    so only one pass's phrases are held at a time.
    """
    context, shared = docs.sparkSession.sparkContext, None
    result = docs.select([F.col(f"`{c}`") for c in without(docs, _ADDED.names)])
    for number, items in enumerate(_benchmark_passes(benchmark, item_id, item_text)):
        if shared:
            result = result.checkpoint()
            shared.destroy()
        shared = context.broadcast(Phrases(items))
        result = _search_pass(result, text, shared, number > 0)
    return result


def _search_pass(docs: DataFrame, text: str, shared, more: bool) -> DataFrame:
    """One pass over the documents; with ``more``, hits are merged into those found before."""
    kept = len(docs.columns) - (len(_ADDED) if more else 0)
    position = [c.lower() for c in docs.columns].index(text.lower())
    schema = docs.schema if more else StructType(docs.schema.fields + _ADDED.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in batches:
            texts = batch.column(position).cast(pa.binary()).to_pylist()
            rows = search_documents(phrases, texts)
            if more:
                earlier = zip(
                    batch.column(kept + 1).to_pylist(), batch.column(kept + 2).to_pylist(),
                    strict=True,
                )
                rows = [_merged(r, [(s["start"], s["end"]) for s in spans], items)
                        for r, (spans, items) in zip(rows, earlier, strict=True)]
            clean = [
                cut_spans(t, spans).decode() if spans else None
                for t, (_, spans, _) in zip(texts, rows, strict=True)
            ]
            spans = [[{"start": a, "end": b} for a, b in r[1]] for r in rows]
            span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:kept],
                    pa.array([r[0] for r in rows], pa.int64()),
                    pa.array(spans, span_type),
                    pa.array([r[2] for r in rows], pa.list_(pa.int64())),
                    pa.array(clean, pa.string()),
                ],
                names=names,
            )

    return docs.mapInArrow(run, schema)


def _merged(row: tuple[int, list, list], spans: list, items: list) -> tuple[int, list, list]:
    both = np.array([*row[1], *spans], np.int64).reshape(-1, 2)
    return row[0], merge_spans(both[:, 0], both[:, 1] - both[:, 0]), sorted({*row[2], *items})


def remove_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every benchmark phrase cut out of their text.

    A document of which no word is left is dropped; one that had no words to
    begin with is kept as it was. Columns and their order stay the same.
    """
    marked = find_contamination(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")),
                                benchmark)
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    kept = marked.where((hit < F.col("n_words")) | (F.col("n_words") == 0))
    cleaned = F.coalesce("clean_text", "text")
    return kept.select([
        cleaned.alias(c) if c.lower() == text.lower() else F.col(f"row.`{c}`")
        for c in docs.columns
    ])
