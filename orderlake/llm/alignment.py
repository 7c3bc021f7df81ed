"""Alignment of the tokens that two tokenizers cut the same texts into.

Offsets at which tokens of both sides end cut a text into groups. A byte range of a
text gives a :class:`Fragment`: tokens that complete a group begun before the range,
the groups that lie within it, and tokens of a group that ends behind it. Joining
fragments is associative, so the ranges of a very long document are aligned in
different tasks and joined pair by pair, in any grouping.

Between two words both sides end a token, so the alignment of a word is the same
wherever it stands, and workers keep it. Ranges may end within a word.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import chain, compress, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from orderlake.llm.bpe import BytePairEncoder
from orderlake.llm.columns import SLICE_ROWS
from orderlake.sources.tables import Lake

#: Longer texts are aligned in ranges of about so many characters, and so many of
#: their fragments are joined by one task.
RANGE, JOINED_AT_ONCE = 65_536, 8
#: A range ends within a word only if the word has at most so many characters.
SPLIT_WORD = 1_024
#: Characters of the texts that a worker aligns together; bounds its memory.
ALIGNED_AT_ONCE = 250_000
#: Words whose alignment a worker keeps before it drops those met only once, and the longest
#: word kept.
CACHE_ENTRIES, CACHED_CHARS = 100_000, 64
#: Links of more than one in so many occurrences are looked up in a broadcast table, which
#: therefore can't have more rows than this.
FREQUENT_LINKS = 50_000

#: A blank where a word starts for both tokenizers, and a blank where one may not.
_WORD_START, _BLANK_RUN = regex.compile(r"(?<=[^ ]) (?=\S)"), regex.compile(r"\s ")
_BLANK = "▁"
_RESULT = StructType([
    *[StructField(n, LongType()) for n in ("n_a", "n_b", "n_groups")],
    StructField("groups", StringType()), StructField("links", ArrayType(LongType())),
])


class Fragment(NamedTuple):
    """The alignment of a byte range, as far as the range alone tells."""

    exact: bool = True  #: Both sides give back the text.
    ends: bool = True  #: Both sides end a token somewhere in the range, or at its start.
    n_a: int = 0
    n_b: int = 0
    first_a: list[int] = []  #: Tokens up to the first common end, which began before the range.
    first_b: list[int] = []
    n_groups: int = 0
    groups: str = ""  #: Groups within the range, as ``a1,a2|b1;a3|b2,b3``.
    links: bytes = b""  #: Pairs of overlapping tokens within them, as 64-bit integers.
    last_a: list[int] = []  #: Tokens behind the last common end.
    last_b: list[int] = []


class Tokens(NamedTuple):
    """One side's tokens of several words, end to end."""

    ids: np.ndarray
    sizes: np.ndarray  #: Tokens of each word.


class Aligner:
    """Aligns texts between a byte-level BPE tokenizer (a) and a SentencePiece model (b)."""

    def __init__(self, definition: str, model: bytes) -> None:
        # Without special tokens their strings are plain text.
        self._encoder = BytePairEncoder(json.loads(definition) | {"added_tokens": []})
        self._pieces = SentencePieceProcessor(model_proto=model)
        pieces = [self._pieces.id_to_piece(i) for i in range(self._pieces.vocab_size())]
        self._bytes_b = [
            bytes([int(p[3:5], 16)]) if self._pieces.is_byte(i) else p.replace(_BLANK, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self._blank = [pieces.index(_BLANK)]
        known = self._encoder.bytes_of
        self.size_a = np.array([len(known[i]) for i in range(max(known) + 1)])
        self.size_b = np.array([len(b) for b in self._bytes_b])
        # How each token is written: within its side of a group, and at the side's end.
        self._written = [f"{i}{sign}" for i in range(len(self.size_a)) for sign in ",|"]
        self._written += [f"{i}{sign}" for i in range(len(self.size_b)) for sign in ",;"]
        self._written_size = np.array([len(w) for w in self._written])
        # Tokens of both sides, groups, their text and their links by word; all zero if b changes it.
        self._words: dict[str, tuple[int, int, int, str, bytes]] = {}
        self._met_again: set[str] = set()

    def tokens(self, words: list[str]) -> tuple[Tokens, Tokens, np.ndarray]:
        """Both sides' tokens of words with a blank before each, and which words b gives back."""
        blanked = [" " + w for w in words]
        # Side a starts a token at a blank before a visible character, whatever stands before it.
        starts = [i for i, w in enumerate(words) if not w or w[0].isspace()]
        ids = self._encoder.encode_once(["".join(blanked[i:j]) for i, j in pairwise([0, *starts, len(words)])])
        size = np.array([len(w.encode()) for w in blanked])
        ends = np.searchsorted(self.size_a[ids].cumsum(), size.cumsum(), side="right")
        a = Tokens(ids, np.diff(ends, prepend=0))
        cut = [b if w else self._blank for w, b in zip(words, self._pieces.encode(words, num_threads=1), strict=True)]
        b = Tokens(np.fromiter(chain.from_iterable(cut), np.int32), np.array([len(c) for c in cut]))
        same = _per_word(self.size_b[b.ids], b.sizes) == size
        given = b"".join(map(self._bytes_b.__getitem__, b.ids[np.repeat(same, b.sizes)].tolist()))
        wanted = "".join(compress(blanked, same)).encode()
        if given != wanted:
            differ = np.flatnonzero(np.frombuffer(given, np.uint8) != np.frombuffer(wanted, np.uint8))
            same[np.flatnonzero(same)[np.searchsorted(size[same].cumsum(), differ, side="right")]] = False
        return a, b, same

    def align(self, a: Tokens, b: Tokens) -> Iterator[tuple[int, int, int, str, bytes]]:
        """Tokens of both sides, groups, their text and their links, by word.

        Both sides' tokens of a word make up the same bytes, and there are some.
        """
        # Words are laid end to end, since each starts and ends with a group.
        ends_a, ends_b = self.size_a[a.ids].cumsum(), self.size_b[b.ids].cumsum()
        in_a, in_b = np.zeros((2, ends_a[-1] + 1), bool)
        in_a[ends_a] = in_b[ends_b] = True
        last_a, last_b = in_b[ends_a], in_a[ends_b]
        # Between two neighbouring ends lies a stretch of exactly one token of each side.
        ends = in_a | in_b
        token_a, token_b = ((x.cumsum() - x)[ends] for x in (in_a, in_b))
        links = (a.ids[token_a].astype(np.int64) << 32 | b.ids[token_b]).tobytes()
        # Where each token is written: behind all earlier groups and, for b, its group's a.
        until_a, until_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        written = np.empty(len(a.ids) + len(b.ids), np.int64)
        before = np.append(0, until_b)[last_a.cumsum() - last_a]
        written[np.arange(len(a.ids)) + before] = 2 * a.ids + last_a
        written[np.arange(len(b.ids)) + until_a[last_b.cumsum() - last_b]] = 2 * (len(self.size_a) + b.ids) + last_b
        text = "".join(map(self._written.__getitem__, written.tolist()))
        # Where each word ends among the groups, in their text and among the links.
        to_a = a.sizes.cumsum() - 1
        to_group = last_a.cumsum()[to_a]
        to_text = self._written_size[written].cumsum()[to_a + b.sizes.cumsum()]
        to_link = 8 * ends.cumsum()[ends_a[to_a]]
        from_text = from_link = 0
        for n_a, n_b, n_groups, end, link in zip(
            *(x.tolist() for x in (a.sizes, b.sizes, np.diff(to_group, prepend=0), to_text, to_link)), strict=True
        ):
            yield n_a, n_b, n_groups, text[from_text : end - 1], links[from_link:link]
            from_text, from_link = end, link

    def _learn(self, words: set[str]) -> list[str]:
        """Align the words that aren't known yet, and return them."""
        if len(self._words) > CACHE_ENTRIES:
            # Most words are rare; those that came back are likely to do so again.
            self._words = {w: self._words[w] for w in self._met_again}
            self._met_again = set()
        new = words.difference(self._words)
        self._met_again |= words - new
        new = list(new)
        if new:
            a, b, same = self.tokens(new)
            if same.any():
                exact = (Tokens(x.ids[np.repeat(same, x.sizes)], x.sizes[same]) for x in (a, b))
                self._words.update(zip(compress(new, same), self.align(*exact), strict=True))
            self._words.update(dict.fromkeys(compress(new, ~same), (0, 0, 0, "", b"")))
        return new

    def whole(self, texts: list[str]) -> list[Fragment]:
        """The alignment of texts that start and end where a word may."""
        found, begin = [], 0
        for end in _portions(texts):
            cut = [_words(t) for t in texts[begin:end]]
            new = self._learn(set().union(*cut))
            for words in cut:
                n_a, n_b, n_groups, groups, links = zip(*map(self._words.__getitem__, words))
                found.append(
                    Fragment(
                        True, True, sum(n_a), sum(n_b), [], [], sum(n_groups), ";".join(groups), b"".join(links)
                    ) if all(n_a) else Fragment(exact=False)
                )
            for word in new:
                if len(word) > CACHED_CHARS:
                    del self._words[word]
            begin = end
        return found

    def _group(self, a: list[int], b: list[int]) -> tuple[int, str, bytes]:
        if not a:
            return 0, "", b""
        [found] = self.align(*(Tokens(np.array(side), np.array([len(side)])) for side in (a, b)))
        return found[2:]

    def halves(self, word: str, cut: int) -> tuple[Fragment, Fragment]:
        """The fragments of a word before and behind its byte ``cut``; a token is where it ends."""
        *sides, same = self.tokens([word])
        if not same[0]:
            return Fragment(exact=False), Fragment(exact=False)
        a, b = (side.ids.tolist() for side in sides)
        ends_a, ends_b = self.size_a[a].cumsum().tolist(), self.size_b[b].cumsum().tolist()
        common = sorted({0, *ends_a} & {0, *ends_b})
        before = max(e for e in common if e <= cut)
        behind = min((e for e in common if e > cut), default=cut)

        def between(low: int, high: int) -> tuple[list[int], list[int]]:
            return (
                [t for t, e in zip(a, ends_a, strict=True) if low < e <= high],
                [t for t, e in zip(b, ends_b, strict=True) if low < e <= high],
            )

        def closed(low: int, high: int) -> dict:
            tokens = between(low, high)
            return dict(zip(("n_groups", "groups", "links"), self._group(*tokens), strict=True))

        left, right = between(0, cut), between(cut, ends_a[-1])
        last, first = between(before, cut), between(cut, behind)
        return (
            Fragment(True, True, *map(len, left), last_a=last[0], last_b=last[1], **closed(0, before)),
            Fragment(True, True, *map(len, right), *first, **closed(behind, ends_a[-1])),
        )

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges."""
        exact = left.exact and right.exact
        counts = (left.n_a + right.n_a, left.n_b + right.n_b)
        a, b = left.last_a + right.first_a, left.last_b + right.first_b
        if not exact:
            return Fragment(exact=False)
        if not right.ends:
            return left._replace(
                n_a=counts[0], n_b=counts[1], last_a=left.last_a + right.last_a, last_b=left.last_b + right.last_b
            )
        if not left.ends:
            return right._replace(n_a=counts[0], n_b=counts[1], first_a=a, first_b=b)
        n, groups, links = self._group(a, b)
        return Fragment(
            True, True, *counts, left.first_a, left.first_b, left.n_groups + n + right.n_groups,
            ";".join(filter(None, (left.groups, groups, right.groups))), left.links + links + right.links,
            right.last_a, right.last_b,
        )


def _per_word(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each word's values, of which it has as many as its size."""
    return np.diff(np.append(0, values.cumsum())[sizes.cumsum()], prepend=0)


def _portions(texts: list[str]) -> Iterator[int]:
    """Where to cut a list so that each part has about ALIGNED_AT_ONCE characters at most."""
    held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > ALIGNED_AT_ONCE:
            yield i
            held = 0
        held += len(text)
    if texts:
        yield len(texts)


def _words(text: str) -> list[str]:
    """A text's words without the blank before each; a run of blanks stays with a word."""
    if text.startswith(" ") or _BLANK_RUN.search(text):
        return _WORD_START.split(text)
    return text.split(" ")


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """One aligner per worker process, kept between tasks."""
    return Aligner(definition, model)


def _columns(found: list[Fragment]) -> list:
    """The result columns of whole texts; all zero where a side doesn't give back the text."""
    found = [f if f.exact and f.n_a else Fragment() for f in found]
    offsets = np.cumsum([0, *(len(f.links) // 8 for f in found)], dtype=np.int32)
    links = np.frombuffer(b"".join(f.links for f in found), np.int64)
    return [
        [f.n_a for f in found], [f.n_b for f in found], [f.n_groups for f in found],
        [f.groups for f in found], pa.ListArray.from_arrays(pa.array(offsets), pa.array(links)),
    ]


def byte_ranges(text: str, size: int) -> Iterator[tuple[str | None, int, str | None, str | None, int]]:
    """A text in ranges of about ``size`` characters: (first, first_cut, words, last, last_cut).

    ``words`` are whole. A range may begin within the word ``first`` and end within
    the word ``last``, at the byte that the cut gives. Where no short word lies across
    its end, a range goes on to the next word.
    """
    begin, first, first_cut = 0, None, 0
    while True:
        end = begin + size
        starts = [m.start() for m in _WORD_START.finditer(text, max(begin, end - SPLIT_WORD), end)]
        following = _WORD_START.search(text, end) if end < len(text) else None
        if following is None:
            yield first, first_cut, text[begin:], None, 0
            return
        if starts and following.start() - starts[-1] <= SPLIT_WORD and starts[-1] > begin:
            last = text[starts[-1] + 1 : following.start()]
            cut = 1 + len(text[starts[-1] + 1 : end].encode())
            yield first, first_cut, text[begin : starts[-1]], last, cut
            first, first_cut = last, cut
        else:
            yield first, first_cut, text[begin : following.start()], None, 0
            first, first_cut = None, 0
        begin = following.end()


_RANGES = "_row long, seq long, first string, first_cut int, words string, last string, last_cut int"
_FRAGMENTS = (
    "_row long, seq long, exact boolean, ends boolean, n_a long, n_b long, first_a array<int>, "
    "first_b array<int>, n_groups long, groups string, links array<long>, last_a array<int>, last_b array<int>"
)


def _align_long(texts: DataFrame, shared, size: int) -> DataFrame:
    """The result columns by ``_row`` for very long texts, whose ranges are spread over tasks."""

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row, text in zip(frame["_row"], frame["text"], strict=True):
                for seq, part in enumerate(byte_ranges(text, size)):
                    yield pd.DataFrame([(row, seq, *part)], columns=[c.split()[0] for c in _RANGES.split(", ")])

    def rows(row: int, seq: int, found: Fragment) -> pd.DataFrame:
        found = found._replace(links=np.frombuffer(found.links, np.int64))
        return pd.DataFrame([(row, seq, *found)], columns=[c.split()[0] for c in _FRAGMENTS.split(", ")])

    def fragment(values: tuple) -> Fragment:
        found = Fragment(*[v.tolist() if isinstance(v, np.ndarray) and v.dtype == np.int32 else v for v in values])
        return found._replace(links=found.links.tobytes())

    def start(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(*shared.value)
        for frame in frames:
            for row, seq, first, first_cut, words, last, last_cut in frame.itertuples(index=False):
                parts = aligner.whole([words])
                if first is not None:
                    parts.insert(0, aligner.halves(first, first_cut)[1])
                if last is not None:
                    parts.append(aligner.halves(last, last_cut)[0])
                yield rows(row, seq, reduce(aligner.join, parts))

    def join(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        parts = [fragment(row[2:]) for row in frame.sort_values("seq").itertuples(index=False)]
        return rows(*key, reduce(_aligner(*shared.value).join, parts))

    ranges = texts.mapInPandas(cut, _RANGES).repartition("_row", "seq")
    fragments = ranges.mapInPandas(start, _FRAGMENTS)
    longest = texts.agg(F.max(F.char_length("text"))).first()[0] or 0
    width = 1
    while width * size <= longest:
        level = F.floor(F.col("seq") / JOINED_AT_ONCE).alias("seq")
        fragments = fragments.groupBy("_row", level).applyInPandas(join, _FRAGMENTS)
        width *= JOINED_AT_ONCE
    return fragments.select("_row", *_RESULT.names)


def align_texts(
    docs: DataFrame, definition: str, model: bytes, lake: Lake, text: str = "text", size: int = RANGE
) -> DataFrame:
    """Add the alignment of every text, and leave the text out.

    ``definition`` is the JSON of a byte-level BPE tokenizer (side a), ``model`` a
    SentencePiece model (side b); both encode the text with a blank before it. Adds
    ``n_a``, ``n_b`` and ``n_groups``, ``groups`` (as ``a1,a2|b1;a3|b2,b3``) and ``links``:
    a number per pair of overlapping tokens, a's id times 2^32 plus b's. NULL and
    empty texts and those that a side doesn't give back byte for byte have no tokens:
    zeros, an empty text and no links. Repeated rows stay repeated, and columns with
    the names of new ones are replaced.

    Texts of over ``size`` characters are first written to ``lake`` under a row number.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))  # about 2 MB
    others = [c for c in docs.columns if c.lower() not in {text.lower(), "_row", *_RESULT.names}]
    docs = docs.select(F.col(f"`{text}`").alias("_text"), *[F.col(f"`{c}`") for c in others])
    long = F.coalesce(F.char_length("_text") > size, F.lit(False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(begin, SLICE_ROWS)
                texts = part.column(0).to_pylist()
                found = iter(aligner.whole([t for t in texts if t]))
                new = _columns([next(found) if t else Fragment() for t in texts])
                yield pa.record_batch([*part.columns[1:], *map(pa.array, new)], names=[*others, *_RESULT.names])

    short = docs.where(~long).mapInArrow(run, StructType([*docs.drop("_text").schema.fields, *_RESULT.fields]))
    kept = lake.write_new(docs.where(long).withColumn("_row", F.monotonically_increasing_id()), "long_texts")
    aligned = _align_long(kept.select("_row", F.col("_text").alias("text")), shared, size)
    return short.unionByName(kept.drop("_text").join(aligned, "_row").drop("_row"))


def _link_sums(links: DataFrame, counts: DataFrame) -> DataFrame:
    return links.join(counts, "link").groupBy("_row").agg(
        F.count("*").alias("n_links"), F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum")
    )


def weigh_links(aligned: DataFrame, lake: Lake, frequent: int = FREQUENT_LINKS) -> DataFrame:
    """Add how common each row's links are among all rows, and leave the links out.

    ``n_links`` counts a row's links, ``count_sum`` adds up how often each occurs in all
    rows, and ``n_best`` counts those that are the most frequent of their b token, ties
    included. Rows without links have zeros.

    The few links that make up much of all text are looked up in a broadcast table,
    so none of them gathers in one task; only the others are shuffled.
    """
    rows = lake.write_new(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned_texts")
    links = rows.select("_row", F.explode("links").alias("link"))
    side_b: Column = F.col("link").bitwiseAND(0xFFFFFFFF)
    # One row per different pair; a b token has at most as many as side a has tokens.
    counts = lake.write_new(
        links.groupBy("link").count().withColumn(
            "best", F.col("count") == F.max("count").over(Window.partitionBy(side_b))
        ),
        "link_counts",
    )
    least = (counts.agg(F.sum("count")).first()[0] or 0) // frequent
    common = F.broadcast(counts.where(F.col("count") > least))
    rare = links.join(common.select("link"), "link", "left_anti")
    parts = _link_sums(links, common).unionByName(_link_sums(rare, counts.where(F.col("count") <= least)))
    names = ["n_links", "n_best", "count_sum"]
    sums = parts.groupBy("_row").agg(*[F.sum(n).alias(n) for n in names])
    kept = rows.select([c for c in rows.columns if c.lower() not in {"links", *names}])
    return kept.join(sums, "_row", "left").fillna(0, names).drop("_row")
