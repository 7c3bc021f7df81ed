"""The languages of a document, as a mixture.

Every word has a likelihood in each known language, from character n-grams.
A document is taken as a mixture of languages; expectation-maximisation
estimates its proportions, and the set of languages is chosen by likelihood
less a penalty for each language, so that a few odd words don't add one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from orderlake.llm.columns import add_columns
from orderlake.llm.training import held_out

#: The training sample, shared out among the languages, and how much of each text is read.
SAMPLE_DOCUMENTS, SAMPLE_TEXT_CHARS = 8_000, 20_000
#: N-grams of one to so many characters, hashed into buckets.
NGRAM, BUCKET_BITS = 3, 16
BUCKETS = 1 << BUCKET_BITS
EM_ROUNDS = 8
#: What a further language must add to the log-likelihood, times the log of the word count.
PENALTY = 4.0
#: Words whose likelihoods a worker keeps.
KEPT_WORDS = 400_000

#: The answer for a text without letters.
UNDETERMINED = "und"

_WORD = regex.compile(r"\p{L}+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def ngrams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of the character n-grams of many words, their bounds marked.

    One array per length of n-gram, with a bucket for each character that one
    starts at and BUCKETS where it would run over the word's end; and the
    position at which each word begins.
    """
    code = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(code))  # characters up to the word's end
    mixed, buckets = np.zeros(len(code), np.uint64), []
    for n in range(1, NGRAM + 1):
        following = np.zeros(len(code), np.uint64)
        following[: len(code) - n + 1] = code[n - 1 :]
        mixed = (mixed ^ (following + np.uint64(n))) * np.uint64(0x9E3779B97F4A7C15)
        bucket = (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        buckets.append(np.where(left >= n, bucket, BUCKETS))
    return buckets, ends - sizes


class LanguageModel:
    """Log-likelihoods of n-gram buckets per language."""

    def __init__(self, languages: list[str], table: np.ndarray) -> None:
        self.languages, self.table, self.id = languages, table, uuid.uuid4().hex

    @classmethod
    def fit(cls, samples: Iterable[tuple[str, str]]) -> LanguageModel:
        """From (language, text) pairs; the order of languages is alphabetic."""
        counts: dict[str, np.ndarray] = {}
        for language, text in samples:
            own = counts.setdefault(language, np.zeros(BUCKETS))
            for buckets in ngrams(words_of(text))[0]:
                own += np.bincount(buckets, minlength=BUCKETS + 1)[:BUCKETS]
        languages = sorted(counts)
        if not languages:
            return cls([], np.zeros((BUCKETS, 0)))
        seen = np.array([counts[x] for x in languages]).T + 0.5
        return cls(languages, np.log(seen / seen.sum(axis=0)))


class WordLikelihoods(dict):
    """Row numbers of words in a matrix of log-likelihoods, which grows as words appear."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self.rows = np.zeros((0, len(model.languages)))
        # N-grams that would run over a word's end add nothing.
        self.table = np.vstack([model.table, np.zeros(len(model.languages))])

    def of(self, texts: list[list[str]]) -> np.ndarray:
        """The rows of all words of some texts."""
        if len(self) > KEPT_WORDS:
            self.clear()
        new = list(set().union(*texts).difference(self))
        if new:
            buckets, begins = ngrams(new)
            rows = np.add.reduceat(sum(self.table[b] for b in buckets), begins)
            self.rows = np.concatenate([self.rows[: len(self)], rows])
            self.update(zip(new, range(len(self), len(self.rows)), strict=True))
        find = self.__getitem__
        return self.rows[np.concatenate(
            [np.fromiter(map(find, words), np.int64, len(words)) for words in texts]
        )]


def mixtures(likelihood: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Proportions of the languages chosen for each text, one row per text.

    ``likelihood`` has a row of log-likelihoods per word and ``sizes`` the
    number of words of each text, none of them zero.
    """
    texts, languages = len(sizes), likelihood.shape[1]
    begins = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(texts), sizes)
    best = likelihood.max(axis=1)
    chance = np.exp(likelihood - best[:, None])

    def estimate(allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        """Proportions over the allowed languages, and the log-likelihood they give."""
        share = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(rounds):
            joint = chance * share[text] + 1e-300
            joint /= joint.sum(axis=1, keepdims=True)
            share = np.add.reduceat(joint, begins) / sizes[:, None] * allowed
            share /= share.sum(axis=1, keepdims=True)
        fit = np.log((chance * share[text]).sum(axis=1) + 1e-300)
        return share, np.add.reduceat(fit, begins)

    whole, fit = estimate(np.ones((texts, languages)), EM_ROUNDS)
    # The best single language, then the most likely two, three, ... as long as it pays.
    total = np.add.reduceat(likelihood, begins)
    chosen = np.eye(languages)[total.argmax(axis=1)]
    score = total.max(axis=1) - np.add.reduceat(best, begins)
    cost = PENALTY * np.log(sizes + 1)
    order = np.argsort(-whole, axis=1, kind="stable")
    for size in range(2, languages + 1):
        if not (fit - (size - 1) * cost > score).any():
            break  # not even all languages together would make up for the penalty
        allowed = np.zeros((texts, languages))
        np.put_along_axis(allowed, order[:, :size], 1, axis=1)
        share, own = estimate(allowed, EM_ROUNDS // 2)
        better = own - (size - 1) * cost > score
        chosen[better], score[better] = share[better], (own - (size - 1) * cost)[better]
    return chosen


_likelihoods: dict[str, WordLikelihoods] = {}


def fit_languages(docs: DataFrame) -> LanguageModel:
    """A model from ``text`` and ``lang`` of the documents, held-out rows and NULLs aside.

    Each language gets an equal part of the sample, or all its documents if it
    has fewer; which are taken depends on a hash of their ids alone. Of a long
    text the beginning is read.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel.fit([])
    each = SAMPLE_DOCUMENTS / len(counts)
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, each / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = usable.where((draw < shares[F.col("lang")]) & F.col("text").isNotNull())
    excerpt = F.substring("text", 1, SAMPLE_TEXT_CHARS).alias("text")
    rows = sample.select("lang", excerpt).limit(2 * SAMPLE_DOCUMENTS).toLocalIterator()
    return LanguageModel.fit((r["lang"], r["text"]) for r in rows)


def detect_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, its ``lang_score`` and ``lang_set`` to every document.

    ``lang_pred`` is the language with the largest proportion of the whole
    text, ``lang_score`` that proportion, and ``lang_set`` all languages chosen
    for it, the largest first. A NULL text, one without letters, and any text
    if nothing was learned, is undetermined: ``und``, 0 and no languages. Ties
    go to the first language in alphabetic order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 0.5 MB a language

    def start():
        own = shared.value
        if own.id not in _likelihoods:
            _likelihoods.clear()
            _likelihoods[own.id] = WordLikelihoods(own)
        words = _likelihoods[own.id]

        def compute(texts: list) -> list:
            found = [words_of(t) for t in texts]
            at = [i for i, f in enumerate(found) if f and own.languages]
            names, scores, sets = [UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)
            if at:
                held = [found[i] for i in at]
                shares = mixtures(words.of(held), np.array([len(f) for f in held]))
                for i, share in zip(at, shares, strict=True):
                    order = np.argsort(-share, kind="stable")
                    sets[i] = [own.languages[k] for k in order if share[k] > 0]
                    names[i], scores[i] = sets[i][0], float(share[order[0]])
            return [names, scores, sets]

        return compute

    fields = StructType([
        StructField("lang_pred", StringType()),
        StructField("lang_score", DoubleType()),
        StructField("lang_set", ArrayType(StringType())),
    ])
    return add_columns(docs, text, fields, start)


def drop_undetermined(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents that have a language, with their own columns.

    If nothing was learned, every text with letters is taken to have one.
    """
    row = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    if not model.languages:
        lettered = StructType([StructField("lettered", BooleanType())])
        found = add_columns(
            row, "text", lettered, lambda: lambda texts: [[bool(words_of(t)) for t in texts]]
        )
        return found.where("lettered").select("row.*")
    found = detect_languages(row, model)
    return found.where(F.col("lang_pred") != UNDETERMINED).select("row.*")
