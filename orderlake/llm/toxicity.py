"""Toxic documents and the sentences that make them so.

Only whole documents are labelled, but it takes one sentence to make a document
toxic. So each sentence gets a probability of its own, and the document's is
their noisy-or: the chance that at least one is toxic. The weights are learned
through that formula from document labels (multiple-instance learning), which
then also tells which sentences offend.
"""

from __future__ import annotations

import re
import uuid
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from orderlake.llm.columns import add_columns
from orderlake.llm.training import ByWord, hashed, labelled_sample, sigmoid

#: The training sample: at most so many documents, none longer than so many bytes.
SAMPLE_DOCUMENTS, SAMPLE_TEXT_BYTES = 10_000, 20_000
#: Buckets that hashed features share; the model is one float each.
BUCKETS = 1 << 19
#: Documents that a feature must occur in to be learned; rarer ones only fit noise.
LEAST_DOCUMENTS = 5
EPOCHS, BATCH_DOCUMENTS, LEARNING_RATE = 5, 64, 0.3
#: What a document must score to count as toxic, and a sentence to be reported.
THRESHOLD = 0.3

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")


def sentences(text: str | None) -> list[tuple[str, set[str]]]:
    """The sentences of a text that have a word, each with its distinct lower-cased words."""
    found = _SENTENCE.findall(text) if text else []
    return [(s, words) for s in found if (words := set(_WORD.findall(s.lower())))]


def word_features(word: str) -> list[int]:
    """Buckets of a lower-cased word: itself and its beginnings, which inflected forms share."""
    return [hashed("=" + word, BUCKETS)] + [
        hashed(word[:n], BUCKETS) for n in range(4, min(len(word), 8) + 1)
    ]


class ToxicityModel:
    """A weight per feature and a bias, shared by all sentences."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        self.weights, self.bias, self.id = weights, bias, uuid.uuid4().hex

    @classmethod
    def fit(cls, texts: list[str], labels: list[int]) -> ToxicityModel:
        """Minibatch gradient descent (Adagrad) on the noisy-or's cross-entropy.

        With no toxic document, or only toxic ones, every text scores their share.
        """
        share = float(np.mean(labels)) if labels else 0.0
        if not 0 < share < 1:
            return cls(np.zeros(BUCKETS, np.float32), 30.0 if share else -30.0)
        features = ByWord(lambda w: np.array(word_features(w), np.int32))
        bags = []  # per document: features of all sentences, and their number in each
        for text in texts:
            rows = [np.concatenate([features[w] for w in sorted(ws)]) for _, ws in sentences(text)]
            bags.append((np.concatenate(rows), [len(r) for r in rows]) if rows else None)
        # Documents of each label that have a feature. Their ratio is where learning starts.
        seen = np.zeros((2, BUCKETS))
        for bag, label in zip(bags, labels, strict=True):
            if bag:
                seen[label, np.unique(bag[0])] += 1
        common = seen.sum(axis=0) >= LEAST_DOCUMENTS
        start_weights = np.log((seen[1] + 3) / (seen[0] * share / (1 - share) + 3))
        weights = np.maximum(start_weights * common, 0).astype(np.float32)
        y = np.array(labels, np.float64)
        used = np.array([i for i, b in enumerate(bags) if b is not None])
        bias, bias_square = -9.0, 1.0
        squares = np.full(BUCKETS, 1e-3, np.float32)
        random = np.random.default_rng(0)
        for _ in range(EPOCHS):
            random.shuffle(used)
            for begin in range(0, len(used), BATCH_DOCUMENTS):
                batch = used[begin : begin + BATCH_DOCUMENTS]
                feature = np.concatenate([bags[i][0] for i in batch])
                length = np.array(list(chain.from_iterable(bags[i][1] for i in batch)))
                in_document = [len(bags[i][1]) for i in batch]
                start = np.cumsum(length) - length
                z = bias + np.add.reduceat(weights[feature], start)
                clean = np.add.reduceat(
                    np.logaddexp(0, z), np.cumsum(in_document) - in_document
                )  # minus the log of the chance that no sentence is toxic
                toxic = -np.expm1(-clean)
                pull = np.where(y[batch] > 0, -np.exp(-clean) / np.maximum(toxic, 1e-9), 1.0)
                slope = sigmoid(z) * np.repeat(pull, in_document)
                gradient = np.bincount(feature, np.repeat(slope, length), BUCKETS)
                gradient *= common
                squares += gradient**2
                weights -= (LEARNING_RATE * gradient / np.sqrt(squares)).astype(np.float32)
                # No word makes up for a toxic one, so no weight is negative.
                np.maximum(weights, 0, out=weights)
                bias_square += slope.sum() ** 2
                bias -= LEARNING_RATE * slope.sum() / np.sqrt(bias_square)
        return cls(weights, float(bias))

    def word_weights(self) -> ByWord:
        """The summed weight of a word's features."""
        weights = self.weights.tolist()
        return ByWord(lambda word: sum([weights[f] for f in word_features(word)]))


_weights: dict[str, ByWord] = {}


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the documents' texts and ``labels`` (doc_id, toxic), held-out rows aside."""
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_DOCUMENTS, SAMPLE_TEXT_BYTES)
    rows = sorted((r["text"], int(r["label"])) for r in sample.toLocalIterator())
    return ToxicityModel.fit([t for t, _ in rows], [y for _, y in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_sentences``, those that reach the threshold.

    Whole texts are scored. NULL and empty texts, and those without a word,
    score 0. All rows and other columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 bytes a bucket

    def start():
        own = shared.value
        if own.id not in _weights:
            _weights.clear()
            _weights[own.id] = own.word_weights()
        find, bias = _weights[own.id].__getitem__, own.bias
        limit = float(np.log(THRESHOLD / (1 - THRESHOLD)))

        def compute(texts: list) -> list:
            scores, worst = [], []
            for t in texts:
                found = sentences(t)
                z = np.array([bias + sum(map(find, words)) for _, words in found])
                scores.append(float(-np.expm1(-np.logaddexp(0, z).sum())))
                worst.append([found[i][0].strip() for i in np.flatnonzero(z >= limit).tolist()])
            return [scores, worst]

        return compute

    fields = StructType([
        StructField("toxicity", DoubleType()),
        StructField("toxic_sentences", ArrayType(StringType())),
    ])
    return add_columns(docs, text, fields, start)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The documents that score below the threshold, with their own columns."""
    row = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return score_toxicity(row, model).where(F.col("toxicity") < THRESHOLD).select("row.*")
