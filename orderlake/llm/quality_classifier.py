"""Document quality from learned subword embeddings.

Each word has a vector of its own and one per character n-gram, all in hashed
tables; a document is the average of its vectors, and a softmax layer turns
that into class probabilities. Vectors and layer are learned together by
stochastic gradient descent in numpy, from a bounded sample of labelled texts.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from orderlake.llm.columns import add_columns
from orderlake.llm.training import ByWord, hashed, labelled_sample

#: The training sample: at most so many documents, none longer than so many bytes.
SAMPLE_DOCUMENTS, SAMPLE_TEXT_BYTES = 4_000, 5_000
BUCKETS, DIMENSIONS = 1 << 17, 8
NGRAMS = (2, 3)
#: Few documents are gone through more often, up to the given number of steps.
STEPS, BATCH_DOCUMENTS, LEARNING_RATE = 700, 32, 0.5
#: The probability from which a document counts as good.
THRESHOLD = 0.7

#: Stands for a word that repeats the one before it.
_AGAIN = "\0again"


def words(text: str | None) -> list[str]:
    """White-space words; a word equal to the one before it counts as a repetition."""
    found = text.split() if text else []
    return [_AGAIN if a == b else a for a, b in zip(found, [None, *found])]


def subwords(word: str) -> list[str]:
    """A word and its character n-grams, the word's bounds marked."""
    if word == _AGAIN:
        return [word]
    marked = f"<{word}>"
    return ["=" + word] + [marked[i : i + n] for n in NGRAMS for i in range(len(marked) - n + 1)]


class QualityModel:
    """Embeddings and the softmax layer over the classes 0 (poor) and 1 (good)."""

    def __init__(self, vectors: np.ndarray, layer: np.ndarray, bias: np.ndarray) -> None:
        self.vectors, self.layer, self.bias, self.id = vectors, layer, bias, uuid.uuid4().hex

    @classmethod
    def fit(cls, texts: list[str], labels: list[int]) -> QualityModel:
        """With one class only, or no text, every text scores that class's share."""
        random = np.random.default_rng(0)
        vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
        vectors = vectors.astype(np.float32)
        layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
        share = float(np.mean(labels)) if labels else 0.5
        if not 0 < share < 1 or not texts:
            return cls(vectors, layer, np.array([0, 60 * (share - 0.5)], np.float32))
        features = ByWord(lambda w: np.array([hashed(g, BUCKETS) for g in subwords(w)], np.int32))
        bags = [np.concatenate([np.zeros(0, np.int32), *map(features.__getitem__, words(t))])
                for t in texts]
        y = np.array(labels)
        used = np.array([i for i, b in enumerate(bags) if len(b)])
        step = 0
        while step < STEPS and len(used):
            random.shuffle(used)
            for begin in range(0, len(used), BATCH_DOCUMENTS):
                batch = used[begin : begin + BATCH_DOCUMENTS]
                rate = LEARNING_RATE * max(1 - step / STEPS, 0.01)
                step += 1
                length = np.array([len(bags[i]) for i in batch])
                feature = np.concatenate([bags[i] for i in batch])
                start = np.cumsum(length) - length
                mean = np.add.reduceat(vectors[feature], start) / length[:, None]
                scores = mean @ layer + bias
                odds = np.exp(scores - scores.max(axis=1, keepdims=True))
                error = odds / odds.sum(axis=1, keepdims=True)
                error[np.arange(len(batch)), y[batch]] -= 1
                # Every feature of a document moves by the same vector.
                move = (rate * error @ layer.T / length[:, None]).astype(np.float32)
                layer -= rate * (mean.T @ error) / len(batch)
                bias -= rate * error.sum(axis=0) / len(batch)
                document = np.repeat(np.arange(len(batch)), length)
                for d in range(DIMENSIONS):
                    vectors[:, d] -= np.bincount(feature, move[document, d], BUCKETS)
        return cls(vectors, layer, bias)

    def word_shares(self) -> ByWord:
        """Per word, its part in the score difference of the classes and its number of vectors.

        The softmax of an average is linear in the words, so both can be summed
        over a document; they are the two parts of one complex number.
        """
        worth = (self.vectors @ (self.layer[:, 1] - self.layer[:, 0])).tolist()
        find = ByWord(lambda g: worth[hashed(g, BUCKETS)]).__getitem__

        def share(word: str) -> complex:
            if word == _AGAIN:
                return complex(find(word), 1)
            first, *grams = subwords(word)
            return complex(worth[hashed(first, BUCKETS)] + sum(map(find, grams)), len(grams) + 1)

        return ByWord(share)


_shares: dict[str, ByWord] = {}


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from the documents' texts and ``labels`` (doc_id, quality), held-out rows aside."""
    sample = labelled_sample(docs, labels, "quality", SAMPLE_DOCUMENTS, SAMPLE_TEXT_BYTES)
    rows = sorted((r["text"], int(r["label"])) for r in sample.toLocalIterator())
    return QualityModel.fit([t for t, _ in rows], [y for _, y in rows])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``quality``, the probability (0 to 1) that a document is good.

    Whole texts are scored. NULL and empty texts, and those of white space
    only, score 0. All rows and other columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB of vectors

    def start():
        own = shared.value
        if own.id not in _shares:
            _shares.clear()
            _shares[own.id] = own.word_shares()
        find, bias = _shares[own.id].__getitem__, float(own.bias[1] - own.bias[0])

        def compute(texts: list) -> list:
            sums = np.array([sum(map(find, words(t)), 0j) for t in texts])
            score = bias + sums.real / np.maximum(sums.imag, 1)
            good = np.exp(-np.logaddexp(0, -score))
            return [np.where(sums.imag > 0, good, 0.0).tolist()]

        return compute

    return add_columns(docs, text, StructType([StructField("quality", DoubleType())]), start)
