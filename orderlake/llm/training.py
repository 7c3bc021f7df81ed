"""Bounded samples of labelled documents, and hashed features of words."""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from all training: a quarter, by the CRC-32 of its id as text.

    False for a NULL id.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, limit: int, most_bytes: int
) -> DataFrame:
    """At most ``limit`` labelled texts to fit a classifier on: columns text and label.

    Both tables have ``doc_id``. Held-out documents, NULL ids, labels and texts
    and texts of over ``most_bytes`` bytes are left out of the sample (never out
    of what a model is applied to), so the sample's size is bounded. Which
    documents are taken depends on a hash of their ids alone.
    """
    known = labels.where(
        F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out()
    ).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= most_bytes)
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label").limit(limit)


def hashed(feature: str, buckets: int) -> int:
    """The bucket of a feature, the same in every process."""
    return crc32(feature.encode()) % buckets


class ByWord(dict):
    """Values computed once per word; emptied when it holds ``most`` words."""

    def __init__(self, make: Callable[[str], object], most: int = 500_000) -> None:
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, word: str) -> object:
        if len(self) >= self.most:
            self.clear()
        value = self.make(word)
        if len(word) <= 64:
            self[word] = value
        return value


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
