"""Near-duplicate documents by SimHash fingerprints.

Every text gets a 64-bit fingerprint; fingerprints that differ in at most two
bits are linked, and linked documents form a component. Fingerprints are
compared exactly, tile against tile, with numpy exclusive-or and bit counts; a
tile pair is skipped when its bit counts are further apart than the radius,
since each differing bit changes the count by one at most.

To spread that work, the 64 bits are cut into three bands. Two differing bits
leave at least one band equal, so tiles are formed among fingerprints that
share a band, and no link is lost. Copies share one fingerprint and are
reduced to one row before any comparison. Where very many fingerprints share a
band, as those of a large group of near copies do, the other bits are cut into
three again, and so on: no task ever compares more than a bounded number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from orderlake.llm.columns import add_columns

#: Most differing bits of two linked fingerprints.
RADIUS = 2
#: Fingerprints that may share a band before it is cut again, and how often one is cut at
#: most: after four cuts 14 bits are left to differ in, so at most 2**14 fingerprints are.
CROWD, CUTS = 1 << 16, 4
#: Fingerprints per tile, and shingles whose bits are counted at once.
TILE, SHINGLES_AT_ONCE = 256, 65_536


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a text over word shingles, repeats included, as a signed 64-bit integer.

    A-Z are lower-cased, words are split at ASCII white space, and a bit is set
    if more than half of the shingles' XXH64 hashes (seed 42) have it. A text
    with fewer words is one shingle; one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))
    counts = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[begin : begin + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Add the column ``fingerprint`` (long) to every document; NULL texts count as empty."""

    def start():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]

    fields = StructType([StructField("fingerprint", LongType())])
    return add_columns(docs, text, fields, start, binary=True)


def link_tiles(band: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> list[np.ndarray]:
    """Links among rows sorted by (band, bit count), as arrays of two node columns.

    Rows link when their bands are equal and their fingerprints differ in at
    most RADIUS bits. The links returned connect the same nodes as all such
    pairs do, but a dense group gives about one per node: each row carries the
    node it is known to be connected to, and only joins of two such nodes count.
    """
    ones = np.bitwise_count(prints).astype(np.int64)
    label = nodes.copy()
    links = []
    starts = range(0, len(band), TILE)
    for a in starts:
        left = slice(a, a + TILE)
        last_band = band[left][-1]
        for b in range(a, len(band), TILE):
            right = slice(b, b + TILE)
            if band[b] > last_band:
                break
            if band[a] == last_band == band[right][-1] and ones[b] > ones[left].max() + RADIUS:
                break  # every later tile of this band has as many bits or more
            near = np.bitwise_count(prints[left, None] ^ prints[None, right]) <= RADIUS
            near &= band[left, None] == band[None, right]
            if a == b:
                np.fill_diagonal(near, False)
            row, column = np.nonzero(near)
            row, column = row + a, column + b
            touched = np.union1d(row, column)
            while len(row):
                # Each row takes the smallest node among its own and its partners'.
                old = label[touched]
                least = np.minimum(label[row], label[column])
                np.minimum.at(label, row, least)
                np.minimum.at(label, column, least)
                moved = old != label[touched]
                if moved.any():
                    links.append(np.stack([old[moved], label[touched][moved]], axis=1))
                open_ = label[row] != label[column]
                row, column = row[open_], column[open_]
    return links


def _link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each band of a partition sorted by (band, bit count)."""
    held: list[list[np.ndarray]] = []

    def flush(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        band, prints, nodes = columns
        for links in link_tiles(band, prints.view(np.uint64), nodes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(links[:, 0]), pa.array(links[:, 1])], names=["node", "other"]
            )

    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(columns[0]):
            continue
        # The last band of a batch may go on in the next one, so it waits.
        cut = int(np.searchsorted(columns[0], columns[0][-1]))
        if cut or (held and held[-1][0][-1] != columns[0][0]):
            held.append([c[:cut] for c in columns])
            yield from flush([np.concatenate(c) for c in zip(*held, strict=True)])
            held = []
        held.append([c[cut:].copy() for c in columns])
    if held:
        yield from flush([np.concatenate(c) for c in zip(*held, strict=True)])


def cut_mask(mask: int) -> list[int]:
    """Masks that each add a part of the bits not in ``mask`` to it.

    There is one part more than bits that may differ, so two linked
    fingerprints that agree under ``mask`` also agree under one of these.
    """
    free = [1 << bit for bit in range(64) if not mask >> bit & 1]
    parts = RADIUS + 1
    bounds = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(free[a:b]) for a, b in zip(bounds, bounds[1:])]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def in_bands(prints: DataFrame) -> DataFrame:
    """Every fingerprint once per band it is compared in: columns band, fingerprint and node.

    A band is named by a hash of its bits. Should two bands share a name, their
    fingerprints are compared as well, which adds no false link.
    """
    masks, whole = [0], None
    crowded = prints.withColumn("mask", _signed(0))
    for cut in range(CUTS):
        finer = {mask: cut_mask(mask) for mask in masks}
        masks = sorted(set().union(*finer.values()))
        choices = F.create_map(*[
            c for mask, parts in finer.items()
            for c in (_signed(mask), F.array(*map(_signed, parts)))
        ])
        banded = crowded.select(
            F.explode(choices[F.col("mask")]).alias("mask"), "fingerprint", "node"
        ).withColumn("band", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        crowds = None
        if cut < CUTS - 1:
            # At most one row for every CROWD fingerprints.
            crowds = banded.groupBy("band").count().where(F.col("count") > CROWD)
            crowds = crowds.select("band").checkpoint()
        done = crowds is None or crowds.isEmpty()
        ready = banded if done else banded.join(crowds, "band", "left_anti")
        ready = ready.select("band", "fingerprint", "node")
        whole = ready if whole is None else whole.union(ready)
        if done:
            break
        crowded = banded.join(crowds, "band", "left_semi").select("mask", "fingerprint", "node")
    return whole


def links_between(prints: DataFrame) -> DataFrame:
    """Links (node, other) between distinct fingerprints; ``prints`` has node and fingerprint."""
    sorted_bands = in_bands(prints).repartition("band").sortWithinPartitions(
        "band", F.bit_count("fingerprint"), "fingerprint"
    )
    return sorted_bands.mapInArrow(_link_partition, "node long, other long").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """One row (node, root) per linked node: the smallest node it is connected to.

    Each round links every node straight to the smallest neighbour it knows,
    which about halves the distances, until nothing changes. Rounds are
    checkpointed in the session's shared folder, so they survive lost executors.
    """
    state = links.select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    ).where("node != other").distinct().checkpoint()
    digest = _digest(state)
    while True:
        # Every node and its larger neighbours meet the smallest node next to it...
        both = state.union(state.select("other", "node"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = (
            both.join(least, "node")
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct()
        )
        # ...then so do its smaller neighbours and itself.
        low = large.groupBy("node").agg(F.min("other").alias("least"))
        step = large.join(low, "node")
        small = (
            step.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(step.select("node", F.col("least").alias("other")))
            .where("node != other")
            .distinct()
            .checkpoint()
        )
        before, digest, state = digest, _digest(small), small
        if digest == before:
            return state.select("node", F.col("other").alias("root"))


def _digest(links: DataFrame) -> tuple:
    """A figure of a set of links that changes when the set does."""
    hashed = F.xxhash64("node", "other")
    return tuple(links.agg(
        F.count("*"), F.sum(hashed.bitwiseAND(0xFFFFFFFF)), F.bit_xor(hashed)
    ).first())


def near_duplicate_components(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links, the
    document's own included. Documents with equal fingerprints are linked, and
    so are all documents without words. A document without an id is returned
    too, with the component of its fingerprint, or NULL if no numbered document
    is in it. Other columns are dropped.
    """
    marked = fingerprints(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")),
        "text", shingle_words,
    ).select("doc_id", "fingerprint").checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    roots = smallest_reachable(links_between(prints.where("node IS NOT NULL")))
    components = prints.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return marked.join(components, "fingerprint", "left").select(
        F.col("doc_id").alias(doc_id),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """The documents with one left of each component: that with the smallest id.

    Rows without an id are kept, since nothing can name them. Rows that share
    an id count as one document; they stay if any of them has to.
    """
    extra = (
        near_duplicate_components(docs, doc_id, text, shingle_words)
        .groupBy(doc_id)
        .agg(F.bool_or(F.col("component_id") == F.col(doc_id)).alias("stays"))
        .where("NOT stays")
        .select(doc_id)
    )
    return docs.join(extra, doc_id, "left_anti").select(docs.columns)
