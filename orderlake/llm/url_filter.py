"""Accept or reject pages by their URL.

Rules decide for the hosts and paths they name. The URLs they decide also
train two character models, one of accepted and one of rejected URLs: Markov
models of variable order, in which counts after a long context are smoothed
with those after shorter ones. All other URLs are judged by the difference of
their log-likelihoods, divided by their length, against a threshold calibrated
on decided URLs that the models haven't seen.

The models grow with the input, so they stay distributed: a table of counts is
joined to the distinct strings of the URLs to be judged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderlake.llm.columns import add_columns, without

#: Characters of the longest context, and the weight of the shorter context in each estimate.
ORDER, SMOOTHING = 4, 2.0
#: Distinct strings that a task counts before it hands on what it has.
HELD_STRINGS = 200_000
#: Logarithms are summed up as whole multiples of this part, so their order doesn't matter.
PARTS = 1 << 32
#: Characters that a model with no count at all spreads its chances over.
ALPHABET = 64
#: One decided URL in so many is kept for calibration.
CALIBRATION_PART = 5

ALLOW, BLOCK = "allow", "block"
_BEGIN, _END = "\x02", "\x03"


class Rule(NamedTuple):
    """Decides URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is NULL or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (
        F.translate(host, upper, lower),
        F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")),
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``ruled``, the verdict of the longest rule that fits.

    Both are NULL where no rule fits. Of rules of one length the one with the
    longer host wins. The rules become one expression, made for some hundreds.
    """
    host, path = host_and_path(F.col(url))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host), r)):
        inside = (F.col("host") == r.host) | F.col("host").endswith("." + r.host)
        fits = inside & F.col("path").startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    kept = [F.col(f"`{c}`") for c in without(pages, ["host", "path", "rule", "ruled"])]
    return pages.select(*kept, host.alias("host"), path.alias("path")).withColumns(
        {"rule": rule, "ruled": verdict}
    )


def spelled(url: Column) -> Column:
    """What the models read: the whole URL with its ends marked; NULL if there is nothing to read."""
    return F.when(url != "", F.concat(F.lit(_BEGIN), url, F.lit(_END)))


def text_key(text: Column) -> Column:
    """Sixteen bytes that stand for a text where it is repeated or shuffled."""
    return F.when(text.isNotNull(), F.struct(F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b")))


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each string of up to ORDER + 1 characters occurs, by verdict, in several parts."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())

    def counted() -> pa.RecordBatch:
        strings = list(counts[0] | counts[1])
        columns = [pa.array([c[s] for s in strings], pa.int64()) for c in counts]
        for c in counts:
            c.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(strings, pa.string()), *columns], names=["string", "accepted", "rejected"]
        )

    for batch in batches:
        for verdict, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            own = counts[verdict == BLOCK]
            own[""] += len(text) - 1
            for n in range(1, ORDER + 2):
                own.update([text[i : i + n] for i in range(len(text) - n + 1)])
            if len(own) >= HELD_STRINGS:
                yield counted()
    yield counted()


def count_strings(decided: DataFrame) -> DataFrame:
    """All strings in decided URLs (columns ruled, text), with their counts by verdict."""
    return (
        decided.select("ruled", "text")
        .mapInArrow(_count_strings, "string string, accepted long, rejected long")
        .groupBy("string")
        .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        .checkpoint()
    )


def log_ratio(window: str, counts: dict[str, tuple[int, int]]) -> float:
    """How much likelier the last character is in an accepted URL, after those before it."""
    accepted, rejected, none = 1 / ALPHABET, 1 / ALPHABET, (0, 0)
    for begin in range(len(window) - 1, -1, -1):
        context = counts.get(window[begin:-1], none)
        if not context[0] and not context[1]:
            break  # no longer context was seen either
        both = counts.get(window[begin:], none)
        accepted = (both[0] + SMOOTHING * accepted) / (context[0] + SMOOTHING)
        rejected = (both[1] + SMOOTHING * rejected) / (context[1] + SMOOTHING)
    return log(accepted / rejected)


def score_texts(texts: DataFrame, counts: DataFrame, total: tuple[int, int]) -> DataFrame:
    """``difference`` by ``key`` (see :func:`text_key`) of each distinct ``text``, per character.

    Every character is judged with up to ORDER characters before it. Such a window
    has the same value wherever it stands, so each is worked out once.
    """
    text, window = F.col("text"), F.col("window")
    windows = F.transform(
        F.sequence(F.lit(2), F.length(text)),
        lambda i: text.substr(F.greatest(i - ORDER, F.lit(1)), F.least(i, F.lit(ORDER + 1))),
    )
    read = texts.where(text.isNotNull()).distinct().select(
        text_key(text).alias("key"), F.explode(windows).alias("window")
    )
    places = F.sequence(F.lit(1), F.length(window))
    strings = F.concat(
        F.transform(places, lambda i: window.substr(i, F.length(window) - i + 1)),
        F.transform(places, lambda i: window.substr(i, F.length(window) - i)),
    )
    # The empty string is in every window; its counts are the totals.
    needed = read.select("window").distinct().select(
        "window", F.explode(F.array_remove(F.array_distinct(strings), "")).alias("string")
    )
    known = F.when(F.col("accepted").isNotNull(), F.struct("string", "accepted", "rejected"))
    found = needed.join(counts, "string", "left").groupBy("window").agg(
        F.collect_list(known).alias("known")
    )

    def start():
        def value(row: dict) -> int:
            own = {k["string"]: (k["accepted"], k["rejected"]) for k in row["known"]}
            return round(log_ratio(row["window"], own | {"": total}) * PARTS)

        return lambda rows: [[value(row) for row in rows]]

    values = add_columns(
        found.select("window", F.struct("window", "known").alias("found")),
        "found", StructType([StructField("value", LongType())]), start,
    ).drop("found")
    return read.join(values, "window").groupBy("key").agg(
        (F.sum("value") / F.count("value") / PARTS).alias("difference")
    )


def calibrated(decided: DataFrame, scores: DataFrame) -> float:
    """The threshold that parts decided URLs (columns ruled, key) best; 0 if it can't be told."""
    # Differences rounded to hundredths, with how many URLs of each verdict have them.
    steps = (
        decided.groupBy("key")
        .agg(F.count_if(F.col("ruled") == ALLOW).alias("accepted"),
             F.count_if(F.col("ruled") == BLOCK).alias("rejected"))
        .join(scores, "key")
        .groupBy(F.round("difference", 2).alias("score"))
        .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        .orderBy("score")
        .collect()
    )
    threshold = 0.0
    accepted, rejected = (sum(r[k] for r in steps) for k in ("accepted", "rejected"))
    if accepted and rejected:
        best, lost, caught = 1.0, 0, 0
        for r, above in zip(steps, steps[1:]):  # a threshold between two scores
            lost, caught = lost + r["accepted"], caught + r["rejected"]
            balance = 1 - lost / accepted + caught / rejected
            if balance > best:
                best, threshold = balance, (r["score"] + above["score"]) / 2
    return threshold


def filter_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``difference`` and ``verdict`` to every page.

    The verdict is the longest fitting rule's, else ``allow`` if the difference
    reaches the calibrated threshold and ``block`` if not. The models read the whole
    URL, what follows the path included. A NULL or empty one says nothing and is allowed. If the rules accept no URL or
    reject none, there is nothing to compare: all differences are 0 and allowed.
    """
    ruled = apply_rules(pages, rules, url)
    address = F.col(f"`{url}`")
    rows = ruled.select(F.struct("*").alias("page"), "ruled", spelled(address).alias("text"),
                        text_key(spelled(address)).alias("key"),
                        (F.crc32(address) % CALIBRATION_PART == 0).alias("kept_back"))
    decided = rows.where("ruled IS NOT NULL AND text IS NOT NULL")
    counts = count_strings(decided.where("NOT kept_back"))
    total = counts.where("string = ''").first()
    threshold, difference = 0.0, F.lit(0.0)
    if total and total["accepted"] and total["rejected"]:
        total = (total["accepted"], total["rejected"])
        scores = score_texts(rows.select("text"), counts, total).checkpoint()
        threshold = calibrated(decided.where("kept_back"), scores)
        rows = rows.join(scores, "key", "left")
        difference = F.coalesce("difference", F.lit(0.0))
    known = (difference >= threshold) | F.col("text").isNull()
    verdict = F.coalesce("ruled", F.when(known, ALLOW).otherwise(BLOCK))
    plain = without(ruled, ["verdict", "ruled", "difference"])
    return rows.select(*[F.col(f"page.`{c}`") for c in plain], difference.alias("difference"),
                       verdict.alias("verdict"))
