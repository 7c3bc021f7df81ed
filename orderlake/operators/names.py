"""Find the stored name meant by a misspelled one, without comparing all pairs.

A name within ``k`` edits of another keeps at least one of its ``k + 1`` parts whole,
moved by at most ``k`` places. So only names that share such a part are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _compared(name: str) -> Column:
    return F.trim(F.lower(F.col(name)))


def _numbers(first: int | Column, last: int | Column) -> Column:
    return F.explode(F.sequence(*[F.lit(x) if isinstance(x, int) else x for x in (first, last)]))


def _part(length: Column, parts: int) -> tuple[Column, Column]:
    """Where part ``i`` of a name of this length begins, counted from 0, and its length."""
    begin, end = (F.floor((F.col("i") + n) * length / parts).cast("int") for n in (0, 1))
    return begin, end - begin


def match_restaurant_names(typed: DataFrame, restaurants: DataFrame, most_edits: int = 2) -> DataFrame:
    """The restaurant with the name closest to each ``typed_name``, NULL if none is close enough.

    Names are compared in lower case without blanks at either end. ``edits`` counts the
    characters to insert, delete or replace, at most ``most_edits``. Ties go to the
    smallest ``restaurant_id``, then the smallest name as stored. One row per
    different ``typed_name``.
    """
    k, parts = most_edits, most_edits + 1
    asked = typed.select("typed_name").distinct().withColumn("t", _compared("typed_name"))
    # One row per different name: the restaurant that wins its ties.
    stored = restaurants.where("restaurant_name IS NOT NULL").groupBy(_compared("restaurant_name").alias("r")).agg(
        F.min(F.struct("restaurant_id", "restaurant_name")).alias("restaurant")
    )
    begin, length = _part(F.col("size"), parts)
    kept = stored.select("r", F.length("r").alias("size"), _numbers(0, k).alias("i")).select(
        "r", "size", "i", F.col("r").substr(begin + 1, length).alias("piece")
    )
    places = (
        asked.select("t").distinct()
        .select("t", _numbers(F.greatest(F.length("t") - k, F.lit(0)), F.length("t") + k).alias("size"))
        .select("*", _numbers(0, k).alias("i"))
        .select("*", _numbers(-k, k).alias("moved"))
        .select("t", "size", "i", (begin + F.col("moved")).alias("from"), length.alias("length"))
        .where((F.col("from") >= 0) & (F.col("from") + F.col("length") <= F.length("t")))
        .select("t", "size", "i", F.col("t").substr(F.col("from") + 1, F.col("length")).alias("piece"))
    )
    near = (
        places.join(kept, ["size", "i", "piece"]).select("t", "r").distinct()
        .withColumn("edits", F.levenshtein("t", "r", k)).where("edits >= 0")
    )
    best = near.join(stored, "r").groupBy("t").agg(F.min(F.struct("edits", "restaurant")).alias("best"))
    return asked.join(best, "t", "left").select(
        "typed_name", "best.restaurant.restaurant_id", "best.restaurant.restaurant_name", "best.edits"
    )
