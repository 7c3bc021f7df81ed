"""Generic relational building blocks used by the order operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.exact import percent


def latest_per_key(
    df: DataFrame, keys: Sequence[str], attrs: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """One row per distinct ``keys`` (NULL is a key of its own), attributes taken together
    from the row that is greatest by ``order_by``, then by the attributes in order.

    NULL loses at every step. This is ``max(struct(...))`` per key, planned as a
    sort-based aggregate with a map-side partial step (the buffer holds strings), so a
    key holding a third of all rows is reduced inside each task before anything is
    shuffled, and no group is collected anywhere.
    """
    return df.groupBy(*keys).agg(latest_of(attrs, order_by).alias("_best")).select(
        *keys, *[F.col(f"_best.{a}").alias(a) for a in attrs]
    )


def latest_of(attrs: Sequence[str], order_by: Sequence[Column]) -> Column:
    """Aggregate: struct of ``attrs`` from the greatest row by ``order_by``, then ``attrs``.

    Can sit beside other aggregates of the same ``groupBy``, so a per-key
    summary and a dimension's attributes come out of one pass.
    """
    ranked = [c.alias(f"_rank{i}") for i, c in enumerate(order_by)]
    return F.max(F.struct(*ranked, *[F.col(a) for a in attrs]))


def share_of_total(df: DataFrame, count_col: str, out: str, places: int = 1) -> DataFrame:
    """Each row's percentage of the column total, rounded half away from zero.

    The window has no partition, so it runs in one task: apply it only to
    aggregated rows, never to raw orders.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(out, percent(F.col(count_col), total, places))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """First ``k`` rows in ``order`` (a distributed top-k, no global sort)."""
    return df.orderBy(*order).limit(k)


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` has no equal in ``parent``; NULL keys never match."""
    return child.join(parent.select(key).distinct(), key, "left_anti")


def row_counts(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    label_col: str = "table_name",
    count_col: str = "row_count",
) -> DataFrame:
    """One row per labelled input with its row count (repeated rows counted)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias(count_col)).select(
            F.lit(label).alias(label_col), F.col(count_col)
        )
        for label, df in tables.items()
    ]
    if not parts:
        return spark.createDataFrame([], f"{label_col} string, {count_col} bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current(dim: DataFrame) -> DataFrame:
    """Current versions of a Type 2 dimension."""
    return dim.where(F.col("is_current"))


def join_dimension(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner equi-join of fact rows (or per-key fact aggregates) to a dimension.

    No hint: the planner broadcasts whichever side is under the broadcast
    threshold at run time and shuffles both otherwise.
    """
    return facts.join(dim, key, "inner")


def join_current(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner join to the current version of a Type 2 dimension (not the version at order time)."""
    return join_dimension(facts, current(dim), key)


def delivered(fact: DataFrame) -> DataFrame:
    """Orders with status 1 (Delivered)."""
    return fact.where(F.col("order_status_id") == 1)


def rated(fact: DataFrame) -> DataFrame:
    """Orders that carry a customer rating."""
    return fact.where(F.col("rating").isNotNull())
