"""Batch loads and exports: manifests, bulk history, JSON Lines exports.

Row counts are taken with an :class:`~pyspark.sql.Observation` on the write
itself, so a load or export is one pass over its data, not a write followed
by a recount.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import DATASET_SCHEMAS, LOOKUP_NAMES, ORDER_SCHEMA
from orderlake.sources.datasets import Datasets, conform
from orderlake.sources.tables import Lake

COUNT_SCHEMA = "table_name string, row_count bigint"

DEFAULT_MANIFEST = [*LOOKUP_NAMES, "bulk_orders"]


def counted(df: DataFrame, label: str) -> tuple[DataFrame, Observation]:
    """``df`` with a row-count observation attached, read after its first action."""
    obs = Observation(label)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def count_table(spark: SparkSession, counts: Iterable[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(list(counts), COUNT_SCHEMA)


def write_counted(lake: Lake, df: DataFrame, name: str) -> int:
    """Replace table ``name`` with ``df`` and return the rows written."""
    observed, obs = counted(df, f"load_{name}")
    lake.replace(observed, name)
    return int(obs.get["rows"])


Manifest = str | Iterable[str] | Iterable[Mapping[str, str]]


def manifest_names(spark: SparkSession, manifest: Manifest) -> list[str]:
    """Dataset names of a manifest, in order, each once.

    A manifest is a list of names, a list of ``{"file": name}`` entries, or
    the path of a JSON file holding such a list (a small settings file).
    """
    if isinstance(manifest, str):
        rows = spark.read.option("multiLine", True).json(manifest).select("file").collect()
        entries = [r["file"] for r in rows]
    else:
        entries = [m["file"] if isinstance(m, Mapping) else m for m in manifest]
    return list(dict.fromkeys(entries))


def load_manifest(
    lake: Lake, datasets: Datasets, manifest: Manifest = DEFAULT_MANIFEST
) -> DataFrame:
    """Load each dataset named in ``manifest`` into a table of the same name.

    Names are loaded once each, in manifest order; a name with no dataset
    fails the job. Returns one row per name with the rows loaded.
    """
    names = manifest_names(lake.spark, manifest)
    counts = []
    for name in names:
        df = datasets.read(name, DATASET_SCHEMAS.get(name))
        counts.append((name, write_counted(lake, df, name)))
    return count_table(lake.spark, counts)


def table_contents(lake: Lake, names: Iterable[str]) -> DataFrame:
    """One row per table: its name, rows, and NULL fields over all rows and columns."""
    parts = []
    for name in names:
        df = lake.table(name)
        nulls = sum((F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns), F.lit(0))
        parts.append(df.agg(F.count("*").alias("row_count"), nulls.alias("null_values")).select(
            F.lit(name).alias("table_name"), "row_count", "null_values"
        ))
    return reduce(DataFrame.unionByName, parts)


def load_bulk_orders(lake: Lake, bulk: DataFrame, only_if_absent: bool = False) -> DataFrame:
    """Write the bulk order history to bronze ``bulk_orders`` under the order schema.

    With ``only_if_absent`` an existing table is left as loaded: a stream
    that stages from it would otherwise take its rows a second time.
    """
    if not (only_if_absent and lake.exists("bulk_orders")):
        lake.replace(conform(bulk, ORDER_SCHEMA), "bulk_orders")
    return lake.table("bulk_orders")


def export_json(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write each table to ``<folder>/<name>`` as JSON Lines with NULL fields kept.

    An existing ``<folder>/<name>`` fails the export rather than being
    replaced. Returns one row per table with the records written.
    """
    counts = []
    for name, df in tables.items():
        observed, obs = counted(df, f"export_{name}")
        (
            observed.write.mode("errorifexists")
            .option("ignoreNullFields", "false")
            .json(f"{folder.rstrip('/')}/{name}")
        )
        counts.append((name, int(obs.get["rows"])))
    return count_table(spark, counts)


def write_json_arrays(df: DataFrame, folder: str, rows_per_array: int = 5_000) -> None:
    """Write ``df`` as files that each hold one JSON array, NULL fields included.

    No array has more than ``rows_per_array`` records, so none outgrows a task. An
    empty table gives a file with an empty array.
    """
    record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    # The id counts the rows of each partition from a multiple of 2^33.
    block = F.floor(F.monotonically_increasing_id() / rows_per_array)
    arrays = df.select(record.alias("record"), block.alias("block")).groupBy("block").agg(
        F.concat(F.lit("["), F.array_join(F.collect_list("record"), ",\n"), F.lit("]")).alias("value")
    ).select("value")
    empty = df.sparkSession.createDataFrame([("[]",)], "value string")
    arrays.union(empty).write.option("maxRecordsPerFile", 1).text(folder)
