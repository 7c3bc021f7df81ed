"""Input datasets by name under a root folder.

Each dataset is read with its declared schema: Parquet files are projected
and cast to it, JSON is parsed against it. A JSON file holding one array
(``multiline``) is read as one task, so exports are written as JSON Lines,
which split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import DATASET_SCHEMAS


def _shape(schema: T.StructType) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in schema.fields]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in its order, cast to its types (a no-op when they match)."""
    if _shape(df.schema) == _shape(schema):
        return df
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_json(
    spark: SparkSession, path: str, schema: T.StructType | None = None, multiline: bool = False
) -> DataFrame:
    """Read JSON records; with ``multiline`` a file may hold one JSON array."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records of files that each hold one JSON array of objects, under a declared schema.

    A file that isn't one complete array, or a value that doesn't fit its type,
    fails the job. Files without a single byte are passed over, as by all file
    readers. Each file is read whole by one task, so large datasets
    should come in several files.
    """
    text = F.col("value")
    trimmed = F.trim(text, F.lit(" \t\r\n"))
    whole = trimmed.startswith("[") & trimmed.endswith("]")
    # As the only element of an outer array, so that two arrays in a row are no valid JSON.
    arrays = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(T.ArrayType(schema)),
        {"mode": "FAILFAST"},
    )
    broken = F.raise_error(F.concat(F.lit("not one JSON array: "), F.col("file")))
    return (
        spark.read.text(path, wholetext=True)
        .select("value", F.col("_metadata.file_path").alias("file"))
        .select(F.when(whole, arrays).otherwise(broken).alias("arrays"), "file")
        .select(F.when(F.size("arrays") == 1, F.col("arrays")[0]).otherwise(broken).alias("rows"))
        .select(F.inline("rows"))
    )


class Datasets:
    """Datasets stored as ``<root>/<name>.<fmt>`` (a file or a folder of files).

    For ``fmt="json"``, ``multiline=True`` reads files that each hold one JSON
    array; the default reads JSON Lines.
    """

    def __init__(
        self, spark: SparkSession, root: str, fmt: str = "parquet", multiline: bool = False
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.multiline = multiline

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def stream_path(self, name: str) -> str:
        """A path a file stream can follow: a pattern that only the dataset itself matches.

        A stream takes a plain path for a folder; a pattern also takes a single file.
        """
        return f"{self.root}/{name}.{{{self.fmt}}}"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or DATASET_SCHEMAS.get(name)
        path = self.path(name)
        if self.fmt == "json" and self.multiline and schema is not None:
            return read_json_arrays(self.spark, path, schema)
        if self.fmt == "json":
            return read_json(self.spark, path, schema, self.multiline)
        if schema is None:
            return self.spark.read.format(self.fmt).load(path)
        # The declared schema goes to the reader: no footer inference, and
        # columns come back by name in schema order.
        return self.spark.read.format(self.fmt).schema(schema).load(path)
