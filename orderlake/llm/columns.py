"""Add columns computed from a text column, one Arrow batch at a time.

The text operators share this way of running: rows stay where they are (no
shuffle), every other column passes through untouched, and the work is a
function from a list of texts to one list of values per new column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Rows handed to an operator at once; bounds what a task holds beside its input batch.
SLICE_ROWS = 256

#: From the values of one column of a slice to one list (or Arrow array) per new column.
Compute = Callable[[list], list]


def without(df: DataFrame, names: list[str]) -> list[str]:
    """The columns of ``df`` that no new column replaces (names compare without case)."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def add_columns(
    df: DataFrame,
    source: str,
    fields: StructType,
    start: Callable[[], Compute],
    binary: bool = False,
    arrow: bool = False,
) -> DataFrame:
    """``df`` with ``fields`` added, computed from the column ``source``.

    ``start`` runs once per task and returns the function that computes the
    new columns. With ``binary`` the texts arrive as UTF-8 bytes, and with
    ``arrow`` the values arrive as an Arrow array instead of a list. NULLs arrive
    as None. An existing column with the name of a new one is replaced, as
    ``withColumn`` does, unless it is the source itself, which must stay.
    """
    if source.lower() in {n.lower() for n in fields.names}:
        raise ValueError(f"the result would replace its source column {source!r}")
    kept = df.select([F.col(f"`{c}`") for c in without(df, fields.names)])
    position = [c.lower() for c in kept.columns].index(source.lower())
    schema = StructType(kept.schema.fields + fields.fields)
    types = [to_arrow_type(f.dataType) for f in fields.fields]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(begin, SLICE_ROWS)
                values = part.column(position)
                if binary:
                    values = values.cast(pa.binary())
                new = [
                    c if isinstance(c, pa.Array) else pa.array(c, t)
                    for c, t in zip(
                        compute(values if arrow else values.to_pylist()), types, strict=True
                    )
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=names)

    return kept.mapInArrow(run, schema)
