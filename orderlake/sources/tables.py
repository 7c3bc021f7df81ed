"""Named tables: where the pipeline's layers live.

A :class:`Lake` is one catalog database plus a root folder on shared storage.
Tables are written with ``saveAsTable`` into the database; stream checkpoints
go under ``<root>/checkpoints``. The format is a setting: Parquet works with
plain Spark, and ``delta`` can be passed when the Delta package is installed.

The root must be on storage every executor and the driver share. By default a
lake is opened under the session's ``spark.checkpoint.dir``; only a local-mode
session with no such setting gets a fresh folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

#: How tables are compressed. Orders are mostly text, which the default codec leaves about twice as large.
COMPRESSION = "zstd"

_SAFE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and scratch tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    A local-mode session without one gets a new folder, which is also set as
    its checkpoint directory; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage before running jobs"
        )
    root = tempfile.mkdtemp(prefix="orderlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def _check_name(name: str) -> str:
    if not _SAFE_NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


class Lake:
    """A database of named tables with a shared root for checkpoints."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        root: str,
        fmt: str = "parquet",
    ) -> None:
        self.spark = spark
        self.database = _check_name(database)
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._own = False
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
            f"LOCATION '{self.root}/warehouse'"
        )

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "orderlake", fmt: str = "parquet") -> Lake:
        """A new, empty lake under the session's shared root."""
        run = uuid.uuid4().hex[:12]
        lake = cls(spark, f"{prefix}_{run}", f"{shared_root(spark)}/{prefix}/{run}", fmt)
        lake._own = True
        return lake

    def drop_own(self) -> None:
        """Drop this lake's database and tables. Only a lake made by :meth:`fresh` can be dropped."""
        if not self._own:
            raise ValueError(f"{self.database} was not made by this session")
        self.spark.sql(f"DROP DATABASE `{self.database}` CASCADE")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_check_name(name)}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{_check_name(name)}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def setting(self, name: str) -> str | None:
        """A setting kept with the lake's database."""
        described = self.spark.sql(f"DESCRIBE DATABASE EXTENDED `{self.database}`").collect()
        kept = next((r[1] for r in described if r[0] == "Properties"), "")
        found = re.search(rf"\({re.escape(name)},([^()]*)\)", kept)
        return found[1] if found else None

    def set(self, name: str, value: str) -> None:
        self.spark.sql(f"ALTER DATABASE `{self.database}` SET DBPROPERTIES ('{name}' = '{value}')")

    def checkpoint(self, sink: str) -> str:
        """Checkpoint folder of one streaming sink; it belongs to that sink only."""
        return f"{self.root}/{self.setting(f'checkpoint.{sink}') or f'checkpoints/{_check_name(sink)}'}"

    def new_checkpoint(self, sink: str) -> str:
        """An unused checkpoint folder for a sink, relative to the lake's root."""
        return f"checkpoints/{_check_name(sink)}-{uuid.uuid4().hex[:12]}"

    def set_checkpoint(self, sink: str, folder: str) -> None:
        """Let a sink's stream go on from another checkpoint folder."""
        self.set(f"checkpoint.{sink}", folder)

    def folder(self, name: str) -> str:
        """A folder for files this lake writes outside the catalog (exports, messages)."""
        return f"{self.root}/files/{_check_name(name)}"

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Replace a table with ``df`` and return the table as written.

        ``df`` must not read the table it replaces; use :meth:`replace_via_staging`.
        """
        return self._save(df, name, "overwrite")

    def replace_partitions(self, df: DataFrame, name: str) -> None:
        """Replace only those partitions of a table that ``df`` has rows for."""
        conf, setting = self.spark.conf, "spark.sql.sources.partitionOverwriteMode"
        before = conf.get(setting)
        conf.set(setting, "dynamic")
        try:
            df.write.mode("overwrite").insertInto(self.qualified(name))
        finally:
            conf.set(setting, before)

    def write_new(self, df: DataFrame, name: str) -> DataFrame:
        """Create a table that must not exist yet."""
        return self._save(df, name, "errorifexists")

    def _save(self, df: DataFrame, name: str, mode: str) -> DataFrame:
        """Write a table; files left by a first write that was cut off don't stand in the way.

        They stay where they are, since another run made them, and the table
        gets a folder of its own beside them.
        """
        writer = df.write.format(self.fmt).mode(mode).option("compression", COMPRESSION)
        try:
            writer.saveAsTable(self.qualified(name))
        except PySparkException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            folder = f"{self.root}/warehouse/{name}-{uuid.uuid4().hex[:12]}"
            writer.option("path", folder).saveAsTable(self.qualified(name))
        return self.table(name)

    def replace_via_staging(self, df: DataFrame, name: str) -> DataFrame:
        """Replace a table with a result that may read the table itself.

        The result is written to ``<name>__staging`` first, then the target is
        overwritten from the staging table. The staging table is dropped only
        after the overwrite has succeeded, so a failed overwrite leaves the
        complete result behind.
        """
        staging = f"{name}__staging"
        self.replace(df, staging)
        return self._promote(staging, name)

    def recover(self, name: str) -> bool:
        """Finish a replace that stopped after its staging table was written.

        A staging table left behind holds the complete result of the last
        replace, while the target may be partly overwritten; the target is
        rewritten from it. Call before reading a table that is replaced
        through staging. Returns whether anything was recovered.
        """
        staging = f"{name}__staging"
        if not self.exists(staging):
            return False
        self._promote(staging, name)
        return True

    def _promote(self, staging: str, name: str) -> DataFrame:
        self.replace(self.table(staging), name)
        self.spark.sql(f"DROP TABLE {self.qualified(staging)}")
        return self.table(name)
