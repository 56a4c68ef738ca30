"""Writing job outputs as Parquet tables in a shared folder.

Outputs are written once per run into their own folder and read back, which
cuts lineage (a lost executor recomputes from the written files, not from the
raw feeds) and makes a retried write land on the same path with the same rows.
A rebuilt table is published by writing a new version folder first and then
adding a one-line pointer that readers follow, so readers never see a
half-written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    """Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
        """Write a table (overwrite or append) and return it read back from storage."""
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self._schemas.setdefault(name, df.schema)
        return self.read(name, df.schema)

    def read(self, name: str, schema=None) -> DataFrame:
        """Read a table written earlier (with the schema it was written with, when known)."""
        schema = schema if schema is not None else self._schemas.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Write a new version of a table, then switch readers to it by adding a pointer.

        Pointers are numbered and never replaced: a stop at any moment leaves the last
        complete version in use.
        """
        version = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(self.path(f"{name}/v={version}"))
        self.add_pointer(name, version)
        return self.read_current(name, df.schema)

    def add_pointer(self, name: str, version: str) -> None:
        """Make a version the newest one of ``name``."""
        number = max([n for n, _ in self.pointers(name)], default=0) + 1
        self.spark.createDataFrame([(f"{number} {version}",)], "value string").coalesce(1).write.mode("append").text(
            self.path(f"{name}/_versions")
        )

    def pointers(self, name: str) -> list[tuple[int, str]]:
        """(number, version) of every published version: one short line each."""
        if not self.exists(f"{name}/_versions"):
            return []
        lines = self.spark.read.schema("value string").text(self.path(f"{name}/_versions")).collect()
        return [(int(n), v) for n, v in (r[0].split(" ") for r in lines)]

    def read_current(self, name: str, schema=None) -> DataFrame:
        """Read the version of a published table that its newest pointer names."""
        return self.read(f"{name}/v={max(self.pointers(name))[1]}", schema)
