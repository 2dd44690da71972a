"""Intermediate tables in the shared folder, which survive lost executors and cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.context import new_workspace


class Workspace:
    """A fresh folder for one run's intermediate tables, under the session's checkpoint folder."""

    def __init__(self, docs: DataFrame, name: str) -> None:
        self.spark = docs.sparkSession
        self.folder = new_workspace(self.spark, name)
        self.written = 0

    def write(self, table: DataFrame) -> DataFrame:
        """Write a table and read it back with its own schema, so that an empty one works too."""
        self.written += 1
        path = f"{self.folder}/{self.written:03d}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
