"""Scans of named tables with a declared schema, a projection and a predicate."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession

from campusflow.schemas import TABLE_DDL, schema_of


class TableSource:
    """Named Parquet tables under one folder, ``<root>/<name>.parquet``.

    Reads always use the declared schema, so Spark never infers types; the
    projection and predicate are applied lazily so Catalyst pushes them into
    the Parquet scan (``PushedFilters`` and a pruned ``ReadSchema``).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str, columns: list[str] | None = None,
              where: Column | str | None = None) -> DataFrame:
        reader = self.spark.read
        if name in TABLE_DDL:
            reader = reader.schema(schema_of(name))
        df = reader.parquet(self.path(name))
        if where is not None:
            df = df.where(where)
        if columns is not None:
            df = df.select(*columns)
        return df


def scan_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None,
               where: Column | str | None = None) -> DataFrame:
    """One named table with an optional projection and predicate."""
    return TableSource(spark, root).table(name, columns, where)
