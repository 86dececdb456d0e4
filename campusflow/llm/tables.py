"""Reading the text tables of a landed folder and cutting lineage between heavy steps."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from campusflow.session import checkpoint_dir, materialize

__all__ = ["materialize", "read", "write_out"]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def write_out(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared checkpoint folder, and read it from there.

    For long intermediate tables, which take far less room so than as a
    checkpoint.  The table stays until the checkpoint folder is cleared.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
