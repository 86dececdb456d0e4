"""File and database sources: headed CSV, paged JSON responses, JDBC, inline tables.

Every source takes a declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

# Largest literal dimension that is hinted for broadcast.
INLINE_BROADCAST_ROWS = 10_000


def scan_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headed CSV files (also spreadsheet ranges exported one file per range) with a declared schema."""
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)


def scan_paged_json(spark: SparkSession, path: str, table: str, schema: StructType | str) -> DataFrame:
    """Rows of ``table`` from landed response pages shaped ``{"record": [{"tables": {table: {...}}}]}``.

    Each page file is one JSON document (read whole, one task per page;
    pages hold a bounded number of records), flattened to one row per record.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    page = StructType([StructField("record", ArrayType(StructType([
        StructField("tables", StructType([StructField(table, schema)]))])))])
    pages = spark.read.schema(page).option("multiLine", True).json(path)
    return pages.select(F.explode("record").alias("r")).select(f"r.tables.`{table}`.*")


def jdbc_source(table_or_query: str) -> str:
    """A table name as is, or a query (text starting with ``select``) wrapped as a subquery ``(query) q``."""
    source = table_or_query.strip()
    return f"({source}) q" if source.lower().startswith("select") else source


def scan_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None) -> DataFrame:
    """A database table, or a parameterised SQL query run as a subquery, read in parallel ranges.

    A query (text starting with ``select``) is wrapped as ``(query) q`` so
    the database runs it and Spark pushes its own filters and projection on
    top.  With a partition column and bounds, Spark issues one range query
    per partition instead of one serial read.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", jdbc_source(table_or_query))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions or 8))
    return reader.load()


def inline_table(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A literal dimension (codes, labels, holidays), hinted for broadcast when small."""
    df = spark.createDataFrame(rows, schema)
    return F.broadcast(df) if len(rows) <= INLINE_BROADCAST_ROWS else df
