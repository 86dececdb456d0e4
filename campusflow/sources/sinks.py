"""Sinks: JSON lines, CSV, partition-replacing Parquet and versioned report bundles.

Writes replace their target instead of appending, so a job can be rerun
(or a streaming micro-batch replayed) without doubling rows.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusflow.session import checkpoint_dir

OUTPUT_DIR_CONF = "spark.campusflow.output.dir"


def output_root(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder for a job's written output.

    ``spark.campusflow.output.dir`` names shared storage for job outputs;
    when it is unset the job writes below the session's checkpoint folder,
    which a cluster sets to shared storage as well.  Jobs that keep state
    between runs pass their ``source`` (the input folder), so that runs
    over different inputs never share a store.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or os.path.join(checkpoint_dir(spark), "outputs")
    if source is not None:
        name = f"{name}-{hashlib.sha1(source.encode('utf-8')).hexdigest()[:12]}"
    return os.path.join(base, name)


def write_json(df: DataFrame, path: str, compression: str | None = "gzip") -> None:
    """JSON lines that keep nested records, one row per line, replacing the folder."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON lines read back with a declared schema."""
    return spark.read.schema(schema).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, replacing the folder whole."""
    df.write.mode("overwrite").option("header", True).csv(path)


def overwrite_partitions(df: DataFrame, path: str, keys: list[str]) -> None:
    """Replace only the partitions (values of ``keys``) present in ``df``; leave the others.

    Dynamic partition overwrite makes the write idempotent per partition:
    rerunning the same slice replaces it instead of appending.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


MANIFESTS = "_manifests"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_counted(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write ``df`` (replacing ``path``) and return the number of rows written.

    Parquet is counted from the committed files' footers, which holds however
    often a task was retried; other formats are counted while writing.
    """
    if fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path).count()
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt).save(path)
    return int(obs.get["rows"])


class BundleWriter:
    """Writes the tables of one bundle version, then publishes its manifest.

    Each table is written to a fresh version folder and can be read back at
    once, so later tables of the bundle are built from the written ones
    rather than recomputed from the sources.  ``publish`` writes the
    manifest last: readers take the newest manifest, so they see either the
    previous bundle or the new one whole, never a mix, and never a bundle
    without its manifest.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        self.counts: dict[str, int] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table of the bundle; return it read back from storage."""
        target = os.path.join(self.path, self.version, name)
        self.counts[name] = write_counted(df, target)
        return self.spark.read.parquet(target)

    def publish(self) -> DataFrame:
        """Write the manifest; return its rows (table name and row count)."""
        manifest = json.dumps({"version": self.version, "tables": self.counts})
        fs, final = _hadoop_path(self.spark, os.path.join(self.path, MANIFESTS, f"{self.version}.json"))
        _, tmp = _hadoop_path(self.spark, os.path.join(self.path, MANIFESTS, f".{self.version}.json.tmp"))
        out = fs.create(tmp, True)
        out.write(bytearray(manifest.encode("utf-8")))
        out.close()
        fs.rename(tmp, final)
        return self.spark.createDataFrame(list(self.counts.items()), "table_name string, rows bigint")


def publish_bundle(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write a named set of tables as one versioned bundle; its manifest is written last.

    Returns the manifest rows (table name and row count).
    """
    writer = BundleWriter(spark, path)
    for name, df in tables.items():
        writer.write(name, df)
    return writer.publish()


def latest_manifest(spark: SparkSession, path: str) -> dict:
    """The newest manifest of a bundle folder."""
    fs, folder = _hadoop_path(spark, os.path.join(path, MANIFESTS))
    names = sorted(st.getPath().getName() for st in fs.listStatus(folder)
                   if st.getPath().getName().endswith(".json") and not st.getPath().getName().startswith("."))
    if not names:
        raise FileNotFoundError(f"no manifest under {path}")
    _, p = _hadoop_path(spark, os.path.join(path, MANIFESTS, names[-1]))
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    text = reader.readLine()
    reader.close()
    return json.loads(text)


def load_bundle(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables of the bundle named by the newest manifest."""
    manifest = latest_manifest(spark, path)
    return {name: spark.read.parquet(os.path.join(path, manifest["version"], name))
            for name in manifest["tables"]}
