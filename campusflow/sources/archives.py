"""CSV tables inside many zip archives, streamed: neither an archive nor a table is ever held in memory whole.

Export archives hold one CSV file per table.  The data source ``zipped_csv``
reads one such member out of every archive, a task per archive, and hands its
rows on in batches of bounded size while it unpacks.  Archives are opened where
they lie, by a path on shared storage or a URI that pyarrow can open (``s3://``,
``hdfs://``, ``gs://``).
"""

from __future__ import annotations

import csv
import io
import json
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

BATCH_ROWS, BATCH_CHARS = 5_000, 4_000_000
CHUNK_BYTES = 1 << 20


def open_archive(path: str) -> zipfile.ZipFile:
    """The archive at a path or URI; only the parts that are read get loaded."""
    if "://" in path and not path.startswith("file:"):
        store, at = fs.FileSystem.from_uri(path)
    else:
        store, at = fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return zipfile.ZipFile(store.open_input_file(at))


def _member(archive: zipfile.ZipFile, name: str) -> str | None:
    """The full name of the member called ``name``, in any folder and case."""
    return next((n for n in archive.namelist() if n.rsplit("/", 1)[-1].lower() == name.lower()), None)


def stream_rows(archive: zipfile.ZipFile, name: str, columns: list[str]) -> Iterator[list[str | None]]:
    """Rows of a headed CSV member with the wanted columns, matched by name in any case; empty text is NULL."""
    csv.field_size_limit(sys.maxsize)
    member = _member(archive, name)
    if member is None:
        return
    with archive.open(member) as raw:
        reader = csv.reader(io.TextIOWrapper(raw, encoding="utf-8-sig", newline=""))
        header = [h.strip().lower() for h in next(reader, [])]
        places = [header.index(c.lower()) if c.lower() in header else -1 for c in columns]
        for row in reader:
            if row:
                yield [row[p] or None if 0 <= p < len(row) else None for p in places]


class Archive(InputPartition):
    """One archive, read by one task."""


class _ZippedCsvReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.columns = schema.names
        self.paths, self.member = json.loads(options["paths"]), options["member"]

    def partitions(self) -> list[Archive]:
        return [Archive(p) for p in self.paths]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        """The member's rows in batches, each with the archive's path as the last column."""
        def batch(rows: list[list[str | None]]) -> pa.RecordBatch:
            values = [pa.array(c, pa.string()) for c in zip(*rows)]
            return pa.RecordBatch.from_arrays([*values, pa.array([partition.value] * len(rows))], self.columns)

        with open_archive(partition.value) as archive:
            rows, size = [], 0
            for row in stream_rows(archive, self.member, self.columns[:-1]):
                rows.append(row)
                size += sum(len(v) for v in row if v)
                if len(rows) >= BATCH_ROWS or size >= BATCH_CHARS:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)


class ZippedCsvSource(DataSource):
    """``spark.read.format("zipped_csv")`` with a schema of strings and the options ``paths`` (a JSON list) and ``member``."""

    @classmethod
    def name(cls) -> str:
        return "zipped_csv"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _ZippedCsvReader(schema, self.options)


def list_archives(spark: SparkSession, path: str) -> list[str]:
    """Paths of the zip archives in a folder; their contents are not read."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    return sorted(r.path for r in found.select("path").collect())


def scan_zipped_csv(spark: SparkSession, path: str | list[str], member: str, schema: StructType) -> DataFrame:
    """One table (the CSV member named ``member``) out of many zip archives, with the archive's ``source_path``.

    ``path`` is a folder of archives or a list of them.  Archives without the
    member give no rows.  Values are cast to the declared types leniently: a
    bad value becomes NULL.
    """
    paths = list_archives(spark, path) if isinstance(path, str) else list(path)
    spark.dataSource.register(ZippedCsvSource)
    texts = StructType([StructField(n, StringType()) for n in [*schema.names, "source_path"]])
    if not paths:
        raw = spark.createDataFrame([], texts)
    else:
        raw = spark.read.format("zipped_csv").schema(texts).option("paths", json.dumps(paths)).option("member", member).load()
    return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields], "source_path")


def inspect_archives(spark: SparkSession, paths: list[str], member: str, column: str) -> DataFrame:
    """Whether each archive can be read whole, and the first value of ``column`` in ``member``.

    Returns ``source_path, value, problem``; every byte is unpacked once, so
    damage anywhere in an archive shows.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, problems = [], []
            for path in batch.column("source_path").to_pylist():
                value = problem = None
                try:
                    with open_archive(path) as archive:
                        for name in archive.namelist():
                            with archive.open(name) as raw:
                                while raw.read(CHUNK_BYTES):
                                    pass
                        value = next(stream_rows(archive, member, [column]), [None])[0]
                except (zipfile.BadZipFile, zlib.error, EOFError, UnicodeDecodeError, csv.Error) as error:
                    problem = f"{type(error).__name__}: {error}"
                values.append(value)
                problems.append(problem)
            yield pa.RecordBatch.from_arrays([batch.column("source_path"), pa.array(values, pa.string()), pa.array(problems, pa.string())],
                                             ["source_path", "value", "problem"])

    listed = spark.createDataFrame([(p,) for p in paths], "source_path string").repartition(max(len(paths), 1))
    return listed.mapInArrow(look, "source_path string, value string, problem string")
