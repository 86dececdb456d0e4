"""Keep each school year's daily attendance current as attendance marks arrive.

Marks land as files in any order and batching, and a mark may land weeks
after its date.  A Structured Streaming file source picks up new files; each
micro-batch:

1. adds its own marks to the mark store, filed by school year and batch, and
   touches no others;
2. recomputes daily school attendance for the years its marks belong to, from
   the newest version of each stored mark and the static roster tables, and
   replaces those years' partitions of the result store.

Marks are merged on reading: the store keeps every landed version, and readers
pick the newest per mark id within a year.  A micro-batch thus writes as much as
it received, however large the year has become.  Both writes replace exactly the
partitions they name, so replaying a micro-batch after a failure gives the same
stores.  The stream's checkpoint records the files already consumed, so a
restart continues where the last committed batch ended.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.plans import attendance as plan
from campusflow.schemas import schema_of
from campusflow.sources.sinks import overwrite_partitions

RESULT_COLUMNS = ["schoolid", "yearid", "calendardate", "enrolled", "present", "absent"]


def daily_school_attendance(membership: DataFrame, marks: DataFrame, codes: DataFrame,
                            students: DataFrame, schools: DataFrame) -> DataFrame:
    """Daily enrolled, present and absent per school over the given marks (one row per mark id)."""
    days = plan.student_days(membership, marks, codes, students, schools)
    daily = plan.daily_attendance(days, grains=("school",))
    return plan.daily_at_grain(daily, "school").select(*RESULT_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stored_marks(spark: SparkSession, store: str, years: list[int] | None = None) -> DataFrame:
    """The newest version of each mark in the mark store, of the given school years or of all."""
    landed = spark.read.schema(schema_of("attendance")).parquet(store)
    if years is not None:
        landed = landed.where(F.col("yearid").isin(years))
    return plan.latest_marks(landed.select(schema_of("attendance").names))


class YearRefresher:
    """The micro-batch handler: store new marks, then recompute their years.

    ``source`` tells the batches of different streams into one store apart.
    """

    def __init__(self, spark: SparkSession, static: Callable[[str], DataFrame], marks_store: str,
                 result_store: str, source: str = "stream"):
        self.spark = spark
        self.static = static
        self.marks_store = marks_store
        self.result_store = result_store
        self.source = hashlib.sha1(source.encode("utf-8")).hexdigest()[:8]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        years = [r[0] for r in batch.select("yearid").distinct().collect() if r[0] is not None]
        membership = self.static("membership")
        if years:
            overwrite_partitions(batch.where("yearid IS NOT NULL").withColumn("batch", F.lit(f"{self.source}-{batch_id}")),
                                 self.marks_store, ["yearid", "batch"])
        if not _exists(self.spark, self.result_store):
            # Years with members but no marks yet still get their (all present) days.
            years = sorted(set(years) | {r[0] for r in membership.select("yearid").distinct().collect()})
        if not years:
            return
        marks = (stored_marks(self.spark, self.marks_store, years) if _exists(self.spark, self.marks_store)
                 else self.spark.createDataFrame([], schema_of("attendance")))
        result = daily_school_attendance(membership.where(F.col("yearid").isin(years)), marks,
                                         self.static("attendance_code"), self.static("students"), self.static("schools"))
        overwrite_partitions(result, self.result_store, ["yearid"])


def refresh_on_arrival(spark: SparkSession, landing: str, static: Callable[[str], DataFrame], store: str,
                       checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every mark file landed so far and bring the stores up to date; return the result store.

    ``landing`` is the folder (or file pattern) where mark files land;
    ``static(name)`` reads a static table; ``store`` holds ``marks/`` and
    ``daily_school/``; ``checkpoint`` is the stream's checkpoint folder.  The
    run stops when the files present at its start are consumed
    (``availableNow``), so it can be scheduled like a batch job.
    """
    reader = spark.readStream.schema(schema_of("attendance"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    marks_store = os.path.join(store, "marks")
    result_store = os.path.join(store, "daily_school")
    handler = YearRefresher(spark, static, marks_store, result_store, checkpoint)
    query = (reader.parquet(landing).writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return (spark.read.parquet(result_store)
            .select("schoolid", F.col("yearid").cast("int").alias("yearid"), *RESULT_COLUMNS[2:]))
