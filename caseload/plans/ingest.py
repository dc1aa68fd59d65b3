"""Batch ingest jobs: typed, cleaned tables written to storage.

Each job writes its outputs below an output folder given by the caller and
replaces them on a rerun, so running a job twice leaves one copy of every
row.  Writes are plain Parquet; a rerun after a failure simply rewrites.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.measures import is_complete, missing_measures
from caseload.operators import cleaning, curation, timeline
from caseload.schemas import INGESTED_OBSERVATIONS


def write_row_counts(raw: DataFrame, path: str) -> None:
    """Rows before and after cleaning, as a one-row table."""
    cleaning.row_count_audit(raw).write.mode("overwrite").parquet(path)


def write_cleaned(raw: DataFrame, path: str) -> None:
    """Clean rows once per serial, typed, partitioned by observation date.

    Range partitioning on (date, serial) gives each task a contiguous run of
    dates, so each task writes few files, and splits a busy date by serial.
    """
    typed = curation.typed_observations(cleaning.clean_observations(raw)).dropDuplicates(["sno"])
    (
        typed.repartitionByRange("observation_date", "sno")
        .write.mode("overwrite")
        .partitionBy("observation_date")
        .parquet(path)
    )


def write_quarantine(raw: DataFrame, path: str) -> None:
    """Rejected rows once per serial, with the failing measures."""
    rejected = raw.filter(~is_complete()).dropDuplicates(["sno"])
    rejected.withColumn("missing", missing_measures()).write.mode("overwrite").parquet(path)


def ingest_observations(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Clean and type the raw observations and write three tables below
    ``out_dir``: ``cleaned`` (see :func:`write_cleaned`), ``quarantine`` and
    ``row_counts``.  Returns their paths."""
    base = out_dir.rstrip("/")
    paths = {name: f"{base}/{name}" for name in ("cleaned", "quarantine", "row_counts")}
    write_row_counts(raw, paths["row_counts"])
    write_cleaned(raw, paths["cleaned"])
    write_quarantine(raw, paths["quarantine"])
    return paths


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    cols = [f.name for f in INGESTED_OBSERVATIONS.fields]
    return spark.read.schema(INGESTED_OBSERVATIONS).parquet(path).select(*cols)


def ingest_timeline(spark: SparkSession, responses: DataFrame, out_dir: str) -> dict[str, str]:
    """Parse recorded replies and write two tables:

    * ``long`` - one row per request, series and label, partitioned by ``run_bucket``;
    * ``rejected`` - replies without a usable case timeline, with the reason.
    """
    base = out_dir.rstrip("/")
    paths = {"long": f"{base}/long", "rejected": f"{base}/rejected"}
    # Parsed once and kept for both outputs; a lost block is re-parsed.
    parsed = timeline.with_parsed(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        long = timeline.timeline_long(parsed).withColumn("run_bucket", timeline.run_bucket())
        long.write.mode("overwrite").partitionBy("run_bucket").parquet(paths["long"])
        timeline.rejected_responses(parsed).write.mode("overwrite").parquet(paths["rejected"])
    finally:
        parsed.unpersist()
    return paths


def read_timeline_long(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        "request_id", F.col("run_id").cast("long"), "Country", "series", "date_label", "date", "value"
    )
