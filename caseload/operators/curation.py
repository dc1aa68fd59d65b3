"""Typed observations and the curated series.

The curated series holds one current row per (country, province, day): of
all clean reports for a key, the one with the latest readable
``last_update`` wins (unreadable or NULL counts as oldest), ties going to the
highest serial number.  The winner is a maximum under a total order, so the
result does not depend on how rows are split into batches or in what order
they arrive, and merging the same batch twice changes nothing.

The curated series is bounded by provinces x days, whatever the volume of
raw reports, duplicates and revisions; the series operators rely on that
bound when they use per-province windows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseload.functions.dates import parse_last_update, parse_observation_date
from caseload.operators.merge import merge_latest
from caseload.schemas import MEASURES

KEY = ("country_region", "province_state", "observation_date")
CURATED_COLUMNS = (*KEY, "sno", "last_update", *MEASURES)

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("country_region", T.StringType()),
        T.StructField("province_state", T.StringType()),
        T.StructField("observation_date", T.DateType()),
        T.StructField("sno", T.LongType()),
        T.StructField("last_update", T.TimestampType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    ]
)

# The curated table on storage carries the partition column ``month``.
CURATED_TABLE_SCHEMA = T.StructType([*CURATED_SCHEMA.fields, T.StructField("month", T.DateType())])

_OLDEST = dt.datetime(1, 1, 1)
# Reports that are compared with each other before they are shuffled.
COMPARED = 200_000
# Provinces are dealt into at least this many parts, of which a task sorts one or, if they are small, several.
PARTS = 200


def typed_observations(cleaned: DataFrame) -> DataFrame:
    """Observation rows with the date parsed (MM/dd/yyyy) and last_update
    parsed in any of its layouts; unreadable text becomes NULL."""
    return cleaned.select(
        "sno",
        parse_observation_date("observation_date").alias("observation_date"),
        "province_state",
        "country_region",
        parse_last_update("last_update").alias("last_update"),
        *MEASURES,
    )


def recency(last_update: str = "last_update", sno: str = "sno") -> Column:
    """Total order of reports for one key: readable last_update first by
    time, NULL oldest, then serial number."""
    lu = F.col(last_update)
    return F.struct(lu.isNotNull().alias("has_lu"), F.coalesce(lu, F.lit(_OLDEST)).alias("lu"), F.col(sno).alias("sno"))


def _newest(reports: pa.Table) -> pa.Table:
    """The most recent report of each key, by the order of :func:`recency`."""
    by_age = [("last_update", "ascending"), ("sno", "ascending")]
    order = pc.sort_indices(reports, sort_keys=by_age, null_placement="at_start").to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    keys = reports.select(KEY).append_column("rank", pa.array(rank))
    best = keys.group_by(list(KEY), use_threads=False).aggregate([("rank", "max")])["rank_max"]
    return reports.take(pa.array(order[best.to_numpy()]))


def _without_replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves out reports that a more recent one close by replaces."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= COMPARED:
            yield from _newest(pa.Table.from_batches(held)).to_batches()
            held, rows = [], 0
    if rows:
        yield from _newest(pa.Table.from_batches(held)).to_batches()


def pick_current(typed: DataFrame) -> DataFrame:
    """One row per key: the most recent report by :func:`recency`.

    Repeated and revised rows are collapsed in chunks before the shuffle, so a
    key with very many of them costs little, and no task has to sort all
    rows that it reads.  Each province's reports are then in one task, sorted
    by day, as the windows over its series need them.  Adaptive execution joins
    small parts, but never splits large ones, so a session with few shuffle
    partitions still gets many parts here.
    """
    reports = typed.select(*CURATED_COLUMNS)
    parts = max(PARTS, int(typed.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    value = F.struct(*[F.col(c) for c in ("sno", "last_update", *MEASURES)])
    return (
        reports.mapInArrow(_without_replaced, reports.schema)
        .hint("rebalance", parts, F.col("country_region"), F.col("province_state"))
        .groupBy(*KEY)
        .agg(F.max_by(value, recency()).alias("_cur"))
        .select(*KEY, *[F.col(f"_cur.{c}").alias(c) for c in ("sno", "last_update", *MEASURES)])
    )


def curation_candidates(cleaned: DataFrame) -> DataFrame:
    """Typed clean rows that can enter the curated series: a non-empty
    country and a real observation date."""
    typed = typed_observations(cleaned)
    return typed.filter(
        F.col("country_region").isNotNull()
        & (F.col("country_region") != "")
        & F.col("observation_date").isNotNull()
    )


def curated_observations(cleaned: DataFrame) -> DataFrame:
    """The curated series of a set of clean rows (see module docstring)."""
    return pick_current(curation_candidates(cleaned)).select(*CURATED_COLUMNS)


def _month(c: str = "observation_date") -> Column:
    return F.trunc(F.col(c), "month")


def read_curated(spark: SparkSession, table_path: str) -> DataFrame:
    """The curated table written by :func:`merge_curated`."""
    return spark.read.schema(CURATED_TABLE_SCHEMA).parquet(table_path).select(*CURATED_COLUMNS)


def merge_curated(spark: SparkSession, cleaned_batch: DataFrame, table_path: str) -> None:
    """Merge a batch of clean rows into the curated table at ``table_path``,
    partitioned by month of the observation date (see
    :func:`caseload.operators.merge.merge_latest`)."""
    candidates = curation_candidates(cleaned_batch).withColumn("month", _month())
    merge_latest(spark, candidates, table_path, CURATED_TABLE_SCHEMA, KEY, recency, "month")


def merge_history(spark: SparkSession, cleaned_batch: DataFrame, table_path: str) -> None:
    """Merge a batch of clean rows into a table that keeps every version of a
    report: per key and ``last_update`` the row with the highest serial."""
    candidates = curation_candidates(cleaned_batch).withColumn("month", _month())
    merge_latest(spark, candidates, table_path, CURATED_TABLE_SCHEMA, (*KEY, "last_update"), lambda: F.col("sno"), "month")


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The versions written by :func:`merge_history`, numbered per key from the
    oldest, each valid until the next one.  Numbers and ends are derived on
    reading, so a late version needs no change to its neighbours."""
    versions = Window.partitionBy(*KEY).orderBy(F.col("last_update").asc_nulls_first())
    return spark.read.schema(CURATED_TABLE_SCHEMA).parquet(table_path).select(
        *KEY,
        F.row_number().over(versions).alias("version"),
        "sno",
        F.col("last_update").alias("valid_from"),
        F.lead("last_update").over(versions).alias("valid_to"),
        *MEASURES,
    )
