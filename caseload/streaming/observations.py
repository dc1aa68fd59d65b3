"""Streaming jobs over observation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from caseload.functions.measures import country_key, is_complete, missing_measures
from caseload.operators import cleaning, curation, series
from caseload.operators.merge import merge_latest
from caseload.schemas import INGESTED_OBSERVATIONS

TOTALS_BUCKETS = 16
DAILY_BUCKETS = 64


def start_clean_stream(
    source: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False
) -> tuple[StreamingQuery, StreamingQuery]:
    """Clean arriving observation rows into two exactly-once file sinks:

    * ``<out_dir>/cleaned`` - typed clean rows, once per serial number,
      partitioned by ``observation_month`` (first day of the observation
      date's month);
    * ``<out_dir>/quarantine`` - rejected rows once per serial, with the
      failing measures in ``missing``.

    Copies of a row share its serial, so each sink deduplicates on the
    serial alone.  No watermark is used: a copy may arrive at any later time
    and must still be recognised, so the set of seen serials is kept in the
    state store (one small entry per serial; use the RocksDB state store
    provider when it outgrows executor memory).

    The deduplication spreads each batch over all shuffle partitions by
    serial, and the sink writes from there: a live batch (a few dates) is
    written by every task in parallel, and a backfill batch writes one file
    per task and month rather than per task and day.
    """
    base, ckpt = out_dir.rstrip("/"), checkpoint_dir.rstrip("/")
    cleaned = curation.typed_observations(source.filter(is_complete()).dropDuplicates(["sno"])).withColumn(
        "observation_month", F.trunc("observation_date", "month")
    )
    rejected = source.filter(~is_complete()).dropDuplicates(["sno"]).withColumn("missing", missing_measures())

    def start(df: DataFrame, name: str, partition_by: list[str]) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option("checkpointLocation", f"{ckpt}/{name}").outputMode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start(f"{base}/{name}")

    return start(cleaned, "cleaned", ["observation_month"]), start(rejected, "quarantine", [])


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned table written by :func:`start_clean_stream`."""
    cols = [f.name for f in INGESTED_OBSERVATIONS.fields]
    return spark.read.parquet(path).select(*cols)


TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("country_region", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("TotalConfirmed", T.DoubleType()),
        T.StructField("TotalDeaths", T.DoubleType()),
        T.StructField("TotalRecovered", T.DoubleType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def _bucket(c: str, n: int):
    return F.pmod(F.xxhash64(F.col(c)), F.lit(n)).cast("int")


def start_country_totals_stream(
    spark: SparkSession, source: DataFrame, table_path: str, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Running totals per country of arriving clean rows, kept in a table.

    The stateful aggregation emits the countries a batch changed (update
    mode); each batch merges them into the table, where a country's newer
    total has the larger row count.  No row is dropped as late.
    """
    totals = (
        cleaning.clean_observations(source)
        .groupBy(country_key().alias("country_region"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("confirmed").alias("TotalConfirmed"),
            F.sum("deaths").alias("TotalDeaths"),
            F.sum("recovered").alias("TotalRecovered"),
        )
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (touched buckets, then the merge); keep it
        # so the stateful aggregation runs once per batch.
        rows = batch.withColumn("bucket", _bucket("country_region", TOTALS_BUCKETS)).persist()
        try:
            merge_latest(spark, rows, table_path, TOTALS_SCHEMA, ["country_region"], lambda: F.col("rows"), "bucket")
        finally:
            rows.unpersist()

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_country_totals(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(TOTALS_SCHEMA).parquet(table_path).drop("bucket")


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("country_region", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("new_confirmed", T.DoubleType()),
        T.StructField("new_deaths", T.DoubleType()),
        T.StructField("provinces", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def start_daily_new_cases_stream(
    spark: SparkSession,
    source: DataFrame,
    curated_path: str,
    daily_path: str,
    checkpoint_dir: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep daily new cases per country current as rows, including late
    revisions, arrive.

    Each batch is merged into the curated table (latest report per country,
    province and day wins, see :mod:`caseload.operators.curation`).  The
    daily table is partitioned by a hash bucket of the country; the buckets
    of the countries in the batch are recomputed from the curated table and
    replaced.  The curated table is bounded by provinces x days, so the
    recomputation does not grow with the volume of raw reports, and both
    steps are idempotent, so a replayed batch changes nothing.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_observations(batch).persist()
        try:
            _update(cleaned)
        finally:
            cleaned.unpersist()

    def _update(cleaned: DataFrame) -> None:
        curation.merge_curated(spark, cleaned, curated_path)
        touched = [
            r[0]
            for r in curation.curation_candidates(cleaned)
            .select(_bucket("country_region", DAILY_BUCKETS))
            .distinct()
            .collect()
        ]
        if not touched:
            return
        curated = curation.read_curated(spark, curated_path).filter(
            _bucket("country_region", DAILY_BUCKETS).isin(touched)
        )
        daily = series.daily_new_cases(curated).withColumn("bucket", _bucket("country_region", DAILY_BUCKETS))
        (
            daily.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(daily_path)
        )

    writer = source.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_daily_new_cases(spark: SparkSession, daily_path: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(daily_path).drop("bucket")
