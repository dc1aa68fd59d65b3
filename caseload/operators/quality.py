"""Data-quality audits of the raw observation table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.dates import last_update_layout, parse_last_update, parse_observation_date
from caseload.functions.text import fold_text
from caseload.schemas import MEASURES


def duplicate_key_audit(raw: DataFrame) -> DataFrame:
    """(country, province, date) keys, as written, carried by more than one
    serial number.  Copies of one row share a serial, so they are collapsed
    per key and serial first (map-side), then counted per key."""
    keys = ("country_region", "province_state", "observation_date")
    per_serial = raw.select(*keys, "sno").distinct()
    return (
        per_serial.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("serials"),
            F.min("sno").alias("min_sno"),
            F.max("sno").alias("max_sno"),
        )
        .filter(F.col("serials") >= 2)
    )


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Serial numbers that occur in more than one row, with their copies."""
    return raw.groupBy("sno").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def late_reports(cleaned: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Clean rows updated at least ``min_lag_days`` calendar days after the
    day they describe, once per serial number."""
    typed = cleaned.select(
        "sno",
        "country_region",
        parse_observation_date("observation_date").alias("observation_date"),
        parse_last_update("last_update").alias("last_update"),
    )
    lagged = typed.withColumn(
        "lag_days", F.datediff(F.to_date("last_update"), F.col("observation_date")).cast("int")
    ).filter(F.col("lag_days") >= min_lag_days)
    return lagged.dropDuplicates(["sno"])


def last_update_formats(raw: DataFrame) -> DataFrame:
    """Rows per layout of the last_update text ('null' and 'other' included)."""
    return raw.groupBy(last_update_layout("last_update").alias("layout")).agg(F.count(F.lit(1)).alias("rows"))


def country_name_variants(raw: DataFrame) -> DataFrame:
    """Country spellings that differ only by surrounding space, case or
    Unicode form.

    Rows are counted per raw text first; folding (a vectorised Python step)
    then runs once per distinct text, and a window over the folded form finds
    texts that share it.
    """
    counts = (
        raw.filter(F.col("country_region").isNotNull())
        .groupBy("country_region")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    folded = counts.withColumn("folded", fold_text("country_region")).filter(F.col("folded") != "")
    w = Window.partitionBy("folded")
    return (
        folded.withColumn("_variants", F.count(F.lit(1)).over(w))
        .filter(F.col("_variants") > 1)
        .select("country_region", "folded", "rows")
    )


def measure_quality_counts(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """NULL, NaN, negative and zero counts per measure, in one pass."""
    aggs = []
    for m in measures:
        c = F.col(m)
        aggs += [
            F.count_if(c.isNull()).alias(f"{m}__nulls"),
            F.count_if(F.isnan(c)).alias(f"{m}__nans"),
            F.count_if(c < 0).alias(f"{m}__negatives"),
            F.count_if(c == 0).alias(f"{m}__zeros"),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}__nulls").alias("nulls"),
                F.col(f"{m}__nans").alias("nans"),
                F.col(f"{m}__negatives").alias("negatives"),
                F.col(f"{m}__zeros").alias("zeros"),
            )
            for m in measures
        ]
    )
    return wide.select(F.inline(rows))
