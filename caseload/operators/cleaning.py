"""Cleaning of raw observation rows.

A row is *clean* when confirmed, deaths and recovered are all present
(neither NULL nor NaN).  Cleaning keeps every other column, repeated rows and
rows with NULL keys unchanged; repeated rows are only collapsed by the
explicit dedupe operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.measures import (
    active_cases,
    is_complete,
    missing_measures,
    mortality_category,
    mortality_rate,
    recovery_rate,
)
from caseload.schemas import MEASURES

REPORT_COLUMNS = (
    "sno",
    "observation_date",
    "country_region",
    "last_update",
    "confirmed",
    "deaths",
    "recovered",
)


def drop_incomplete(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Drop rows where any measure is NULL or NaN."""
    return df.filter(is_complete(measures))


def clean_observations(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Keep rows whose measures are all present; all columns unchanged.

    Parquet tables carry typed measures; for text sources apply
    :func:`cast_measures` first, so junk text is dropped here as missing.
    """
    return drop_incomplete(raw, measures)


def cast_measures(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Cast measures to double; text that is not a number becomes NULL.

    Used on text sources (CSV) before :func:`clean_observations`, so junk
    text is dropped by cleaning instead of failing the job.
    """
    return raw.withColumns({m: F.col(m).try_cast("double") for m in measures})


def row_count_audit(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row: all rows and clean rows, counted in a single pass."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(is_complete(measures)).alias("rows_after"),
    )


def dedupe_observations(
    cleaned: DataFrame,
    keys: Sequence[str] = ("country_region", "observation_date"),
    order_by: str = "sno",
) -> DataFrame:
    """Keep one whole row per key: the one with the lowest ``order_by``.

    Keys are compared as written, NULL equal to NULL.  Implemented as a
    grouped ``min_by`` so map-side partial aggregation collapses hot keys
    before the shuffle.  Idempotent.
    """
    cols = cleaned.columns
    return (
        cleaned.groupBy(*keys)
        .agg(F.min_by(F.struct(*cols), F.col(order_by)).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def quarantine_observations(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Rows rejected by cleaning, once per serial number, with the names of
    the failing measures (``'deaths,recovered'``)."""
    return (
        raw.filter(~is_complete(measures))
        .groupBy("sno")
        .agg(F.first(missing_measures(measures)).alias("missing"))
    )


def project_observations(df: DataFrame, columns: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """The report's projection of an observation row (the province dropped)."""
    return df.select(*columns)


def sort_by_serial(df: DataFrame, serial: str = "sno") -> DataFrame:
    return df.orderBy(F.col(serial).asc())


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = ("sno",)) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k, not a full sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def observation_rates(cleaned: DataFrame) -> DataFrame:
    """Row-level metrics: active cases, mortality rate as a fraction, recovery
    rate in percent and the mortality category (from the rate in percent)."""
    return cleaned.select(
        "sno",
        "country_region",
        active_cases().alias("ActiveCases"),
        mortality_rate("deaths", "confirmed", scale=1).alias("MortalityRate"),
        recovery_rate("recovered", "confirmed").alias("RecoveryRate"),
        mortality_category(mortality_rate("deaths", "confirmed")).alias("MortalityCategory"),
    )
