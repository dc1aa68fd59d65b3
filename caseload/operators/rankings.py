"""Latest dates and rankings of the report.

Rankings are top-k queries: Spark plans ``orderBy(...).limit(k)`` as a
``TakeOrderedAndProject`` that keeps k rows per task, so no full sort of the
aggregated table happens.  Ties are broken by country, ascending, NULL first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.dates import OBSERVATION_DATE_FORMAT, parse_observation_date
from caseload.functions.measures import active_cases, country_key, scale_units

LAKH = 100000


def latest_date(cleaned: DataFrame, date_col: str = "observation_date", date_format: str | None = None) -> DataFrame:
    """Greatest date text in plain text order (``12/31/2020`` after
    ``01/02/2021``), or in calendar order when ``date_format`` is given."""
    if date_format:
        return latest_date_calendar(cleaned, date_col, date_format)
    return cleaned.agg(F.max(date_col).alias("MostRecentDate"))


def latest_date_calendar(
    cleaned: DataFrame, date_col: str = "observation_date", date_format: str = OBSERVATION_DATE_FORMAT
) -> DataFrame:
    """Text of the latest real date in calendar order; unreadable text ignored."""
    parsed = parse_observation_date(date_col, date_format)
    return cleaned.agg(F.max_by(F.col(date_col), parsed).alias("MostRecentDate"))


def active_by_country(cleaned: DataFrame, unit: float = LAKH) -> DataFrame:
    """Sum of active cases per country over all dates, in lakhs."""
    return cleaned.groupBy(country_key().alias("country_region")).agg(
        scale_units(F.sum(active_cases()), unit).alias("ActiveCases_Lks")
    )


def as_of_filter(
    df: DataFrame,
    as_of: str | dt.date | Column | None = None,
    date_col: str = "observation_date",
    date_format: str | None = None,
) -> DataFrame:
    """Rows dated at or before a cut-off.

    Without ``date_format`` dates compare as text; with it they are read in
    that format and compared by calendar (``as_of`` is then an ISO date or a
    ``date``), and unreadable dates are dropped.  Without a cut-off the
    cut-off is the greatest date, and every dated row is at or before it, so
    the filter is exactly "date is present" and needs no extra pass.
    """
    c = parse_observation_date(date_col, date_format) if date_format else F.col(date_col)
    if as_of is None:
        return df.filter(c.isNotNull())
    if isinstance(as_of, Column):
        cut = as_of
    elif date_format:
        cut = F.lit(as_of.isoformat() if isinstance(as_of, dt.date) else as_of).cast("date")
    else:
        cut = F.lit(as_of)
    return df.filter(c <= cut)


def _top_k(totals: DataFrame, value: str, k: int) -> DataFrame:
    order = [F.col(value).desc(), F.col("country_region").asc_nulls_first()]
    top = totals.orderBy(*order).limit(k)
    # k rows at most: the row-number window runs over the top-k only.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "country_region",
        value,
    )


def top_active(
    cleaned: DataFrame,
    k: int = 3,
    as_of: str | dt.date | None = None,
    date_format: str | None = None,
    unit: float = LAKH,
) -> DataFrame:
    """The k countries with the most active cases summed over every date up
    to the cut-off (default: the greatest date, as text or, with
    ``date_format``, by calendar)."""
    dated = as_of_filter(cleaned, as_of, date_format=date_format)
    return _top_k(active_by_country(dated, unit), "ActiveCases_Lks", k)


def top_active_from_totals(totals: DataFrame, k: int = 3, unit: float = LAKH) -> DataFrame:
    """:func:`top_active` with the default cut-off, from the per-country
    rows of :func:`caseload.operators.summary.report_totals`: countries with
    at least one dated row, ranked by their dated active cases."""
    active = totals.filter(F.col("dated_rows") > 0).select(
        "country_region", scale_units("ActiveCases", unit).alias("ActiveCases_Lks")
    )
    return _top_k(active, "ActiveCases_Lks", k)


def top_active_latest(
    cleaned: DataFrame, k: int = 3, date_format: str = OBSERVATION_DATE_FORMAT, unit: float = LAKH
) -> DataFrame:
    """The k countries with the most active cases on the latest calendar date.

    The latest date is an uncorrelated scalar subquery over the same rows.
    """
    dated = cleaned.withColumn("_d", parse_observation_date("observation_date", date_format)).filter(
        F.col("_d").isNotNull()
    )
    latest = dated.agg(F.max("_d")).scalar()
    on_latest = dated.filter(F.col("_d") == latest)
    return _top_k(active_by_country(on_latest, unit), "ActiveCases_Lks", k)


def top_confirmed(summary: DataFrame, k: int = 5, unit: float = LAKH) -> DataFrame:
    """Summary countries with the largest TotalConfirmed, in lakhs."""
    top = summary.orderBy(F.col("TotalConfirmed").desc(), F.col("country_region").asc()).limit(k)
    return top.select("country_region", scale_units("TotalConfirmed", unit).alias("TotalConfirmed(Lks)"))


def positive_confirmed_filter(summary: DataFrame) -> DataFrame:
    """Guard for ratios: keep rows with TotalConfirmed above 0."""
    return summary.filter(F.col("TotalConfirmed") > 0)


def top_mortality(summary: DataFrame, k: int = 5, unit: float = LAKH) -> DataFrame:
    """Summary countries with the highest mortality rate.

    Ranked on the summary's ``deaths / confirmed * 100`` and reported as
    ``deaths * 100 / confirmed``, the report's two orders of operation.
    """
    top = (
        positive_confirmed_filter(summary)
        .orderBy(F.col("MortalityRate").desc(), F.col("country_region").asc())
        .limit(k)
    )
    return top.select(
        "country_region",
        scale_units("TotalDeaths", unit).alias("TotalDeaths(Lks)"),
        scale_units("TotalConfirmed", unit).alias("TotalConfirmed(Lks)"),
        (F.col("TotalDeaths") * F.lit(100.0) / F.col("TotalConfirmed")).alias("MortalityRate(%)"),
    )
