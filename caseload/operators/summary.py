"""Country totals, the country summary and derived figures.

Totals add every clean row, repeated and revised rows included: the report
sums cumulative counts over all dates, so a total is a volume of reports, not
a case count.  The curated series (``caseload.operators.curation``) is the
right input for case counts.

Every operator aggregates once per country with partial (map-side)
aggregation, so a country holding a large share of all rows costs one
partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.measures import (
    active_cases,
    country_key,
    mortality_category,
    mortality_rate,
    recovery_rate,
)
from caseload.operators.cleaning import REPORT_COLUMNS, dedupe_observations
from caseload.session import scratch_dir

TOTAL_NAMES = {"confirmed": "TotalConfirmed", "deaths": "TotalDeaths", "recovered": "TotalRecovered"}

SUMMARY_COLUMNS = (
    "country_region",
    "TotalConfirmed",
    "TotalDeaths",
    "TotalRecovered",
    "RecoveryRate",
    "MortalityRate",
    "MortalityCategory",
)


def country_confirmed_totals(cleaned: DataFrame) -> DataFrame:
    """TotalConfirmed per country (empty text as NULL, NULL kept as a group)."""
    return cleaned.groupBy(country_key().alias("country_region")).agg(
        F.sum("confirmed").alias("TotalConfirmed")
    )


def country_totals(cleaned: DataFrame) -> DataFrame:
    """TotalConfirmed, TotalDeaths, TotalRecovered per country, no threshold."""
    return cleaned.groupBy(country_key().alias("country_region")).agg(
        *[F.sum(m).alias(name) for m, name in TOTAL_NAMES.items()]
    )


def threshold_filter(totals: DataFrame, threshold: float = 100000, inclusive: bool = False) -> DataFrame:
    """Keep countries whose TotalConfirmed is above the threshold."""
    c = F.col("TotalConfirmed")
    return totals.filter(c >= threshold if inclusive else c > threshold)


def qualifying_countries(cleaned: DataFrame, threshold: float = 100000, inclusive: bool = False) -> DataFrame:
    """Non-NULL countries whose confirmed total passes the threshold."""
    named = cleaned.filter(country_key().isNotNull())
    return threshold_filter(country_confirmed_totals(named), threshold, inclusive)


def qualifying_observations(cleaned: DataFrame, threshold: float = 100000, inclusive: bool = False) -> DataFrame:
    """Clean rows of qualifying countries, projected and in serial order.

    A left-semi join against the qualifying set, one row per country. The set
    is written to a scratch folder first, so Spark knows its size when it plans
    the join and doesn't shuffle the rows by country for a set it can broadcast.
    """
    spark = cleaned.sparkSession
    folder = scratch_dir(spark, "qualifying-countries")
    qualifying_countries(cleaned, threshold, inclusive).select(F.col("country_region").alias("_q")).write.parquet(folder)
    passing = spark.read.parquet(folder)
    rows = cleaned.join(passing, country_key(cleaned["country_region"]) == F.col("_q"), "left_semi")
    return rows.select(*REPORT_COLUMNS).orderBy("sno")


def with_rates(totals: DataFrame, low: float = 1, high: float = 5) -> DataFrame:
    """Add RecoveryRate, MortalityRate (percent) and MortalityCategory."""
    return totals.withColumns(
        {
            "RecoveryRate": recovery_rate("TotalRecovered", "TotalConfirmed"),
            "MortalityRate": mortality_rate("TotalDeaths", "TotalConfirmed"),
        }
    ).withColumn("MortalityCategory", mortality_category("MortalityRate", low, high))


def country_summary(
    cleaned: DataFrame,
    threshold: float = 100000,
    inclusive: bool = False,
    dedupe: bool = False,
) -> DataFrame:
    """Totals, rates and mortality category per qualifying country.

    One scan, one aggregate and a HAVING-style filter: the threshold is
    applied to the same totals, so no join back to the detail rows is needed.
    ``dedupe=True`` first keeps one row per country and date (lowest serial).
    """
    if dedupe:
        cleaned = dedupe_observations(cleaned)
    named = cleaned.filter(country_key().isNotNull())
    return summarise_totals(country_totals(named), threshold, inclusive)


def summarise_totals(totals: DataFrame, threshold: float = 100000, inclusive: bool = False) -> DataFrame:
    """The country summary from per-country totals (TotalConfirmed,
    TotalDeaths, TotalRecovered): the NULL country dropped, the threshold
    applied, rates and category added."""
    named = totals.filter(F.col("country_region").isNotNull())
    return with_rates(threshold_filter(named, threshold, inclusive)).select(*SUMMARY_COLUMNS)


def report_totals(cleaned: DataFrame) -> DataFrame:
    """Everything the report needs from the detail rows, in one aggregate.

    Per country (empty text as NULL, the NULL country kept): the three
    totals over all clean rows, ``ActiveCases`` summed over the rows that
    carry a date, and ``dated_rows``, their number.  The summary
    (:func:`summarise_totals`), the continent totals and all rankings are
    functions of these rows, so a report reads and shuffles the detail rows
    once, and the result holds one row per country.
    """
    dated = F.col("observation_date").isNotNull()
    return cleaned.groupBy(country_key().alias("country_region")).agg(
        *[F.sum(m).alias(name) for m, name in TOTAL_NAMES.items()],
        F.sum(F.when(dated, active_cases())).alias("ActiveCases"),
        F.count_if(dated).alias("dated_rows"),
    )


def average_recovery_rate(summary: DataFrame) -> DataFrame:
    """Unweighted mean of the countries' recovery rates (NULL if none)."""
    return summary.agg(F.avg("RecoveryRate").alias("AvgRecoveryRate"))


def mortality_category_counts(summary: DataFrame) -> DataFrame:
    return summary.groupBy("MortalityCategory").agg(F.count(F.lit(1)).alias("countries"))


def country_rank_all(cleaned: DataFrame) -> DataFrame:
    """Dense rank of every non-NULL country by TotalConfirmed, descending.

    The ranking window runs over the aggregated table (one row per country),
    never over detail rows.
    """
    named = cleaned.filter(country_key().isNotNull())
    totals = country_confirmed_totals(named)
    w = Window.orderBy(F.col("TotalConfirmed").desc())
    return totals.withColumn("rank", F.dense_rank().over(w))
