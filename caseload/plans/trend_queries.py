"""Queries about the course of the epidemic and about how well it was known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import approx, cleaning, curation, geography, known_then, places, series, trends
from caseload.plans.curated_queries import _CURATED_CTE
from caseload.session import scratch_dir
from caseload.sources import tables


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_observations(tables.observations(spark, tables_dir))


def _curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.curated_observations(_cleaned(spark, tables_dir))


def case_series_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each province's cumulative cases beside the nearest series that never falls, and new cases by that one."""
    return trends.repaired_series(_curated(spark, tables_dir))


def growth_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phases of steady growth or decline of each country's weekly new cases."""
    return trends.growth_phases(case_series_repair(spark, tables_dir))


def leading_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each country the one whose case curve, up to six weeks earlier, is most like its own."""
    # Written once, as the list of curves is gathered before they are compared.
    path = scratch_dir(spark, "repaired-series")
    case_series_repair(spark, tables_dir).write.parquet(path)
    return trends.leading_countries(spark.read.parquet(path), tables.continent_map(spark, tables_dir))


def daily_case_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a usual and an extreme day is, by country and month and above, from one stored sketch for each."""
    path = scratch_dir(spark, "daily-case-sketches")
    approx.daily_case_sketches(_curated(spark, tables_dir)).write.parquet(path)
    return approx.daily_case_quantiles(spark.read.parquet(path))


def place_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of countries and provinces that are probably misspellings of others."""
    known = tables.continent_map(spark, tables_dir)
    path = scratch_dir(spark, "reported-days")
    places.reported_days(_curated(spark, tables_dir)).write.parquet(path)
    unmapped = geography.unmapped_countries(_cleaned(spark, tables_dir), known)
    return places.place_name_matches(spark.read.parquet(path), unmapped, known)


def report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country summary as it read at the end of each month, written as one folder a month and read back."""
    path = scratch_dir(spark, "report-history")
    reports = curation.curation_candidates(_cleaned(spark, tables_dir))
    known_then.write_monthly_summaries(known_then.monthly_summaries(reports), path)
    return known_then.read_monthly_summaries(spark, path)


REPORT_HISTORY_SQL = f"""
WITH {_CURATED_CTE},
months AS (SELECT as_of, row_number() OVER (ORDER BY as_of) AS k FROM (SELECT DISTINCT last_day(observation_date) AS as_of FROM curated)),
known AS (
  SELECT DISTINCT ON (as_of, country_region, province_state) as_of, k, country_region, confirmed, deaths, recovered
  FROM typed, months
  WHERE observation_date <= as_of AND (last_update IS NULL OR CAST(last_update AS DATE) <= as_of)
  ORDER BY as_of, country_region, province_state, observation_date DESC, last_update DESC NULLS LAST, sno DESC
),
summary AS (
  SELECT as_of, k, country_region, sum(confirmed) AS c, sum(deaths) AS d, sum(recovered) AS r, sum(deaths) / sum(confirmed) * 100 AS m,
         CASE WHEN m > 5 THEN 'High' WHEN m >= 1 THEN 'Moderate' ELSE 'Low' END AS category
  FROM known GROUP BY ALL HAVING sum(confirmed) > 100000
)
SELECT s.as_of, s.country_region, s.c AS TotalConfirmed, s.d AS TotalDeaths, s.r AS TotalRecovered, s.r / s.c * 100 AS RecoveryRate,
       s.m AS MortalityRate, s.category AS MortalityCategory,
       CASE WHEN p.k IS NULL THEN 'new' WHEN p.category <> s.category THEN 'category' ELSE 'same' END AS change
FROM summary s LEFT JOIN summary p ON p.country_region = s.country_region AND p.k = s.k - 1
"""


def case_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The worldwide new cases of each day's last week as reported by then, and corrected for reports still to come."""
    cleaned = _cleaned(spark, tables_dir)
    return known_then.nowcast(curation.curation_candidates(cleaned), series.daily_new_cases(curation.curated_observations(cleaned)))
