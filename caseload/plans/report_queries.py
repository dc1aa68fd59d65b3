"""Queries of the report job: cleaning audits, country summaries, continent
totals, latest dates and rankings over the observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import cleaning, geography, rankings, summary
from caseload.plans.sql_views import report_views, sql_views
from caseload.sources import tables

# Shared DuckDB prelude: the clean rows of the observation table.
_CLEANED_CTE = """
cleaned AS (
  SELECT * FROM observations
  WHERE confirmed IS NOT NULL AND NOT isnan(confirmed)
    AND deaths IS NOT NULL AND NOT isnan(deaths)
    AND recovered IS NOT NULL AND NOT isnan(recovered)
)"""

_SUMMARY_CTE = """
summary AS (
  SELECT country_region,
         sum(confirmed) AS TotalConfirmed,
         sum(deaths) AS TotalDeaths,
         sum(recovered) AS TotalRecovered
  FROM (SELECT NULLIF(country_region, '') AS country_region, confirmed, deaths, recovered FROM cleaned) c
  WHERE country_region IS NOT NULL
  GROUP BY country_region
  HAVING sum(confirmed) > 100000
)"""


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_observations(tables.observations(spark, tables_dir))


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.country_summary(_cleaned(spark, tables_dir))


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the observation table before and after cleaning."""
    return cleaning.row_count_audit(tables.observations(spark, tables_dir))


ROW_COUNT_AUDIT_SQL = f"""
WITH {_CLEANED_CTE}
SELECT (SELECT count(*) FROM observations) AS rows_before,
       (SELECT count(*) FROM cleaned) AS rows_after
"""


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows whose three measures are all present."""
    return _cleaned(spark, tables_dir)


CLEAN_OBSERVATIONS_SQL = f"WITH {_CLEANED_CTE} SELECT * FROM cleaned"


def dedupe_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per (country, observation date): the lowest serial."""
    return cleaning.dedupe_observations(_cleaned(spark, tables_dir))


DEDUPE_OBSERVATIONS_SQL = f"""
WITH {_CLEANED_CTE}
SELECT DISTINCT ON (country_region, observation_date) *
FROM cleaned
ORDER BY country_region, observation_date, sno
"""


def qualifying_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of countries above 100,000 total confirmed, by serial."""
    return summary.qualifying_observations(_cleaned(spark, tables_dir))


QUALIFYING_OBSERVATIONS_SQL = f"""
WITH {_CLEANED_CTE}, {_SUMMARY_CTE}
SELECT c.sno, c.observation_date, c.country_region, c.last_update, c.confirmed, c.deaths, c.recovered
FROM cleaned c JOIN summary s ON c.country_region = s.country_region
ORDER BY c.sno
"""


def country_confirmed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total confirmed per country, NULL country included, no threshold."""
    return summary.country_confirmed_totals(_cleaned(spark, tables_dir))


COUNTRY_CONFIRMED_TOTALS_SQL = f"""
WITH {_CLEANED_CTE}
SELECT NULLIF(country_region, '') AS country_region, sum(confirmed) AS TotalConfirmed
FROM cleaned GROUP BY 1
"""


def country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total confirmed, deaths and recovered per country, no threshold."""
    return summary.country_totals(_cleaned(spark, tables_dir))


COUNTRY_TOTALS_SQL = f"""
WITH {_CLEANED_CTE}
SELECT NULLIF(country_region, '') AS country_region, sum(confirmed) AS TotalConfirmed,
       sum(deaths) AS TotalDeaths, sum(recovered) AS TotalRecovered
FROM cleaned GROUP BY 1
"""


def qualifying_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries whose total confirmed is above 100,000."""
    return summary.qualifying_countries(_cleaned(spark, tables_dir))


QUALIFYING_COUNTRIES_SQL = f"""
WITH {_CLEANED_CTE}, {_SUMMARY_CTE}
SELECT country_region, TotalConfirmed FROM summary
"""


def observation_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active cases, mortality rate (a fraction), recovery rate (percent) and
    mortality category of every clean row."""
    return cleaning.observation_rates(_cleaned(spark, tables_dir))


OBSERVATION_RATES_SQL = f"""
WITH {_CLEANED_CTE}
SELECT sno, country_region,
       confirmed - deaths - recovered AS ActiveCases,
       CASE WHEN confirmed = 0 THEN NULL ELSE deaths / confirmed END AS MortalityRate,
       CASE WHEN confirmed = 0 THEN NULL ELSE recovered / confirmed * 100 END AS RecoveryRate,
       CASE WHEN confirmed = 0 THEN 'Low'
            WHEN deaths / confirmed * 100 > 5 THEN 'High'
            WHEN deaths / confirmed * 100 >= 1 THEN 'Moderate'
            ELSE 'Low' END AS MortalityCategory
FROM cleaned
"""


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 observation rows with the lowest serial numbers, uncleaned."""
    return cleaning.preview(tables.observations(spark, tables_dir), n=20)


PREVIEW_ROWS_SQL = "SELECT * FROM observations ORDER BY sno LIMIT 20"


def country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, rates and mortality category per country above 100,000."""
    return _summary(spark, tables_dir)


_SUMMARY_SELECT = """
SELECT country_region, TotalConfirmed, TotalDeaths, TotalRecovered,
       TotalRecovered / TotalConfirmed * 100 AS RecoveryRate,
       TotalDeaths / TotalConfirmed * 100 AS MortalityRate,
       CASE WHEN TotalDeaths / TotalConfirmed * 100 > 5 THEN 'High'
            WHEN TotalDeaths / TotalConfirmed * 100 >= 1 THEN 'Moderate'
            ELSE 'Low' END AS MortalityCategory
FROM summary"""

COUNTRY_SUMMARY_SQL = f"WITH {_CLEANED_CTE}, {_SUMMARY_CTE} {_SUMMARY_SELECT}"


def country_summary_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country summary after keeping one row per country and date."""
    return summary.country_summary(_cleaned(spark, tables_dir), dedupe=True)


COUNTRY_SUMMARY_DEDUPED_SQL = f"""
WITH cleaned0 AS (
  SELECT * FROM observations
  WHERE confirmed IS NOT NULL AND NOT isnan(confirmed)
    AND deaths IS NOT NULL AND NOT isnan(deaths)
    AND recovered IS NOT NULL AND NOT isnan(recovered)
),
cleaned AS (
  SELECT DISTINCT ON (country_region, observation_date) * FROM cleaned0
  ORDER BY country_region, observation_date, sno
), {_SUMMARY_CTE} {_SUMMARY_SELECT}
"""


def average_recovery_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean recovery rate over the summary's countries."""
    return summary.average_recovery_rate(_summary(spark, tables_dir))


AVERAGE_RECOVERY_RATE_SQL = f"""
WITH {_CLEANED_CTE}, {_SUMMARY_CTE}
SELECT avg(TotalRecovered / TotalConfirmed * 100) AS AvgRecoveryRate FROM summary
"""


def mortality_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of summary countries per mortality category."""
    return summary.mortality_category_counts(_summary(spark, tables_dir))


MORTALITY_CATEGORY_COUNTS_SQL = f"""
WITH {_CLEANED_CTE}, {_SUMMARY_CTE}
SELECT MortalityCategory, count(*) AS countries FROM ({_SUMMARY_SELECT}) t GROUP BY 1
"""


def country_rank_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of every country by total confirmed."""
    return summary.country_rank_all(_cleaned(spark, tables_dir))


COUNTRY_RANK_ALL_SQL = f"""
WITH {_CLEANED_CTE}
SELECT country_region, TotalConfirmed,
       CAST(dense_rank() OVER (ORDER BY TotalConfirmed DESC) AS INTEGER) AS rank
FROM (SELECT NULLIF(country_region, '') AS country_region, sum(confirmed) AS TotalConfirmed
      FROM cleaned WHERE NULLIF(country_region, '') IS NOT NULL GROUP BY 1) t
"""


def continent_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean row with its continent by exact country name."""
    cleaned = _cleaned(spark, tables_dir).select("sno", "country_region")
    return geography.continent_lookup(cleaned, tables.continent_map(spark, tables_dir))


CONTINENT_LOOKUP_SQL = f"""
WITH {_CLEANED_CTE}
SELECT c.sno, c.country_region, coalesce(m.continent, 'Unknown') AS continent
FROM cleaned c LEFT JOIN continent_map m ON NULLIF(c.country_region, '') = m.country_region
"""


def continent_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed and deaths per continent over summary countries, in 10,000s."""
    return geography.continent_totals(_summary(spark, tables_dir), tables.continent_map(spark, tables_dir))


CONTINENT_TOTALS_SQL = f"""
WITH {_CLEANED_CTE}, {_SUMMARY_CTE}
SELECT coalesce(m.continent, 'Unknown') AS continent,
       sum(s.TotalConfirmed) / 10000 AS TotalConfirmed,
       sum(s.TotalDeaths) / 10000 AS TotalDeaths
FROM summary s LEFT JOIN continent_map m ON s.country_region = m.country_region
GROUP BY 1
"""


def continent_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary countries in Europe, with their mortality rate."""
    return geography.continent_filter(
        _summary(spark, tables_dir), tables.continent_map(spark, tables_dir), ["Europe"]
    )


CONTINENT_FILTER_SQL = f"""
WITH {_CLEANED_CTE}, {_SUMMARY_CTE}
SELECT s.country_region, m.continent, s.TotalConfirmed, s.TotalDeaths, s.TotalRecovered,
       s.TotalDeaths / s.TotalConfirmed * 100 AS MortalityRate
FROM summary s JOIN continent_map m ON s.country_region = m.country_region
WHERE m.continent IN ('Europe')
"""


def unmapped_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country texts the continent table does not know, with row counts."""
    return geography.unmapped_countries(_cleaned(spark, tables_dir), tables.continent_map(spark, tables_dir))


UNMAPPED_COUNTRIES_SQL = f"""
WITH {_CLEANED_CTE}
SELECT country_region, count(*) AS rows
FROM cleaned
WHERE country_region IS NOT NULL AND country_region <> ''
  AND country_region NOT IN (SELECT country_region FROM continent_map)
GROUP BY 1
"""


def latest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest observation date text among clean rows, in text order."""
    return rankings.latest_date(_cleaned(spark, tables_dir))


LATEST_DATE_SQL = f"WITH {_CLEANED_CTE} SELECT max(observation_date) AS MostRecentDate FROM cleaned"


def latest_date_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest observation date among clean rows in calendar order."""
    return rankings.latest_date_calendar(_cleaned(spark, tables_dir))


LATEST_DATE_CALENDAR_SQL = f"""
WITH {_CLEANED_CTE}
SELECT arg_max(observation_date, try_strptime(observation_date, '%m/%d/%Y')) AS MostRecentDate
FROM cleaned WHERE try_strptime(observation_date, '%m/%d/%Y') IS NOT NULL
"""


def active_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active cases per country over all dates, in lakhs."""
    return rankings.active_by_country(_cleaned(spark, tables_dir))


ACTIVE_BY_COUNTRY_SQL = f"""
WITH {_CLEANED_CTE}
SELECT NULLIF(country_region, '') AS country_region,
       sum(confirmed - deaths - recovered) / 100000 AS ActiveCases_Lks
FROM cleaned GROUP BY 1
"""


def top_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three countries with the most active cases up to the latest date text."""
    return rankings.top_active(_cleaned(spark, tables_dir))


TOP_ACTIVE_SQL = f"""
WITH {_CLEANED_CTE},
agg AS (
  SELECT NULLIF(country_region, '') AS country_region,
         sum(confirmed - deaths - recovered) / 100000 AS ActiveCases_Lks
  FROM cleaned
  WHERE observation_date IS NOT NULL
    AND observation_date <= (SELECT max(observation_date) FROM cleaned)
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY ActiveCases_Lks DESC, country_region ASC NULLS FIRST) AS INTEGER) AS rank,
       country_region, ActiveCases_Lks
FROM agg ORDER BY ActiveCases_Lks DESC, country_region ASC NULLS FIRST LIMIT 3
"""


def top_active_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three countries with the most active cases on the latest calendar date."""
    return rankings.top_active_latest(_cleaned(spark, tables_dir))


TOP_ACTIVE_LATEST_SQL = f"""
WITH {_CLEANED_CTE},
dated AS (SELECT *, try_strptime(observation_date, '%m/%d/%Y') AS d FROM cleaned),
agg AS (
  SELECT NULLIF(country_region, '') AS country_region,
         sum(confirmed - deaths - recovered) / 100000 AS ActiveCases_Lks
  FROM dated WHERE d = (SELECT max(d) FROM dated)
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY ActiveCases_Lks DESC, country_region ASC NULLS FIRST) AS INTEGER) AS rank,
       country_region, ActiveCases_Lks
FROM agg ORDER BY ActiveCases_Lks DESC, country_region ASC NULLS FIRST LIMIT 3
"""


def top_confirmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five summary countries with the largest total confirmed, in lakhs."""
    return rankings.top_confirmed(_summary(spark, tables_dir))


TOP_CONFIRMED_SQL = f"""
WITH {_CLEANED_CTE}, {_SUMMARY_CTE}
SELECT country_region, TotalConfirmed / 100000 AS "TotalConfirmed(Lks)"
FROM summary ORDER BY TotalConfirmed DESC, country_region LIMIT 5
"""


def top_mortality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five summary countries with the highest mortality rate."""
    return rankings.top_mortality(_summary(spark, tables_dir))


TOP_MORTALITY_SQL = f"""
WITH {_CLEANED_CTE}, {_SUMMARY_CTE}
SELECT country_region, TotalDeaths / 100000 AS "TotalDeaths(Lks)",
       TotalConfirmed / 100000 AS "TotalConfirmed(Lks)",
       TotalDeaths * 100 / TotalConfirmed AS "MortalityRate(%)"
FROM summary WHERE TotalConfirmed > 0
ORDER BY TotalDeaths / TotalConfirmed * 100 DESC, country_region LIMIT 5
"""


# Runs in Spark over the report's views, and in DuckDB as the reference below.
_PROVINCE_SHARES = """
SELECT country_region, province_state, Confirmed, Deaths, Confirmed / TotalConfirmed * 100 AS ConfirmedShare,
       CASE WHEN TotalDeaths <> 0 THEN Deaths / TotalDeaths * 100 END AS DeathsShare
FROM (
  SELECT country_region, province_state, sum(confirmed) AS Confirmed, sum(deaths) AS Deaths
  FROM {cleaned_observations} GROUP BY country_region, province_state
) provinces JOIN {country_summary} USING (country_region)
"""


def province_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each province's share of its summary country's totals, in SQL over the report's views."""
    return sql_views(spark, _PROVINCE_SHARES, report_views(_cleaned(spark, tables_dir), _summary(spark, tables_dir)))


PROVINCE_SHARES_SQL = f"""
WITH {_CLEANED_CTE}, {_SUMMARY_CTE},
cleaned_observations AS (SELECT * FROM cleaned), country_summary AS ({_SUMMARY_SELECT})
{_PROVINCE_SHARES.format(cleaned_observations="cleaned_observations", country_summary="country_summary")}
"""
