"""Queries over the curated series: the merged table itself, daily new
cases and the figures derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import cleaning, curation, series
from caseload.session import scratch_dir
from caseload.sources import tables

_CURATED_CTE = """
cleaned AS (
  SELECT * FROM observations
  WHERE confirmed IS NOT NULL AND NOT isnan(confirmed)
    AND deaths IS NOT NULL AND NOT isnan(deaths)
    AND recovered IS NOT NULL AND NOT isnan(recovered)
),
typed AS (
  SELECT sno, CAST(try_strptime(observation_date, '%m/%d/%Y') AS DATE) AS observation_date,
         province_state, country_region,
         coalesce(try_strptime(last_update, '%m/%d/%Y %H:%M'),
                  try_strptime(last_update, '%Y-%m-%dT%H:%M:%S'),
                  try_strptime(last_update, '%Y-%m-%d %H:%M:%S')) AS last_update,
         confirmed, deaths, recovered
  FROM cleaned
  WHERE country_region IS NOT NULL AND country_region <> ''
),
curated AS (
  SELECT DISTINCT ON (country_region, province_state, observation_date)
         country_region, province_state, observation_date, sno, last_update, confirmed, deaths, recovered
  FROM typed WHERE observation_date IS NOT NULL
  ORDER BY country_region, province_state, observation_date, last_update DESC NULLS LAST, sno DESC
),
prov AS (
  SELECT *,
         lag(observation_date) OVER w AS prev_date,
         lag(confirmed) OVER w AS prev_confirmed,
         confirmed - lag(confirmed) OVER w AS new_confirmed,
         deaths - lag(deaths) OVER w AS new_deaths
  FROM curated
  WINDOW w AS (PARTITION BY country_region, province_state ORDER BY observation_date)
),
daily AS (
  SELECT country_region, observation_date AS date,
         coalesce(sum(new_confirmed), 0) AS new_confirmed,
         coalesce(sum(new_deaths), 0) AS new_deaths,
         count(*) AS provinces
  FROM prov GROUP BY 1, 2
)"""


def _curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaning.clean_observations(tables.observations(spark, tables_dir))
    return curation.curated_observations(cleaned)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.daily_new_cases(_curated(spark, tables_dir))


def observations_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the observation table into a new curated table and read it back.

    The merge keeps, per country, province and day, the report with the
    latest readable last_update (ties: highest serial), so re-merging a batch
    or merging batches in another order gives the same table.
    """
    table = scratch_dir(spark, "curated-observations")
    curation.merge_curated(spark, cleaning.clean_observations(tables.observations(spark, tables_dir)), table)
    return curation.read_curated(spark, table)


OBSERVATIONS_UPSERT_SQL = f"WITH {_CURATED_CTE} SELECT * FROM curated"


def daily_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New confirmed cases and deaths per country and day."""
    return _daily(spark, tables_dir)


DAILY_NEW_CASES_SQL = f"WITH {_CURATED_CTE} SELECT * FROM daily"


def negative_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated reports whose confirmed count fell below the previous one."""
    return series.negative_corrections(_curated(spark, tables_dir))


NEGATIVE_CORRECTIONS_SQL = f"""
WITH {_CURATED_CTE}
SELECT country_region, province_state, observation_date AS date, confirmed, prev_date, prev_confirmed
FROM prov WHERE confirmed < prev_confirmed
"""


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing report days per province between its first and last report."""
    return series.reporting_gaps(_curated(spark, tables_dir))


REPORTING_GAPS_SQL = f"""
WITH {_CURATED_CTE}
SELECT country_region, province_state, min(observation_date) AS first_date, max(observation_date) AS last_date,
       CAST(count(*) AS INTEGER) AS reported_days,
       CAST(date_diff('day', min(observation_date), max(observation_date)) + 1 - count(*) AS INTEGER) AS missing_days
FROM curated GROUP BY 1, 2
"""


def filled_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily cumulative series per province, last report carried."""
    return series.filled_daily_series(_curated(spark, tables_dir))


FILLED_DAILY_SERIES_SQL = f"""
WITH {_CURATED_CTE},
spans AS (
  SELECT *, coalesce(lead(observation_date) OVER (PARTITION BY country_region, province_state
                                                  ORDER BY observation_date) - 1, observation_date) AS until
  FROM curated
)
SELECT country_region, province_state, CAST(d.date AS DATE) AS date, confirmed, deaths, recovered,
       CAST(d.date AS DATE) = observation_date AS reported
FROM spans, LATERAL (SELECT unnest(generate_series(spans.observation_date, spans.until, INTERVAL 1 DAY)) AS date) d
"""


def country_cumulative_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily cumulative confirmed, deaths, recovered and active
    cases per country."""
    return series.country_cumulative_series(_curated(spark, tables_dir))


# Per country and day, each province's latest report on or before that day.
_COUNTRY_CUMULATIVE = """
bounds AS (
  SELECT country_region, min(observation_date) AS first_date, max(observation_date) AS last_date
  FROM curated GROUP BY 1
),
days AS (
  SELECT country_region, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS date
  FROM bounds
),
as_of AS (
  SELECT d.country_region, d.date, c.province_state,
         arg_max(c.confirmed, c.observation_date) AS confirmed,
         arg_max(c.deaths, c.observation_date) AS deaths,
         arg_max(c.recovered, c.observation_date) AS recovered,
         arg_min(c.confirmed, c.observation_date) AS first_confirmed,
         arg_min(c.deaths, c.observation_date) AS first_deaths
  FROM days d JOIN curated c ON c.country_region = d.country_region AND c.observation_date <= d.date
  GROUP BY 1, 2, 3
),
cumulative AS (
  SELECT country_region, date, sum(confirmed) AS confirmed, sum(deaths) AS deaths, sum(recovered) AS recovered,
         sum(confirmed) - sum(deaths) - sum(recovered) AS active, count(*) AS provinces,
         sum(first_confirmed) AS first_confirmed, sum(first_deaths) AS first_deaths
  FROM as_of GROUP BY 1, 2
)"""

COUNTRY_CUMULATIVE_SERIES_SQL = f"WITH {_CURATED_CTE}, {_COUNTRY_CUMULATIVE} SELECT * FROM cumulative"


def days_since_100_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country's cumulative series aligned on the day it reached 100
    confirmed cases."""
    return series.days_since_threshold(series.country_cumulative_series(_curated(spark, tables_dir)), 100)


DAYS_SINCE_100_CASES_SQL = f"""
WITH {_CURATED_CTE}, {_COUNTRY_CUMULATIVE},
starts AS (SELECT country_region, min(date) AS start_date FROM cumulative WHERE confirmed >= 100 GROUP BY 1)
SELECT c.country_region, s.start_date, CAST(c.date - s.start_date AS INTEGER) AS days_since, c.date, c.confirmed, c.deaths
FROM cumulative c JOIN starts s ON s.country_region = c.country_region
WHERE c.date >= s.start_date
"""


def doubling_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days for each country's cumulative confirmed count to double, from
    its growth over the last seven days."""
    return series.doubling_time(series.country_cumulative_series(_curated(spark, tables_dir)))


DOUBLING_TIME_SQL = f"""
WITH {_CURATED_CTE}, {_COUNTRY_CUMULATIVE},
compared AS (
  SELECT c.country_region, c.date, c.confirmed,
         p.confirmed - p.first_confirmed + c.first_confirmed AS prior_confirmed
  FROM cumulative c
  LEFT JOIN cumulative p ON p.country_region = c.country_region AND p.date = c.date - 7
)
SELECT *, CASE WHEN prior_confirmed > 0 THEN confirmed / prior_confirmed END AS growth_factor,
       CASE WHEN prior_confirmed > 0 AND confirmed > prior_confirmed THEN 7 * ln(2) / ln(confirmed / prior_confirmed) END
         AS doubling_days
FROM compared
"""


def fatality_rate_28d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's case fatality rate over the last 28 days, day by day,
    with the report's mortality category."""
    return series.trailing_fatality_rate(series.country_cumulative_series(_curated(spark, tables_dir)), 28)


FATALITY_RATE_28D_SQL = f"""
WITH {_CURATED_CTE}, {_COUNTRY_CUMULATIVE},
windowed AS (
  SELECT c.country_region, c.date,
         c.confirmed - c.first_confirmed - coalesce(p.confirmed - p.first_confirmed, 0) AS window_confirmed,
         c.deaths - c.first_deaths - coalesce(p.deaths - p.first_deaths, 0) AS window_deaths
  FROM cumulative c
  LEFT JOIN cumulative p ON p.country_region = c.country_region AND p.date = c.date - 28
),
rated AS (
  SELECT *, CASE WHEN window_confirmed > 0 THEN window_deaths / window_confirmed * 100.0 END AS fatality_rate
  FROM windowed
)
SELECT *, CASE WHEN fatality_rate IS NULL THEN NULL
               WHEN fatality_rate > 5 THEN 'High'
               WHEN fatality_rate >= 1 THEN 'Moderate'
               ELSE 'Low' END AS mortality_category
FROM rated
"""


def rolling_new_cases_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day average of daily new confirmed cases per country."""
    return series.rolling_new_cases_7d(_daily(spark, tables_dir))


ROLLING_NEW_CASES_7D_SQL = f"""
WITH {_CURATED_CTE}
SELECT country_region, date,
       sum(new_confirmed) OVER w / 7.0 AS avg_7d,
       CAST(count(*) OVER w AS INTEGER) AS days_reported
FROM daily
WINDOW w AS (PARTITION BY country_region ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""


def country_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cumulative totals per country from provinces' latest reports."""
    return series.country_latest_snapshot(_curated(spark, tables_dir))


_PROVINCE_LATEST = """
latest AS (
  SELECT DISTINCT ON (country_region, province_state)
         country_region, province_state, observation_date AS latest_date, confirmed, deaths, recovered
  FROM curated ORDER BY country_region, province_state, observation_date DESC
)"""

COUNTRY_LATEST_SNAPSHOT_SQL = f"""
WITH {_CURATED_CTE}, {_PROVINCE_LATEST}
SELECT country_region, max(latest_date) AS latest_date, count(*) AS provinces,
       sum(confirmed) AS confirmed, sum(deaths) AS deaths, sum(recovered) AS recovered
FROM latest GROUP BY 1
"""


def province_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest curated report of every province."""
    return series.province_latest_snapshot(_curated(spark, tables_dir))


PROVINCE_LATEST_SNAPSHOT_SQL = f"WITH {_CURATED_CTE}, {_PROVINCE_LATEST} SELECT * FROM latest"


def global_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """World-wide daily new cases and deaths."""
    return series.global_daily_totals(_daily(spark, tables_dir))


GLOBAL_DAILY_TOTALS_SQL = f"""
WITH {_CURATED_CTE}
SELECT date, sum(new_confirmed) AS new_confirmed, sum(new_deaths) AS new_deaths, count(*) AS countries
FROM daily GROUP BY 1
"""


def continent_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new cases and deaths per continent."""
    return series.continent_daily_totals(_daily(spark, tables_dir), tables.continent_map(spark, tables_dir))


CONTINENT_DAILY_TOTALS_SQL = f"""
WITH {_CURATED_CTE}
SELECT coalesce(m.continent, 'Unknown') AS continent, d.date,
       sum(d.new_confirmed) AS new_confirmed, sum(d.new_deaths) AS new_deaths
FROM daily d LEFT JOIN continent_map m ON d.country_region = m.country_region
GROUP BY 1, 2
"""


def first_case_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First date each country reported a confirmed case."""
    return series.first_case_date(_curated(spark, tables_dir))


FIRST_CASE_DATE_SQL = f"""
WITH {_CURATED_CTE}
SELECT country_region, min(observation_date) FILTER (WHERE confirmed > 0) AS first_case_date,
       CAST(date_diff('day', min(observation_date) FILTER (WHERE confirmed > 0), max(observation_date)) AS INTEGER)
         AS days_to_latest
FROM curated GROUP BY 1
HAVING min(observation_date) FILTER (WHERE confirmed > 0) IS NOT NULL
"""


def peak_new_cases_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day with the most new confirmed cases per country."""
    return series.peak_new_cases_day(_daily(spark, tables_dir))


PEAK_NEW_CASES_DAY_SQL = f"""
WITH {_CURATED_CTE}
SELECT DISTINCT ON (country_region) country_region, date AS peak_date, new_confirmed AS peak_new_confirmed
FROM daily ORDER BY country_region, new_confirmed DESC, date
"""


def monthly_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New confirmed cases and deaths per country and calendar month."""
    return series.monthly_new_cases(_daily(spark, tables_dir))


MONTHLY_NEW_CASES_SQL = f"""
WITH {_CURATED_CTE}
SELECT country_region, CAST(date_trunc('month', date) AS DATE) AS month,
       sum(new_confirmed) AS new_confirmed, sum(new_deaths) AS new_deaths,
       CAST(count(*) AS INTEGER) AS days_reported
FROM daily GROUP BY 1, 2
"""


def weekly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change in new confirmed cases per country."""
    return series.weekly_change(_daily(spark, tables_dir))


WEEKLY_CHANGE_SQL = f"""
WITH {_CURATED_CTE},
weekly AS (
  SELECT country_region, CAST(date_trunc('week', date) AS DATE) AS week_start, sum(new_confirmed) AS new_confirmed
  FROM daily GROUP BY 1, 2
)
SELECT w.country_region, w.week_start, w.new_confirmed, coalesce(p.new_confirmed, 0) AS prev_week,
       CASE WHEN coalesce(p.new_confirmed, 0) = 0 THEN NULL
            ELSE (w.new_confirmed - p.new_confirmed) / p.new_confirmed * 100 END AS change_pct
FROM weekly w LEFT JOIN weekly p
  ON p.country_region = w.country_region AND p.week_start = w.week_start - INTERVAL 7 DAY
"""


def country_current_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country summary on current counts (provinces' latest reports)."""
    return series.country_current_summary(_curated(spark, tables_dir))


COUNTRY_CURRENT_SUMMARY_SQL = f"""
WITH {_CURATED_CTE}, {_PROVINCE_LATEST},
current AS (
  SELECT country_region, max(latest_date) AS latest_date, count(*) AS provinces,
         sum(confirmed) AS TotalConfirmed, sum(deaths) AS TotalDeaths, sum(recovered) AS TotalRecovered
  FROM latest GROUP BY 1
)
SELECT country_region, latest_date, provinces, TotalConfirmed, TotalDeaths, TotalRecovered,
       TotalRecovered / TotalConfirmed * 100 AS RecoveryRate,
       TotalDeaths / TotalConfirmed * 100 AS MortalityRate,
       CASE WHEN TotalDeaths / TotalConfirmed * 100 > 5 THEN 'High'
            WHEN TotalDeaths / TotalConfirmed * 100 >= 1 THEN 'Moderate'
            ELSE 'Low' END AS MortalityCategory
FROM current WHERE TotalConfirmed > 100000
"""


def top_active_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three countries with the most active cases now, in lakhs."""
    return series.top_active_current(_curated(spark, tables_dir))


TOP_ACTIVE_CURRENT_SQL = f"""
WITH {_CURATED_CTE}, {_PROVINCE_LATEST},
current AS (
  SELECT country_region, max(latest_date) AS latest_date,
         (sum(confirmed) - sum(deaths) - sum(recovered)) / 100000 AS ActiveCases_Lks
  FROM latest GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY ActiveCases_Lks DESC, country_region) AS INTEGER) AS rank,
       country_region, latest_date, ActiveCases_Lks
FROM current ORDER BY ActiveCases_Lks DESC, country_region LIMIT 3
"""


def province_current_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each province's latest report with rates and mortality category."""
    return series.province_current_summary(_curated(spark, tables_dir))


PROVINCE_CURRENT_SUMMARY_SQL = f"""
WITH {_CURATED_CTE}, {_PROVINCE_LATEST}
SELECT country_region, province_state, latest_date,
       confirmed AS TotalConfirmed, deaths AS TotalDeaths, recovered AS TotalRecovered,
       CASE WHEN confirmed = 0 THEN NULL ELSE recovered / confirmed * 100 END AS RecoveryRate,
       CASE WHEN confirmed = 0 THEN NULL ELSE deaths / confirmed * 100 END AS MortalityRate,
       CASE WHEN confirmed = 0 THEN 'Low'
            WHEN deaths / confirmed * 100 > 5 THEN 'High'
            WHEN deaths / confirmed * 100 >= 1 THEN 'Moderate'
            ELSE 'Low' END AS MortalityCategory
FROM latest
"""


def observations_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the observation table into a new history table and read every version of each report."""
    table = scratch_dir(spark, "observations-history")
    curation.merge_history(spark, cleaning.clean_observations(tables.observations(spark, tables_dir)), table)
    return curation.read_history(spark, table)


OBSERVATIONS_HISTORY_SQL = f"""
WITH {_CURATED_CTE},
versions AS (
  SELECT DISTINCT ON (country_region, province_state, observation_date, last_update) *
  FROM typed WHERE observation_date IS NOT NULL
  ORDER BY country_region, province_state, observation_date, last_update, sno DESC
)
SELECT country_region, province_state, observation_date, CAST(row_number() OVER w AS INTEGER) AS version, sno,
       last_update AS valid_from, lead(last_update) OVER w AS valid_to, confirmed, deaths, recovered
FROM versions
WINDOW w AS (PARTITION BY country_region, province_state, observation_date ORDER BY last_update NULLS FIRST)
"""


def outbreak_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with far more new cases than the country's recent days."""
    return series.outbreak_alerts(_daily(spark, tables_dir))


OUTBREAK_ALERTS_SQL = f"""
WITH {_CURATED_CTE},
bounds AS (SELECT country_region, min(date) AS first_date FROM daily GROUP BY 1),
baselines AS (
  SELECT d.country_region, d.date, d.new_confirmed, avg(coalesce(b.new_confirmed, 0)) AS baseline_mean,
         stddev_samp(coalesce(b.new_confirmed, 0)) AS baseline_sd,
         min(coalesce(b.new_confirmed, 0)) AS low, max(coalesce(b.new_confirmed, 0)) AS high
  FROM daily d JOIN bounds USING (country_region) CROSS JOIN range(3, 10) r(back)
  LEFT JOIN daily b ON b.country_region = d.country_region AND b.date = d.date - CAST(r.back AS INTEGER)
  WHERE d.date - first_date >= 9 GROUP BY 1, 2, 3
)
SELECT country_region, date, new_confirmed, baseline_mean, baseline_sd, (new_confirmed - baseline_mean) / baseline_sd AS score
FROM baselines WHERE low < high AND round((new_confirmed - baseline_mean) / baseline_sd, 9) > 3
"""


def reproduction_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people each case infects, per country and day."""
    return series.reproduction_number(_daily(spark, tables_dir))


REPRODUCTION_NUMBER_SQL = f"""
WITH {_CURATED_CTE},
days AS (
  SELECT country_region, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM daily GROUP BY 1
),
cases AS (
  SELECT country_region, date, greatest(coalesce(new_confirmed, 0), 0) AS cases FROM days LEFT JOIN daily USING (country_region, date)
),
weights AS (
  SELECT unnest(range(1, 11)) AS k, unnest([0.05, 0.10, 0.15, 0.18, 0.16, 0.13, 0.10, 0.06, 0.04, 0.03]) AS weight
),
pressures AS (
  SELECT c.country_region, c.date, c.cases, sum(coalesce(p.cases, 0) * CAST(weight AS DOUBLE) ORDER BY k) AS pressure
  FROM cases c CROSS JOIN weights
  LEFT JOIN cases p ON p.country_region = c.country_region AND p.date = c.date - CAST(k AS INTEGER)
  GROUP BY 1, 2, 3
),
sums AS (
  SELECT c.country_region, c.date, sum(p.cases) AS cases_7d, sum(p.pressure ORDER BY p.date) AS pressure_7d
  FROM pressures c JOIN pressures p ON p.country_region = c.country_region AND p.date BETWEEN c.date - 6 AND c.date
  GROUP BY 1, 2
)
SELECT *, CASE WHEN pressure_7d > 0 THEN cases_7d / pressure_7d END AS reproduction_number FROM sums
"""
