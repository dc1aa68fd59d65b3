"""Data-quality audits and approximate statistics over the observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import approx, cleaning, geography, quality
from caseload.sources import tables

_CLEANED_CTE = """
cleaned AS (
  SELECT * FROM observations
  WHERE confirmed IS NOT NULL AND NOT isnan(confirmed)
    AND deaths IS NOT NULL AND NOT isnan(deaths)
    AND recovered IS NOT NULL AND NOT isnan(recovered)
)"""

_LAST_UPDATE = """coalesce(try_strptime(last_update, '%m/%d/%Y %H:%M'),
                  try_strptime(last_update, '%Y-%m-%dT%H:%M:%S'),
                  try_strptime(last_update, '%Y-%m-%d %H:%M:%S'))"""


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.observations(spark, tables_dir)


def duplicate_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country, province and date keys reported under several serials."""
    return quality.duplicate_key_audit(_raw(spark, tables_dir))


DUPLICATE_KEY_AUDIT_SQL = """
SELECT country_region, province_state, observation_date,
       count(DISTINCT sno) AS serials, min(sno) AS min_sno, max(sno) AS max_sno
FROM observations GROUP BY 1, 2, 3 HAVING count(DISTINCT sno) >= 2
"""


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serial numbers whose row occurs more than once."""
    return quality.exact_duplicate_rows(_raw(spark, tables_dir))


EXACT_DUPLICATE_ROWS_SQL = "SELECT sno, count(*) AS copies FROM observations GROUP BY 1 HAVING count(*) > 1"


def late_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows updated two or more days after the day they describe."""
    return quality.late_reports(cleaning.clean_observations(_raw(spark, tables_dir)))


LATE_REPORTS_SQL = f"""
WITH {_CLEANED_CTE},
typed AS (
  SELECT DISTINCT sno, country_region,
         CAST(try_strptime(observation_date, '%m/%d/%Y') AS DATE) AS observation_date,
         {_LAST_UPDATE} AS last_update
  FROM cleaned
)
SELECT sno, country_region, observation_date, last_update,
       CAST(date_diff('day', observation_date, CAST(last_update AS DATE)) AS INTEGER) AS lag_days
FROM typed
WHERE date_diff('day', observation_date, CAST(last_update AS DATE)) >= 2
"""


def last_update_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per layout of the last_update text."""
    return quality.last_update_formats(_raw(spark, tables_dir))


LAST_UPDATE_FORMATS_SQL = """
SELECT CASE WHEN last_update IS NULL THEN 'null'
            WHEN try_strptime(last_update, '%m/%d/%Y %H:%M') IS NOT NULL THEN 'MM/dd/yyyy HH:mm'
            WHEN try_strptime(last_update, '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN 'yyyy-MM-ddTHH:mm:ss'
            WHEN try_strptime(last_update, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss'
            ELSE 'other' END AS layout,
       count(*) AS rows
FROM observations GROUP BY 1
"""


def country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country spellings differing only by space, case or Unicode form."""
    return quality.country_name_variants(_raw(spark, tables_dir))


COUNTRY_NAME_VARIANTS_SQL = """
WITH counts AS (
  SELECT country_region, lower(trim(nfc_normalize(country_region))) AS folded, count(*) AS rows
  FROM observations WHERE country_region IS NOT NULL GROUP BY 1
)
SELECT country_region, folded, rows FROM counts
WHERE folded <> '' AND folded IN (SELECT folded FROM counts GROUP BY 1 HAVING count(*) > 1)
"""


def measure_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, NaN, negative and zero values per measure."""
    return quality.measure_quality_counts(_raw(spark, tables_dir))


MEASURE_QUALITY_COUNTS_SQL = """
SELECT 'confirmed' AS measure, count(*) FILTER (WHERE confirmed IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(confirmed)) AS nans, count(*) FILTER (WHERE confirmed < 0) AS negatives,
       count(*) FILTER (WHERE confirmed = 0) AS zeros FROM observations
UNION ALL
SELECT 'deaths', count(*) FILTER (WHERE deaths IS NULL), count(*) FILTER (WHERE isnan(deaths)),
       count(*) FILTER (WHERE deaths < 0), count(*) FILTER (WHERE deaths = 0) FROM observations
UNION ALL
SELECT 'recovered', count(*) FILTER (WHERE recovered IS NULL), count(*) FILTER (WHERE isnan(recovered)),
       count(*) FILTER (WHERE recovered < 0), count(*) FILTER (WHERE recovered = 0) FROM observations
"""


def observations_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows once per serial, with the failing measures."""
    return cleaning.quarantine_observations(_raw(spark, tables_dir))


OBSERVATIONS_QUARANTINE_SQL = """
SELECT DISTINCT sno,
       concat_ws(',',
         CASE WHEN confirmed IS NULL OR isnan(confirmed) THEN 'confirmed' END,
         CASE WHEN deaths IS NULL OR isnan(deaths) THEN 'deaths' END,
         CASE WHEN recovered IS NULL OR isnan(recovered) THEN 'recovered' END) AS missing
FROM observations
WHERE confirmed IS NULL OR isnan(confirmed) OR deaths IS NULL OR isnan(deaths)
   OR recovered IS NULL OR isnan(recovered)
"""


def approx_provinces_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct provinces per country (within a few percent)."""
    return approx.approx_provinces_per_country(_raw(spark, tables_dir))


def approx_countries_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct countries reporting on each date text."""
    return approx.approx_countries_per_day(cleaning.clean_observations(_raw(spark, tables_dir)))


def mortality_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of row mortality rates."""
    return approx.mortality_rate_quantiles(_raw(spark, tables_dir))


def country_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per country, with its spellings in all tables united."""
    return geography.country_dimension(
        _raw(spark, tables_dir), tables.continent_map(spark, tables_dir), tables.request_countries(spark, tables_dir)
    )


COUNTRY_DIMENSION_SQL = """
WITH texts AS (
  SELECT country_region AS text, count(*) AS rows, 2 AS source FROM observations GROUP BY 1
  UNION ALL SELECT country_region, 0, 0 FROM continent_map
  UNION ALL SELECT Country, 0, 1 FROM request_countries
),
spelled AS (
  SELECT text, lower(trim(nfc_normalize(text))) AS folded, sum(rows) AS rows, min(source) AS source,
         bool_or(source = 1) AS requested
  FROM texts WHERE text IS NOT NULL GROUP BY 1
),
best AS (
  SELECT DISTINCT ON (folded) folded, text AS country FROM spelled WHERE folded <> ''
  ORDER BY folded, source, CASE WHEN source = 2 THEN -rows ELSE 0 END, text
)
SELECT folded, country, coalesce(any_value(m.continent), 'Unknown') AS continent, count(*) AS spellings,
       CAST(sum(rows) AS BIGINT) AS rows, bool_or(requested) AS requested
FROM spelled JOIN best USING (folded) LEFT JOIN continent_map m ON m.country_region = country
GROUP BY 1, 2
"""
