"""Queries that run a writing job into a fresh folder below the session's
checkpoint root and return what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators import timeline
from caseload.plans import ingest
from caseload.plans.report import publish_report as run_report
from caseload.session import scratch_dir
from caseload.sources import tables


def publish_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the five report tables; one row per output with its rows."""
    return run_report(
        spark,
        tables.observations(spark, tables_dir),
        tables.continent_map(spark, tables_dir),
        scratch_dir(spark, "report"),
    )


PUBLISH_REPORT_SQL = """
WITH cleaned AS (
  SELECT * FROM observations
  WHERE confirmed IS NOT NULL AND NOT isnan(confirmed)
    AND deaths IS NOT NULL AND NOT isnan(deaths)
    AND recovered IS NOT NULL AND NOT isnan(recovered)
),
summary AS (
  SELECT NULLIF(country_region, '') AS country_region, sum(confirmed) AS total
  FROM cleaned WHERE NULLIF(country_region, '') IS NOT NULL
  GROUP BY 1 HAVING sum(confirmed) > 100000
),
active AS (
  SELECT NULLIF(country_region, '') AS country_region FROM cleaned
  WHERE observation_date IS NOT NULL GROUP BY 1
)
SELECT 'aggregated_df' AS output, count(*) AS rows FROM summary
UNION ALL
SELECT 'agg_df', count(DISTINCT coalesce(m.continent, 'Unknown'))
FROM summary s LEFT JOIN continent_map m ON s.country_region = m.country_region
UNION ALL SELECT 'top_5_confirmed', least(count(*), 5) FROM summary
UNION ALL SELECT 'highest_mortality_rate', least(count(*) FILTER (WHERE total > 0), 5) FROM summary
UNION ALL SELECT 'top_3_active_cases', least(count(*), 3) FROM active
"""


def observations_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the observations and read back the cleaned, typed table."""
    paths = ingest.ingest_observations(spark, tables.observations(spark, tables_dir), scratch_dir(spark, "ingest"))
    return ingest.read_ingested(spark, paths["cleaned"])


OBSERVATIONS_INGEST_SQL = """
SELECT DISTINCT sno, CAST(try_strptime(observation_date, '%m/%d/%Y') AS DATE) AS observation_date,
       province_state, country_region,
       coalesce(try_strptime(last_update, '%m/%d/%Y %H:%M'), try_strptime(last_update, '%Y-%m-%dT%H:%M:%S'),
                try_strptime(last_update, '%Y-%m-%d %H:%M:%S')) AS last_update,
       confirmed, deaths, recovered
FROM observations
WHERE confirmed IS NOT NULL AND NOT isnan(confirmed) AND deaths IS NOT NULL AND NOT isnan(deaths)
  AND recovered IS NOT NULL AND NOT isnan(recovered)
"""


def observations_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table and read back serials and failing measures."""
    path = scratch_dir(spark, "quarantine")
    ingest.write_quarantine(tables.observations(spark, tables_dir), path)
    return spark.read.parquet(path).select("sno", "missing")


def timeline_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the recorded replies, write the long and rejected tables, and
    read back the long table."""
    paths = ingest.ingest_timeline(spark, tables.timeline_responses(spark, tables_dir), scratch_dir(spark, "timeline"))
    return ingest.read_timeline_long(spark, paths["long"])


def timeline_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all recorded replies into a current-count table and read it."""
    path = scratch_dir(spark, "timeline-current")
    timeline.merge_timeline_current(spark, tables.timeline_responses(spark, tables_dir), path)
    return timeline.read_timeline_current(spark, path)


def row_counts_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(F.col("rows_before"), F.col("rows_after"))
