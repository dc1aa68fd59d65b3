"""Model queries over the daily country series of the observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators import models, series
from caseload.plans.curated_queries import _curated


def _robust_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new cases per country as the correction-robust seven-day signal."""
    return centred(series.robust_new_cases_7d(_curated(spark, tables_dir)))


def centred(signal: DataFrame) -> DataFrame:
    """Gives each trailing seven-day average to the middle one of its days."""
    return signal.select("country_region", F.date_sub("date", 3).alias("date"), F.col("avg_7d").alias("new_confirmed"))


def case_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new cases of every country forecast for the next 14 days, from
    the correction-robust seven-day signal of the curated series."""
    return models.case_forecast(series.robust_new_cases_7d(_curated(spark, tables_dir)))


def growth_curve_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic growth waves fitted to every country's cumulative series
    (its correction-robust daily increases)."""
    return models.growth_curve_fit(_robust_daily(spark, tables_dir))


def curve_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries grouped by the shape of their epidemic curves."""
    return models.curve_clusters(_robust_daily(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the 14-day forecast per country, scored on the daily cases as reported."""
    curated = _curated(spark, tables_dir)
    return models.forecast_backtest(series.robust_new_cases_7d(curated), series.daily_new_cases(curated))
