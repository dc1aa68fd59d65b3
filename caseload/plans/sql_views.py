"""Running report SQL over the report's tables by name."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_views(spark: SparkSession, query: str, views: Mapping[str, DataFrame], args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``query``, in which ``{name}`` stands for the DataFrame of that name
    and ``:name`` for the value in ``args``.  The caller's own views stay as they are."""
    return spark.sql(query, args=dict(args) if args else None, **views)


def report_views(cleaned: DataFrame, summary: DataFrame) -> dict[str, DataFrame]:
    """The report's views: the clean rows and the country summary."""
    return {"cleaned_observations": cleaned, "country_summary": summary}
