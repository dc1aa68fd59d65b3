"""Continent lookup and continent-level totals.

The lookup is an exact, case-sensitive match of the country text against a
continent table unique by country; a miss, a NULL or an empty country gives
``'Unknown'``.  Spark broadcasts the continent table as long as its size stays
below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.measures import country_key, mortality_rate, scale_units
from caseload.functions.text import fold_text

UNKNOWN = "Unknown"


def continent_lookup(
    df: DataFrame,
    lookup: DataFrame,
    default: str = UNKNOWN,
    country_col: str = "country_region",
) -> DataFrame:
    """Add a ``continent`` column to ``df``, keeping its columns and order.

    ``lookup`` has columns country_region and continent, unique by country.
    """
    dim = lookup.select(F.col("country_region").alias("_lk_country"), F.col("continent").alias("_lk_continent"))
    joined = df.join(dim, country_key(df[country_col]) == F.col("_lk_country"), "left")
    return joined.select(
        *[df[c] for c in df.columns],
        F.coalesce(F.col("_lk_continent"), F.lit(default)).alias("continent"),
    )


def continent_totals(summary: DataFrame, lookup: DataFrame, unit: float = 10000) -> DataFrame:
    """Confirmed and deaths per continent over the summary's countries, in
    units of ``unit``; the column names stay unscaled."""
    return (
        continent_lookup(summary, lookup)
        .groupBy("continent")
        .agg(
            scale_units(F.sum("TotalConfirmed"), unit).alias("TotalConfirmed"),
            scale_units(F.sum("TotalDeaths"), unit).alias("TotalDeaths"),
        )
    )


def continent_filter(
    summary: DataFrame, lookup: DataFrame, continents: Sequence[str] = ("Europe",)
) -> DataFrame:
    """Summary countries on the chosen continents, with the mortality rate."""
    return (
        continent_lookup(summary, lookup)
        .filter(F.col("continent").isin(list(continents)))
        .select(
            "country_region",
            "continent",
            "TotalConfirmed",
            "TotalDeaths",
            "TotalRecovered",
            mortality_rate("TotalDeaths", "TotalConfirmed").alias("MortalityRate"),
        )
    )


def unmapped_countries(cleaned: DataFrame, lookup: DataFrame) -> DataFrame:
    """Country texts that the lookup does not know, with their row counts.

    Rows are counted per text first; only the distinct texts meet the lookup
    in an anti join.
    """
    counts = (
        cleaned.filter(country_key().isNotNull())
        .groupBy("country_region")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    dim = lookup.select(F.col("country_region").alias("_lk_country"))
    return counts.join(dim, F.col("country_region") == F.col("_lk_country"), "left_anti")


def country_dimension(raw: DataFrame, lookup: DataFrame, requested: DataFrame) -> DataFrame:
    """One row per country, uniting spellings that differ in case, outer white
    space or Unicode form over the observations, the continent lookup and the
    fetch list.

    ``country`` is the lookup's spelling, else the fetch list's, else the most
    frequent one; ties go to the first in code-point order.  Rows are counted
    per text first, so only distinct texts are folded.
    """
    none = F.lit(None).cast("string")
    texts = (
        raw.groupBy(F.col("country_region").alias("text")).agg(F.count("*").alias("rows"))
        .select("text", "rows", none.alias("continent"), F.lit(2).alias("source"))
        .union(lookup.select("country_region", F.lit(0).cast("bigint"), "continent", F.lit(0)))
        .union(requested.select("Country", F.lit(0).cast("bigint"), none, F.lit(1)))
        .groupBy("text")
        .agg(
            F.sum("rows").alias("rows"),
            F.max("continent").alias("continent"),
            F.min("source").alias("source"),
            F.bool_or(F.col("source") == 1).alias("requested"),
        )
    )
    frequency = F.when(F.col("source") == 2, -F.col("rows")).otherwise(0)
    best = F.min(F.struct("source", frequency.alias("frequency"), "text", "continent"))
    folded = texts.filter("text IS NOT NULL").withColumn("folded", fold_text("text")).filter("folded != ''")
    return folded.groupBy("folded").agg(
        best.alias("_best"), F.count("*").alias("spellings"), F.sum("rows").alias("rows"), F.bool_or("requested").alias("requested")
    ).select(
        "folded",
        F.col("_best.text").alias("country"),
        F.coalesce("_best.continent", F.lit(UNKNOWN)).alias("continent"),
        "spellings",
        "rows",
        "requested",
    )
