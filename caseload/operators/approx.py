"""Approximate distinct counts and quantiles.

Both use mergeable sketches (HyperLogLog++ and a Greenwald-Khanna summary),
so each task builds a small sketch and only sketches are shuffled, however
many rows a group holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.measures import country_key, is_complete
from caseload.operators.series import province_new_values

# Relative standard deviation of the HyperLogLog++ estimate: 1% keeps the
# estimate well inside 5% of the true count.
DISTINCT_RSD = 0.01

# Rank accuracy of percentile_approx: rank error is at most N / accuracy.
QUANTILE_ACCURACY = 10_000

# Values that a level of a KLL sketch holds: the rank error is about 0.2 % of the values.
SKETCH_SIZE = 2_000


def approx_provinces_per_country(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct provinces per country, with the exact row count."""
    return raw.groupBy(country_key().alias("country_region")).agg(
        F.approx_count_distinct("province_state", rsd).alias("distinct_provinces"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_countries_per_day(cleaned: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-empty countries per observation date text."""
    return (
        cleaned.filter(F.col("observation_date").isNotNull())
        .groupBy("observation_date")
        .agg(F.approx_count_distinct(country_key(), rsd).alias("countries"))
    )


def mortality_rate_quantiles(
    raw: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of deaths / confirmed over clean rows with
    confirmed > 0; one row per probability (NULL values when no row)."""
    rates = raw.filter(is_complete() & (F.col("confirmed") > 0)).select(
        (F.col("deaths") / F.col("confirmed")).alias("rate")
    )
    ps = [float(p) for p in probabilities]
    q = rates.agg(F.percentile_approx("rate", ps, accuracy).alias("_q"))
    return q.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in ps]).alias("p"),
                F.coalesce(F.col("_q"), F.array(*[F.lit(None).cast("double") for _ in ps])).alias("value"),
            )
        )
    )


def daily_case_sketches(curated: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """A KLL sketch of the provinces' daily new cases for each country and month, with their number ``n``.

    Sketches can be merged, so they answer for any group of countries and months without the values themselves.
    """
    new = province_new_values(curated).filter("new_confirmed IS NOT NULL")
    return new.groupBy("country_region", F.trunc("observation_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("new_confirmed", size).alias("sketch")
    )


def daily_case_quantiles(sketches: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Median, 90 % and 99 % quantile of the values behind ``sketches``: per country and month, for each of the two
    alone (the other one is NULL), and over everything."""
    merged = sketches.cube("country_region", "month").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", size).alias("sketch")
    )
    shares = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = (F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in shares.items())
    return merged.filter("n > 0").select("country_region", "month", "n", *quantiles)
