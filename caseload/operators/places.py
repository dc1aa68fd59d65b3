"""Finds names of places that are probably misspellings of each other.

Two names at a distance of d edits have one of d + 1 parts in common: cut one of them into so many parts, and an edit
spoils at most one of them. So names are joined on these parts, at the places where they can stand in the other name,
and only those that meet are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.text import fold_text

DISTANCE = 2


def _part_borders(size: Column, part: int, parts: int) -> tuple[Column, Column]:
    start, end = (F.floor(size * k / parts).cast("int") for k in (part, part + 1))
    return start, end - start


def _parts(folded: Column, distance: int) -> Column:
    """The parts of a name, each with the name's length and its own number."""
    size = F.length(folded)
    found = []
    for part in range(distance + 1):
        start, length = _part_borders(size, part, distance + 1)
        found.append(F.struct(size.alias("size"), F.lit(part).alias("part"), F.substring(folded, start + 1, length).alias("text")))
    return F.array(*found)


def _places(folded: Column, distance: int) -> Column:
    """All that the parts of a name up to `distance` edits away may be, if they are unspoiled."""
    found = []
    for longer in range(-distance, distance + 1):
        size = F.length(folded) + longer
        for part in range(distance + 1):
            start, length = _part_borders(size, part, distance + 1)
            for shift in range(-distance, distance + 1):
                text = F.substring(folded, start + shift + 1, length)
                fits = (size >= 0) & (start + shift >= 0) & (start + shift + length <= F.length(folded))
                found.append(F.when(fits, F.struct(size.alias("size"), F.lit(part).alias("part"), text.alias("text"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def near_names(left: DataFrame, right: DataFrame, distance: int) -> DataFrame:
    """The pairs (country, name, match, distance) of names within `distance`; both sides have country, name and folded."""
    parts = left.select("country", F.col("name"), F.col("folded"), F.explode(_parts(F.col("folded"), distance)).alias("key"))
    places = right.select(F.col("country").alias("where"), F.col("name").alias("match"), F.col("folded").alias("match_folded"), F.explode(_places(F.col("folded"), distance)).alias("key"))
    met = parts.join(places, (parts["key"] == places["key"]) & parts["country"].eqNullSafe(places["where"]))
    met = met.select("country", "name", "match", "folded", "match_folded").distinct()
    found = met.withColumn("distance", F.levenshtein("folded", "match_folded", distance)).filter("distance >= 0")
    return found.select("country", "name", "match", "distance")


def reported_days(curated: DataFrame) -> DataFrame:
    """The days on which each province reports: one row a month, with a bit for each day."""
    day = F.col("observation_date")
    bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth(day) - 1)
    return curated.groupBy("country_region", "province_state", F.trunc(day, "month").alias("month")).agg(F.bit_or(bit).alias("days"))


def place_name_matches(reported: DataFrame, unmapped: DataFrame, known: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs of names within `distance` edits, without regard to case, outer white space and Unicode form.

    At the level ``country``, names of ``unmapped`` meet those of the lookup ``known``; at the level ``province``, names
    in the same country meet each other.  ``reported`` are the :func:`reported_days` of provinces.  ``shared_dates`` counts the days on which both report: 0 hints at one place
    under two names.
    """

    def folded(names: DataFrame) -> DataFrame:
        return names.withColumn("folded", fold_text("name")).filter("folded != ''")

    nowhere = F.lit(None).cast("string").alias("country")
    countries, lookup = (folded(df.select(nowhere, F.col("country_region").alias("name")).distinct()) for df in (unmapped, known))
    by_country = near_names(countries, lookup, distance).select(F.lit("country").alias("level"), "*")

    spellings = reported.select(F.col("country_region").alias("name")).distinct().withColumn("country", fold_text("name"))
    days = reported.join(spellings, F.col("country_region") == F.col("name")).drop("name")
    provinces = folded(days.filter("country != ''").select("country", F.col("province_state").alias("name")).distinct())
    by_province = near_names(provinces, provinces, distance).filter(F.col("name") < F.col("match")).select(F.lit("province").alias("level"), "*")

    pairs = by_country.union(by_province)
    by_name = days.select(F.lit("country").alias("level"), nowhere, F.col("country_region").alias("name"), "month", "days").union(
        days.select(F.lit("province"), "country", "province_state", "month", "days")
    ).groupBy("level", "country", "name", "month").agg(F.bit_or("days").alias("days"))
    # Only the days of names that have a match are compared: the months of one name meet those of the other.
    named = pairs.select(*(F.col(c).alias(f"p_{c}") for c in ("level", "country", "name", "match")))
    same = (F.col("level") == F.col("p_level")) & F.col("country").eqNullSafe(F.col("p_country"))
    left = by_name.join(named, same & (F.col("name") == F.col("p_name"))).select("p_level", "p_country", "p_name", "p_match", F.col("month").alias("p_month"), F.col("days").alias("p_days"))
    met = by_name.join(left, same & (F.col("name") == F.col("p_match")) & (F.col("month") == F.col("p_month")))
    both = met.groupBy("p_level", "p_country", "p_name", "p_match").agg(F.sum(F.bit_count(F.col("days").bitwiseAND(F.col("p_days")))).alias("shared_dates"))
    same = (F.col("level") == F.col("p_level")) & F.col("country").eqNullSafe(F.col("p_country")) & (F.col("name") == F.col("p_name")) & (F.col("match") == F.col("p_match"))
    return pairs.join(both, same, "left").select("level", "country", "name", "match", "distance", F.coalesce("shared_dates", F.lit(0)).cast("bigint").alias("shared_dates"))
