"""What the reports said at earlier times: monthly summaries as they read then, and a nowcast of the newest days.

A report was known on a day if its ``last_update`` is not later; one without a readable ``last_update`` always was.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.functions.measures import mortality_category, mortality_rate, recovery_rate
from caseload.schemas import MEASURES

AGES, FIRST_AGE, LAST_AGE = 7, 7, 34
_TOTALS = {"confirmed": "TotalConfirmed", "deaths": "TotalDeaths", "recovered": "TotalRecovered"}


def monthly_summaries(reports: DataFrame, threshold: float = 100000) -> DataFrame:
    """The summary of countries above ``threshold`` confirmed cases at the end of each month, from what was known then.

    ``reports`` are typed rows with every version.  A province counts with its latest day.  Each version enters the
    summaries at one month's end, so a province's state is a running maximum over months, and its reports are reduced
    to one a month before they are shuffled.  ``change`` compares a country with its row of the month before.
    """
    months = sorted(r[0] for r in reports.select(F.last_day("observation_date")).distinct().collect())
    known = F.greatest("observation_date", F.coalesce(F.to_date("last_update"), "observation_date"))
    newest = F.struct("observation_date", F.col("last_update").isNotNull().alias("dated"), "last_update", "sno", *MEASURES)
    place = "country_region", "province_state"
    states = reports.groupBy(*place, F.last_day(known).alias("since")).agg(F.max(newest).alias("state"))
    by_month = Window.partitionBy(*place).orderBy("since")
    states = states.select(*place, "since", F.max("state").over(by_month).alias("state"), F.lead("since").over(by_month).alias("until"))
    all_months = F.array(*map(F.lit, months)).cast("array<date>")
    valid = F.filter(all_months, lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    totals = states.select("country_region", "state", F.explode(valid).alias("as_of")).groupBy("as_of", "country_region").agg(
        *(F.sum(f"state.{measure}").alias(total) for measure, total in _TOTALS.items())
    )
    rates = totals.filter(F.col("TotalConfirmed") > threshold).select(
        "*",
        recovery_rate("TotalRecovered", "TotalConfirmed").alias("RecoveryRate"),
        mortality_rate("TotalDeaths", "TotalConfirmed").alias("MortalityRate"),
    ).withColumn("MortalityCategory", mortality_category("MortalityRate"))
    number = F.array_position(all_months, F.col("as_of"))
    by_country = Window.partitionBy("country_region").orderBy("as_of")
    is_new = F.coalesce(F.lag(number).over(by_country) != number - 1, F.lit(True))
    moved = F.lag("MortalityCategory").over(by_country) != F.col("MortalityCategory")
    return rates.withColumn("change", F.when(is_new, "new").when(moved, "category").otherwise("same"))


def write_monthly_summaries(summaries: DataFrame, path: str) -> None:
    """Write one folder per month's end below ``path``, in place of what an earlier run wrote there."""
    summaries.repartition("as_of").write.mode("overwrite").partitionBy("as_of").parquet(path)


def read_monthly_summaries(spark: SparkSession, path: str) -> DataFrame:
    columns = "country_region string, TotalConfirmed double, TotalDeaths double, TotalRecovered double, RecoveryRate double, MortalityRate double"
    found = spark.read.schema(f"{columns}, MortalityCategory string, change string, as_of date").parquet(path)
    return found.select("as_of", *found.columns[:-1])


def _new_by_delay(rows: pd.DataFrame, delays: int) -> pd.DataFrame:
    """How a province's new cases of each day changed with the delay in days after which one looks at them."""
    day, known, sno = (rows[name].to_numpy(np.int64) for name in ("day", "known", "sno"))
    known = np.maximum(known, day)
    order = np.lexsort((sno, rows["known"], day))
    day, known, confirmed = day[order], known[order], rows["confirmed"].to_numpy(float)[order]
    days, start = np.unique(day, return_index=True)
    # Versions are in order of day, then of when they were known; one number holds both.
    span = max(int(known.max()), int(days[-1]) + delays) - int(days[0]) + 1
    version = (day - days[0]) * span + known - days[0]

    def at(which: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """What was known of these days when seen then: the place of the version, or -1."""
        place = np.searchsorted(version, (days[which] - days[0]) * span + seen - days[0], side="right") - 1
        return np.where(place >= start[which], place, -1)

    which = np.repeat(np.arange(len(days)), delays)
    seen = days[which] + np.tile(np.arange(delays), len(days))
    now = at(which, seen)
    # The report before is the newest earlier day of which anything was known by then.
    before, open_, earlier = np.full(len(now), -1), np.flatnonzero((now >= 0) & (which > 0)), which - 1
    while len(open_):
        before[open_] = at(earlier[open_], seen[open_])
        earlier[open_] -= 1
        open_ = open_[(before[open_] < 0) & (earlier[open_] >= 0)]
    new = np.where((now >= 0) & (before >= 0), confirmed[now] - confirmed[before], 0.0).reshape(-1, delays)
    changes = np.diff(new, prepend=0.0)
    row, delay = np.nonzero(changes)
    return pd.DataFrame({"day": days[row], "delay": delay, "change": changes[row, delay]})


def nowcast(reports: DataFrame, daily: DataFrame) -> DataFrame:
    """The worldwide new cases of the newest days before each cutoff, as reported then and corrected for late reports.

    ``reports`` are typed rows with every version, ``daily`` the new cases per country by all reports.  A day that is
    some days old is as complete as the days of the four weeks before the last one were at that age, measured by
    what is known of them at the cutoff.
    """
    day = F.unix_date("observation_date").alias("day")
    known = F.coalesce(F.unix_date(F.to_date("last_update")), F.lit(-(10**6))).alias("known")
    # Of several versions of one day, the last one before the next day is what was known.
    latest = F.max_by(F.struct("sno", "confirmed"), F.struct(F.coalesce("last_update", F.timestamp_seconds(F.lit(-(10**10)))), "sno"))
    versions = reports.groupBy("country_region", "province_state", day, known).agg(latest.alias("last")).select(
        "country_region", "province_state", "day", "known", "last.*"
    )
    changes = versions.groupBy("country_region", "province_state").applyInPandas(
        partial(_new_by_delay, delays=LAST_AGE + 1), "day int, delay int, change double"
    )
    # From here on there is one row for each day and delay.
    changes = changes.groupBy("day", "delay").agg(F.sum("change").alias("change"))
    world = daily.groupBy(F.unix_date("date").alias("day")).agg(F.sum("new_confirmed").alias("final"))
    every = world.select("day", F.explode(F.sequence(F.lit(0), F.lit(LAST_AGE))).alias("delay"))
    so_far = Window.partitionBy("day").orderBy("delay")
    change = F.coalesce("change", F.lit(0.0))
    known_new = every.join(changes, ["day", "delay"], "left").select("day", "delay", F.sum(change).over(so_far).alias("new")).checkpoint()

    cutoffs = world.select(F.col("day").alias("cutoff"))
    past = cutoffs.withColumn("age_now", F.explode(F.sequence(F.lit(FIRST_AGE), F.lit(LAST_AGE)))).withColumn("day", F.col("cutoff") - F.col("age_now"))
    past = past.join(known_new, "day")
    now = past.filter("delay = age_now").groupBy("cutoff").agg(F.sum("new").alias("now"))
    then = past.filter(F.col("delay") < AGES).groupBy("cutoff", F.col("delay").alias("age")).agg(F.sum("new").alias("then"))
    recent = known_new.filter(F.col("delay") < AGES).select((F.col("day") + F.col("delay")).alias("cutoff"), "day", F.col("delay").alias("age"), F.col("new").alias("reported"))
    joined = recent.join(cutoffs, "cutoff", "left_semi").join(world, "day").join(now, "cutoff", "left").join(then, ["cutoff", "age"], "left")
    completeness = F.when((F.col("then") > 0) & (F.col("now") > 0), F.col("then") / F.col("now"))
    return joined.select(
        F.date_from_unix_date("cutoff").alias("cutoff"),
        F.date_from_unix_date("day").alias("date"),
        "age",
        "reported",
        completeness.alias("completeness"),
        (F.col("reported") / completeness).alias("nowcast"),
        "final",
    )
