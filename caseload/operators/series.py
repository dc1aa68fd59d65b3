"""Daily series derived from the curated observations.

Input is the curated series (one row per country, province and day).
Per-province windows therefore hold at most one row per calendar day, and
per-country windows run over the daily country table, which has the same
bound; neither grows with the volume of raw reports.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.measures import mortality_category
from caseload.operators.geography import continent_lookup
from caseload.operators.summary import with_rates

DATE = "observation_date"


def _province_window():
    return Window.partitionBy("country_region", "province_state").orderBy(DATE)


def province_new_values(curated: DataFrame) -> DataFrame:
    """Per curated row: the previous curated report of the same province and
    the differences to it (NULL on a province's first date)."""
    w = _province_window()
    return curated.select(
        "country_region",
        "province_state",
        DATE,
        "confirmed",
        "deaths",
        "recovered",
        F.lag(DATE).over(w).alias("prev_date"),
        F.lag("confirmed").over(w).alias("prev_confirmed"),
        F.lag("deaths").over(w).alias("prev_deaths"),
        F.lag("recovered").over(w).alias("prev_recovered"),
    ).withColumns(
        {
            "new_confirmed": F.col("confirmed") - F.col("prev_confirmed"),
            "new_deaths": F.col("deaths") - F.col("prev_deaths"),
            "new_recovered": F.col("recovered") - F.col("prev_recovered"),
        }
    )


def daily_new_cases(curated: DataFrame) -> DataFrame:
    """New confirmed cases and deaths per country and day.

    Sums the provinces' differences to their previous reports (a province's
    first report contributes nothing); corrections give negative values.
    """
    prov = province_new_values(curated)
    return prov.groupBy("country_region", F.col(DATE).alias("date")).agg(
        F.coalesce(F.sum("new_confirmed"), F.lit(0.0)).alias("new_confirmed"),
        F.coalesce(F.sum("new_deaths"), F.lit(0.0)).alias("new_deaths"),
        F.count(F.lit(1)).alias("provinces"),
    )


def _day_index(c: str = "date"):
    return F.unix_date(F.col(c))


def rolling_new_cases_7d(daily: DataFrame, days: int = 7) -> DataFrame:
    """Average of new confirmed cases over the ``days`` calendar days ending on
    each date (missing days count as 0), and the number of days reported."""
    w = Window.partitionBy("country_region").orderBy(_day_index()).rangeBetween(-(days - 1), 0)
    return daily.select(
        "country_region",
        "date",
        (F.sum("new_confirmed").over(w) / F.lit(float(days))).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_reported"),
    )


def weekly_change(daily: DataFrame) -> DataFrame:
    """Week (Monday start) totals and the change to the calendar week before."""
    weekly = daily.groupBy("country_region", F.date_trunc("week", F.col("date")).cast("date").alias("week_start")).agg(
        F.sum("new_confirmed").alias("new_confirmed")
    )
    w = Window.partitionBy("country_region").orderBy(_day_index("week_start")).rangeBetween(-7, -7)
    prev = F.coalesce(F.sum("new_confirmed").over(w), F.lit(0.0))
    return weekly.select("country_region", "week_start", "new_confirmed", prev.alias("prev_week")).withColumn(
        "change_pct",
        F.try_divide(F.col("new_confirmed") - F.col("prev_week"), F.col("prev_week")) * F.lit(100.0),
    )


def monthly_new_cases(daily: DataFrame) -> DataFrame:
    return daily.groupBy("country_region", F.trunc("date", "month").alias("month")).agg(
        F.sum("new_confirmed").alias("new_confirmed"),
        F.sum("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).cast("int").alias("days_reported"),
    )


def peak_new_cases_day(daily: DataFrame) -> DataFrame:
    """Per country the day with the most new cases, the earliest on ties."""
    best = F.min_by(
        F.struct(F.col("date"), F.col("new_confirmed")),
        F.struct((-F.col("new_confirmed")).alias("neg"), F.col("date")),
    )
    return daily.groupBy("country_region").agg(best.alias("_p")).select(
        "country_region", F.col("_p.date").alias("peak_date"), F.col("_p.new_confirmed").alias("peak_new_confirmed")
    )


def global_daily_totals(daily: DataFrame) -> DataFrame:
    return daily.groupBy("date").agg(
        F.sum("new_confirmed").alias("new_confirmed"),
        F.sum("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("countries"),
    )


def continent_daily_totals(daily: DataFrame, lookup: DataFrame) -> DataFrame:
    return (
        continent_lookup(daily, lookup)
        .groupBy("continent", "date")
        .agg(F.sum("new_confirmed").alias("new_confirmed"), F.sum("new_deaths").alias("new_deaths"))
    )


def first_case_date(curated: DataFrame) -> DataFrame:
    """First date with confirmed > 0 per country, and the days from it to the
    country's latest curated date."""
    agg = curated.groupBy("country_region").agg(
        F.min(F.when(F.col("confirmed") > 0, F.col(DATE))).alias("first_case_date"),
        F.max(DATE).alias("_latest"),
    )
    return agg.filter(F.col("first_case_date").isNotNull()).select(
        "country_region",
        "first_case_date",
        F.datediff("_latest", "first_case_date").cast("int").alias("days_to_latest"),
    )


def province_latest_snapshot(curated: DataFrame) -> DataFrame:
    """The latest curated report of each province (NULL province included)."""
    latest = F.max_by(F.struct(F.col(DATE), "confirmed", "deaths", "recovered"), F.col(DATE))
    return curated.groupBy("country_region", "province_state").agg(latest.alias("_l")).select(
        "country_region",
        "province_state",
        F.col(f"_l.{DATE}").alias("latest_date"),
        F.col("_l.confirmed").alias("confirmed"),
        F.col("_l.deaths").alias("deaths"),
        F.col("_l.recovered").alias("recovered"),
    )


def country_latest_snapshot(curated: DataFrame) -> DataFrame:
    """Current totals per country: the sum of its provinces' latest reports."""
    return province_latest_snapshot(curated).groupBy("country_region").agg(
        F.max("latest_date").alias("latest_date"),
        F.count(F.lit(1)).alias("provinces"),
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
        F.sum("recovered").alias("recovered"),
    )


def filled_daily_series(curated: DataFrame) -> DataFrame:
    """Every calendar day from a province's first to last report, carrying
    the last report forward.

    Each curated row expands to the days up to the province's next report,
    so the fill needs one window (for the next date) and no join.
    """
    w = _province_window()
    nxt = F.lead(DATE).over(w)
    spans = curated.select(
        "country_region",
        "province_state",
        DATE,
        "confirmed",
        "deaths",
        "recovered",
        F.coalesce(F.date_sub(nxt, 1), F.col(DATE)).alias("_until"),
    )
    return spans.select(
        "country_region",
        "province_state",
        F.explode(F.sequence(F.col(DATE), F.col("_until"))).alias("date"),
        "confirmed",
        "deaths",
        "recovered",
        F.col(DATE).alias("_reported_on"),
    ).select(
        "country_region",
        "province_state",
        "date",
        "confirmed",
        "deaths",
        "recovered",
        (F.col("date") == F.col("_reported_on")).alias("reported"),
    )


def country_cumulative_series(curated: DataFrame) -> DataFrame:
    """Gap-free cumulative counts per country and day.

    On every day from a country's first to its last curated date: the sum
    over its provinces of each province's latest report on or before that
    day, for confirmed, deaths and recovered, and ``active`` = confirmed -
    deaths - recovered (the cases open on that day).  A province that stops
    reporting keeps its last report, so going quiet is not read as a fall.
    ``provinces`` counts the provinces that have reported by that day, and
    ``first_confirmed`` and ``first_deaths`` sum their first reports: what
    they already had on their books when they joined.

    Built from changes instead of an as-of join: each report contributes its
    difference to the province's previous report (the first report its whole
    value), the changes are summed per country and day, and a running sum
    over the country's days gives the level.  The windows run over one
    province's reports and over one country's days, both bounded by the
    calendar; no day is paired with every earlier day.
    """
    changes = province_new_values(curated).groupBy("country_region", F.col(DATE).alias("date")).agg(
        F.sum(F.coalesce("new_confirmed", "confirmed")).alias("_d_confirmed"),
        F.sum(F.coalesce("new_deaths", "deaths")).alias("_d_deaths"),
        F.sum(F.coalesce("new_recovered", "recovered")).alias("_d_recovered"),
        F.count_if(F.col("prev_date").isNull()).alias("_d_provinces"),
        F.sum(F.when(F.col("prev_date").isNull(), F.col("confirmed")).otherwise(0.0)).alias("_f_confirmed"),
        F.sum(F.when(F.col("prev_date").isNull(), F.col("deaths")).otherwise(0.0)).alias("_f_deaths"),
    )
    by_day = Window.partitionBy("country_region").orderBy("date")
    to_date = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = changes.select(
        "country_region",
        "date",
        F.sum("_d_confirmed").over(to_date).alias("confirmed"),
        F.sum("_d_deaths").over(to_date).alias("deaths"),
        F.sum("_d_recovered").over(to_date).alias("recovered"),
        F.sum("_d_provinces").over(to_date).alias("provinces"),
        F.sum("_f_confirmed").over(to_date).alias("first_confirmed"),
        F.sum("_f_deaths").over(to_date).alias("first_deaths"),
        F.coalesce(F.date_sub(F.lead("date").over(by_day), 1), F.col("date")).alias("_until"),
    )
    return levels.select(
        "country_region",
        F.explode(F.sequence(F.col("date"), F.col("_until"))).alias("date"),
        "confirmed",
        "deaths",
        "recovered",
        (F.col("confirmed") - F.col("deaths") - F.col("recovered")).alias("active"),
        "provinces",
        "first_confirmed",
        "first_deaths",
    )


def days_since_threshold(cumulative: DataFrame, threshold: float = 100) -> DataFrame:
    """Each country's cumulative series from the first day its confirmed
    count reached ``threshold``, with the days since that day.

    Aligning countries on the day they passed the same count makes curves
    of countries hit at different times comparable.  Days after a later
    correction below the threshold stay in the series.  Input is
    :func:`country_cumulative_series`; the window is one country's days.
    """
    by_country = Window.partitionBy("country_region")
    start = F.min(F.when(F.col("confirmed") >= threshold, F.col("date"))).over(by_country)
    aligned = cumulative.withColumn("start_date", start).filter(F.col("date") >= F.col("start_date"))
    return aligned.select(
        "country_region",
        "start_date",
        F.datediff("date", "start_date").alias("days_since"),
        "date",
        "confirmed",
        "deaths",
    )


def doubling_time(cumulative: DataFrame, days: int = 7) -> DataFrame:
    """Days for each country's cumulative confirmed count to double, at the
    growth seen over the last ``days`` days.

    ``prior_confirmed`` is the count ``days`` earlier. Provinces that joined
    since are in it with their first reports, so that cases already on their
    books are not read as growth.  ``growth_factor`` is confirmed /
    prior_confirmed, and
    ``doubling_days`` is days * ln 2 / ln(growth_factor), defined only while
    the count grows from a positive level; both are NULL otherwise.  Input is
    :func:`country_cumulative_series` (one row per country and day).
    """
    w = Window.partitionBy("country_region").orderBy(_day_index()).rangeBetween(-days, -days)
    prior = F.max(F.col("confirmed") - F.col("first_confirmed")).over(w) + F.col("first_confirmed")
    with_prior = cumulative.select("country_region", "date", "confirmed", prior.alias("prior_confirmed"))
    growth = F.when(F.col("prior_confirmed") > 0, F.col("confirmed") / F.col("prior_confirmed"))
    return with_prior.withColumn("growth_factor", growth).withColumn(
        "doubling_days",
        F.when(
            F.col("growth_factor") > 1,
            F.lit(days * math.log(2)) / F.ln("growth_factor"),
        ),
    )


def trailing_fatality_rate(cumulative: DataFrame, days: int = 28) -> DataFrame:
    """Case fatality rate of each country over the ``days`` days up to each
    day, with the report's mortality category.

    ``window_confirmed`` and ``window_deaths`` are the rises of the
    cumulative counts since ``days`` days earlier, without what provinces
    brought along in their first reports; ``fatality_rate`` is window deaths /
    window confirmed * 100, NULL unless confirmed rose.  Unlike the report's
    rate over all reports, it follows the current severity.  Input is
    :func:`country_cumulative_series`; the window is one country's days.
    """
    w = Window.partitionBy("country_region").orderBy(_day_index()).rangeBetween(-days, -days)

    def rise(name: str):
        since_joining = F.col(name) - F.col(f"first_{name}")
        return (since_joining - F.coalesce(F.max(since_joining).over(w), F.lit(0.0))).alias(f"window_{name}")

    windowed = cumulative.select("country_region", "date", rise("confirmed"), rise("deaths"))
    rate = F.when(
        F.col("window_confirmed") > 0, F.col("window_deaths") / F.col("window_confirmed") * F.lit(100.0)
    )
    return windowed.withColumn("fatality_rate", rate).withColumn(
        "mortality_category",
        F.when(F.col("fatality_rate").isNotNull(), mortality_category("fatality_rate")),
    )


def reporting_gaps(curated: DataFrame) -> DataFrame:
    """Missing report days per province between its first and last report."""
    agg = curated.groupBy("country_region", "province_state").agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("reported_days"),
    )
    return agg.withColumn(
        "missing_days",
        (F.datediff("last_date", "first_date") + F.lit(1) - F.col("reported_days")).cast("int"),
    )


def negative_corrections(curated: DataFrame) -> DataFrame:
    """Curated reports whose confirmed count fell below the province's
    previous report."""
    return (
        province_new_values(curated)
        .filter(F.col("confirmed") < F.col("prev_confirmed"))
        .select(
            "country_region",
            "province_state",
            F.col(DATE).alias("date"),
            "confirmed",
            "prev_date",
            "prev_confirmed",
        )
    )


def country_current_summary(curated: DataFrame, threshold: float = 100000) -> DataFrame:
    """The country summary on current counts: each province's latest
    curated report, summed per country, for countries above ``threshold``
    confirmed, with recovery and mortality rates and the mortality category.

    Unlike the report's summary, which adds cumulative counts over every
    date, these totals are case counts.
    """
    snap = country_latest_snapshot(curated).filter(F.col("confirmed") > threshold)
    totals = snap.select(
        "country_region",
        "latest_date",
        "provinces",
        F.col("confirmed").alias("TotalConfirmed"),
        F.col("deaths").alias("TotalDeaths"),
        F.col("recovered").alias("TotalRecovered"),
    )
    return with_rates(totals)


def top_active_current(curated: DataFrame, k: int = 3, unit: float = 100000) -> DataFrame:
    """The k countries with the most active cases now (their provinces'
    latest confirmed - deaths - recovered), in lakhs."""
    snap = country_latest_snapshot(curated)
    active = snap.select(
        "country_region",
        "latest_date",
        ((F.col("confirmed") - F.col("deaths") - F.col("recovered")) / F.lit(float(unit))).alias("ActiveCases_Lks"),
    )
    order = [F.col("ActiveCases_Lks").desc(), F.col("country_region").asc()]
    top = active.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "country_region",
        "latest_date",
        "ActiveCases_Lks",
    )


def robust_new_cases_7d(curated: DataFrame) -> DataFrame:
    """A smoothed daily new-case signal that single bad reports and skipped
    days do not distort.

    Per province, each report's confirmed count is replaced by the median of
    it and its neighbouring reports (a one-report spike or dip disappears),
    carried forward over the days between reports, and differenced over
    seven days; the provinces' increases are summed per country and divided
    by 7.  Columns country_region, date, avg_7d; one row per country and day
    from its first to last report.  Every window is one province's series.
    """
    by_report = _province_window()
    prev, cur, nxt = F.lag("confirmed").over(by_report), F.col("confirmed"), F.lead("confirmed").over(by_report)
    median3 = F.greatest(F.least(prev, cur), F.least(F.greatest(prev, cur), nxt))
    # A province's first and last reports have one neighbour and stay as they are.
    steady = curated.select(
        "country_region",
        "province_state",
        DATE,
        F.when(prev.isNull() | nxt.isNull(), cur).otherwise(median3).alias("confirmed"),
        F.coalesce(F.date_sub(F.lead(DATE).over(by_report), 1), F.col(DATE)).alias("_until"),
    )
    # The count of seven days earlier stands in one of the last eight reports, as
    # there is one a day at most.  They are taken along before the days between
    # reports are filled in, so that a series is sorted once, by its reports.
    earlier = {f"_{name}{k}": F.lag(name, k).over(by_report) for name in (DATE, "confirmed") for k in range(1, 8)}
    days = steady.withColumns(earlier | {f"_{DATE}0": F.col(DATE), "_confirmed0": F.col("confirmed")}).withColumn(
        "date", F.explode(F.sequence(F.col(DATE), F.col("_until")))
    )
    known = [F.when(F.col(f"_{DATE}{k}") <= F.date_sub("date", 7), F.col(f"_confirmed{k}")) for k in range(8)]
    inc = days.select("country_region", "date", (F.col("confirmed") - F.coalesce(*known)).alias("_inc7"))
    return inc.groupBy("country_region", "date").agg(
        (F.coalesce(F.sum("_inc7"), F.lit(0.0)) / F.lit(7.0)).alias("avg_7d")
    )


def province_current_summary(curated: DataFrame) -> DataFrame:
    """Each province's latest curated report with its recovery and mortality
    rates (percent) and mortality category."""
    snap = province_latest_snapshot(curated).select(
        "country_region",
        "province_state",
        "latest_date",
        F.col("confirmed").alias("TotalConfirmed"),
        F.col("deaths").alias("TotalDeaths"),
        F.col("recovered").alias("TotalRecovered"),
    )
    return with_rates(snap)


def outbreak_alerts(daily: DataFrame, limit: float = 3.0) -> DataFrame:
    """Days on which a country reports far more new cases than shortly before.

    The baseline is the seven calendar days that end three days earlier, so
    that a rise doesn't raise its own baseline; days without a report count
    as 0.  ``score`` is the distance from the baseline's mean in sample
    standard deviations.  Days above ``limit`` are returned.  A country's first
    nine days and days after a constant baseline have no score.
    """
    by_country = Window.partitionBy("country_region")
    reported = F.collect_list("new_confirmed").over(by_country.orderBy(_day_index()).rangeBetween(-9, -3))
    scored = daily.select(
        "country_region",
        "date",
        "new_confirmed",
        F.concat(reported, F.array_repeat(F.lit(0.0), 7 - F.size(reported))).alias("_baseline"),
        F.min("date").over(by_country).alias("_first"),
    ).filter((F.datediff("date", "_first") >= 9) & (F.array_min("_baseline") < F.array_max("_baseline")))
    zero = F.lit(0.0)
    scored = scored.withColumn("baseline_mean", F.aggregate("_baseline", zero, lambda total, x: total + x) / 7.0)
    squares = F.aggregate("_baseline", zero, lambda total, x: total + F.pow(x - F.col("baseline_mean"), F.lit(2.0)))
    scored = scored.withColumn("baseline_sd", F.sqrt(squares / 6.0))
    scored = scored.withColumn("score", (F.col("new_confirmed") - F.col("baseline_mean")) / F.col("baseline_sd"))
    return scored.filter(F.round("score", 9) > limit).drop("_baseline", "_first")


# The share of onward infections 1, 2, ... days after a case.
INFECTION_WEIGHTS = (0.05, 0.10, 0.15, 0.18, 0.16, 0.13, 0.10, 0.06, 0.04, 0.03)


def reproduction_number(daily: DataFrame, weights: Sequence[float] = INFECTION_WEIGHTS) -> DataFrame:
    """How many people each case infects, per country and calendar day.

    A day's pressure is the number of infections to expect from earlier cases
    if each infected one person.  The reproduction number is new cases over
    pressure, both summed over the seven days up to the day; NULL without
    pressure.  Negative values and days without a report count as 0.
    """
    w = Window.partitionBy("country_region").orderBy("date")
    until = F.coalesce(F.date_sub(F.lead("date").over(w), 1), F.col("date"))
    days = daily.select("country_region", F.col("date").alias("_reported"), "new_confirmed", until.alias("_until"))
    days = days.select("country_region", "_reported", "new_confirmed", F.explode(F.sequence("_reported", "_until")).alias("date"))
    new_cases = F.when(F.col("date") == F.col("_reported"), F.greatest("new_confirmed", F.lit(0.0))).otherwise(0.0)
    days = days.select("country_region", "date", new_cases.alias("_cases"))
    pressure = sum((F.lag("_cases", k, 0.0).over(w) * weight for k, weight in enumerate(weights, 1)), F.lit(0.0))
    week = w.rowsBetween(-6, 0)
    return days.withColumn("_pressure", pressure).select(
        "country_region", "date", F.sum("_cases").over(week).alias("cases_7d"), F.sum("_pressure").over(week).alias("pressure_7d")
    ).withColumn("reproduction_number", F.when(F.col("pressure_7d") > 0, F.col("cases_7d") / F.col("pressure_7d")))
