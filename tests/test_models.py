"""Models checked on made-up daily series with known answers."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseload.operators import curation, models
from caseload.operators.series import daily_new_cases, robust_new_cases_7d, rolling_new_cases_7d
from caseload.plans import model_queries
from caseload.plans.model_queries import centred

START = dt.date(2021, 1, 1)


def _daily(spark, series: dict[str, list[float]]):
    # Made-up daily new-case series for the test, one list per country.
    rows = [
        (c, START + dt.timedelta(days=i), float(v), 0.0, 1)
        for c, values in series.items()
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "country_region string, date date, new_confirmed double, new_deaths double, provinces bigint"
    )


def _logistic_daily(n, size, mid, rate):
    t = np.arange(n + 1, dtype=float)
    cum = size / (1 + np.exp(-rate * (t - mid)))
    return list(np.round(np.diff(cum)))


def test_wave_fit_recovers_two_waves(spark):
    values = list(np.add(_logistic_daily(300, 50000, 60, 0.12), _logistic_daily(300, 120000, 200, 0.08)))
    rows = models.growth_curve_fit(_daily(spark, {"A": values})).orderBy("wave").collect()
    assert len(rows) == 2
    (w1, w2) = rows
    assert abs(w1.size - 50000) / 50000 < 0.1 and abs(w2.size - 120000) / 120000 < 0.1
    assert abs((w1.midpoint_date - START).days - 60) <= 4 and abs((w2.midpoint_date - START).days - 200) <= 4
    assert abs(w1.growth_rate - 0.12) / 0.12 < 0.25 and abs(w2.growth_rate - 0.08) / 0.08 < 0.25
    assert w1.fit_r2 > 0.98


def test_forecast_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    values = [float(max(0, 100 * 1.03**i + rng.normal(0, 5))) for i in range(60)]
    got = models.case_forecast(rolling_new_cases_7d(_daily(spark, {"A": values})), horizon=14, fit_days=28).orderBy("horizon").collect()
    assert [r.horizon for r in got] == list(range(1, 15))
    # Brute force: the same fit with numpy on the trailing 7-day average, less what is uncertain of its slope.
    avg = [sum(values[max(0, i - 6): i + 1]) / 7 for i in range(len(values))]
    t = np.arange(-27, 1, dtype=float)
    y = np.log1p(avg[-28:])
    b, a = np.polyfit(t, y, 1)
    variance = 7 * np.sum((y - a - b * t) ** 2) / 26 / np.sum((t - t.mean()) ** 2)
    b *= 1 - models.Z99**2 * variance / b**2
    lag = math.log(sum(math.exp(-b * day) for day in range(7)) / 7)
    for r in got:
        assert math.isclose(r.predicted_new_cases, math.expm1(y[-1] + b * r.horizon - lag), rel_tol=1e-6)
        assert r.lower <= r.predicted_new_cases <= r.upper
    assert math.isclose(got[0].daily_growth, math.expm1(b), rel_tol=1e-9)


def test_forecast_held_out_growth(spark):
    # A clean 3% daily growth: forecasting the last 14 days from the rest
    # lands within 1% of the held-out days, and the interval holds them.
    values = [1000 * 1.03**i for i in range(90)]
    daily = _daily(spark, {"A": values})
    cut = START + dt.timedelta(days=75)
    got = models.case_forecast(rolling_new_cases_7d(daily), horizon=14, as_of=cut.isoformat()).orderBy("horizon").collect()
    for r in got:
        actual = values[75 + r.horizon]
        assert abs(r.predicted_new_cases - actual) / actual < 0.01
        assert r.lower < actual < r.upper


def test_uncertain_trends_repeat_the_last_average(spark):
    # Made up: cases that come and go without a trend, and a country with three days only.
    noise = np.random.default_rng(8).poisson(3, 60).astype(float).tolist()
    daily = _daily(spark, {"A": noise, "B": [1.0, 2.0, 4.0]})
    got = models.case_forecast(rolling_new_cases_7d(daily)).collect()
    last = {"A": sum(noise[-7:]) / 7, "B": got[-1].predicted_new_cases}
    assert len(got) == 28 and all(math.isclose(r.predicted_new_cases, last[r.country_region]) for r in got)
    assert all(r.daily_growth == 0 for r in got)


def test_backtest_beats_repeating_the_average(spark, sf001):
    scores = model_queries.forecast_backtest(spark, sf001).selectExpr("sum(mae) AS own", "sum(naive_mae) AS naive").first()
    assert scores.own < scores.naive


def test_wave_dates_of_reported_counts(spark):
    # Made up: one province's cumulative reports follow a logistic curve with its midpoint on day 100.
    counts = np.cumsum(_logistic_daily(200, 80000, 100, 0.1))
    rows = [("A", None, START + dt.timedelta(days=i), float(c), 0.0, 0.0) for i, c in enumerate(counts, 1)]
    names = "country_region string, province_state string, observation_date date, confirmed double, deaths double, recovered double"
    (wave,) = models.growth_curve_fit(centred(robust_new_cases_7d(spark.createDataFrame(rows, names)))).collect()
    assert abs((wave.midpoint_date - START).days - 100) <= 1
    assert abs((wave.peak_date - START).days - 100) <= 1


def test_clusters_group_same_shapes(spark):
    early = [100.0 * math.exp(-((i - 40) / 15) ** 2) for i in range(365)]
    late = [100.0 * math.exp(-((i - 300) / 15) ** 2) for i in range(365)]
    series = {"E1": early, "E2": [3 * v for v in early], "E3": [0.5 * v for v in early],
              "L1": late, "L2": [7 * v for v in late], "L3": [2 * v for v in late]}
    rows = {r.country_region: r.cluster for r in models.curve_clusters(_daily(spark, series), k=2).collect()}
    assert len(rows) == 6
    assert rows["E1"] == rows["E2"] == rows["E3"]
    assert rows["L1"] == rows["L2"] == rows["L3"]
    assert rows["E1"] != rows["L1"]


def test_backtest_scores_every_cutoff(spark):
    # Made-up series: A grows 3% a day (the trend model fits it), B is flat.
    values_a = [1000 * 1.03**i for i in range(120)]
    values_b = [500.0] * 120
    daily = _daily(spark, {"A": values_a, "B": values_b})
    rows = models.forecast_backtest(rolling_new_cases_7d(daily), daily).collect()
    by = {}
    for r in rows:
        by.setdefault(r.country_region, []).append(r)
    assert set(by) == {"A", "B"}
    # Cut-offs fall on the 28-day grid, inside the series, with 14 scored days
    # except near the end.
    for r in by["A"]:
        assert (r.cutoff_date - dt.date(1970, 1, 1)).days % 28 == 0
        assert START <= r.cutoff_date < START + dt.timedelta(days=120)
    full = [r for r in by["A"] if r.days_scored == 14 and r.cutoff_date >= START + dt.timedelta(days=34)]
    assert full
    for r in full:
        assert r.mape < 0.1 and r.skill > 0.5
    for r in by["B"]:
        if r.cutoff_date >= START + dt.timedelta(days=33):  # fit window past the 7-day ramp
            assert r.mae == pytest.approx(0.0, abs=1e-6)


def test_robust_signal_ignores_reversed_drops(spark):
    # Made-up curated reports: one province grows by 10 a day, with a bogus
    # drop to 0 on day 20 and a bogus spike on day 30 that the next reports
    # reverse, and a skipped day.
    rows = []
    for i in range(40):
        if i == 25:
            continue
        confirmed = 0.0 if i == 20 else 99999.0 if i == 30 else 1000.0 + 10 * i
        rows.append(("A", None, START + dt.timedelta(days=i), i, None, confirmed, 0.0, 0.0))
    curated = spark.createDataFrame(
        rows,
        "country_region string, province_state string, observation_date date, sno long, last_update timestamp, "
        "confirmed double, deaths double, recovered double",
    )
    got = {r.date: r.avg_7d for r in robust_new_cases_7d(curated).collect()}
    assert len(got) == 40
    for i in range(8, 40):
        assert got[START + dt.timedelta(days=i)] == pytest.approx(10.0, abs=1.5), i


def test_robust_signal_sorts_reports_once(spark):
    names = "country_region string, province_state string, observation_date date, confirmed double, deaths double, recovered double"
    signal = robust_new_cases_7d(spark.createDataFrame([("A", "B", START, 1.0, 0.0, 0.0)], names))
    assert signal._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


REPORT = "country_region string, province_state string, observation_date date, sno bigint, last_update timestamp, "
REPORT += "confirmed double, deaths double, recovered double"


def test_reports_are_sorted_once_for_the_signal(spark):
    report = ("A", "B", START, 1, None, 1.0, 0.0, 0.0)
    signal = robust_new_cases_7d(curation.pick_current(spark.createDataFrame([report], REPORT)))
    assert signal._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_reports_are_sorted_once_for_daily_cases(spark):
    report = ("A", None, START, 1, None, 1.0, 0.0, 0.0)
    daily = daily_new_cases(curation.pick_current(spark.createDataFrame([report], REPORT)))
    assert daily._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_replaced_reports_are_not_shuffled(spark):
    # Made-up reports of one day, revised over and over; the newest comes first and an undated one last.
    newest = ("A", None, START, 7, dt.datetime(2021, 2, 1), 500.0, 0.0, 0.0)
    older = [("A", None, START, 1000 + i, dt.datetime(2021, 1, 2), float(i), 0.0, 0.0) for i in range(500)]
    reports = spark.createDataFrame([newest, *older, ("A", None, START, 9999, None, 1.0, 0.0, 0.0)], REPORT).coalesce(1)
    kept = reports.mapInArrow(curation._without_replaced, reports.schema).collect()
    assert [tuple(row) for row in kept] == [newest]
    assert [row.sno for row in curation.pick_current(reports).collect()] == [7]


def _largest_part(spark, provinces: int, **settings: str) -> int:
    """The most reports that a task picks from made-up ones, one for each province."""
    names = {f"spark.sql.adaptive.{name}": value for name, value in settings.items()}
    place = ("'A' country_region", "string(id) province_state", "date'2021-01-01' observation_date")
    values = ("timestamp_seconds(id) last_update", "double(id) confirmed", "0D deaths", "0D recovered")
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        reports = spark.range(provinces).selectExpr(*place, "id sno", *values)
        parts = curation.pick_current(reports).select(F.spark_partition_id().alias("part")).groupBy("part").count()
        return parts.agg(F.max("count")).first()[0]
    finally:
        for name in names:
            spark.conf.unset(name)


def test_provinces_are_dealt_into_many_parts(spark):
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) < 20
    assert _largest_part(spark, 4000, **{"coalescePartitions.enabled": "false"}) < 4000 / 20


def test_tasks_do_not_grow_with_the_table(spark):
    small = {"advisoryPartitionSizeInBytes": "16k", "coalescePartitions.minPartitionSize": "1k"}
    assert _largest_part(spark, 40_000, **small) < 2 * _largest_part(spark, 10_000, **small)
