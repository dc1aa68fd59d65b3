import datetime as dt
import math

import pytest

from caseload.operators import series
from caseload.plans import curated_queries as q
from tests.oracle import assert_matches_sql

CASES = [
    ("observations_upsert", q.OBSERVATIONS_UPSERT_SQL),
    ("daily_new_cases", q.DAILY_NEW_CASES_SQL),
    ("negative_corrections", q.NEGATIVE_CORRECTIONS_SQL),
    ("reporting_gaps", q.REPORTING_GAPS_SQL),
    ("filled_daily_series", q.FILLED_DAILY_SERIES_SQL),
    ("rolling_new_cases_7d", q.ROLLING_NEW_CASES_7D_SQL),
    ("country_latest_snapshot", q.COUNTRY_LATEST_SNAPSHOT_SQL),
    ("province_latest_snapshot", q.PROVINCE_LATEST_SNAPSHOT_SQL),
    ("global_daily_totals", q.GLOBAL_DAILY_TOTALS_SQL),
    ("continent_daily_totals", q.CONTINENT_DAILY_TOTALS_SQL),
    ("first_case_date", q.FIRST_CASE_DATE_SQL),
    ("peak_new_cases_day", q.PEAK_NEW_CASES_DAY_SQL),
    ("monthly_new_cases", q.MONTHLY_NEW_CASES_SQL),
    ("weekly_change", q.WEEKLY_CHANGE_SQL),
    ("country_current_summary", q.COUNTRY_CURRENT_SUMMARY_SQL),
    ("province_current_summary", q.PROVINCE_CURRENT_SUMMARY_SQL),
    ("country_cumulative_series", q.COUNTRY_CUMULATIVE_SERIES_SQL),
    ("doubling_time", q.DOUBLING_TIME_SQL),
    ("days_since_100_cases", q.DAYS_SINCE_100_CASES_SQL),
    ("fatality_rate_28d", q.FATALITY_RATE_28D_SQL),
    ("observations_history", q.OBSERVATIONS_HISTORY_SQL),
    ("outbreak_alerts", q.OUTBREAK_ALERTS_SQL),
    ("reproduction_number", q.REPRODUCTION_NUMBER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_sql(spark, request, data, name, sql):
    tables_dir = request.getfixturevalue(data)
    assert_matches_sql(getattr(q, name)(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_top_active_current_in_order(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    assert_matches_sql(q.top_active_current(spark, tables_dir), tables_dir, q.TOP_ACTIVE_CURRENT_SQL, ordered=True)


# Curated rows of one made-up country: province A reports with a gap and a
# downward correction, B stops early, the whole-country row (NULL province)
# starts late; a second country reports once.
CURATED_ROWS = [
    ("X", "A", dt.date(2020, 3, 1), 10.0, 1.0),
    ("X", "A", dt.date(2020, 3, 2), 20.0, 1.0),
    ("X", "A", dt.date(2020, 3, 5), 18.0, 2.0),
    ("X", "A", dt.date(2020, 3, 9), 80.0, 4.0),
    ("X", "B", dt.date(2020, 3, 2), 5.0, 0.0),
    ("X", "B", dt.date(2020, 3, 3), 7.0, 1.0),
    ("X", None, dt.date(2020, 3, 4), 3.0, 0.0),
    ("X", None, dt.date(2020, 3, 10), 4.0, 0.0),
    ("Y", "C", dt.date(2020, 3, 1), 0.0, 0.0),
]


def _brute_cumulative(rows, recovered=0.0):
    out = {}
    for country in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == country]
        day, last = min(r[2] for r in mine), max(r[2] for r in mine)
        while day <= last:
            latest, first = {}, {}
            for _, prov, d, conf, deaths in sorted(mine, key=lambda r: r[2]):
                if d <= day:
                    latest[prov] = (conf, deaths)
                    first.setdefault(prov, (conf, deaths))
            confirmed = sum(v[0] for v in latest.values())
            deaths = sum(v[1] for v in latest.values())
            rec = recovered * len(latest)
            joined = (sum(v[0] for v in first.values()), sum(v[1] for v in first.values()))
            out[(country, day)] = (confirmed, deaths, rec, confirmed - deaths - rec, len(latest), *joined)
            day += dt.timedelta(days=1)
    return out


def _curated_frame(spark, rows, recovered=0.0):
    return spark.createDataFrame(
        [(c, p, d, conf, deaths, recovered) for c, p, d, conf, deaths in rows],
        "country_region string, province_state string, observation_date date, "
        "confirmed double, deaths double, recovered double",
    )


def test_country_cumulative_series_brute_force(spark):
    got = series.country_cumulative_series(_curated_frame(spark, CURATED_ROWS, recovered=1.0)).collect()
    assert {
        (r.country_region, r.date): tuple(r)[2:] for r in got
    } == _brute_cumulative(CURATED_ROWS, recovered=1.0)
    assert len(got) == len({(r.country_region, r.date) for r in got})


def test_doubling_time_brute_force(spark):
    cumulative = series.country_cumulative_series(_curated_frame(spark, CURATED_ROWS))
    got = {(r.country_region, r.date): r for r in series.doubling_time(cumulative, days=7).collect()}
    levels = _brute_cumulative(CURATED_ROWS)
    for (country, day), row in got.items():
        now, before = levels[(country, day)], levels.get((country, day - dt.timedelta(days=7)))
        prior = before and before[0] - before[5] + now[5]
        assert row.prior_confirmed == prior
        if prior and prior > 0 and now[0] > prior:
            growth = now[0] / prior
            assert row.doubling_days == pytest.approx(7 * math.log(2) / math.log(growth))
        else:
            assert row.doubling_days is None


def test_doubling_time_of_weekly_doubling_is_a_week(spark):
    rows = [("Z", "P", dt.date(2020, 4, 1) + dt.timedelta(days=i), 100.0 * 2 ** (i / 7), 0.0) for i in range(30)]
    got = series.doubling_time(series.country_cumulative_series(_curated_frame(spark, rows))).collect()
    tail = [r.doubling_days for r in got if r.doubling_days is not None]
    assert len(tail) == 23
    assert all(d == pytest.approx(7.0) for d in tail)


def test_a_province_that_joins_late_is_no_growth(spark):
    # Made up: P grows by 10 a day; Q joins on day 20 with 5000 old cases, 900 of them dead, and stays there.
    start = dt.date(2020, 4, 1)
    rows = [("Z", "P", start + dt.timedelta(days=i), 1000.0 + 10 * i, 10.0) for i in range(30)]
    rows += [("Z", "Q", start + dt.timedelta(days=i), 5000.0, 900.0) for i in range(20, 30)]
    cumulative = series.country_cumulative_series(_curated_frame(spark, rows))
    growth = {r.date: r for r in series.doubling_time(cumulative).collect()}
    assert growth[start + dt.timedelta(days=21)].prior_confirmed == 6140
    assert growth[start + dt.timedelta(days=21)].doubling_days > 400
    rates = {r.date: r for r in series.trailing_fatality_rate(cumulative, days=7).collect()}
    assert rates[start + dt.timedelta(days=21)].window_confirmed == 70
    assert rates[start + dt.timedelta(days=21)].fatality_rate == 0


def test_days_since_threshold_brute_force(spark):
    cumulative = series.country_cumulative_series(_curated_frame(spark, CURATED_ROWS))
    got = sorted(series.days_since_threshold(cumulative, threshold=29).collect(), key=lambda r: r.date)
    levels = _brute_cumulative(CURATED_ROWS)
    start = min(day for (country, day), v in levels.items() if country == "X" and v[0] >= 29)
    expected = sorted(day for (country, day) in levels if country == "X" and day >= start)
    assert [r.date for r in got] == expected
    assert all(r.country_region == "X" and r.start_date == start for r in got)
    assert [r.days_since for r in got] == [(d - start).days for d in expected]
    # X reaches 30 on 4 March; the correction on 5 March takes it back to 28,
    # and those days stay in the series.
    assert start == dt.date(2020, 3, 4)
    assert any(r.confirmed < 29 for r in got)


def test_trailing_fatality_rate_brute_force(spark):
    cumulative = series.country_cumulative_series(_curated_frame(spark, CURATED_ROWS))
    got = {(r.country_region, r.date): r for r in series.trailing_fatality_rate(cumulative, days=3).collect()}
    levels = _brute_cumulative(CURATED_ROWS)
    assert set(got) == set(levels)
    for (country, day), row in got.items():
        now, before = levels[(country, day)], levels.get((country, day - dt.timedelta(days=3)), (0.0,) * 7)
        new_confirmed = now[0] - now[5] - (before[0] - before[5])
        new_deaths = now[1] - now[6] - (before[1] - before[6])
        assert (row.window_confirmed, row.window_deaths) == (new_confirmed, new_deaths)
        if new_confirmed > 0:
            rate = new_deaths / new_confirmed * 100
            assert row.fatality_rate == pytest.approx(rate)
            assert row.mortality_category == ("High" if rate > 5 else "Moderate" if rate >= 1 else "Low")
        else:
            assert row.fatality_rate is None and row.mortality_category is None
