"""Trends, as-of summaries and name matches against DuckDB SQL or plain versions in Python."""

import datetime as dt
import itertools
import math
import random
import time
import unicodedata
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from caseload.operators import curation, known_then, places, series, trends
from caseload.plans import report_queries, trend_queries
from tests.oracle import assert_matches_sql, sql_rows


@pytest.fixture(params=["sf0001", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_report_history(spark, tables_dir):
    assert_matches_sql(trend_queries.report_history(spark, tables_dir), tables_dir, trend_queries.REPORT_HISTORY_SQL)


def edits(a, b):
    """The least number of characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_place_name_matches(spark, tables_dir):
    def fold(name):
        return unicodedata.normalize("NFC", name).strip().lower()

    def near(a, b):
        a, b = fold(a), fold(b)
        return edits(a, b) if a and b and abs(len(a) - len(b)) <= 2 else 9

    curated = f"WITH {trend_queries._CURATED_CTE} SELECT DISTINCT country_region, province_state, observation_date FROM curated"
    by_country, by_province = defaultdict(set), defaultdict(lambda: defaultdict(set))
    for country, province, date in sql_rows(tables_dir, curated)[1]:
        by_country[country].add(date)
        if province is not None and fold(country):
            by_province[fold(country)][province].add(date)
    known = [name for (name,) in sql_rows(tables_dir, "SELECT country_region FROM continent_map")[1]]
    unmapped = [r.country_region for r in report_queries.unmapped_countries(spark, tables_dir).collect()]
    expected = {
        ("country", None, a, b, near(a, b), len(by_country[a] & by_country[b])) for a in unmapped for b in known if near(a, b) <= 2
    }
    for country, own in by_province.items():
        for a, b in itertools.combinations(sorted(own), 2):
            if near(a, b) <= 2:
                expected.add(("province", country, a, b, near(a, b), len(own[a] & own[b])))
    found = [tuple(r) for r in trend_queries.place_name_matches(spark, tables_dir).collect()]
    assert {*found} == expected and len(found) == len(expected) > 0


def nearest_never_falling(values):
    """The least of all greatest means of stretches that end or start at a value."""
    size = len(values)
    return [max(min(np.mean(values[a : b + 1]) for b in range(k, size)) for a in range(k + 1)) for k in range(size)]


def test_never_falling():
    pick = random.Random(1)
    for _ in range(200):
        values = np.array(pick.choices(range(20), k=pick.randrange(1, 15)), float)
        assert trends.never_falling(values) == pytest.approx(nearest_never_falling(values))
    assert trends.never_falling(np.array([0.1, 0.2, 0.2, 0.7])).tolist() == [0.1, 0.2, 0.2, 0.7]


def test_repaired_series(spark, tables_dir):
    rows = [r.asDict() for r in trend_queries.case_series_repair(spark, tables_dir).collect()]
    expected = sql_rows(tables_dir, f"WITH {trend_queries._CURATED_CTE} SELECT country_region, province_state, observation_date, confirmed FROM curated")[1]
    assert {(r["country_region"], r["province_state"], r["date"], r["confirmed"]) for r in rows} == {*expected} and len(rows) == len(expected)
    curves_of = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["date"]):
        curves_of[r["country_region"], r["province_state"]].append(r)
    for own in curves_of.values():
        assert sum(r["repaired"] for r in own) == pytest.approx(sum(r["confirmed"] for r in own))
        assert own[0]["new_confirmed"] is None and all(r["new_confirmed"] >= 0 for r in own[1:])
        assert [r["new_confirmed"] for r in own[1:]] == pytest.approx(np.diff([r["repaired"] for r in own]).tolist(), abs=1e-6)


def plain_phases(values, cost, least):
    """The best of all splits; of equal ones, that with fewer phases and then with earlier starts."""

    def error(a, b):
        x, y = np.arange(a, b), values[a:b]
        return float(np.sum((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2)) + cost

    size, found = len(values), []
    for count in range(size // least):
        for cuts in itertools.combinations(range(least, size - least + 1), count):
            borders = [0, *cuts, size]
            if min(np.diff(borders)) >= least:
                found.append((sum(error(a, b) for a, b in itertools.pairwise(borders)), count, borders))
    best = min(found)[0]
    return min((count, borders) for total, count, borders in found if total <= best + 1e-6)[1]


def test_phases_equal_a_full_search():
    pick = random.Random(2)
    for kind in range(40):
        size = pick.randrange(4, 19)
        values = np.zeros(size) if kind == 0 else np.cumsum([pick.choice([-2, 0, 0, 1, 3]) for _ in range(size)]).astype(float)
        found = trends.split_phases(values, 2.0, 4)
        assert [0, *(end for _, end, _ in found)] == plain_phases(values, 2.0, 4)
        for start, end, slope in found:
            assert slope == pytest.approx(np.polyfit(np.arange(start, end), values[start:end], 1)[0], abs=1e-6)


def test_growth_phases(spark, sf0001):
    rows = sorted(trend_queries.growth_phases(spark, sf0001).collect(), key=lambda r: (r.country_region, r.phase))
    for a, b in itertools.pairwise(rows):
        if a.country_region == b.country_region:
            assert b.phase == a.phase + 1 and b.first_week == a.last_week + dt.timedelta(weeks=1)
    assert rows and all(r.first_week.weekday() == 0 and (r.last_week - r.first_week).days >= 21 for r in rows)
    total = sum(r.new_confirmed or 0 for r in trend_queries.case_series_repair(spark, sf0001).collect())
    assert sum(r.new_confirmed for r in rows) <= total + 1e-3


def test_leading_countries(spark, sf0001):
    curves_of = defaultdict(lambda: defaultdict(float))
    for r in trend_queries.case_series_repair(spark, sf0001).collect():
        curves_of[r.country_region][r.date.toordinal()] += r.new_confirmed or 0
    known = {name for (name,) in sql_rows(sf0001, "SELECT country_region FROM continent_map")[1]}
    curves = {}
    for name in sorted(known & {*curves_of})[:12]:
        days = range(min(curves_of[name]), max(curves_of[name]) + 1)
        curves[name] = {day: sum(curves_of[name].get(day - k, 0.0) for k in range(7)) for day in days}
    own = spark.createDataFrame([(name,) for name in curves], "country_region string")
    found = {r.country_region: r for r in trends.leading_countries(trend_queries.case_series_repair(spark, sf0001), own).collect()}
    for name, curve in curves.items():
        best = []
        for leader, lead in itertools.product(curves.keys() - {name}, range(1, 43)):
            days = [day for day in curve if day - lead in curves[leader]]
            a, b = ([c[day - k] for day in days] for c, k in ((curve, 0), (curves[leader], lead)))
            if len(days) >= 180 and np.ptp(a) > 1e-7 and np.ptp(b) > 1e-7:
                r = np.corrcoef(a, b)[0, 1]
                best.append((-round(r, 9), lead, leader, len(days)))
        if best:
            r, lead, leader, days = min(best)
            assert (found[name].leader, found[name].lead_days, found[name].days) == (leader, lead, days)
            assert found[name].correlation == pytest.approx(-r, abs=1e-8)
        else:
            assert name not in found


def test_daily_case_quantiles(spark, tables_dir):
    sql = f"WITH {trend_queries._CURATED_CTE} SELECT country_region, date_trunc('month', observation_date)::DATE, new_confirmed FROM prov WHERE new_confirmed IS NOT NULL"
    values = defaultdict(list)
    for country, month, new in sql_rows(tables_dir, sql)[1]:
        for level in ((country, month), (country, None), (None, month), (None, None)):
            values[level].append(new)
    rows = trend_queries.daily_case_quantiles(spark, tables_dir).collect()
    assert len(rows) == len(values)
    for r in rows:
        own = np.array(values[r.country_region, r.month])
        assert r.n == len(own) and r.p50 <= r.p90 <= r.p99
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert own.min() <= value <= own.max()
            assert np.sum(own < value) <= (q + 0.01) * len(own) and np.sum(own <= value) >= (q - 0.01) * len(own)


def plain_nowcast(reports):
    """All new cases of each day by what each later day knows, from the whole list of reports each time."""
    days = sorted({r[2] for r in reports})

    def new(day, known_on):
        current = {}
        for country, province, date, sno, update, confirmed in sorted(reports, key=lambda r: (r[4] or dt.datetime.min, r[3])):
            if update is None or update.date() <= known_on:
                current.setdefault((country, province), {})[date] = confirmed
        total = 0
        for own in current.values():
            before = [date for date in own if date < day]
            if day in own and before:
                total += own[day] - own[max(before)]
        return total

    found = {}
    for cutoff in days:
        past = [cutoff - dt.timedelta(days=k) for k in range(7, 35)]
        now = sum(new(day, cutoff) for day in past)
        for age in range(7):
            day = cutoff - dt.timedelta(days=age)
            if day in days:
                then = sum(new(d, d + dt.timedelta(days=age)) for d in past)
                share = then / now if then > 0 and now > 0 else None
                reported = new(day, cutoff)
                found[cutoff, day] = (age, reported, share, share and reported / share, new(day, dt.date.max))
    return found


def test_nowcast(spark):
    # Made up for the test: two provinces with late, revised and missing reports.
    pick, reports, sno = random.Random(5), [], 0
    for province in ("a", None):
        total = 0
        for k in range(50):
            total += pick.randrange(20)
            date = dt.date(2021, 1, 1) + dt.timedelta(days=k)
            for _ in range(pick.choice([0, 1, 1, 1, 2])):
                sno += 1
                late = dt.datetime.combine(date, dt.time(9)) + dt.timedelta(days=pick.choice([0, 0, 1, 3, 9, 40]))
                reports.append(("x", province, date, sno, pick.choice([late, late, late, None]), float(total + pick.randrange(3))))
    columns = "country_region string, province_state string, observation_date date, sno bigint, last_update timestamp, confirmed double"
    rows = spark.createDataFrame(reports, columns).selectExpr("*", "0D AS deaths", "0D AS recovered")
    found = known_then.nowcast(rows, series.daily_new_cases(curation.pick_current(rows))).collect()
    expected = plain_nowcast(reports)
    assert {(r.cutoff, r.date) for r in found} == expected.keys()
    for r in found:
        for value, wanted in zip(r[2:], expected[r.cutoff, r.date], strict=True):
            assert value == wanted or math.isclose(value, wanted, rel_tol=1e-9), (r, expected[r.cutoff, r.date])


def test_new_cases_by_delay_of_a_long_series():
    # Made up: a count that grows by one a day, known the same day; every tenth report comes three days late.
    days = np.arange(20_000)
    rows = pd.DataFrame({"day": days, "known": days + np.where(days % 10 == 5, 3, 0), "sno": days, "confirmed": days.astype(float)})
    began = time.process_time()
    found = known_then._new_by_delay(rows, delays=35)
    assert time.process_time() - began < 2
    of = {day: [*zip(rows["delay"], rows["change"], strict=True)] for day, rows in found[found["day"] < 10].groupby("day")}
    assert of[4] == [(0, 1.0)] and of[5] == [(3, 1.0)] and of[6] == [(0, 2.0), (2, -1.0)] and of[7] == [(0, 1.0)]


def test_reported_days_take_one_row_a_month(spark):
    # Made up: a province that reports on all days of March and on one of April, that one twice.
    days = "explode(concat(sequence(DATE'2021-03-01', DATE'2021-04-01'), array(DATE'2021-04-01')))"
    curated = spark.range(1).selectExpr("'A' AS country_region", "'B' AS province_state", f"{days} AS observation_date")
    rows = places.reported_days(curated).selectExpr("month(month)", "bit_count(days)").collect()
    assert sorted(map(tuple, rows)) == [(3, 31), (4, 1)]
