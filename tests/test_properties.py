"""Random small tables: Spark results against plain-Python brute force."""

import datetime as dt
import math
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caseload.operators import cleaning, curation, summary

SCHEMA = (
    "sno long, observation_date string, province_state string, country_region string, last_update string, "
    "confirmed double, deaths double, recovered double"
)
COUNTRIES = st.sampled_from(["Peru", "Chile", " Peru", "", None, "Éorgu"])
PROVINCES = st.sampled_from([None, "North", "South"])
DATES = st.sampled_from(["01/02/2021", "01/03/2021", "12/31/2020", "02/30/2021", None])
UPDATES = st.sampled_from(
    ["01/02/2021 10:00", "2021-01-03T08:00:00", "2021-01-03 09:00:00", "2021-01-03 9:00:00", None]
)
MEASURE = st.one_of(st.none(), st.just(float("nan")), st.integers(-5, 200000).map(float))


def _rows(data):
    # Made-up observation rows for the test; serials are unique.
    return [(i + 1, *r) for i, r in enumerate(data)]


ROW = st.tuples(DATES, PROVINCES, COUNTRIES, UPDATES, MEASURE, MEASURE, MEASURE)


def _present(x):
    return x is not None and not math.isnan(x)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=30))
def test_country_summary_matches_brute_force(spark, data):
    rows = _rows(data)
    got = {r.country_region: tuple(r[1:]) for r in summary.country_summary(
        cleaning.clean_observations(spark.createDataFrame(rows, SCHEMA)), threshold=1000
    ).collect()}
    totals = {}
    for _, _, _, country, _, c, d, r in rows:
        if not (_present(c) and _present(d) and _present(r)) or not country:
            continue
        t = totals.setdefault(country, [0.0, 0.0, 0.0])
        t[0] += c
        t[1] += d
        t[2] += r
    expected = {}
    for country, (c, d, r) in totals.items():
        if c > 1000:
            rate = d / c * 100
            cat = "High" if rate > 5 else "Moderate" if rate >= 1 else "Low"
            expected[country] = (c, d, r, r / c * 100, rate, cat)
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][:3] == expected[k][:3] and got[k][5] == expected[k][5]
        assert math.isclose(got[k][3], expected[k][3]) and math.isclose(got[k][4], expected[k][4])


def _parse_update(text):
    for fmt in ("%m/%d/%Y %H:%M", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S"):
        try:
            if text is not None and len(text) == len(dt.datetime.strptime(text, fmt).strftime(fmt)):
                return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def _brute_curated(rows):
    best = {}
    for sno, date, prov, country, lu, c, d, r in rows:
        if not (_present(c) and _present(d) and _present(r)) or not country:
            continue
        try:
            day = dt.datetime.strptime(date, "%m/%d/%Y").date() if date else None
        except ValueError:
            day = None
        if day is None:
            continue
        ts = _parse_update(lu)
        rank = (ts is not None, ts or dt.datetime.min, sno)
        key = (country, prov, day)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (country, prov, day, sno, ts, c, d, r))
    return sorted(v[1] for v in best.values())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=30), st.integers(1, 3), st.randoms())
def test_curated_merge_matches_brute_force(spark, data, parts, rnd):
    rows = _rows(data)
    expected = _brute_curated(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in curation.curated_observations(cleaning.clean_observations(df)).collect()) == expected
    # The same rows merged as batches in a random order give the same table.
    order = list(range(parts))
    rnd.shuffle(order)
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "curated")
    for i in order:
        batch = spark.createDataFrame([r for r in rows if r[0] % parts == i], SCHEMA)
        curation.merge_curated(spark, cleaning.clean_observations(batch), table)
    if expected:
        assert sorted(tuple(r) for r in curation.read_curated(spark, table).collect()) == expected


LABELS = st.sampled_from(["1/2/21", "1/10/21", "12/31/20", "2/30/21", "x"])
VALUE = st.one_of(st.none(), st.integers(0, 10**9))


@st.composite
def reply_bodies(draw):
    """Made-up reply bodies: key/value pairs written in order (keys may
    repeat), sometimes truncated or without a timeline."""
    pairs = draw(st.lists(st.tuples(LABELS, VALUE), max_size=6))
    cases = "{" + ",".join(f'"{k}":{"null" if v is None else v}' for k, v in pairs) + "}"
    kind = draw(st.sampled_from(["ok", "ok", "ok", "no_timeline", "null_timeline", "truncated"]))
    if kind == "no_timeline":
        return '{"country":"X"}'
    if kind == "null_timeline":
        return '{"timeline":null}'
    body = '{"country":"X","timeline":{"cases":' + cases + ',"deaths":{}}}'
    return body[: len(body) // 2] if kind == "truncated" else body


def _python_entries(status, body):
    import json

    if status != 200 or body is None:
        return None
    try:
        j = json.loads(body)
    except json.JSONDecodeError:
        return None
    cases = (j.get("timeline") or {}).get("cases")
    if not cases:
        return None
    return sorted(cases.items())


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([200, 200, 404, None]), reply_bodies()), min_size=1, max_size=8))
def test_usable_replies_and_entries_match_python_json(spark, replies):
    import datetime as dt

    from caseload.operators import timeline

    rows = [
        (i + 1, 1, "X", "u", dt.datetime(2021, 1, 1, 0, 0, i), status, body, None)
        for i, (status, body) in enumerate(replies)
    ]
    df = spark.createDataFrame(
        rows,
        "request_id long, run_id long, Country string, url string, requested_at timestamp, status int, "
        "body string, error string",
    )
    expected = {i + 1: _python_entries(s, b) for i, (s, b) in enumerate(replies)}
    usable = {r.request_id: r.entries for r in timeline.usable_responses(df).collect()}
    assert usable == {k: len(v) for k, v in expected.items() if v is not None}
    got = {}
    for r in timeline.timeline_entries(df).collect():
        got.setdefault(r.request_id, []).append((r.pos, r.date_label, r.cases))
    for k, v in expected.items():
        if v is None:
            assert k not in got
        else:
            assert sorted(got[k]) == [(i, lab, val) for i, (lab, val) in enumerate(v)]
