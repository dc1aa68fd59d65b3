import datetime as dt
import urllib.parse

import pytest


def test_pivot_and_row_total(spark):
    from caseload.operators import timeline as op

    # Made-up long timeline rows for the test.
    rows = [("A", "1/2/21", 2), ("A", "12/31/20", 1), ("A", "1/10/21", 3), ("B", "12/31/20", 5), ("B", "1/2/21", None)]
    entries = spark.createDataFrame(rows, "Country string, date_label string, cases bigint")
    text = op.timeline_pivot(entries)
    assert text.columns == ["Country", "1/10/21", "1/2/21", "12/31/20", "Total Cases"]
    cal = op.timeline_pivot(entries, date_format="M/d/yy")
    assert cal.columns == ["Country", "12/31/20", "1/2/21", "1/10/21", "Total Cases"]
    got = {r[0]: tuple(r[1:]) for r in cal.collect()}
    assert got == {"A": (1, 2, 3, 6), "B": (5, None, None, None)}


def test_json_extract_and_usable(spark):
    # Made-up replies for the test: good, failed, truncated and empty.
    rows = [
        (1, 200, '{"timeline":{"cases":{"1/2/21":1,"1/2/21":4}}}'),
        (2, 404, '{"message":"not found"}'),
        (3, 200, '{"timeline":{"cases":{"1/2/21":'),
        (4, 200, '{"timeline":{"cases":{}}}'),
        (5, None, None),
    ]
    from caseload.operators import timeline as op

    df = spark.createDataFrame(rows, "request_id long, status int, body string")
    got = {r.request_id: (r.cases, r.usable) for r in op.timeline_json_extract(df).collect()}
    assert got == {1: ({"1/2/21": 4}, True), 2: (None, False), 3: (None, False), 4: ({}, False), 5: (None, False)}


def test_wide_rows_are_neither_grouped_nor_shuffled(spark):
    from caseload.operators import timeline as op

    # Made-up replies for the test: B lacks a label of run 1, C holds a null count.
    bodies = [(1, "A", '"1/2/21":1,"1/10/21":2'), (1, "B", '"1/2/21":3'), (2, "C", '"1/10/21":null')]
    rows = [(i, run, c, dt.datetime(2021, 1, 11), 200, '{"timeline":{"cases":{' + cases + "}}}") for i, (run, c, cases) in enumerate(bodies)]
    names = "request_id long, run_id long, Country string, requested_at timestamp, status int, body string"
    wide = op.timeline_wide_by_run(spark.createDataFrame(rows, names))
    assert wide.columns == ["run_id", "Country", "1/2/21", "1/10/21", "Total Cases"]
    assert sorted(map(tuple, wide.collect())) == [(1, "A", 1, 2, 3), (1, "B", 3, None, None), (2, "C", None, None, None)]
    assert "pivotfirst" not in wide._jdf.queryExecution().toString()
