import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from caseload.functions.dates import last_update_layout, parse_label_date, parse_last_update, parse_observation_date
from caseload.functions.measures import is_complete, missing_measures, mortality_category
from caseload.functions.text import fold_text, request_url

LAST_UPDATES = [
    ("01/31/2020 03:36", dt.datetime(2020, 1, 31, 3, 36), "MM/dd/yyyy HH:mm"),
    ("2021-03-04T05:06:07", dt.datetime(2021, 3, 4, 5, 6, 7), "yyyy-MM-ddTHH:mm:ss"),
    ("2021-03-04 05:06:07", dt.datetime(2021, 3, 4, 5, 6, 7), "yyyy-MM-dd HH:mm:ss"),
    ("2021-03-04 5:06:07", None, "other"),
    ("02/30/2020 03:36", None, "other"),
    ("2021-03-04T05:06:07Z", None, "other"),
    ("1/31/2020 03:36", None, "other"),
    ("", None, "other"),
    ("2021-13-04T05:06:07", None, "other"),
    (None, None, "null"),
]


def test_last_update_parsing_and_layouts(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in LAST_UPDATES], "t string")
    got = df.select(parse_last_update("t").alias("ts"), last_update_layout("t").alias("layout")).collect()
    assert [(r.ts, r.layout) for r in got] == [(ts, layout) for _, ts, layout in LAST_UPDATES]


def test_date_parsing_is_strict(spark):
    rows = [("01/02/2021",), ("1/2/2021",), ("02/30/2021",), ("12/31/2022",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "d string").select(parse_observation_date("d")).collect()]
    assert got == [dt.date(2021, 1, 2), None, None, dt.date(2022, 12, 31), None]
    labels = [("1/2/21",), ("12/31/20",), ("2/30/21",), ("x",)]
    got = [r[0] for r in spark.createDataFrame(labels, "d string").select(parse_label_date("d")).collect()]
    assert got == [dt.date(2021, 1, 2), dt.date(2020, 12, 31), None, None]


def test_presence_and_categories(spark):
    nan = float("nan")
    rows = [(1.0, 2.0, 3.0), (None, 2.0, 3.0), (1.0, nan, None), (nan, nan, nan)]
    df = spark.createDataFrame(rows, "confirmed double, deaths double, recovered double")
    got = df.select(is_complete().alias("ok"), missing_measures().alias("m")).collect()
    assert [(r.ok, r.m) for r in got] == [
        (True, ""),
        (False, "confirmed"),
        (False, "deaths,recovered"),
        (False, "confirmed,deaths,recovered"),
    ]
    rates = spark.createDataFrame([(x,) for x in [None, 0.5, 1.0, 3.0, 5.0, 5.0000001]], "r double")
    cats = [r[0] for r in rates.select(mortality_category("r")).collect()]
    assert cats == ["Low", "Low", "Moderate", "Moderate", "Moderate", "High"]


def test_fold_and_url(spark):
    # Made-up country spellings for the test: decomposed accent, spaces, case.
    rows = [("Éorgu",), (" ÉORGU ",), ("New Venini",), ("a/b?c&d*~+",)]
    df = spark.createDataFrame(rows, "c string")
    folded = [r[0] for r in df.select(fold_text("c")).collect()]
    assert folded[:2] == ["éorgu", "éorgu"]
    urls = [r[0] for r in df.select(request_url(F.col("c"), "https://h.test/v3/historical", 30)).collect()]
    assert urls[2] == "https://h.test/v3/historical/New%20Venini?lastdays=30"
    assert urls[3] == "https://h.test/v3/historical/a%2Fb%3Fc%26d%2A~%2B?lastdays=30"
    assert urls[0] == "https://h.test/v3/historical/E%CC%81orgu?lastdays=30"


BODIES = [
    '{"timeline":{"cases":{"1/2/21":1,"1/10/21":2,"1/2/21":3,"12/31/20":null}}}',
    '{"timeline":{"cases":{"b":1,"a":2,"b":5,"a":7,"c":0}}}',
    '{"timeline":{"cases":{}}}',
    '{"timeline":{"cases":{"1/1/21":1,',
    '{"timeline":null}',
    "{}",
    "<html>oops</html>",
]


def _brute_force(body):
    try:
        j = json.loads(body)  # keeps the last value of a repeated key
    except json.JSONDecodeError:
        return None
    cases = (j.get("timeline") or {}).get("cases")
    if cases is None:
        return None
    return sorted(cases.items())
