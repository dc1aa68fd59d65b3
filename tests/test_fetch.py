import json
import os

from pyspark.sql import functions as F

from caseload.operators import timeline
from caseload.plans.export import timeline_export
from caseload.sources.fetch import FolderTransport, HttpTransport, timeline_fetch


def _write(folder, name, status, body):
    with open(os.path.join(folder, f"{name}.reply"), "w", encoding="utf-8") as f:
        f.write(f"{status}\n{body}")


def _countries(spark, names):
    return spark.createDataFrame([(n,) for n in names], "Country string")


def _replies(tmp_dir):
    # Made-up recorded replies for the test.
    folder = os.path.join(tmp_dir, "replies")
    os.makedirs(folder)
    _write(folder, "India", 200, json.dumps({"timeline": {"cases": {"12/31/20": 10, "1/2/21": 20, "1/10/21": 30}}}))
    _write(folder, "South Korea", 200, json.dumps({"timeline": {"cases": {"1/10/21": 3, "12/31/20": 1, "1/2/21": 2}}}))
    _write(folder, "Peru", 200, '{"timeline":{"cases":{"12/31/20":5,"1/2/21":null,"1/10/21":7}}}')
    _write(folder, "Chile", 200, '{"timeline":{"cases":{"12/31/20":4,"1/2/21":6}}}')
    _write(folder, "Iraq", 200, '{"timeline":{"cases":{}}}')
    _write(folder, "Jordan", 200, "{}")
    _write(folder, "Serbia", 200, '{"timeline":null}')
    _write(folder, "Greece", 200, "not json")
    _write(folder, "Kenya", 503, "<html>busy</html>")
    return folder


NAMES = ["India", "South Korea", "Peru", "Chile", "Nepal", "Iraq", "Jordan", "Serbia", "Greece", "Kenya"]


def test_fetch_records_every_attempt(spark, tmp_dir):
    urls = timeline.request_urls(_countries(spark, NAMES), base_url="https://service.test/v3/historical")
    rows = timeline_fetch(urls, FolderTransport(_replies(tmp_dir)), run_id=7, max_attempts=3).collect()
    by_country = {}
    for r in rows:
        by_country.setdefault(r.Country, []).append(r)
    assert set(by_country) == set(NAMES)
    assert [r.status for r in by_country["Kenya"]] == [503, 503, 503]
    assert [r.status for r in by_country["Nepal"]] == [404]
    assert len({r.request_id for r in rows}) == len(rows)
    assert all(r.run_id == 7 for r in rows)
    assert by_country["South Korea"][0].url == "https://service.test/v3/historical/South%20Korea?lastdays=100"


def test_http_transport_reports_errors_as_rows():
    status, body, error = HttpTransport(timeout=2)("http://127.0.0.1:9/none")
    assert status is None and body is None and error


def test_export_aligns_labels_and_totals(spark, tmp_dir):
    out = os.path.join(tmp_dir, "export")
    wide = timeline_export(spark, _countries(spark, NAMES), out, FolderTransport(_replies(tmp_dir)))
    assert wide.columns == ["Country", "1/10/21", "1/2/21", "12/31/20", "Total Cases"]
    got = {r[0]: tuple(r[1:]) for r in spark.read.option("header", "true").schema(
        "Country string, a long, b long, c long, total long").csv(out).collect()}
    assert got == {
        "India": (30, 20, 10, 60),
        "South Korea": (3, 2, 1, 6),
        "Peru": (7, None, 5, None),
        "Chile": (None, 6, 4, None),
    }


def test_export_in_calendar_order(spark, tmp_dir):
    out = os.path.join(tmp_dir, "export_cal")
    wide = timeline_export(
        spark, _countries(spark, NAMES), out, FolderTransport(_replies(tmp_dir)), date_format="M/d/yy"
    )
    assert wide.columns == ["Country", "12/31/20", "1/2/21", "1/10/21", "Total Cases"]


def test_export_without_usable_replies(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "none")
    os.makedirs(folder)
    wide = timeline_export(spark, _countries(spark, ["Nepal"]), os.path.join(tmp_dir, "e"), FolderTransport(folder))
    assert wide.columns == ["Country", "Total Cases"] and wide.count() == 0
    assert wide.filter(F.col("Country").isNotNull()).count() == 0
