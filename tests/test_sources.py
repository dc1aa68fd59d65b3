import os

import pytest

from pyspark.sql import functions as F

from caseload.operators import cleaning, summary
from caseload.plans.sql_views import report_views, sql_views
from caseload.schemas import OBSERVATIONS
from caseload.sources import tables
from caseload.sources.csv import csv_scan, csv_sink


def test_csv_round_trip(spark, odd, tmp_dir):
    raw = tables.observations(spark, odd)
    path = os.path.join(tmp_dir, "obs_csv")
    csv_sink(raw, path)
    back = csv_scan(spark, path, OBSERVATIONS)
    # Values, NaN and surrounding spaces return unchanged; empty text reads
    # back as NULL, as it does with pandas.
    text_cols = ["observation_date", "province_state", "country_region", "last_update"]
    expected = raw.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text_cols})
    assert back.count() == raw.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_csv_scan_takes_columns_by_name_and_drops_junk(spark, tmp_dir):
    path = os.path.join(tmp_dir, "odd.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up report file: extra column, reordered columns, junk measures.
        f.write("extra,country_region,sno,observation_date,province_state,last_update,confirmed,deaths,recovered\n")
        f.write("x,Peru,1,01/02/2021,,u1,10,1,5\n")
        f.write("y,Chile,2,01/02/2021,,u2,NA,1,5\n")
        f.write("z,Chile,3,01/02/2021,,u3,7,abc,5\n")
    df = csv_scan(spark, path, OBSERVATIONS)
    assert df.columns == [f.name for f in OBSERVATIONS.fields]
    assert [r.sno for r in cleaning.clean_observations(df).collect()] == [1]


def test_sql_over_views_matches_dataframe_api(spark, sf001):
    cleaned = cleaning.clean_observations(tables.observations(spark, sf001))
    country = summary.country_summary(cleaned)
    views = report_views(cleaned, country)
    query = "SELECT count(*) AS n, sum(confirmed) AS total FROM {cleaned_observations} JOIN {country_summary} USING (country_region) WHERE TotalDeaths >= :least"
    found = sql_views(spark, query, views, {"least": 1000}).first()
    assert not spark.catalog.tableExists("country_summary")
    large = country.filter("TotalDeaths >= 1000")
    assert found.total == large.agg(F.sum("TotalConfirmed")).first()[0]
    assert found.n == cleaned.join(large, "country_region", "left_semi").count()


def test_csv_scan_reads_report_headers_and_line_breaks(spark, tmp_dir):
    path = os.path.join(tmp_dir, "report.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up report file with its usual headers; one province name holds a line break.
        f.write("SNo,ObservationDate,Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered\n")
        f.write('1,01/02/2021,"North\nSouth",Peru,u1,10,1,5\n')
    rows = csv_scan(spark, path, OBSERVATIONS, line_breaks=True).collect()
    assert [(r.sno, r.province_state, r.country_region, r.confirmed) for r in rows] == [(1, "North\nSouth", "Peru", 10.0)]
    with open(path, "w", encoding="utf-8") as f:
        f.write("SNo,Confirmed\n1,2\n")
    with pytest.raises(ValueError, match="country_region"):
        csv_scan(spark, path, OBSERVATIONS)
