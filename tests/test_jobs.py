import os

import pytest
from pyspark.sql import types as T

from caseload.operators import curation
from caseload.plans import curated_queries, job_queries
from caseload.plans import quality_queries as qq
from caseload.plans import report_queries as rq
from caseload.plans.ingest import ingest_observations, read_ingested
from caseload.sources import tables
from tests.oracle import assert_matches_sql

INGEST_SQL = job_queries.OBSERVATIONS_INGEST_SQL


def test_observations_ingest(spark, odd):
    assert_matches_sql(job_queries.observations_ingest(spark, odd), odd, INGEST_SQL)


def test_ingest_rerun_replaces_output(spark, odd, tmp_dir):
    raw = tables.observations(spark, odd)
    paths = ingest_observations(spark, raw, tmp_dir)
    first = read_ingested(spark, paths["cleaned"]).count()
    paths = ingest_observations(spark, raw, tmp_dir)
    assert read_ingested(spark, paths["cleaned"]).count() == first
    counts = spark.read.parquet(paths["row_counts"]).collect()[0]
    assert (counts.rows_before, counts.rows_after) == tuple(rq.row_count_audit(spark, odd).collect()[0])


def test_observations_quarantine(spark, odd):
    assert_matches_sql(job_queries.observations_quarantine(spark, odd), odd, qq.OBSERVATIONS_QUARANTINE_SQL)


def test_publish_report(spark, sf001, tmp_dir):
    from caseload.plans.report import publish_report

    out = os.path.join(tmp_dir, "report")
    result = publish_report(
        spark, tables.observations(spark, sf001), tables.continent_map(spark, sf001), out
    )
    rows = {r.output: r.rows for r in result.collect()}
    summary_rows = rq.country_summary(spark, sf001).count()
    continents = rq.continent_totals(spark, sf001).count()
    assert rows == {
        "aggregated_df": summary_rows,
        "agg_df": continents,
        "top_5_confirmed": min(5, summary_rows),
        "highest_mortality_rate": min(5, summary_rows),
        "top_3_active_cases": 3,
    }
    # The index is 0-based and follows rank order; values round-trip.
    top = spark.read.option("header", "true").option("inferSchema", "true").csv(os.path.join(out, "top_5_confirmed"))
    assert top.columns == ["_c0", "country_region", "TotalConfirmed(Lks)"]
    got = [(r[0], r[1], r[2]) for r in top.orderBy("_c0").collect()]
    expected = [(i, r[0], r[1]) for i, r in enumerate(rq.top_confirmed(spark, sf001).collect())]
    assert got == expected
    # Rerunning replaces the outputs instead of adding to them.
    again = {r.output: r.rows for r in publish_report(
        spark, tables.observations(spark, sf001), tables.continent_map(spark, sf001), out
    ).collect()}
    assert again == rows


def test_publish_report_empty_input(spark, sf001, tmp_dir):
    from caseload.plans.report import publish_report

    raw = tables.observations(spark, sf001).limit(0)
    result = {r.output: r.rows for r in publish_report(
        spark, raw, tables.continent_map(spark, sf001), os.path.join(tmp_dir, "empty")
    ).collect()}
    assert result == dict.fromkeys(result, 0) and len(result) == 5


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_publish_report_tables_equal_their_queries(spark, request, data, tmp_dir):
    from caseload.plans.report import publish_report

    tables_dir = request.getfixturevalue(data)
    out = os.path.join(tmp_dir, "report-tables")
    publish_report(spark, tables.observations(spark, tables_dir), tables.continent_map(spark, tables_dir), out).collect()
    expected = {
        "aggregated_df": (rq.country_summary(spark, tables_dir), False),
        "agg_df": (rq.continent_totals(spark, tables_dir), False),
        "top_5_confirmed": (rq.top_confirmed(spark, tables_dir), True),
        "highest_mortality_rate": (rq.top_mortality(spark, tables_dir), True),
        "top_3_active_cases": (rq.top_active(spark, tables_dir).drop("rank"), True),
    }
    for name, (df, ranked) in expected.items():
        schema = T.StructType([T.StructField("_c0", T.LongType()), *df.schema.fields])
        written = spark.read.option("header", "true").schema(schema).csv(os.path.join(out, name))
        got = [tuple(r)[1:] for r in written.orderBy("_c0").collect()]
        want = [tuple(r) for r in df.collect()]
        if ranked:
            assert got == want, name
        else:
            assert sorted(got, key=repr) == sorted(want, key=repr), name


def test_curated_merge_is_batch_order_independent(spark, odd, tmp_dir):
    from pyspark.sql import functions as F

    from caseload.operators import cleaning, curation

    cleaned = cleaning.clean_observations(tables.observations(spark, odd))
    parts = [cleaned.filter(F.pmod(F.hash("sno"), F.lit(3)) == i) for i in range(3)]
    a, b = os.path.join(tmp_dir, "a"), os.path.join(tmp_dir, "b")
    for p in parts:
        curation.merge_curated(spark, p, a)
    for p in reversed(parts):
        curation.merge_curated(spark, p, b)
    curation.merge_curated(spark, parts[1], b)  # rerun of a batch changes nothing
    expected = curated_queries.observations_upsert(spark, odd)
    for path in (a, b):
        got = curation.read_curated(spark, path)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_publish_report_rows_match_sql(spark, odd):
    assert_matches_sql(job_queries.publish_report(spark, odd), odd, job_queries.PUBLISH_REPORT_SQL)


def test_history_takes_late_versions_and_reruns(spark, tmp_dir):
    # Made up: three versions of one report that arrive newest first, one batch twice, and a row sent again with a new serial.
    names = "sno long, observation_date string, province_state string, country_region string, last_update string, confirmed double, deaths double, recovered double"
    third, first, second = (
        [(sno, "03/01/2020", "Lima", "Peru", f"2020-03-0{day} 10:00:00", float(day), 0.0, 0.0)] for sno, day in ((9, 4), (3, 2), (5, 3))
    )
    table = os.path.join(tmp_dir, "history")
    for batch in (third, first, first, second + third, [(7, *first[0][1:5], 20.0, 0.0, 0.0)]):
        curation.merge_history(spark, spark.createDataFrame(batch, names), table)
    found = curation.read_history(spark, table).orderBy("version").collect()
    assert [(r.version, r.sno, r.valid_from.day, r.valid_to and r.valid_to.day, r.confirmed) for r in found] == [
        (1, 7, 2, 3, 20.0), (2, 5, 3, 4, 3.0), (3, 9, 4, None, 4.0)
    ]
