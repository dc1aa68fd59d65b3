"""Invariants between operators, and checks on the physical plans."""

import pytest
from pyspark.sql import functions as F

from caseload.operators import cleaning, curation, geography, rankings, series, summary, timeline
from caseload.plans import report_queries
from caseload.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_totals_equal_totals_over_qualifying_rows(spark, odd):
    cleaned = cleaning.clean_observations(tables.observations(spark, odd))
    country = summary.country_summary(cleaned).select("country_region", "TotalConfirmed", "TotalDeaths", "TotalRecovered")
    via_rows = summary.country_totals(summary.qualifying_observations(cleaned))
    assert _rows(country) == _rows(via_rows)


def test_continent_totals_add_up(spark, odd):
    cleaned = cleaning.clean_observations(tables.observations(spark, odd))
    country = summary.country_summary(cleaned)
    per_continent = geography.continent_totals(country, tables.continent_map(spark, odd))
    total = per_continent.agg(F.sum("TotalConfirmed")).first()[0]
    assert total == pytest.approx(country.agg(F.sum("TotalConfirmed")).first()[0] / 10000)


def test_repartitioning_changes_nothing(spark, odd):
    raw = tables.observations(spark, odd)
    a = summary.country_summary(cleaning.clean_observations(raw))
    b = summary.country_summary(cleaning.clean_observations(raw.repartition(7)))
    assert _rows(a) == _rows(b)
    da = series.daily_new_cases(curation.curated_observations(cleaning.clean_observations(raw)))
    db = series.daily_new_cases(curation.curated_observations(cleaning.clean_observations(raw.repartition(5, "sno"))))
    assert _rows(da) == _rows(db)


def test_dedupe_is_idempotent(spark, odd):
    cleaned = cleaning.clean_observations(tables.observations(spark, odd))
    once = cleaning.dedupe_observations(cleaned)
    assert _rows(cleaning.dedupe_observations(once)) == _rows(once)


def test_row_total_equals_long_sum_when_complete(spark, odd):
    entries = timeline.chosen_entries(tables.timeline_responses(spark, odd))
    wide = timeline.timeline_wide_by_run(tables.timeline_responses(spark, odd))
    complete = wide.filter(F.col("Total Cases").isNotNull()).select("run_id", "Country", "Total Cases")
    long_sum = entries.groupBy("run_id", "Country").agg(F.sum("cases").alias("s"))
    joined = complete.join(long_sum, ["run_id", "Country"])
    assert joined.count() == complete.count() > 0
    assert joined.filter(F.col("Total Cases") != F.col("s")).count() == 0


def test_country_summary_plan_is_one_scan_and_one_shuffle(spark, sf001):
    plan = _plan(report_queries.country_summary(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan and "Sort " not in plan
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<country_region:string,confirmed:double,deaths:double,recovered:double>" in plan


@pytest.mark.parametrize(
    "name",
    ["country_summary", "continent_totals", "top_active", "top_active_latest", "qualifying_observations",
     "dedupe_observations", "observation_rates", "unmapped_countries"],
)
def test_report_queries_run_no_python(spark, sf001, name):
    plan = _plan(getattr(report_queries, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_qualifying_rows_are_not_shuffled_by_country(spark, sf001):
    # Whatever the size of the observations, only the written set of countries has to fit the threshold.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        plan = _plan(report_queries.qualifying_observations(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_continent_lookup_is_broadcast(spark, sf001):
    plan = _plan(report_queries.continent_lookup(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_report_totals_plan_is_one_scan_and_one_shuffle(spark, sf001):
    cleaned = cleaning.clean_observations(tables.observations(spark, sf001))
    plan = _plan(summary.report_totals(cleaned))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name", ["country_cumulative_series", "doubling_time", "days_since_100_cases", "fatality_rate_28d"]
)
def test_growth_series_plans_have_no_join(spark, sf001, name):
    # The level on each day comes from running sums, not from joining each
    # day to every earlier report, and no Python runs.
    from caseload.plans import curated_queries

    plan = _plan(getattr(curated_queries, name)(spark, sf001))
    assert "Join" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("FileScan parquet") == 1


def _leaf_names(df) -> list[str]:
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    leaves = plan.collectLeaves()
    return [leaves.apply(i).nodeName() for i in range(leaves.size())]


def test_report_outputs_read_only_the_persisted_totals(spark, sf001):
    # Every report output derives from the persisted per-country aggregate,
    # so none of them reads the observations again.
    from pyspark import StorageLevel

    cleaned = cleaning.clean_observations(tables.observations(spark, sf001))
    totals = summary.report_totals(cleaned).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        country = summary.summarise_totals(totals)
        for df in (country, rankings.top_confirmed(country), rankings.top_active_from_totals(totals)):
            assert _leaf_names(df) == ["InMemoryTableScan"]
    finally:
        totals.unpersist()
