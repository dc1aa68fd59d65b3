import pytest

from caseload.plans import report_queries as q
from tests.oracle import assert_matches_sql

CASES = [
    ("row_count_audit", q.ROW_COUNT_AUDIT_SQL),
    ("clean_observations", q.CLEAN_OBSERVATIONS_SQL),
    ("dedupe_observations", q.DEDUPE_OBSERVATIONS_SQL),
    ("country_confirmed_totals", q.COUNTRY_CONFIRMED_TOTALS_SQL),
    ("country_totals", q.COUNTRY_TOTALS_SQL),
    ("qualifying_countries", q.QUALIFYING_COUNTRIES_SQL),
    ("observation_rates", q.OBSERVATION_RATES_SQL),
    ("country_summary", q.COUNTRY_SUMMARY_SQL),
    ("country_summary_deduped", q.COUNTRY_SUMMARY_DEDUPED_SQL),
    ("average_recovery_rate", q.AVERAGE_RECOVERY_RATE_SQL),
    ("mortality_category_counts", q.MORTALITY_CATEGORY_COUNTS_SQL),
    ("country_rank_all", q.COUNTRY_RANK_ALL_SQL),
    ("continent_lookup", q.CONTINENT_LOOKUP_SQL),
    ("continent_totals", q.CONTINENT_TOTALS_SQL),
    ("continent_filter", q.CONTINENT_FILTER_SQL),
    ("unmapped_countries", q.UNMAPPED_COUNTRIES_SQL),
    ("latest_date", q.LATEST_DATE_SQL),
    ("latest_date_calendar", q.LATEST_DATE_CALENDAR_SQL),
    ("active_by_country", q.ACTIVE_BY_COUNTRY_SQL),
    ("province_shares", q.PROVINCE_SHARES_SQL),
]

ORDERED = [
    ("qualifying_observations", q.QUALIFYING_OBSERVATIONS_SQL),
    ("top_active", q.TOP_ACTIVE_SQL),
    ("top_active_latest", q.TOP_ACTIVE_LATEST_SQL),
    ("top_confirmed", q.TOP_CONFIRMED_SQL),
    ("top_mortality", q.TOP_MORTALITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_sql(spark, request, data, name, sql):
    tables_dir = request.getfixturevalue(data)
    assert_matches_sql(getattr(q, name)(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("name,sql", ORDERED, ids=[c[0] for c in ORDERED])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_sql_in_order(spark, request, data, name, sql):
    tables_dir = request.getfixturevalue(data)
    assert_matches_sql(getattr(q, name)(spark, tables_dir), tables_dir, sql, ordered=True)


def test_preview_rows(spark, odd):
    df = q.preview_rows(spark, odd)
    rows = df.collect()
    assert len(rows) == 20
    snos = [r.sno for r in rows]
    assert snos == sorted(snos)
    from tests.oracle import sql_rows

    _, expected = sql_rows(odd, q.PREVIEW_ROWS_SQL)
    assert snos == [r[0] for r in expected]
