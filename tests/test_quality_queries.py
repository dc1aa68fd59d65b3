import pytest

from caseload.plans import quality_queries as q
from tests.oracle import assert_matches_sql, sql_rows

CASES = [
    ("duplicate_key_audit", q.DUPLICATE_KEY_AUDIT_SQL),
    ("exact_duplicate_rows", q.EXACT_DUPLICATE_ROWS_SQL),
    ("late_reports", q.LATE_REPORTS_SQL),
    ("last_update_formats", q.LAST_UPDATE_FORMATS_SQL),
    ("country_name_variants", q.COUNTRY_NAME_VARIANTS_SQL),
    ("measure_quality_counts", q.MEASURE_QUALITY_COUNTS_SQL),
    ("observations_quarantine", q.OBSERVATIONS_QUARANTINE_SQL),
    ("country_dimension", q.COUNTRY_DIMENSION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_sql(spark, request, data, name, sql):
    tables_dir = request.getfixturevalue(data)
    assert_matches_sql(getattr(q, name)(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_approx_provinces_within_five_percent(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    _, exact = sql_rows(
        tables_dir,
        "SELECT NULLIF(country_region, '') AS c, count(DISTINCT province_state), count(*) FROM observations GROUP BY 1",
    )
    got = {r.country_region: (r.distinct_provinces, r.rows) for r in q.approx_provinces_per_country(spark, tables_dir).collect()}
    assert len(got) == len(exact)
    for c, n, rows in exact:
        est, got_rows = got[c]
        assert got_rows == rows
        assert abs(est - n) <= 0.05 * n, (c, est, n)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_approx_countries_within_five_percent(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    _, exact = sql_rows(
        tables_dir,
        """SELECT observation_date, count(DISTINCT NULLIF(country_region, '')) FROM observations
           WHERE confirmed IS NOT NULL AND NOT isnan(confirmed) AND deaths IS NOT NULL AND NOT isnan(deaths)
             AND recovered IS NOT NULL AND NOT isnan(recovered) AND observation_date IS NOT NULL GROUP BY 1""",
    )
    got = {r.observation_date: r.countries for r in q.approx_countries_per_day(spark, tables_dir).collect()}
    assert len(got) == len(exact)
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n, (d, got[d], n)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_quantiles_rank_within_one_percent(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    _, rates = sql_rows(
        tables_dir,
        """SELECT deaths / confirmed FROM observations
           WHERE confirmed IS NOT NULL AND NOT isnan(confirmed) AND deaths IS NOT NULL AND NOT isnan(deaths)
             AND recovered IS NOT NULL AND NOT isnan(recovered) AND confirmed > 0 ORDER BY 1""",
    )
    values = [r[0] for r in rates]
    n = len(values)
    got = {r.p: r.value for r in q.mortality_rate_quantiles(spark, tables_dir).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for p, v in got.items():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, (p, v)
        assert any(abs(r - p * n) <= 0.01 * n for r in ranks), (p, v)
