"""Hand-computed cases: boundaries, NULLs, NaN, ties and date order."""

import pytest

from caseload.operators import cleaning, geography, rankings, summary

NAN = float("nan")

# Made-up observation rows for the test.  Rows 1 and 2 share a key; Kenya
# totals exactly the threshold; Peru has a zero divisor; Chile has negative
# active cases; rows 14-16 miss a measure (NULL or NaN); row 17 has no
# country; UK is not in the lookup; France and Italy tie on totals;
# the dates cross a year boundary, so text and calendar order differ.
ROWS = [
    (1, "12/31/2020", None, "Italy", "u1", 60000.0, 6000.0, 30000.0),
    (2, "12/31/2020", None, "Italy", "u2", 40000.0, 2000.0, 20000.0),
    (3, "01/02/2021", None, "Italy", "u3", 100000.0, 4000.0, 50000.0),
    (4, "12/31/2020", None, "India", "u4", 300000.0, 3000.0, 200000.0),
    (5, "01/02/2021", None, "India", "u5", 500000.0, 5000.0, 400000.0),
    (6, "12/31/2020", None, "UK", "u6", 100000.0, 5000.0, 0.0),
    (7, "01/02/2021", None, "UK", "u7", 300000.0, 15000.0, 0.0),
    (8, "12/31/2020", None, "Japan", "u8", 120000.0, 600.0, 60000.0),
    (9, "01/02/2021", None, "Brazil", "u9", 600000.0, 18000.0, 300000.0),
    (10, "12/31/2020", None, "France", "u10", 200000.0, 4000.0, 150000.0),
    (11, "12/31/2020", None, "Kenya", "u11", 100000.0, 1000.0, 9000.0),
    (12, "12/31/2020", None, "Peru", "u12", 0.0, 0.0, 0.0),
    (13, "01/02/2021", None, "Chile", "u13", 10.0, 1.0, 20.0),
    (14, "01/02/2021", None, "India", "u14", None, 1.0, 1.0),
    (15, "01/02/2021", None, "India", "u15", 5.0, None, 1.0),
    (16, "01/02/2021", None, "India", "u16", 5.0, 1.0, NAN),
    (17, "12/31/2020", None, None, "u17", 150000.0, 0.0, 149000.0),
]
SCHEMA = (
    "sno long, observation_date string, province_state string, country_region string, last_update string, "
    "confirmed double, deaths double, recovered double"
)


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture()
def cleaned(raw):
    return cleaning.clean_observations(raw)


def test_counts_and_dedupe(raw, cleaned):
    assert tuple(cleaning.row_count_audit(raw).first()) == (17, 14)
    deduped = cleaning.dedupe_observations(cleaned)
    assert deduped.count() == 13
    assert 2 not in {r.sno for r in deduped.collect()}
    assert cleaning.dedupe_observations(deduped).count() == 13


def test_country_summary(cleaned):
    got = {r.country_region: tuple(r[1:]) for r in summary.country_summary(cleaned).collect()}
    assert got == {
        "Brazil": (600000.0, 18000.0, 300000.0, 50.0, 3.0, "Moderate"),
        "France": (200000.0, 4000.0, 150000.0, 75.0, 2.0, "Moderate"),
        "India": (800000.0, 8000.0, 600000.0, 75.0, 1.0, "Moderate"),
        "Italy": (200000.0, 12000.0, 100000.0, 50.0, 6.0, "High"),
        "Japan": (120000.0, 600.0, 60000.0, 50.0, 0.5, "Low"),
        "UK": (400000.0, 20000.0, 0.0, 0.0, 5.0, "Moderate"),
    }
    assert summary.average_recovery_rate(summary.country_summary(cleaned)).first()[0] == 50.0
    inclusive = {r.country_region for r in summary.qualifying_countries(cleaned, inclusive=True).collect()}
    assert "Kenya" in inclusive


def test_qualifying_rows_in_serial_order(cleaned):
    assert [r.sno for r in summary.qualifying_observations(cleaned).collect()] == list(range(1, 11))


def test_continents(spark, cleaned):
    places = [("Brazil", "South America"), ("France", "Europe"), ("India", "Asia"), ("Italy", "Europe"), ("Japan", "Asia")]
    lookup = spark.createDataFrame(places, "country_region string, continent string")
    country = summary.country_summary(cleaned)
    got = {r.continent: (round(r.TotalConfirmed, 6), round(r.TotalDeaths, 6)) for r in geography.continent_totals(country, lookup).collect()}
    assert got == {"Asia": (92.0, 0.86), "Europe": (40.0, 1.6), "South America": (60.0, 1.8), "Unknown": (40.0, 2.0)}
    europe = sorted(r.country_region for r in geography.continent_filter(country, lookup).collect())
    assert europe == ["France", "Italy"]


def test_dates_text_and_calendar(cleaned):
    assert rankings.latest_date(cleaned).first()[0] == "12/31/2020"
    assert rankings.latest_date_calendar(cleaned).first()[0] == "01/02/2021"
    assert rankings.latest_date(cleaned, date_format="MM/dd/yyyy").first()[0] == "01/02/2021"


def test_rankings(cleaned):
    country = summary.country_summary(cleaned)
    assert [tuple(r) for r in rankings.top_confirmed(country).collect()] == [
        ("India", 8.0), ("Brazil", 6.0), ("UK", 4.0), ("France", 2.0), ("Italy", 2.0)
    ]
    assert [(r[0], r[3]) for r in rankings.top_mortality(country).collect()] == [
        ("Italy", 6.0), ("UK", 5.0), ("Brazil", 3.0), ("France", 2.0), ("India", 1.0)
    ]
    assert [(r.rank, r.country_region, round(r.ActiveCases_Lks, 6)) for r in rankings.top_active(cleaned).collect()] == [
        (1, "UK", 3.8), (2, "Brazil", 2.82), (3, "India", 1.92)
    ]
    assert [(r.country_region, round(r.ActiveCases_Lks, 6)) for r in rankings.top_active_latest(cleaned).collect()] == [
        ("UK", 2.85), ("Brazil", 2.82), ("India", 0.95)
    ]


def test_row_rates_with_zero_divisor(cleaned):
    rows = {r.sno: r for r in cleaning.observation_rates(cleaned).collect()}
    assert rows[12].MortalityRate is None and rows[12].RecoveryRate is None and rows[12].MortalityCategory == "Low"
    assert rows[13].ActiveCases == -11.0
    assert rows[1].MortalityRate == 0.1 and rows[1].MortalityCategory == "High"


def test_quarantine_names_missing_measures(raw):
    got = {r.sno: r.missing for r in cleaning.quarantine_observations(raw).collect()}
    assert got == {14: "confirmed", 15: "deaths", 16: "recovered"}


def test_top_active_as_of_by_calendar(cleaned):
    got = rankings.top_active(cleaned, as_of="2020-12-31", date_format="MM/dd/yyyy").collect()
    assert [(r.country_region, round(r.ActiveCases_Lks, 6)) for r in got] == [
        ("India", 0.97), ("UK", 0.95), ("Kenya", 0.9)
    ]
    by_text = rankings.top_active(cleaned, as_of="12/31/2020").collect()
    assert [r.country_region for r in by_text] == [r.country_region for r in rankings.top_active(cleaned).collect()]
