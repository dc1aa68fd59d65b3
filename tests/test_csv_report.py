"""The report over CSV files with headers of their own."""

import glob
from pathlib import Path

import pytest

from caseload.plans.report import report_from_csv
from caseload.sources import csv

HEADER = "Deaths,Country/Region,SNo,ObservationDate,Province/State,Last Update,Recovered,Extra,Confirmed"
# Made up for the test: columns in another order, a quoted line break, an outer space, and rows without counts.
LINES = [
    '10,Avaria,1,01/02/2021,"North\nEast",01/03/2021 10:00,20,x,150000',
    '9000, Avaria,2,01/02/2021,"a ""b"", c",,20,x,150000',
    "1,Brenn,3,01/02/2021,,,1,x,99999",
    "1,,4,01/02/2021,,,1,x,999999",
    "NA,Brenn,5,01/02/2021,,,1,x,999999",
]


def write(folder, header, lines):
    (folder / "part.csv").write_text("\n".join([header, *lines]) + "\n")
    return str(folder)


@pytest.fixture()
def continents(spark):
    return spark.createDataFrame([("Avaria", "Asia")], "country_region string, continent string")


def test_outputs(spark, tmp_path, tmp_dir, continents):
    rows = report_from_csv(spark, write(tmp_path, HEADER, LINES), continents, tmp_dir).collect()
    found = {(r.output, r["index"]): (r["name"], r.TotalConfirmed, r.TotalDeaths, r.MortalityCategory) for r in rows}
    assert found == {
        ("aggregated_df", 0): (" Avaria", 150000.0, 9000.0, "High"),
        ("aggregated_df", 1): ("Avaria", 150000.0, 10.0, "Low"),
        ("agg_df", 0): ("Asia", 15.0, 0.001, None),
        ("agg_df", 1): ("Unknown", 15.0, 0.9, None),
        ("top_5_confirmed", 0): (" Avaria", 1.5, None, None),
        ("top_5_confirmed", 1): ("Avaria", 1.5, None, None),
        ("highest_mortality_rate", 0): (" Avaria", 1.5, 0.09, None),
        ("highest_mortality_rate", 1): ("Avaria", 1.5, 0.0001, None),
        ("top_3_active_cases", 0): (None, None, None, None),
        ("top_3_active_cases", 1): ("Avaria", None, None, None),
        ("top_3_active_cases", 2): (" Avaria", None, None, None),
    }


def test_a_second_run_replaces_the_first(spark, tmp_path, tmp_dir, continents):
    report_from_csv(spark, write(tmp_path, HEADER, LINES), continents, tmp_dir)
    rows = report_from_csv(spark, write(tmp_path, HEADER, LINES[2:3]), continents, tmp_dir).collect()
    assert [(r.output, r["name"]) for r in rows] == [("top_3_active_cases", "Brenn")]


def test_a_missing_column_is_an_error(spark, tmp_path, tmp_dir, continents):
    with pytest.raises(ValueError, match="recovered"):
        report_from_csv(spark, write(tmp_path, HEADER.replace("Recovered", "Cured"), LINES), continents, tmp_dir)


def test_a_table_is_written_in_files_of_bounded_size(spark, tmp_dir):
    csv.csv_sink(spark.range(0, csv.ROWS_PER_FILE + 1, 1, 1), tmp_dir)
    assert sorted(len(Path(f).read_text().splitlines()) - 1 for f in glob.glob(f"{tmp_dir}/*.csv")) == [1, csv.ROWS_PER_FILE]
