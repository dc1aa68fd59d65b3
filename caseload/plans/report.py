"""The report job: from raw observations to five published report tables."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseload.operators import cleaning, geography, rankings, summary
from caseload.schemas import OBSERVATIONS
from caseload.sources.csv import csv_scan, csv_sink_indexed

_TOTALS = "TotalConfirmed double, TotalDeaths double, TotalRecovered double"
#: The columns of each written output behind its index.
REPORT_OUTPUTS = {
    "aggregated_df": f"country_region string, {_TOTALS}, RecoveryRate double, MortalityRate double, MortalityCategory string",
    "agg_df": "continent string, TotalConfirmed double, TotalDeaths double",
    "top_5_confirmed": "country_region string, `TotalConfirmed(Lks)` double",
    "highest_mortality_rate": "country_region string, `TotalDeaths(Lks)` double, `TotalConfirmed(Lks)` double, `MortalityRate(%)` double",
    "top_3_active_cases": "country_region string, ActiveCases_Lks double",
}
#: The columns of :func:`read_report` behind the output's name, the index and the name of the country or continent.
REPORT_MEASURES = f"{_TOTALS}, RecoveryRate double, MortalityRate double, MortalityCategory string, ActiveCases_Lks double"


def publish_report(
    spark: SparkSession,
    raw: DataFrame,
    continent_map: DataFrame,
    out_dir: str,
    threshold: float = 100000,
) -> DataFrame:
    """Clean the observations and write the five report tables as CSV below
    ``out_dir``, each with a header and a leading 0-based index:

    * ``aggregated_df`` - the country summary, in country order;
    * ``agg_df`` - continent totals (units of 10,000), in continent order;
    * ``top_5_confirmed`` - largest confirmed totals (lakhs), by rank;
    * ``highest_mortality_rate`` - highest mortality rates, by rank;
    * ``top_3_active_cases`` - most active cases up to the latest date, by rank.

    Earlier outputs at the same place are replaced.  All five outputs are
    functions of one per-country aggregate (:func:`summary.report_totals`),
    so the raw rows are read and shuffled once; that aggregate holds one row
    per country and is persisted for the duration of the job (a lost block
    is recomputed from the source).  Returns one row per output with the
    number of rows written, read back from the written files.
    """
    base = out_dir.rstrip("/")
    cleaned = cleaning.clean_observations(raw)
    totals = summary.report_totals(cleaned).persist(StorageLevel.MEMORY_AND_DISK)
    country = summary.summarise_totals(totals, threshold=threshold)
    try:
        outputs = {
            "aggregated_df": (country, ["country_region"]),
            "agg_df": (geography.continent_totals(country, continent_map), ["continent"]),
            "top_5_confirmed": (
                rankings.top_confirmed(country, k=5),
                [F.col("`TotalConfirmed(Lks)`").desc(), F.col("country_region")],
            ),
            "highest_mortality_rate": (
                rankings.top_mortality(country, k=5),
                [F.col("`MortalityRate(%)`").desc(), F.col("country_region")],
            ),
            "top_3_active_cases": (
                rankings.top_active_from_totals(totals, k=3).drop("rank"),
                [F.col("ActiveCases_Lks").desc(), F.col("country_region").asc_nulls_first()],
            ),
        }
        for name, (df, order) in outputs.items():
            csv_sink_indexed(df, f"{base}/{name}", order)
    finally:
        totals.unpersist()
    counts = [
        spark.read.option("header", "true").csv(f"{base}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), "rows"
        )
        for name in REPORT_OUTPUTS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def read_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows of the five outputs below ``out_dir`` in one table.

    A measure keeps its output's unit; the unit in its header, as in ``TotalConfirmed(Lks)``, is left out.  Measures
    that an output lacks are NULL.
    """
    outputs = []
    for output, columns in REPORT_OUTPUTS.items():
        schema = T.StructType.fromDDL(f"_c0 bigint, {columns}")
        rows = csv_scan(spark, f"{out_dir.rstrip('/')}/{output}", schema, line_breaks=True)
        index, name, *measures = rows.columns
        known = {measure.partition("(")[0]: F.col(f"`{measure}`") for measure in measures}
        wanted = T.StructType.fromDDL(REPORT_MEASURES)
        values = [known.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name) for field in wanted]
        outputs.append(rows.select(F.lit(output).alias("output"), F.col(index).alias("index"), F.col(name).alias("name"), *values))
    return reduce(DataFrame.unionByName, outputs)


def report_from_csv(spark: SparkSession, csv_path: str, continent_map: DataFrame, out_dir: str) -> DataFrame:
    """Run the report on CSV files and return the rows of its five outputs, read back from ``out_dir``.

    Columns are found by header, in any order and also written like ``Country/Region``; a missing one is an error.
    Quoted values may hold line breaks.  Outputs of an earlier run at the same place are replaced.
    """
    publish_report(spark, csv_scan(spark, csv_path, OBSERVATIONS, line_breaks=True), continent_map, out_dir)
    return read_report(spark, out_dir)
