"""Sources and sinks: fixed-schema tables, CSV files, the timeline fetcher."""

from caseload.sources.csv import csv_scan, csv_sink, csv_sink_indexed
from caseload.sources.tables import (
    continent_map,
    observations,
    read_table,
    request_countries,
    table_path,
    timeline_responses,
)

__all__ = [
    "continent_map",
    "csv_scan",
    "csv_sink",
    "csv_sink_indexed",
    "observations",
    "read_table",
    "request_countries",
    "table_path",
    "timeline_responses",
]
