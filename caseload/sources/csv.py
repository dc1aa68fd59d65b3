"""CSV source and sinks.

``csv_scan`` reads report files with a header; ``csv_sink`` writes a table as
a folder of CSV part files; ``csv_sink_indexed`` writes a small report table
with a leading unnamed 0-based index column in a given order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header, RFC 4180 quoting, and surrounding spaces kept as data (names such
# as " Verah" are distinct values).  Empty text is written as "" and NULL as
# nothing, but on reading both come back as NULL, as with pandas.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = _CSV_OPTIONS
_READ_OPTIONS = _CSV_OPTIONS
ROWS_PER_FILE = 1_000_000


def _header_key(name: str) -> str:
    return "".join(c for c in name.lower() if c.isalnum())


def csv_scan(
    spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = False
) -> DataFrame:
    """Read CSV with a header from any Hadoop-compatible path.

    With a schema, columns are taken by header name and cast afterwards, so a
    file with extra or reordered columns still reads correctly.  Names match
    without regard to case and punctuation: ``Country/Region`` is
    ``country_region``.  A column of the schema that the file lacks is an error.
    Without a schema, types are inferred (one extra pass over the data).

    ``line_breaks`` reads quoted values that hold line breaks.  Spark then reads
    each file in one task.
    """
    reader = spark.read.options(**_READ_OPTIONS).option("multiLine", line_breaks)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    raw = reader.option("inferSchema", "false").csv(path)
    present = {_header_key(name): name for name in reversed(raw.columns)}
    if missing := [f.name for f in schema.fields if _header_key(f.name) not in present]:
        raise ValueError(f"{path} has no column for {', '.join(missing)}; its header is {', '.join(raw.columns)}")
    return raw.select(
        *[F.col(f"`{present[_header_key(f.name)]}`").try_cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header, replacing whatever was at ``path``.

    Unless a ``single_file`` is asked for, no file holds more than
    ``ROWS_PER_FILE`` rows, so that many tasks can read the table back even
    with line breaks in its values.
    """
    out = df.coalesce(1) if single_file else df
    rows = 0 if single_file else ROWS_PER_FILE
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).option("maxRecordsPerFile", rows).csv(path)


def with_index(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Prefix a 0-based row number, in ``order_by`` order, as an unnamed column.

    The row number needs one ordered partition, so this is for report tables
    (at most one row per country or continent), not for detail tables.
    """
    w = Window.orderBy(*order_by)
    return df.select((F.row_number().over(w) - 1).alias(""), *[F.col(f"`{c}`") for c in df.columns])


def csv_sink_indexed(df: DataFrame, path: str, order_by: Sequence[str | Column]) -> None:
    """Write a report table as one CSV file with a leading 0-based index."""
    csv_sink(with_index(df, order_by), path, single_file=True)
