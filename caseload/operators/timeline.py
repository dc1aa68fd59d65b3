"""Timeline replies: parsing, selection, long and wide tables, audits.

A fetch run asks a historical-data service once per listed country and
records each request with its status and reply body.  Everything here is
driven by the recorded replies; no operator talks to the service.

Bodies are parsed once per job (``with_parsed``); all later steps are
column expressions, explodes and grouped aggregations.  Choosing "the latest
reply" is a grouped ``max_by`` on (requested_at, request_id), which Spark
partially aggregates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseload.functions.dates import parse_label_date
from caseload.functions.text import request_url
from caseload.functions.timeline import SERIES, is_usable, label_entries, label_map, parse_body
from caseload.operators.merge import merge_latest
from caseload.session import checkpoint_root

PARSED = "_parsed"
DEFAULT_BASE_URL = "https://casefeed.example.test/v3/historical"
# Stored tables are partitioned by so many groups of runs: a folder for each
# run would make the number of files grow with tasks times runs.
RUN_BUCKETS = 16


def _latest() -> Column:
    return F.struct(F.col("requested_at"), F.col("request_id"))


def run_bucket() -> Column:
    """The partition of stored tables that holds a run's rows."""
    return F.pmod(F.xxhash64(F.col("run_id").cast("long")), F.lit(RUN_BUCKETS)).cast("int")


def request_urls(countries: DataFrame, base_url: str = DEFAULT_BASE_URL, days: int = 100) -> DataFrame:
    """The request URL of every listed country (percent-encoded name)."""
    return countries.select("Country", request_url(F.col("Country"), base_url, days).alias("url"))


def with_parsed(responses: DataFrame) -> DataFrame:
    """Add the parsed body and a ``usable`` flag (status 200 and a non-empty
    case timeline).  Input that already carries them is returned as it is,
    so a job can parse once and feed several operators.

    The body is parsed inside a one-row ``explode_outer``, so the parse gets
    a plan node of its own: filters on the parsed value stay above it
    instead of being pushed into the scan with the parse copied into them,
    and each body is parsed exactly once.
    """
    if PARSED in responses.columns:
        return responses
    parsed = responses.select("*", F.explode_outer(F.array(parse_body("body"))).alias(PARSED))
    return parsed.withColumn("usable", is_usable("status", PARSED))


def timeline_json_extract(responses: DataFrame) -> DataFrame:
    """Each reply with its case timeline as a label -> count map (NULL for a
    failed reply, invalid JSON or a missing timeline; repeated labels keep
    their last value) and the ``usable`` flag."""
    p = with_parsed(responses)
    return p.select(
        *responses.columns, label_map(F.col(PARSED)["timeline"]["cases"]).alias("cases"), "usable"
    )


def usable_responses(responses: DataFrame) -> DataFrame:
    """Usable replies with the number of labels of their case timeline."""
    p = with_parsed(responses).filter("usable")
    return p.select(
        "request_id",
        "run_id",
        "Country",
        F.size(label_entries(F.col(PARSED)["timeline"]["cases"])).cast("int").alias("entries"),
    )


def skip_failed_responses(parsed: DataFrame) -> DataFrame:
    """Keep parsed replies that are usable."""
    return parsed.filter("usable")


def timeline_entries(responses: DataFrame) -> DataFrame:
    """Case counts of each usable reply in label text order, with 0-based
    positions."""
    p = with_parsed(responses).filter("usable")
    return p.select(
        "request_id",
        "Country",
        F.posexplode(label_entries(F.col(PARSED)["timeline"]["cases"])).alias("pos", "_e"),
    ).select("request_id", "Country", F.col("pos").cast("int").alias("pos"), "_e.date_label", F.col("_e.value").alias("cases"))


def _tag_series(series: str) -> Column:
    entries = label_entries(F.col(PARSED)["timeline"][series])
    tagged = F.transform(entries, lambda e: F.struct(F.lit(series), e["date_label"], e["value"]))
    return F.coalesce(tagged, F.array()).cast("array<struct<series:string,date_label:string,value:bigint>>")


def timeline_long(responses: DataFrame) -> DataFrame:
    """Long table of every reply with a timeline object: one row per request,
    series and label, with the label read as a date."""
    p = with_parsed(responses).filter((F.col("status") == 200) & F.col(PARSED)["timeline"].isNotNull())
    tagged = [_tag_series(s) for s in SERIES]
    return p.select("request_id", "run_id", "Country", F.inline(F.concat(*tagged))).select(
        "request_id",
        "run_id",
        "Country",
        "series",
        "date_label",
        parse_label_date("date_label").alias("date"),
        "value",
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Replies without a usable case timeline, with the reason."""
    p = with_parsed(responses).filter(~F.col("usable"))
    reason = (
        F.when(F.col("status").isNull(), F.lit("no reply"))
        .when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
        .when(F.col(PARSED)["timeline"].isNull(), F.lit("no timeline or invalid JSON"))
        .otherwise(F.lit("empty case timeline"))
    )
    return p.select("request_id", "run_id", "Country", "requested_at", "status", "error", reason.alias("reason"))


def _case_rows(responses: DataFrame) -> DataFrame:
    """Per usable reply and case label: the counts of all three series for
    that label.

    The reply's label lists are built once per reply, in a projection below
    the explode, so each exploded row only looks its label up.
    """
    p = with_parsed(responses).filter("usable")
    tl = F.col(PARSED)["timeline"]
    per_reply = p.select(
        "request_id",
        "run_id",
        "Country",
        "requested_at",
        label_entries(tl["cases"]).alias("_cases"),
        label_map(tl["deaths"]).alias("_deaths"),
        label_map(tl["recovered"]).alias("_recovered"),
    )
    exploded = per_reply.select(
        "request_id", "run_id", "Country", "requested_at", F.explode("_cases").alias("_e"), "_deaths", "_recovered"
    )
    return exploded.select(
        "request_id",
        "run_id",
        "Country",
        "requested_at",
        F.col("_e.date_label").alias("date_label"),
        parse_label_date(F.col("_e.date_label")).alias("date"),
        F.col("_e.value").alias("cases"),
        F.try_element_at("_deaths", F.col("_e.date_label")).alias("deaths"),
        F.try_element_at("_recovered", F.col("_e.date_label")).alias("recovered"),
    )


def timeline_current(responses: DataFrame) -> DataFrame:
    """One current count per country and day: from the latest usable reply
    (requested_at, then request_id) that holds a count for that day."""
    rows = _case_rows(responses).filter(F.col("cases").isNotNull() & F.col("date").isNotNull())
    value = F.struct("cases", "deaths", "recovered", "request_id")
    return (
        rows.groupBy("Country", "date")
        .agg(F.max_by(value, _latest()).alias("_v"))
        .select("Country", "date", "_v.cases", "_v.deaths", "_v.recovered", "_v.request_id")
    )


def timeline_daily_new(current: DataFrame) -> DataFrame:
    """Daily new cases from the current cumulative series; NULL when the
    previous calendar day has no count."""
    w = Window.partitionBy("Country").orderBy(F.unix_date("date")).rangeBetween(-1, -1)
    return current.select("Country", "date", (F.col("cases") - F.max("cases").over(w)).alias("new_cases"))


def timeline_revisions(responses: DataFrame) -> DataFrame:
    """Country days whose count differs between usable replies."""
    rows = _case_rows(responses).filter(F.col("cases").isNotNull() & F.col("date").isNotNull())
    per_value = rows.select("Country", "date", "cases").distinct()
    return (
        per_value.groupBy("Country", "date")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_values"),
            F.min("cases").alias("min_cases"),
            F.max("cases").alias("max_cases"),
        )
        .filter(F.col("n_values") >= 2)
    )


def timeline_latest_per_country(responses: DataFrame) -> DataFrame:
    """The newest usable reply per country that has a readable label, with
    its date range and the count on its last date."""
    p = with_parsed(responses).filter("usable")
    dated = F.filter(
        F.transform(
            label_entries(F.col(PARSED)["timeline"]["cases"]),
            lambda e: F.struct(parse_label_date(e["date_label"]).alias("date"), e["value"].alias("value")),
        ),
        lambda x: x["date"].isNotNull(),
    )
    per_reply = p.select("Country", "request_id", "run_id", "requested_at", dated.alias("_d")).filter(F.size("_d") > 0)
    per_reply = per_reply.select(
        "Country",
        "request_id",
        "run_id",
        "requested_at",
        F.array_min(F.transform("_d", lambda x: x["date"])).alias("first_date"),
        F.array_max("_d").alias("_last"),
    )
    value = F.struct(
        "request_id",
        "run_id",
        "requested_at",
        "first_date",
        F.col("_last.date").alias("last_date"),
        F.col("_last.value").alias("latest_cases"),
    )
    return per_reply.groupBy("Country").agg(F.max_by(value, _latest()).alias("_v")).select("Country", "_v.*")


def chosen_responses(responses: DataFrame) -> DataFrame:
    """Per run and country, the usable reply with the latest requested_at
    (ties: highest request_id), with its parsed body."""
    p = with_parsed(responses).filter("usable")
    value = F.struct("request_id", "requested_at", F.col(PARSED).alias("parsed"))
    return p.groupBy("run_id", "Country").agg(F.max_by(value, _latest()).alias("_v")).select(
        "run_id", "Country", "_v.request_id", "_v.requested_at", F.col("_v.parsed").alias(PARSED)
    )


def chosen_cases(responses: DataFrame) -> DataFrame:
    """Per run and country, the case entries of the chosen reply (see
    :func:`chosen_responses`) as one array, without the rest of its body."""
    entries = label_entries(F.col(PARSED)["timeline"]["cases"])
    p = with_parsed(responses).filter("usable").select("run_id", "Country", "requested_at", "request_id", entries.alias("_cases"))
    return p.groupBy("run_id", "Country").agg(F.max_by("_cases", _latest()).alias("cases"))


def _long_entries(chosen: DataFrame) -> DataFrame:
    return chosen.select("run_id", "Country", F.explode("cases").alias("_e")).select(
        "run_id", "Country", "_e.date_label", F.col("_e.value").alias("cases")
    )


def chosen_entries(responses: DataFrame) -> DataFrame:
    """Long (run_id, Country, date_label, cases) rows of the chosen replies."""
    return _long_entries(chosen_cases(responses))


def timeline_label_gaps(responses: DataFrame) -> DataFrame:
    """Per run, the chosen replies that lack some of the run's labels."""
    entries = chosen_entries(responses)
    run_labels = entries.groupBy("run_id").agg(F.count_distinct("date_label").cast("int").alias("run_labels"))
    per_country = entries.groupBy("run_id", "Country").agg(F.count(F.lit(1)).cast("int").alias("_have"))
    return (
        per_country.join(run_labels, "run_id")
        .select("run_id", "Country", (F.col("run_labels") - F.col("_have")).alias("missing_labels"), "run_labels")
        .filter(F.col("missing_labels") > 0)
    )


def row_total(columns: Sequence[str]) -> Column:
    """Sum across columns where one NULL cell makes the total NULL; a flat
    ``aggregate`` over an array, so thousands of columns do not nest."""
    arr = F.array(*[F.col(f"`{c}`").cast("long") for c in columns])
    return F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + x)


def timeline_row_total(wide: DataFrame, labels: Sequence[str], name: str = "Total Cases") -> DataFrame:
    """Add the row total over the label columns (NULL if any cell is NULL)."""
    return wide.withColumn(name, row_total(labels))


def timeline_pivot(
    entries: DataFrame,
    labels: Sequence[str] | None = None,
    keys: Sequence[str] = ("Country",),
    date_format: str | None = None,
) -> DataFrame:
    """Wide table: ``keys``, one nullable count column per label, and
    ``Total Cases`` (NULL when any label is missing or NULL).

    Without ``labels`` they are the distinct labels of ``entries``, in text
    order, or calendar order when ``date_format`` is given (see
    :func:`label_order`; bounded by the days the service covers).
    """
    labels = list(labels) if labels is not None else label_order(entries, date_format)
    wide = entries.groupBy(*keys).pivot("date_label", labels).agg(F.first("cases"))
    return wide.select(*keys, *[F.col(f"`{c}`") for c in labels], row_total(labels).alias("Total Cases"))


def label_order(entries: DataFrame, date_format: str | None = "M/d/yy") -> list[str]:
    """Distinct labels of a long table, in calendar order when a format is
    given (unreadable labels last, by text) or in text order otherwise.

    Collects only the distinct labels, bounded by the calendar days the
    service reports, never by the number of rows.
    """
    distinct = entries.select("date_label").distinct()
    if date_format:
        distinct = distinct.orderBy(parse_label_date("date_label", date_format).asc_nulls_last(), "date_label")
    else:
        distinct = distinct.orderBy("date_label")
    return [r[0] for r in distinct.collect()]


def _spread(batches: Iterator[pa.RecordBatch], labels: list[str], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Put each reply's case entries into one column per label, some rows at a time."""
    columns = pa.array(labels, pa.string())
    for part in (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows)):
        run, country, cases, total = part.columns
        entries = cases.flatten()
        place = (
            pc.index_in(entries.field("date_label"), value_set=columns).to_numpy(zero_copy_only=False),
            np.repeat(np.arange(len(part)), pc.list_value_length(cases).to_numpy(zero_copy_only=False)),
        )
        counts, missing = np.zeros((len(labels), len(part)), np.int64), np.ones((len(labels), len(part)), bool)
        counts[place] = entries.field("value").fill_null(0).to_numpy(zero_copy_only=False)
        missing[place] = entries.field("value").is_null().to_numpy(zero_copy_only=False)
        wide = [pa.array(c, mask=m) for c, m in zip(counts, missing, strict=True)]
        yield pa.RecordBatch.from_arrays([run, country, *wide, total], names=["run_id", "Country", *labels, "Total Cases"])


def timeline_wide_by_run(responses: DataFrame, date_format: str | None = "M/d/yy") -> DataFrame:
    """Each run's chosen replies as a wide table: run_id, Country, one column
    per label (over all runs), ``Total Cases`` over the run's own labels
    (NULL when the reply lacks one of them or holds a NULL count).

    A reply is one row from the start, so its entries are spread over the
    columns where they are: no task gathers wide rows, and none are shuffled.
    """
    # Read three times below (labels, labels of each run, columns): materialised
    # once in the reliable checkpoint folder.  Runs x countries, never raw rows.
    checkpoint_root(responses.sparkSession)
    chosen = chosen_cases(responses).filter(F.col("Country").isNotNull()).checkpoint(eager=True)
    entries = _long_entries(chosen)
    labels = label_order(entries, date_format)
    run_labels = entries.groupBy("run_id").agg(F.count_distinct("date_label").alias("_run_labels"))
    total = F.aggregate("cases", F.lit(0).cast("long"), lambda acc, e: acc + e["value"])
    # One small row per run, so the replies stay where they are.
    replies = chosen.join(F.broadcast(run_labels), "run_id").select(
        "run_id", "Country", "cases", F.when(F.size("cases") == F.col("_run_labels"), total).alias("Total Cases")
    )
    kinds = [*replies.schema.fields[:2], *[T.StructField(c, T.LongType()) for c in labels], replies.schema["Total Cases"]]
    return replies.mapInArrow(partial(_spread, labels=labels), T.StructType(kinds))


def fetch_failures(responses: DataFrame) -> DataFrame:
    """Per run, countries asked for without a usable reply, with their number
    of attempts and the status and error of the last attempt."""
    p = with_parsed(responses)
    return (
        p.groupBy("run_id", "Country")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.col("usable").cast("int")).alias("_usable"),
            F.max_by(F.struct("status", "error"), _latest()).alias("_last"),
        )
        .filter(F.col("_usable") == 0)
        .select("run_id", "Country", "attempts", F.col("_last.status").alias("last_status"), F.col("_last.error").alias("last_error"))
    )


def timeline_observation_reconcile(current: DataFrame, curated: DataFrame) -> DataFrame:
    """Service counts against the observation file's curated country totals
    on the same days (countries matched by exact text)."""
    observed = curated.groupBy("country_region", F.col("observation_date").alias("date")).agg(
        F.sum("confirmed").alias("observed_confirmed")
    )
    joined = current.join(observed, (current["Country"] == observed["country_region"]) & (current["date"] == observed["date"]))
    return joined.select(
        current["Country"],
        current["date"],
        F.col("cases").alias("timeline_cases"),
        "observed_confirmed",
        (F.col("cases") - F.col("observed_confirmed")).alias("diff"),
    )


# The current-count table on storage: one row per country and day, with the
# reply it came from and the partition column ``month``.
CURRENT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("Country", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("cases", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("recovered", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("month", T.DateType()),
    ]
)


def merge_timeline_current(spark: SparkSession, responses_batch: DataFrame, table_path: str) -> None:
    """Merge a batch of recorded replies into the current-count table: per
    country and day the count of the latest usable reply wins."""
    rows = (
        _case_rows(responses_batch)
        .filter(F.col("cases").isNotNull() & F.col("date").isNotNull())
        .withColumn("month", F.trunc("date", "month"))
    )
    merge_latest(spark, rows, table_path, CURRENT_TABLE_SCHEMA, ("Country", "date"), _latest, "month")


def read_timeline_current(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(CURRENT_TABLE_SCHEMA).parquet(table_path).select(
        "Country", "date", "cases", "deaths", "recovered", "request_id"
    )
