"""The timeline export job: fetch, widen, total and write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import timeline
from caseload.session import checkpoint_root
from caseload.sources.csv import csv_sink
from caseload.sources.fetch import Transport, timeline_fetch


def timeline_export(
    spark: SparkSession,
    countries: DataFrame,
    out_path: str,
    transport: Transport | None = None,
    base_url: str = timeline.DEFAULT_BASE_URL,
    days: int = 100,
    run_id: int = 0,
    date_format: str | None = None,
) -> DataFrame:
    """Fetch the listed countries' timelines and write them as one wide CSV:
    ``Country``, one column per date label, ``Total Cases``.

    Label columns are in text order (the order a plain sort of the labels
    gives, so ``1/10/21`` precedes ``1/2/21``); pass ``date_format`` (for
    example ``"M/d/yy"``) for calendar order.

    Replies are fetched once and checkpointed to the session's reliable
    checkpoint folder before any further action, so label discovery and the
    write do not call the service again.  Countries without a usable reply
    are left out; with none at all the table has no rows.  Returns the
    written table.
    """
    checkpoint_root(spark)
    urls = timeline.request_urls(countries, base_url, days)
    responses = timeline_fetch(urls, transport, run_id=run_id).checkpoint(eager=True)
    wide = timeline.timeline_wide_by_run(responses, date_format).drop("run_id")
    csv_sink(wide, out_path, single_file=True)
    return wide
