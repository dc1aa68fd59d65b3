"""Command-line entry point for the batch jobs.

    python -m caseload report  --tables DIR --out DIR [--csv FILE]
    python -m caseload ingest  --tables DIR --out DIR
    python -m caseload curate  --tables DIR --table PATH
    python -m caseload export  --tables DIR --out PATH [--replies DIR] [--base-url URL] [--days N]

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are set the usual way (spark-submit
options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="caseload", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="job", required=True)
    report = sub.add_parser("report", help="write the five report tables as CSV")
    report.add_argument("--tables", required=True, help="folder holding continent_map (and observations)")
    report.add_argument("--out", required=True)
    report.add_argument("--csv", help="read the observations from this CSV file or folder instead")
    report.add_argument("--threshold", type=float, default=100000)
    ingest = sub.add_parser("ingest", help="write cleaned, quarantine and row-count tables")
    ingest.add_argument("--tables", required=True)
    ingest.add_argument("--out", required=True)
    curate = sub.add_parser("curate", help="merge the observations into a curated table")
    curate.add_argument("--tables", required=True)
    curate.add_argument("--table", required=True)
    export = sub.add_parser("export", help="fetch timelines and write the wide CSV")
    export.add_argument("--tables", required=True, help="folder holding request_countries")
    export.add_argument("--out", required=True)
    export.add_argument("--replies", help="folder of recorded replies instead of the service")
    export.add_argument("--base-url", default=None)
    export.add_argument("--days", type=int, default=100)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"caseload-{args.job}").getOrCreate()
    from caseload.operators import cleaning, curation
    from caseload.plans import ingest
    from caseload.plans.export import timeline_export
    from caseload.plans.report import publish_report
    from caseload.schemas import OBSERVATIONS
    from caseload.sources import tables
    from caseload.sources.csv import csv_scan
    from caseload.sources.fetch import FolderTransport

    if args.job == "report":
        if args.csv:
            raw = cleaning.cast_measures(csv_scan(spark, args.csv, OBSERVATIONS))
        else:
            raw = tables.observations(spark, args.tables)
        result = publish_report(spark, raw, tables.continent_map(spark, args.tables), args.out, threshold=args.threshold)
        summary = {r.output: r.rows for r in result.collect()}
    elif args.job == "ingest":
        summary = ingest.ingest_observations(spark, tables.observations(spark, args.tables), args.out)
    elif args.job == "curate":
        curation.merge_curated(spark, cleaning.clean_observations(tables.observations(spark, args.tables)), args.table)
        summary = {"rows": curation.read_curated(spark, args.table).count()}
    else:
        kwargs = {"days": args.days}
        if args.base_url:
            kwargs["base_url"] = args.base_url
        transport = FolderTransport(args.replies) if args.replies else None
        wide = timeline_export(spark, tables.request_countries(spark, args.tables), args.out, transport, **kwargs)
        summary = {"countries": wide.count(), "columns": len(wide.columns)}
    print(json.dumps(summary, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
