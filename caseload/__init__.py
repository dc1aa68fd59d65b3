"""caseload: epidemic case-count analytics on Apache Spark.

The package turns raw cumulative case reports and per-country timeline
replies into cleaned tables, country and continent summaries, rankings,
curated daily series and streaming views.  Every step is a plain function
over Spark DataFrames, so steps compose with ``DataFrame.transform`` and run
unchanged from a laptop session to a large cluster.

Sub-packages:

* ``caseload.functions`` - column expressions (rates, categories, date
  parsing, JSON extraction, URL building).
* ``caseload.operators`` - DataFrame -> DataFrame operators (cleaning,
  summaries, rankings, curation, series, timeline parsing, quality audits,
  approximate statistics, models).
* ``caseload.sources`` - fixed-schema table readers, CSV sources and sinks,
  the parallel timeline fetcher.
* ``caseload.plans`` - end-to-end jobs, one function per named query taking
  ``(spark, tables_dir)``.
* ``caseload.streaming`` - Structured Streaming versions of the ingest and
  running-total jobs.
"""

__version__ = "0.1.0"
