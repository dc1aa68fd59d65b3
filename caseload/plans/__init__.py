"""End-to-end jobs.  Each query function takes ``(spark, tables_dir)``,
reads the input tables it needs from that folder and returns a DataFrame.
Where a query's result can be stated in SQL, the module holds that SQL as a
constant (``<QUERY>_SQL``) for DuckDB over the same tables; the test suite
compares the two."""
