"""DataFrame operators.  Each takes and returns Spark DataFrames (or a
Column) and composes with ``DataFrame.transform``."""
