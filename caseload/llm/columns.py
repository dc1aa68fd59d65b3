"""Names of helper columns."""

from pyspark.sql import DataFrame


def free_name(docs: DataFrame, name: str) -> str:
    """A name for a helper column that no column of the documents has."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
