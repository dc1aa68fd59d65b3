"""Small helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 256
ARROW = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary()}
ARROW |= {f"array<{name}>": pa.list_(kind) for name, kind in ARROW.items()}


def values(array: pa.Array) -> Iterator:
    """The Python values of an Arrow array, converted a few rows at a time."""
    for start in range(0, len(array), ROWS_AT_ONCE):
        yield from array.slice(start, ROWS_AT_ONCE).to_pylist()


def utf8(df: DataFrame, column: str) -> Column:
    """The UTF-8 bytes of a text column, NULL as no bytes."""
    return F.coalesce(df[column].cast("binary"), F.lit(b""))


def for_each(column: Column, function: Callable[[bytes], tuple], fields: dict[str, str]) -> Column:
    """A struct column with what `function` returns for each value, as the named and typed fields.

    It is called non-deterministic, or the optimiser repeats the work for every filter on it.
    """

    def batch(array: pa.Array) -> pa.Array:
        columns = list(zip(*map(function, values(array)), strict=True)) or [()] * len(fields)
        arrays = [pa.array(c, ARROW[kind]) for c, kind in zip(columns, fields.values(), strict=True)]
        return pa.StructArray.from_arrays(arrays, names=list(fields))

    kind = "struct<" + ", ".join(f"{name}: {kind}" for name, kind in fields.items()) + ">"
    return F.arrow_udf(batch, kind).asNondeterministic()(column)


def planes(values: np.ndarray) -> bytes:
    """The bytes of numbers, all first bytes first; high bytes that are mostly zero compress well so."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    """The numbers that `planes` took apart."""
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(kind).reshape(-1)
