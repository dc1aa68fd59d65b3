"""Text helpers: Unicode folding of names and request URL building."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form (Spark has no built-in normaliser).

    Vectorised over Arrow batches.  Callers apply it to distinct values after
    an aggregation, so it runs once per distinct text, not once per row.
    """
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


@F.pandas_udf(T.StringType())
def _fold(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def fold_text(c: str | Column) -> Column:
    """NFC form, trimmed of surrounding white space, in lower case.

    Vectorised Python over Arrow batches; apply it to distinct texts.
    """
    return _fold(F.col(c) if isinstance(c, str) else c)


def percent_encode(c: str | Column) -> Column:
    """RFC 3986 percent-encoding of UTF-8 text.

    Only A-Z, a-z, 0-9, '-', '.', '_' and '~' stay as they are; hex digits
    are upper case.  Spark's ``url_encode`` is form encoding, so its '+' for
    a space, its literal '*' and its encoded '~' are corrected afterwards
    (a literal '+' in the input is already '%2B' at that point).
    """
    c = F.col(c) if isinstance(c, str) else c
    enc = F.url_encode(c)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def request_url(country: str | Column, base_url: str, days: int = 100) -> Column:
    """``<base>/<percent-encoded country>?lastdays=<days>``."""
    return F.concat(
        F.lit(base_url.rstrip("/") + "/"),
        percent_encode(country),
        F.lit(f"?lastdays={int(days)}"),
    )
