"""Date and time parsing of the text columns.

Observation dates are ``MM/dd/yyyy``; ``last_update`` comes in three
layouts; timeline labels are ``M/d/yy`` with years in the 2000s.  Parsing is
strict: text that is not a real date in the layout becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBSERVATION_DATE_FORMAT = "MM/dd/yyyy"
LABEL_DATE_FORMAT = "M/d/yy"

# Layouts of last_update, as Spark datetime patterns, with the names used to
# report them.
LAST_UPDATE_LAYOUTS = (
    ("MM/dd/yyyy HH:mm", "MM/dd/yyyy HH:mm"),
    ("yyyy-MM-ddTHH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss"),
    ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm:ss"),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_observation_date(c: str | Column = "observation_date", fmt: str = OBSERVATION_DATE_FORMAT) -> Column:
    """Observation date text to DATE, NULL when it is not a real date."""
    return F.try_to_date(_col(c), fmt)


def _layout_candidate(c: Column) -> Column:
    """The one layout a text can fit, chosen from its shape.

    The layouts cannot fit the same text: ``/`` at position 3 versus ``-``
    at position 5, and ``T`` versus a space at position 11.  Choosing first
    means each text is parsed once, instead of failing (and raising inside
    the parser) for the layouts it cannot fit.
    """
    (us_name, _), (t_name, _), (space_name, _) = LAST_UPDATE_LAYOUTS
    return F.when(F.substring(c, 5, 1) == "-", F.when(F.substring(c, 11, 1) == "T", F.lit(t_name)).otherwise(F.lit(space_name))).otherwise(
        F.lit(us_name)
    )


def _parse_by_layout(c: Column) -> Column:
    layout = _layout_candidate(c)
    expr = None
    for name, pattern in LAST_UPDATE_LAYOUTS:
        parsed = F.try_to_timestamp(c, F.lit(pattern))
        expr = F.when(layout == name, parsed) if expr is None else expr.when(layout == name, parsed)
    return expr


def parse_last_update(c: str | Column = "last_update") -> Column:
    """last_update text to TIMESTAMP in whichever layout fits, else NULL."""
    return _parse_by_layout(_col(c))


def last_update_layout(c: str | Column = "last_update") -> Column:
    """Name of the layout the whole text fits, 'null' for NULL, else 'other'."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(_parse_by_layout(c).isNotNull(), _layout_candidate(c))
        .otherwise(F.lit("other"))
    )


def parse_label_date(c: str | Column = "date_label", fmt: str = LABEL_DATE_FORMAT) -> Column:
    """Timeline label text (M/d/yy, years 20xx) to DATE, NULL if not a date."""
    return F.try_to_date(_col(c), fmt)
