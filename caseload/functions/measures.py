"""Measure checks and report metrics as Spark column expressions.

All of them are built-in expressions, so they stay inside whole-stage code
generation.  Divisions use ``try_divide`` so that a zero divisor yields NULL
instead of failing under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.schemas import MEASURES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: str | Column) -> Column:
    """True when a numeric value is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_complete(measures: Sequence[str] = MEASURES) -> Column:
    """True when every measure of the row is present (the cleaning rule)."""
    cond = F.lit(True)
    for m in measures:
        cond = cond & is_present(m)
    return cond


def missing_measures(measures: Sequence[str] = MEASURES) -> Column:
    """Comma-joined names of the measures that are NULL or NaN, in order."""
    return F.concat_ws(
        ",", *[F.when(~is_present(m), F.lit(m)) for m in measures]
    )


def country_key(c: str | Column = "country_region") -> Column:
    """The grouping key of a country: the text as written, empty text as NULL."""
    return F.nullif(_col(c), F.lit(""))


def recovery_rate(recovered: str | Column, confirmed: str | Column, scale: float = 100) -> Column:
    """recovered / confirmed * scale; NULL when confirmed is 0."""
    return F.try_divide(_col(recovered), _col(confirmed)) * F.lit(scale)


def mortality_rate(deaths: str | Column, confirmed: str | Column, scale: float = 100) -> Column:
    """deaths / confirmed * scale; NULL when confirmed is 0."""
    return F.try_divide(_col(deaths), _col(confirmed)) * F.lit(scale)


def mortality_category(rate_pct: str | Column, low: float = 1, high: float = 5) -> Column:
    """'High' above ``high`` percent, 'Moderate' from ``low`` to ``high``
    inclusive, otherwise 'Low' (a NULL rate is 'Low')."""
    r = _col(rate_pct)
    return (
        F.when(r > F.lit(high), F.lit("High"))
        .when((r >= F.lit(low)) & (r <= F.lit(high)), F.lit("Moderate"))
        .otherwise(F.lit("Low"))
    )


def active_cases(
    confirmed: str | Column = "confirmed",
    deaths: str | Column = "deaths",
    recovered: str | Column = "recovered",
) -> Column:
    """confirmed - deaths - recovered; may be negative."""
    return _col(confirmed) - _col(deaths) - _col(recovered)


def scale_units(value: str | Column, unit: float) -> Column:
    """True division by a reporting unit (10,000 or 100,000 = one lakh)."""
    return _col(value) / F.lit(float(unit))
