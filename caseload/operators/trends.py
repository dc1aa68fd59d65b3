"""Trends in the case curves: counts without drops, phases of growth, and countries that run ahead of others.

A series holds at most one row per day, so the functions that Spark runs per province or country see a few
thousand rows, however many reports there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHASE_COST, LEAST_WEEKS, TIE = 10.0, 4, 1e-6
MAX_LEAD, LEAST_DAYS = 42, 180


def never_falling(values: np.ndarray) -> np.ndarray:
    """The sequence that never falls and has the least sum of squared differences from `values`.

    Neighbours that fall are pooled to their mean until no mean is below the one before.
    """
    sums, sizes = [], []
    for value in values.tolist():
        total, size = value, 1
        while sums and sums[-1] * size > total * sizes[-1]:
            total, size = total + sums.pop(), size + sizes.pop()
        sums.append(total)
        sizes.append(size)
    return np.repeat(np.array(sums) / np.array(sizes, float), sizes)


def _repaired(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("date", ignore_index=True)
    repaired = never_falling(rows["confirmed"].to_numpy())
    new = np.diff(repaired, prepend=np.nan)
    return rows.assign(repaired=repaired, new_confirmed=np.where(new < 1e-7, 0.0, new))


def repaired_series(curated: DataFrame) -> DataFrame:
    """Every curated count beside the nearest series of its province that never falls, and that one's daily growth."""
    rows = curated.select("country_region", "province_state", F.col("observation_date").alias("date"), "confirmed")
    schema = "country_region string, province_state string, date date, confirmed double, repaired double, new_confirmed double"
    found = rows.groupBy("country_region", "province_state").applyInPandas(_repaired, schema)
    return found.withColumn("new_confirmed", F.nanvl("new_confirmed", F.lit(None)))


def _line_errors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every start and end (exclusive): the squared residuals of the least-squares line, and its slope."""
    size = len(values)
    x = np.arange(size) - size / 2
    values = values - values.mean()
    sums = [np.append(0, np.cumsum(v)) for v in (np.ones(size), x, x * x, values, x * values, values * values)]
    n, sx, sxx, sy, sxy, syy = (s[None, :] - s[:, None] for s in sums)
    n = np.maximum(n, 1)
    spread, shared = sxx - sx * sx / n, sxy - sx * sy / n
    slope = np.divide(shared, spread, out=np.zeros_like(shared), where=spread > 1e-9)
    return np.maximum(syy - sy * sy / n - slope * shared, 0), slope


def split_phases(values: np.ndarray, cost: float, least: int) -> list[tuple[int, int, float]]:
    """The split into stretches (start, end, slope) of at least `least` values with the least errors and costs.

    Of splits that are equal up to TIE, the one with fewer stretches wins, then the one whose stretches start earlier.
    """
    size = len(values)
    errors, slopes = _line_errors(values)
    starts, ends = np.indices(errors.shape)
    errors = np.where(ends - starts >= least, errors + cost, np.inf)
    # rest[k][i]: the least total from value i on with k stretches.
    rest = [np.where(np.arange(size + 1) == size, 0.0, np.inf)]
    for _ in range(size // least):
        rest.append((errors + rest[-1]).min(axis=1))
    limit = min(r[0] for r in rest[1:]) + TIE
    count = next(k for k, r in enumerate(rest) if k and r[0] <= limit)
    found, at, spent = [], 0, 0.0
    for left in range(count - 1, -1, -1):
        end = int(np.argmax(spent + errors[at] + rest[left] <= limit))
        found.append((at, end, float(slopes[at, end])))
        at, spent = end, spent + errors[at, end]
    return found


def _phases(rows: pd.DataFrame, cost: float, least: int) -> pd.DataFrame:
    weeks = pd.to_datetime(rows["week"])
    place = ((weeks - weeks.min()).dt.days // 7).to_numpy()
    new = np.zeros(place.max() + 1)
    new[place] = rows["new_confirmed"].to_numpy()
    found = split_phases(np.log1p(new), cost, least) if len(new) >= least else []
    day = [weeks.min() + pd.Timedelta(weeks=week) for week in range(len(new))]
    columns = ["country_region", "phase", "first_week", "last_week", "growth", "new_confirmed"]
    return pd.DataFrame([
        (rows["country_region"].iloc[0], number, day[start].date(), day[end - 1].date(), float(np.exp(slope)), new[start:end].sum())
        for number, (start, end, slope) in enumerate(found, 1)
    ], columns=columns)


def growth_phases(repaired: DataFrame, cost: float = PHASE_COST, least: int = LEAST_WEEKS) -> DataFrame:
    """The phases of steady growth or decline of each country, from the logarithm of its weekly new cases.

    A phase lasts `least` weeks or more, and each costs `cost` beside its squared distance from a straight line.
    `growth` is the factor from one week to the next.
    """
    week = F.date_trunc("week", "date").cast("date").alias("week")
    weekly = repaired.groupBy("country_region", week).agg(F.coalesce(F.sum("new_confirmed"), F.lit(0.0)).alias("new_confirmed"))
    schema = "country_region string, phase int, first_week date, last_week date, growth double, new_confirmed double"
    return weekly.groupBy("country_region").applyInPandas(partial(_phases, cost=cost, least=least), schema)


class Curves:
    """The curves of all countries on a common calendar, to compare others with."""

    def __init__(self, names: list[str], first: list[int], values: list[np.ndarray]):
        self.names, self.first = names, np.array(first)
        self.last = self.first + [len(v) - 1 for v in values]
        self.start, size = self.first.min(), self.last.max() - self.first.min() + 1
        self.values = np.zeros((len(names), size))
        for row, begin, own in zip(self.values, self.first - self.start, values, strict=True):
            row[begin : begin + len(own)] = own
        # Scaled and centred, so that sums lose few digits; outside of its days a curve is 0.
        self.centred = np.zeros_like(self.values)
        for row, centred, begin, own in zip(self.values, self.centred, self.first - self.start, values, strict=True):
            part = slice(begin, begin + len(own))
            centred[part] = (row[part] - own.mean()) / (own.std() or 1.0)
        zero = np.zeros((len(names), 1))
        self.sums, self.squares, self.changes = (
            np.hstack([zero, np.cumsum(v, axis=1)])
            for v in (self.centred, self.centred**2, np.abs(np.diff(self.values, axis=1, prepend=np.nan)) > 1e-7)
        )

    def _best(self, own: int, max_lead: int, least_days: int) -> tuple[str, int, float, int] | None:
        """The leader, the lead in days, the correlation and the days compared."""
        found = []
        others = np.flatnonzero(np.arange(len(self.names)) != own)
        for lead in range(1, max_lead + 1):
            low = np.maximum(self.first[own], self.first[others] + lead) - self.start
            high = np.minimum(self.last[own], self.last[others] + lead) - self.start + 1
            enough = high - low >= least_days
            who, a, b = others[enough], low[enough], high[enough]
            moving = (self.changes[own, b] - self.changes[own, a + 1] > 0) & (self.changes[who, b - lead] - self.changes[who, a + 1 - lead] > 0)
            who, a, b = who[moving], a[moving], b[moving]
            n = b - a
            shared = self.centred[who, : self.centred.shape[1] - lead] @ self.centred[own, lead:]
            y, yy = (s[own, b] - s[own, a] for s in (self.sums, self.squares))
            x, xx = (s[who, b - lead] - s[who, a - lead] for s in (self.sums, self.squares))
            spread = np.minimum(xx - x * x / n, yy - y * y / n)
            both = np.sqrt(np.maximum((xx - x * x / n) * (yy - y * y / n), 1e-30))
            # Where a curve hardly moves, the running sums can't tell.
            rough = np.where(spread > 1e-6, (shared - x * y / n) / both, np.inf)
            found += zip(rough.tolist(), who.tolist(), [lead] * len(n), a.tolist(), b.tolist(), strict=True)
        if not found:
            return None
        # The best ones are computed again without the rounding of running sums.
        near = max((f[0] for f in found if f[0] < np.inf), default=0.0) - 1e-4
        exact = []
        for rough, who, lead, a, b in found:
            if rough >= near:
                x, y = self.values[who, a - lead : b - lead], self.values[own, a:b]
                x, y = x - x.mean(), y - y.mean()
                sure = float(x @ y / np.sqrt((x @ x) * (y @ y)))
                exact.append((-round(sure, 9), lead, self.names[who], sure, b - a))
        _, lead, leader, sure, days = min(exact)
        return leader, lead, sure, days

    def compare(self, batches: Iterator[pd.DataFrame], max_lead: int, least_days: int) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(name, self._best(self.names.index(name), max_lead, least_days)) for name in batch["country_region"]]
            rows = [(name, *best) for name, best in found if best]
            yield pd.DataFrame(rows, columns=["country_region", "leader", "lead_days", "correlation", "days"])


def leading_countries(repaired: DataFrame, known: DataFrame, max_lead: int = MAX_LEAD, least_days: int = LEAST_DAYS) -> DataFrame:
    """For each country of the list `known` the one whose curve, some days earlier, is most like its own.

    Curves are new cases over seven days. The list bounds the number of curves, so every task can hold all of them.
    """
    own = repaired.join(known.select("country_region").distinct(), "country_region", "left_semi")
    daily = own.groupBy("country_region", "date").agg(F.coalesce(F.sum("new_confirmed"), F.lit(0.0)).alias("new"))
    series = daily.groupBy("country_region").agg(F.array_sort(F.collect_list(F.struct(F.unix_date("date").alias("day"), "new"))).alias("days"))
    names, first, values = [], [], []
    for name, days in series.orderBy("country_region").toLocalIterator():
        new = np.zeros(days[-1]["day"] - days[0]["day"] + 1)
        for day in days:
            new[day["day"] - days[0]["day"]] = day["new"]
        names.append(name)
        first.append(days[0]["day"])
        values.append(np.convolve(new, np.ones(7))[: len(new)])
    schema = "country_region string, leader string, lead_days int, correlation double, days int"
    countries = repaired.sparkSession.createDataFrame([(name,) for name in names], "country_region string")
    if not names:
        return repaired.sparkSession.createDataFrame([], schema)
    compare = partial(Curves(names, first, values).compare, max_lead=max_lead, least_days=least_days)
    return countries.repartition("country_region").mapInPandas(compare, schema)
