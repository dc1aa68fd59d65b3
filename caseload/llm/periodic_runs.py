"""Finds passages that say the same words over and over, and cuts them down to one saying.

A run is a stretch of words with a period: each word equals the one a period earlier. Where a run of period p is
long enough, some multiple of p lies in its first period, and from there on the text agrees with itself p words
later. So it is enough to ask at the points of a harmonic grid, the multiples of each period, how far the text
agrees with itself in both directions.

These common extensions come from a difference cover: of seven neighbouring suffixes only three are sorted, but
any two places reach sorted suffixes after the same few words. What those have in common is a minimum over
neighbours in suffix order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from caseload.llm import arrow

#: Any difference modulo STEP lies between two members of COVER.
STEP, COVER = 7, (1, 2, 4)
#: How many words it takes from two places, by their remainders, to reach sorted suffixes at once.
WAY = np.array([[next(d for d in range(STEP) if {(a + d) % STEP, (b + d) % STEP} <= {*COVER}) for b in range(STEP)] for a in range(STEP)])
#: A run has at least so many words, and says its period at least so many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Grid points that are looked at in one go.
POINTS = 1 << 20


class CommonExtensions:
    """Tells how many words are equal from two places of a text on."""

    def __init__(self, words: np.ndarray):
        size = len(words)
        self.words = np.append(words, np.full(2 * STEP, -1))
        places = np.flatnonzero(np.isin(np.arange(size + 1) % STEP, COVER))
        # Ranks by the next STEP words, then by twice as many each time, until all differ. Places behind the end have -1.
        levels = [self._ranks(places, size, [self.words[places + k] for k in range(STEP)])]
        width = STEP
        while levels[-1].max() < len(places) - 1:
            ranks = levels[-1]
            levels.append(self._ranks(places, size, [ranks[places], ranks[np.minimum(places + width, size + STEP)]]))
            width *= 2
        self.ranks = levels[-1]
        order = np.empty(len(places), np.int64)
        order[self.ranks[places]] = places
        left, right = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(left), np.int64)
        for ranks in levels[-2::-1]:
            width //= 2
            more = width * (ranks[left] == ranks[right])
            shared, left, right = shared + more, np.minimum(left + more, size + STEP), np.minimum(right + more, size + STEP)
        alike = np.ones(len(left), bool)
        for k in range(STEP):
            alike &= self.words[left + k] == self.words[right + k]
            shared += alike
        self.minima = [shared]
        while (step := 1 << len(self.minima) - 1) * 2 <= len(shared):
            self.minima.append(np.minimum(self.minima[-1][:-step], self.minima[-1][step:]))

    @staticmethod
    def _ranks(places: np.ndarray, size: int, keys: list[np.ndarray]) -> np.ndarray:
        """The rank of each of the places by its keys, at the place's own index; equal keys share a rank."""
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(places), np.int64)
        for key in keys:
            new[1:] |= np.diff(key[order]) != 0
        ranks = np.full(size + STEP + 1, -1)
        ranks[places[order]] = np.cumsum(new)
        return ranks

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of equal words from each place in `left` and the other one in `right` on."""
        way = WAY[left % STEP, right % STEP]
        found, alike = np.zeros(len(left), np.int64), np.ones(len(left), bool)
        for k in range(STEP - 1):
            walking = alike & (k < way)
            alike &= ~walking | (self.words[left + k] == self.words[right + k])
            found += walking & alike
        low, high = np.sort([self.ranks[(left + way)[alike]], self.ranks[(right + way)[alike]]], axis=0)
        level = np.frexp(high - low)[1] - 1
        shared = np.empty(len(low), np.int64)
        for number in np.unique(level):
            at, minima = level == number, self.minima[number]
            shared[at] = np.minimum(minima[low[at]], minima[high[at] - (1 << number)])
        found[alike] += shared
        return found


def _grid(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places and periods of the grid from which a run may go on for two more periods."""
    size, first = len(words), 1
    while first <= size // LEAST_TIMES:
        periods = np.arange(first, min(size // LEAST_TIMES, first + max(POINTS * first // size, 1)) + 1)
        points = (size - 3 * periods - 1) // periods + 1
        period = np.repeat(periods, points)
        place = (np.arange(len(period)) - np.repeat(np.cumsum(points) - points, points)) * period
        # In a run, the first of these places is followed by two more periods; few others pass the first comparison.
        for periods_on, more in ((0, 0), (1, 0), (2, 0), (0, 1)):
            start = place + periods_on * period + more
            alike = words[start] == words[start + period]
            place, period = place[alike], period[alike]
        yield place, period
        first = int(periods[-1]) + 1


def runs_of(words: np.ndarray) -> np.ndarray:
    """The start, length and smallest period of every run, by start and period; `words` are numbers from 0 on."""
    size, found, ahead, back = len(words), [np.zeros((0, 3), np.int64)], None, None
    for place, period in _grid(words):
        if not len(place):
            continue
        if ahead is None:
            ahead, back = CommonExtensions(words), CommonExtensions(words[::-1])
        start = place - back(size - place - period, size - place)
        length = place + period + ahead(place, place + period) - start
        long = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
        found.append(np.unique(np.stack([start, length, period], axis=1)[long], axis=0))
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    # The same stretch also has the multiples of its period.
    runs = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(text: bytes) -> tuple[int, list[int], list[int], list[int], int | None, str]:
    """The number of words, the runs, the number of the strongest one, and the text with each run said once."""
    words = text.split()
    numbers = defaultdict(count().__next__)
    runs = runs_of(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    if not len(runs):
        return len(words), [], [], [], None, b" ".join(words).decode()
    starts, lengths, periods = runs.T.tolist()
    strongest = max(range(len(runs)), key=lambda k: (Fraction(lengths[k], periods[k]), -k))
    borders = np.zeros(len(words) + 1, np.int64)
    np.add.at(borders, runs[:, 0] + runs[:, 2], 1)
    np.add.at(borders, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(borders[:-1]) == 0).tolist()
    return len(words), starts, lengths, periods, strongest, b" ".join(map(words.__getitem__, kept)).decode()


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs") -> DataFrame:
    """Every row of `docs` with a struct column `runs`: n_words, starts, lengths, periods, strongest and collapsed.

    Words are runs of anything but ASCII white space, numbered from 0. The lists hold every run of at least six
    words that says its period four times or more, by start and then period. `strongest` is the index of the one
    with the most sayings, the first of equal ones, or NULL. `collapsed` is the text with single spaces and without
    the words that lie in a run behind its first period. NULL and empty texts have no runs and collapse to empty
    text. Repeated rows all stay, and a column of the name `runs` is replaced.
    """
    lists = dict.fromkeys(("starts", "lengths", "periods"), "array<bigint>")
    fields = {"n_words": "bigint", **lists, "strongest": "bigint", "collapsed": "string"}
    return docs.withColumn(runs, arrow.for_each(arrow.utf8(docs, text), _collapsed, fields))
