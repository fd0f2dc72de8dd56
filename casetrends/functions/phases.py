"""Growth phases: a curve cut into stretches that are straight on a log scale."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
from pyspark.sql.functions import udtf

from casetrends import schemas


def cut_into_phases(x: np.ndarray, y: np.ndarray, penalty: float, least: int) -> list[tuple[int, int, float]]:
    """The cheapest cut as (start, end, slope), ends not included.

    A phase costs the squared residuals of its least-squares line plus ``penalty``.  The best cut of
    the first k points follows from the best cuts of fewer, as sums over any stretch are differences
    of running sums.
    """
    x, y = x - x.mean(), y - y.mean()
    sums = np.vstack([np.zeros(6), np.cumsum(np.column_stack([np.ones_like(x), x, y, x * x, x * y, y * y]), axis=0)])

    def lines(starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        n, sx, sy, sxx, sxy, syy = (sums[end] - sums[starts]).T
        slopes = (sxy - sx * sy / n) / (sxx - sx * sx / n)
        return slopes, np.maximum(syy - sy * sy / n - slopes * (sxy - sx * sy / n), 0)

    cost, start = np.full(len(x) + 1, np.inf), np.zeros(len(x) + 1, int)
    cost[0] = 0
    for end in range(least, len(x) + 1):
        starts = np.arange(0, end - least + 1)
        total = cost[starts] + lines(starts, end)[1] + penalty
        start[end] = starts[total.argmin()]
        cost[end] = total.min()
    phases, end = [], len(x)
    while end:
        begin = int(start[end])
        phases.append((begin, end, float(lines(np.array([begin]), end)[0][0])))
        end = begin
    return phases[::-1]


@udtf(returnType=schemas.GROWTH_PHASE)
class GrowthPhases:
    """Table function over the weeks of one state, in order: (state, week_start, daily average, penalty, least weeks)."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []

    def eval(self, row) -> None:
        self.rows.append(tuple(row))

    def terminate(self) -> Iterator[tuple[str, int, dt.date, dt.date, int, float]]:
        if not self.rows:
            return
        state, _, _, penalty, least = self.rows[0]
        if len(self.rows) < least:
            return
        weeks = [r[1] for r in self.rows]
        x = np.array([(w - weeks[0]).days / 7 for w in weeks])
        y = np.log1p(np.maximum([r[2] for r in self.rows], 0))
        for phase, (begin, end, growth) in enumerate(cut_into_phases(x, y, penalty, least), 1):
            yield state, phase, weeks[begin], weeks[end - 1], end - begin, growth
