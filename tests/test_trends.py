"""Straight stretches of series against trying every set of cuts; the series are made up for the tests."""

from datetime import date
from itertools import combinations

import numpy as np
import pytest

from tidemark.operators.timeseries import cut_lines, trend_segments
from tidemark.plans import news


def left_over(x, y):
    return float(((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum())


def every_cut(x, y, least):
    whole, options = left_over(x, y), []
    for k in range(len(x) // least):
        for cuts in combinations(range(least, len(x) - least + 1), k):
            edges = (0, *cuts, len(x))
            if min(np.diff(edges)) >= least:
                options.append((sum(left_over(x[a:b], y[a:b]) for a, b in zip(edges, edges[1:])) + 0.1 * whole * k, k, cuts))
    return min(options)[2]


@pytest.mark.parametrize("seed", range(12))
def test_cuts_equal_the_best_of_all(seed):
    rng = np.random.default_rng(seed)
    x = np.sort(rng.choice(60, 24, replace=False))
    y = rng.normal(size=24) + np.where(x > 30, 6.0, 0.0) * (seed % 3) + 0.2 * x * (seed % 2)
    found = cut_lines(x, y, least=5)
    assert tuple(a for a, *_ in found[1:]) == every_cut(x, y, 5)
    assert [a for a, *_ in cut_lines(x, 1e6 * y - 3e7, least=5)] == [a for a, *_ in found]
    for a, b, level, slope in found:
        assert np.allclose(np.polyfit(x[a:b] - x[a], y[a:b], 1), (slope, level))


def test_short_exact_and_broken_series(spark):
    month = lambda i: date(2020 + i // 12, i % 12 + 1, 1)
    rows = [("short", month(i), 1.0 * i) for i in range(11)] + [("exact", month(i), 0.1 * i + 7) for i in range(40) if i != 5]
    rows += [("flat", month(i), 3.3) for i in range(30)] + [("step", month(i), 100.0 * (i >= 20) + i % 2) for i in range(40)]
    rows += [("step", month(50), None)]
    found = {}
    for r in trend_segments(spark.createDataFrame(rows, "series_id string, month date, value double"), ["series_id"]).collect():
        found.setdefault(r.series_id, []).append(r)
    assert set(found) == {"exact", "flat", "step"} and len(found["exact"]) == len(found["flat"]) == 1
    assert found["exact"][0].month_count == 39 and found["exact"][0].monthly_change == pytest.approx(0.1)
    assert [(r.segment, r.first_month, r.last_month) for r in found["step"]] == [(1, month(0), month(19)), (2, month(20), month(39))]


def test_every_long_series_is_covered(spark, root):
    found = news.trend_breaks(spark, root).toPandas()
    assert found.month_count.min() >= 12 and (found.series_id == "fear_share_pct").any()
    assert (found.groupby(["source_table", "series_id"]).segment.max() == found.groupby(["source_table", "series_id"]).size()).all()
