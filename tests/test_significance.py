"""Chance of correlations under shifted signals, against a plain restatement."""

import math
import random

from pyspark.sql import functions as F

from tidemark.operators.aggregates import pearson
from tidemark.operators.significance import circular_shift_test
from tidemark.plans import news


def plain_correlation(pairs):
    xs, ys = zip(*pairs)
    if len(set(xs)) == 1 or len(set(ys)) == 1:
        return None
    mx, my = math.fsum(xs) / len(xs), math.fsum(ys) / len(ys)
    sxx, syy = sum((x - mx) ** 2 for x in xs), sum((y - my) ** 2 for y in ys)
    return sum((x - mx) * (y - my) for x, y in pairs) / math.sqrt(sxx * syy)


def test_shares_equal_a_plain_restatement(spark):
    """Signal and series are made up: one follows the signal, one is noise with gaps, one is short, one constant."""
    rng = random.Random(4)
    months = [m for m in range(100, 145) if m not in (110, 111)]
    signal = [(m, rng.random()) for m in months]
    series = {"follows": {m: 3 * v + 0.1 * rng.random() for m, v in signal},
              "noise": {m: rng.random() for m in months if m % 5}, "short": {m: rng.random() for m in months[:23]},
              "constant": dict.fromkeys(months, 0.1), "mostly constant": {m: float(m == 100) for m in months}}
    rows = [(name, m, dict(signal)[m], v) for name, values in series.items() for m, v in values.items()]
    links = (spark.createDataFrame(rows, "series_id string, month long, fear double, value double").groupBy("series_id")
             .agg(F.count("value").alias("month_count"), pearson(F.col("fear"), F.col("value")).alias("correlation"),
                  F.collect_list(F.struct("month", "value")).alias("pairs")))
    got = {r.series_id: r for r in circular_shift_test(links, signal).collect()}

    tested, chance = ["follows", "noise", "mostly constant"], {}
    for name in tested:
        chance[name] = [abs(plain_correlation([(signal[(i - k) % len(signal)][1], series[name][m])
                                               for i, m in enumerate(months) if m in series[name]]) or 0) for k in range(len(months))]
    for name in tested:
        pairs = [(dict(signal)[m], v) for m, v in sorted(series[name].items())]
        parts = [plain_correlation(pairs[:i] + pairs[i + 12:]) for i in range(len(pairs) - 11)]
        parts = [p for p in parts if p is not None]
        real = abs(got[name].correlation) - 1e-9
        want = (min(parts), max(parts), sum(c >= real for c in chance[name]) / len(months),
                sum(max(c) >= real for c in zip(*chance.values())) / len(months))
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got[name][3:], want)), name
    assert got["follows"].family_p_value == 1 / len(months)
    assert all(v is None for name in ("short", "constant") for v in got[name][3:])


def test_every_fear_link_is_judged(spark, root):
    links = {(r.source_table, r.series_id, r.lag_months): (r.month_count, r.correlation) for r in news.fear_lead_lag(spark, root).collect()}
    rows = news.fear_link_significance(spark, root).collect()
    assert len(rows) == len(links)
    for r in rows:
        count, correlation = links[r.source_table, r.series_id, r.lag_months]
        assert r.month_count == count and (r.correlation is None) == (correlation is None)
        if count < 24 or correlation is None:
            assert r.p_value is r.family_p_value is r.lowest is None
        else:
            assert 0 < r.p_value <= r.family_p_value <= 1 and -1 - 1e-9 <= r.lowest <= r.highest <= 1 + 1e-9
