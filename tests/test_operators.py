"""Operator edge cases on small frames built in the test."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tidemark.operators.aggregates import crosstab_counts, pearson, weighted_share_rollup
from tidemark.operators.timeseries import detect_spikes, lag_change, monthly_returns
from tidemark.plans.marts import primary_outcomes
from tidemark.sources.payloads import float_text

D = dt.date


def test_one_day_month_returns_zero(spark):
    df = spark.createDataFrame([("A", D(2024, 1, 5), 10.0), ("A", D(2024, 2, 1), 5.0),
                                ("A", D(2024, 2, 1), 7.0), ("A", D(2024, 2, 20), 14.0)],
                               "ticker string, observation_date date, close_val double")
    rows = {r.month: r for r in monthly_returns(df).collect()}
    assert rows[D(2024, 1, 1)].monthly_return_pct == 0.0
    feb = rows[D(2024, 2, 1)]
    assert (feb.start_close, feb.close_val, feb.monthly_return_pct) == (7.0, 14.0, 100.0)


def test_primary_outcome_prefers_yes_then_likeliest(spark):
    df = spark.createDataFrame([
        ("m1", D(2024, 1, 1), "No", 0.9), ("m1", D(2024, 1, 1), "YES", 0.1),
        ("m2", D(2024, 1, 1), "B", 0.5), ("m2", D(2024, 1, 1), "A", 0.5), ("m2", D(2024, 1, 1), "C", 0.2)],
        "market_id string, snapshot_date date, outcome string, probability double")
    df = df.withColumn("question", F.lit("q")).withColumn("volume", F.lit(1.0)) \
        .withColumn("liquidity", F.lit(1.0))
    picked = {r.market_id: r.outcome for r in primary_outcomes(df).collect()}
    assert picked == {"m1": "YES", "m2": "A"}


def test_lag_counts_rows_not_months(spark):
    months = [D(2023, m, 1) for m in range(1, 13)] + [D(2024, 2, 1)]
    df = spark.createDataFrame([(m, float(i + 1)) for i, m in enumerate(months)], "month date, v double")
    out = {r.month: r.yoy for r in lag_change(df, "v", "yoy", 12).collect()}
    assert out[D(2024, 2, 1)] == pytest.approx((13 / 1 - 1) * 100)
    assert out[D(2023, 12, 1)] is None


def test_spike_baseline_needs_four_rows_and_twenty_headlines(spark):
    shares = [10.0, 10.0, 10.0, 10.0, 10.0, 50.0, 11.0, 12.0, 10.0, 11.0, 12.0, 11.0, 40.0]
    counts = [30] * 5 + [19] + [30] * 6 + [20]
    rows = [(D(2024, 1, 1) + dt.timedelta(days=31 * i), s, c) for i, (s, c) in enumerate(zip(shares, counts))]
    df = spark.createDataFrame(rows, "month date, share double, n long")
    out = sorted(detect_spikes(df, "share", "n").collect(), key=lambda r: r.month)
    assert out[3].spike_baseline is None and out[4].spike_baseline == 10.0
    assert out[4].spike_sd == 0.0 and not out[4].is_spike
    assert not out[5].is_spike
    pdf = pd.DataFrame({"share": shares})
    base = pdf["share"].shift(1).rolling(6, min_periods=4)
    assert out[12].spike_baseline == pytest.approx(base.mean().iloc[12])
    assert out[12].spike_sd == pytest.approx(base.std().iloc[12])
    assert out[12].is_spike


def test_pearson_is_null_for_constant_or_single_pair(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0)], "x double, y double, c double")
    r = df.agg(pearson(F.col("x"), F.col("y")).alias("r"), pearson(F.col("x"), F.col("c")).alias("k")).first()
    assert r.k is None
    assert r.r == pytest.approx(pd.Series([1, 2, 3.0]).corr(pd.Series([2, 4.1, 5.9])))
    one = df.limit(1).agg(pearson(F.col("x"), F.col("y"))).first()[0]
    assert one is None


def test_shares_come_from_summed_counts(spark):
    df = spark.createDataFrame([("m", "a", 90, 9), ("m", "b", 10, 9)], "month string, g string, n long, f long")
    out = weighted_share_rollup(df, ["month"], ["f"], "n", {"share": "f"}).first()
    assert out.share == pytest.approx(18.0)


def test_crosstab_zero_fills(spark):
    df = spark.createDataFrame([("A", "x"), ("A", "x"), ("B", "y")], "c string, k string")
    out = {(r.c, r.k): r.headline_count for r in crosstab_counts(df, "c", "k", ["x", "y", "z"]).collect()}
    assert out == {("A", "x"): 2, ("A", "y"): 0, ("A", "z"): 0, ("B", "x"): 0, ("B", "y"): 1, ("B", "z"): 0}


@pytest.mark.parametrize("value,text", [(0.25, "0.25"), (1.0, "1.0"), (0.1, "0.1"), (1e-05, "1e-05"),
                                        (0.0001, "0.0001"), (0.00015, "0.00015"), (123.0, "123.0")])
def test_float_text_matches_python(spark, value, text):
    got = spark.createDataFrame([(value,)], "x double").select(float_text(F.col("x"))).first()[0]
    assert got == text == repr(value)


def test_calendar_change_is_null_across_a_gap(spark):
    from tidemark.operators.timeseries import calendar_change

    months = [D(2023, m, 1) for m in range(1, 13)] + [D(2024, 2, 1)]
    df = spark.createDataFrame([(m, float(i + 1)) for i, m in enumerate(months)], "month date, v double")
    out = {r.month: r for r in calendar_change(df, "v", "yoy").collect()}
    assert out[D(2024, 2, 1)].prior_v == 2.0
    assert out[D(2024, 2, 1)].yoy == pytest.approx((13 / 2 - 1) * 100)
    shifted = {r.month: r.yoy for r in lag_change(df, "v", "yoy", 12).collect()}
    assert shifted[D(2024, 2, 1)] == pytest.approx((13 / 1 - 1) * 100)
    gap = spark.createDataFrame([(D(2023, 1, 1), 1.0), (D(2024, 2, 1), 3.0)], "month date, v double")
    assert {r.month: r.yoy for r in calendar_change(gap, "v", "yoy").collect()}[D(2024, 2, 1)] is None
