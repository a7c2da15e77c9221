"""Loads, incremental tables, refreshes and search over whole tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.catalog import RAW_KEYS, Tables
from tidemark.operators.incremental import IncrementalTable
from tidemark.operators.textmodels import PandasBackend
from tidemark.plans import enrich, loads, marts, news, refresh, staged


@pytest.mark.parametrize("load", [
    loads.load_news_headlines, loads.load_labour_series, loads.load_econ_series, loads.load_job_postings,
    loads.load_layoff_events, loads.load_price_history, loads.load_market_snapshots])
def test_second_load_appends_nothing(spark, root, load):
    first = sorted(map(str, load(spark, root).collect()))
    assert sorted(map(str, load(spark, root).collect())) == first


def test_interrupted_version_is_passed_over(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path / "t"))
    table.append(spark.range(3))
    (tmp_path / "t" / "v=00001").mkdir()
    assert table.read().count() == 3
    table.append(spark.range(3, 4))
    assert table.read().count() == 4


def test_plugged_in_model_labels_what_the_rules_had_labelled(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    enrich.classify_headlines(spark, root).count()
    backend = PandasBackend("always-policy", job_category=lambda texts: pd.Series(["policy"] * len(texts)))
    labels = enrich.classified_of(spark, root, backend).select("category").distinct().collect()
    assert [r.category for r in labels] == ["policy"]


@pytest.fixture(scope="module")
def odd_and_clean(spark, data_dir, tmp_path_factory):
    """The raw tables as they are, and a copy in which one required value is missing."""
    source, broken = f"{data_dir}/sf0.001", str(tmp_path_factory.mktemp("broken"))
    for name in [*RAW_KEYS, "api_responses"]:
        table = Tables(spark, source).landed(name)
        if name == "price_obs":
            table = table.unionByName(table.limit(1).withColumn("ticker", F.lit(None).cast("string")))
        table.write.mode("overwrite").parquet(f"{broken}/{name}.parquet")
    return source, broken


def test_full_refresh_writes_all_marts_or_none(spark, odd_and_clean):
    clean, broken = odd_and_clean
    loads.run_load(refresh.warehouse(spark, clean), "layoff_events")  # what other refreshes have loaded stays out of it
    written = {r.mart: r.row_count for r in refresh.refresh_marts(spark, clean).collect()}
    assert set(written) == set(refresh.ALL_MARTS) and all(n is not None for n in written.values())
    assert written["layoffs_clean"] == staged.layoffs_clean(spark, clean).count()
    stopped = refresh.refresh_marts(spark, broken).collect()
    assert len(stopped) == 12 and all(r.row_count is None for r in stopped)


def test_lead_lag_has_thirteen_rows_a_series(spark, root):
    rows = news.fear_lead_lag(spark, root).toPandas()
    sizes = rows.groupby(["source_table", "series_id"]).lag_months.nunique()
    assert len(rows) and set(sizes) == {13} and len(rows) == 13 * len(sizes)
    assert rows.correlation.dropna().between(-1.000001, 1.000001).all()


def test_spike_months_carry_their_themes(spark, root):
    spikes = {r.month for r in news.fear_spikes(spark, root).where("is_spike").collect()}
    rows = enrich.spike_month_themes(spark, root).collect()
    assert [r.month for r in rows] == sorted(spikes, reverse=True)
    assert all(r.theme_summary and len(r.theme_summary) <= 500 for r in rows)


def test_first_build_loads_all_and_builds_all(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = {(r.layer, r.table_name): r.row_count for r in refresh.first_build(spark, root).collect()}
    assert {name for layer, name in rows if layer == "raw"} == set(RAW_KEYS)
    assert {name for layer, name in rows if layer == "mart"} == set(refresh.ALL_MARTS)
    assert None not in rows.values() and rows["raw", "headlines"] >= rows["mart", "classify_headlines"] > 0


def test_headlines_name_a_company_only_as_a_whole(spark):
    """Companies, layoffs and headlines are made up."""
    events = spark.createDataFrame(
        [("a", " Tidal+Co ", "2024-03-10", 5), ("a", "tidal+co", "2024-03-10", 7), ("b", "Tidal+Co", "2024-03-10", 1),
         ("c", r"x\E.y", "2024-03-10", 2), ("d", "++", "2024-03-10", 3), ("e", "  ", "2024-03-10", 9)],
        "layoff_id string, company string, laid_off_date string, laid_off_count long") \
        .withColumn("laid_off_date", F.to_date("laid_off_date"))
    heads = spark.createDataFrame(
        [("1", "2024-03-03 00:00:00", "TIDAL+CO cuts jobs at Tidal+Co"), ("2", "2024-03-02 23:59:59", "tidal+co"),
         ("3", "2024-03-10 00:00:00", "now (tidal+co)"), ("4", "2024-03-16 23:59:59", r"hit: X\E.Y"),
         ("5", "2024-03-17 00:00:00", "tidal+co"), ("6", "2024-03-11 00:00:00", "tidal+cost, étidal+co and a ++ b")],
        "article_id string, published_at string, full_text string") \
        .withColumn("published_at", F.col("published_at").cast("timestamp_ntz"))
    found = {r.company: (r.laid_off_count, r.headlines_before, r.headlines_after)
             for r in news.coverage_of(events, heads).collect()}
    assert found == {"tidal+co": (8, 1, 1), r"x\e.y": (2, 0, 1), "++": (3, 0, 1)}


def test_revisions_come_from_the_latest_later_response(spark):
    stored = spark.createDataFrame([("a", 1.0, 5), ("a", 9.0, 6), ("b", None, 5), ("c", 3.0, 5), ("d", 4.0, 5)],
                                   "k string, value double, loaded_at int")
    landed = spark.createDataFrame(
        [("a", 2.0, 7, 1, 0), ("a", 3.0, 8, 1, 1), ("a", 4.0, 8, 2, 1), ("a", 5.0, 8, 2, 0), ("a", None, 9, 3, 0),
         ("b", 6.0, 6, 1, 0), ("c", 8.0, 5, 1, 0), ("d", 4.0, 9, 1, 0), ("z", 1.0, 9, 1, 0)],
        "k string, value double, fetched_at int, response_id int, position int")
    found = loads.revisions(stored, landed, ["k"], "value", ["position"]).collect()
    assert sorted(map(tuple, found)) == [("a", 1.0, 5.0, 8), ("b", None, 6.0, 6)]


def test_counting_headlines_reads_no_long_columns(spark, root, capsys):
    marts.digest_facts(spark, root).explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line and "article_id" in line]
    assert scans and not any(name in scan for scan in scans for name in ("description", "url", "author"))
