"""Incremental enrichment, idempotent loads, streaming equivalence and approximate neighbours."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.catalog import RAW_SCHEMAS, Tables
from tidemark.operators.incremental import IncrementalTable, incremental_enrich
from tidemark.operators.quality import QualityGateError
from tidemark.plans import checks, enrich, layoffs, loads, refresh
from tidemark.plans import staged as st
from tidemark.plans.news import group_counts, stand_in_labels
from tidemark.streaming import jobs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_enrich_processes_only_new_keys(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    calls = []

    def enrich_fn(df):
        calls.append(df.count())
        return df.withColumn("label", F.concat(F.lit("L"), F.col("k")))

    first = spark.createDataFrame([("a",), ("b",)], "k string")
    incremental_enrich(spark, first, path, ["k"], enrich_fn)
    second = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    out = incremental_enrich(spark, second, path, ["k"], enrich_fn)
    assert calls == [2, 1]
    assert sorted(r.k for r in out.collect()) == ["a", "b", "c"]


def test_incremental_table_follows_column_changes(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    table = IncrementalTable(spark, path)
    table.append(spark.createDataFrame([("a", 1, "x")], "k string, n int, gone string"))
    table.append(spark.createDataFrame([("b", 2, True)], "k string, n int, added boolean"))
    rows = {r.k: r for r in table.read().collect()}
    assert table.read().columns == ["k", "n", "added"]
    assert rows["a"].added is None and rows["b"].added is True


def test_classification_is_incremental_and_complete(spark, root):
    first = enrich.classify_headlines(spark, root)
    again = enrich.classify_headlines(spark, root)
    staged = st.staged_headlines(spark, root)
    assert again.count() == staged.count() == again.select("article_id").distinct().count()
    assert _same(first.select("article_id", "category"), again.select("article_id", "category"))
    labels = {r.category for r in again.select("category").distinct().collect()}
    assert labels <= {"layoff", "hiring", "ai_fear", "ai_positive", "policy", "neutral"}
    assert again.filter(F.col("ai_causal_flag").isNull()).count() == 0
    per_text = again.groupBy("full_text").agg(F.countDistinct("category").alias("n"))
    assert per_text.filter("n > 1").count() == 0


def test_embeddings_have_fixed_length_and_no_nan(spark, root):
    emb = enrich.embed_headlines(spark, root)
    sizes = {r[0] for r in emb.select(F.size("embedding")).distinct().collect()}
    assert len(sizes) == 1 and sizes.pop() >= 64
    assert emb.filter(F.exists("embedding", lambda x: x.isNull() | F.isnan(x))).count() == 0


def test_fear_index_counts_are_consistent(spark, root):
    idx = enrich.fear_index_monthly(spark, root)
    bad = idx.filter((F.col("fear_headline_count") > F.col("headline_count"))
                     | (F.abs(F.col("fear_share_pct") - F.col("fear_headline_count") * 100.0
                              / F.col("headline_count")) > 1e-9))
    assert bad.count() == 0
    total = idx.agg(F.sum("headline_count")).first()[0]
    assert total == st.staged_headlines(spark, root).count()


def test_loads_are_idempotent(spark, root):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = Tables(spark, root, appended_root=store)
    for table in ("price_obs", "market_snapshots", "headlines", "layoff_events", "econ_obs"):
        loads.run_load(t, table)
        before = t(table).count()
        loads.run_load(t, table)
        assert t(table).count() == before, table
    assert loads.new_headlines(t("api_responses"), t("headlines")).count() == 0


@pytest.mark.parametrize("stream,batch", [
    (jobs.stream_price_loads, loads.load_price_history),
    (jobs.stream_market_snapshots, loads.load_market_snapshots),
    (jobs.stream_headline_refresh, loads.load_news_headlines),
    (jobs.stream_weekly_layoffs, layoffs.weekly_layoff_totals),
])
def test_streams_equal_batch_and_survive_restart(spark, root, stream, batch):
    first = stream(spark, root).collect()
    again = stream(spark, root)
    assert _same(again, batch(spark, root))
    assert len(first) == again.count()


def test_stream_fear_counts_equal_staged_counts(spark, root):
    got = jobs.stream_fear_counts(spark, root)
    want = group_counts(stand_in_labels(st.staged_texts_of(Tables(spark, root))))
    assert _same(got, want)


def test_quality_gate_stops_on_failures(spark, root):
    report = checks.quality_gate(spark, root)
    assert report.count() == 22
    assert report.select("all_passed").distinct().count() == 1
    with pytest.raises(QualityGateError):
        checks.enforce_gate(report)


def test_refresh_keeps_its_own_derived_tables(spark, data_dir):
    from tidemark.plans import refresh
    root = f"{data_dir}/sf0.001"
    staged_ids = {r.article_id for r in st.staged_headlines(spark, root).select("article_id").collect()}
    report = {(r.step, r.output): r.row_count for r in refresh.daily_refresh(spark, root).collect()}
    assert report[("enrich", "classified_headlines")] >= len(staged_ids)
    jobs.stream_headline_refresh(spark, root)
    ids = {r.article_id for r in enrich.classify_headlines(spark, root).select("article_id").collect()}
    assert ids == staged_ids
    again = {(r.step, r.output): r.row_count for r in refresh.daily_refresh(spark, root).collect()}
    assert again == report


def test_monthly_refresh_shares_staged_headlines(spark, root, monkeypatch):
    shared = []

    def see(*args):
        tables = next(a for a in args if isinstance(a, Tables))
        shared.append(st.staged_texts_of(tables).storageLevel.useDisk)

    monkeypatch.setattr(refresh, "_load", lambda *args: None)
    monkeypatch.setattr(refresh, "gate", lambda t: spark.range(0))
    monkeypatch.setattr(refresh, "_write_marts", see)
    monkeypatch.setattr(refresh, "_summarize", see)
    monkeypatch.setattr(refresh, "_report", lambda spark, outputs: outputs)
    refresh.monthly_econ_digest_refresh(spark, root)
    assert shared == [True, True]
