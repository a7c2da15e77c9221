"""Digest text: plain decimals, N/A for missing figures, three sentences, one row per month."""

import re

from pyspark.sql import functions as F

from tidemark.catalog import Tables
from tidemark.functions.formats import fixed
from tidemark.plans import enrich, marts, news, staged


def test_fixed_never_uses_exponents(spark):
    df = spark.createDataFrame([(158000.0,), (1.2e7,), (0.05,), (None,)], "x double")
    got = [r[0] for r in df.select(fixed(F.col("x"), 1)).collect()]
    assert got == ["158000.0", "12000000.0", "0.1", None]


def test_monthly_digest_rows_and_text(spark, root):
    digest = enrich.monthly_digest(spark, root)
    facts = marts.digest_facts(spark, root)
    assert digest.count() == facts.count() == digest.select("month").distinct().count()
    for r in digest.collect():
        text = r.narrative_digest
        assert not re.search(r"\d[eE][+-]?\d", text)
        assert len(re.findall(r"[.!?](?:\s|$)", text)) == 3
        if r.unemployment_rate is None:
            assert "unemployment was N/A" in text
        else:
            assert f"{r.unemployment_rate:.1f}%" in text


def test_integrated_digest_copies_facts(spark, root):
    digest = enrich.integrated_digest(spark, root)
    facts = marts.integrated_facts(spark, root)
    cols = [c for c in facts.columns]
    assert digest.select(*cols).exceptAll(facts).count() == 0
    assert digest.filter(F.col("ipo_flag_count").isNull()).count() == 0
    for r in digest.select("ipo_market_digest").collect():
        assert not re.search(r"\d[eE][+-]?\d", r.ipo_market_digest)


def _counted(rows):
    """The rows, and a counter of how many of them are read."""
    seen = rows.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema), seen


def _with_counted_headlines(spark, root, store):
    headlines, seen = _counted(Tables(spark, root)("headlines"))

    class Counted(Tables):
        def __call__(self, name):
            return headlines if name == "headlines" else super().__call__(name)

    return Counted(spark, root, store=str(store)), seen


def test_spike_months_read_headlines_once_and_keep_their_summaries(spark, root, tmp_path, monkeypatch):
    tables, seen = _with_counted_headlines(spark, root, tmp_path)
    with monkeypatch.context() as patched:
        for plans in (enrich, news):
            patched.setattr(plans, "Tables", lambda *_: tables)
        spikes = enrich.spike_month_themes(spark, root).collect()
    assert seen.value == Tables(spark, root)("headlines").count()
    summaries = {r.month: r.theme_summary[:500] for r in enrich.sentiment_themes_monthly(spark, root).collect()}
    assert spikes
    assert all(r.theme_summary == summaries[r.month] for r in spikes)


def test_a_digest_reads_headlines_once_for_figures_and_labels(spark, root, tmp_path):
    tables, seen = _with_counted_headlines(spark, root, tmp_path)
    digest = enrich.monthly_digest_of(spark, root, tables=tables).collect()
    assert seen.value == Tables(spark, root)("headlines").count()
    assert ({(r.month, r.headline_count) for r in digest}
            == {(r.month, r.headline_count) for r in marts.digest_facts(spark, root).collect()})


def test_headlines_are_searched_once_for_listings(spark, root, tmp_path, monkeypatch):
    texts, search, counters = staged.staged_texts_of(Tables(spark, root)), enrich.listing_headlines, []

    def searched(headlines):
        rows, seen = _counted(headlines)
        counters.append(seen)
        return search(rows)

    monkeypatch.setattr(enrich, "listing_headlines", searched)
    labelled = enrich.ipo_classified_of(spark, root, tables=Tables(spark, root, store=str(tmp_path)))
    assert labelled.count() == search(texts).count()
    assert [seen.value for seen in counters] == [texts.count()]
