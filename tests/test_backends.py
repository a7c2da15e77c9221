"""The pluggable model path: batch functions run as pandas UDFs and chunked summaries.

The model functions below are made up for the test.
"""

import pandas as pd
from pyspark.sql import functions as F

from tidemark.operators.textmodels import PandasBackend, tree_summarize
from tidemark.plans import enrich


def fake_category(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: "layoff" if "cut" in t.lower() else "neutral")


def fake_flag(texts: pd.Series) -> pd.Series:
    return texts.str.lower().str.contains("ai")


def fake_summary(texts: list[str]) -> str:
    return f"{len(texts)}|" + ";".join(sorted(texts))[:20]


def test_pandas_backend_labels_once_per_text(spark):
    df = spark.createDataFrame([("a", "Firm to cut jobs"), ("b", "Firm to cut jobs"), ("c", "AI lab opens"),
                                ("d", None)], "article_id string, full_text string")
    out = {r.article_id: r for r in PandasBackend("made-up", job_category=fake_category, ai_causal=fake_flag)
           .label_jobs(df).collect()}
    assert out["a"].category == out["b"].category == "layoff"
    assert out["c"].ai_causal_flag is True and out["a"].ai_causal_flag is False
    assert out["d"].ai_causal_flag is False


def test_tree_summarize_covers_every_text_in_bounded_chunks(spark):
    rows = [("2024-01", i, "same headline" if i % 3 else f"headline {i:04d}") for i in range(2345)]
    rows.append(("2024-02", 9999, "only one"))
    df = spark.createDataFrame(rows, "month string, article_id long, full_text string")
    def counting(texts):
        assert len(texts) <= 40
        return str(sum(int(t.split("|")[0]) if "|" in t else 1 for t in texts)) + "|s"

    out = {r.month: r.summary for r in tree_summarize(df, "month", "article_id", "full_text", counting, chunk=10).collect()}
    assert out["2024-01"].startswith("2345|") and out["2024-02"] == "1|s"


def test_sentiment_themes_with_model_summaries(spark, root):
    backend = PandasBackend("made-up", summarize=fake_summary, chunk=50)
    classified = enrich.classified_of(spark, root)
    themes = enrich.sentiment_themes_of(classified, backend)
    assert themes.filter(F.col("theme_summary").isNull()).count() == 0
    assert themes.count() == classified.select(F.trunc(F.col("published_at").cast("date"), "month")).distinct().count()
