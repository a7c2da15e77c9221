"""Streaming loads and running aggregates over raw tables.

Every job reads a raw table as a file stream, runs with
``trigger(availableNow=True)`` (process everything landed, then stop) and
keeps its progress and state in a checkpoint under the shared store, so a
restart neither skips nor repeats input. Loads append through ``foreachBatch``
after an anti join against the target, so a replayed micro-batch appends
nothing twice. There is no watermark: late rows are always counted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import RAW_SCHEMAS, Tables, path_exists, table_path
from ..functions.times import month_of, week_of
from ..operators.incremental import incremental_enrich
from ..operators.loading import append_rows
from ..operators.relational import first_per_key, since_ts
from ..operators.textmodels import DEFAULT_BACKEND
from ..plans import loads
from ..plans import staged as st
from ..plans.enrich import CLASSIFIED_COLUMNS, job_backend
from ..plans.news import source_group, stand_in_labels
from ..session import store_for


def read_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table as a file stream (a Parquet file or a folder of them)."""
    path = table_path(root, name)
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def _run(stream_writer, checkpoint: str) -> None:
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def stream_load(spark: SparkSession, root: str, name: str, sources: list[str],
                new_rows: Callable[[DataFrame, DataFrame], DataFrame], columns: list[str],
                after: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Stream landed responses into ``name``: append unseen keys per micro-batch.

    The target is the raw table as landed plus every row this stream appended
    before, so a key appended in one micro-batch is never appended again.
    """
    base = f"{store_for(spark, root)}/streams/{name}"
    appended = f"{base}/appended"
    landed = Tables(spark, root).landed(name)

    def batch(responses: DataFrame, epoch_id: int) -> None:
        target = landed.select(*columns)
        if path_exists(spark, appended):
            target = target.unionByName(spark.read.parquet(appended).select(*columns))
        rows = new_rows(responses.filter(F.col("source").isin(sources)), target)
        append_rows(rows, appended, columns)
        if after is not None and path_exists(spark, appended):
            after(spark.read.parquet(appended))

    _run(read_stream(spark, root, "api_responses").writeStream.foreachBatch(batch), f"{base}/checkpoint")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMAS[name].fields)
    return _read_or_empty(spark, appended, schema).select(*columns)


def stream_headline_refresh(spark: SparkSession, root: str, backend=DEFAULT_BACKEND) -> DataFrame:
    """Stream news responses into the headline table, label new articles, stop when caught up."""
    classified = f"{store_for(spark, root)}/streams/headlines/classified"
    backend = job_backend(spark, root, st.staged_texts_of(Tables(spark, root)), backend)

    def label(appended: DataFrame) -> None:
        fresh = st.stage_headlines(appended, columns=st.TEXT_COLUMNS)
        incremental_enrich(spark, fresh, classified, ["article_id"],
                           lambda df: backend.label_jobs(df).select(*CLASSIFIED_COLUMNS))

    return stream_load(spark, root, "headlines", loads.NEWS_SOURCES, loads.new_headlines,
                       st.HEADLINE_COLUMNS[:-1], after=label)


def stream_market_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Stream prediction-market pages into the snapshot table, restartable."""
    return stream_load(spark, root, "market_snapshots", ["gamma"], loads.new_snapshot_rows,
                       loads.SNAPSHOT_FIELDS)


def stream_price_loads(spark: SparkSession, root: str) -> DataFrame:
    """Stream price-chart responses into the price table, restartable."""
    return stream_load(spark, root, "price_obs", ["price_chart"], loads.new_price_rows,
                       ["ticker", "observation_date", "close_val"])


def _publish_updates(spark: SparkSession, updates: DataFrame, base: str) -> str:
    """Run a streaming aggregate in update mode, appending each batch's changed groups."""
    log = f"{base}/updates"

    def batch(df: DataFrame, epoch_id: int) -> None:
        df.withColumn("batch_id", F.lit(epoch_id).cast("long")).write.mode("append").parquet(log)

    _run(updates.writeStream.outputMode("update").foreachBatch(batch), f"{base}/checkpoint")
    return log


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    return first_per_key(df, keys, [F.col("batch_id").desc()]).drop("batch_id")


def stream_weekly_layoffs(spark: SparkSession, root: str) -> DataFrame:
    """Monday-week layoff totals kept current while layoff rows stream in, late ones included."""
    base = f"{store_for(spark, root)}/streams/weekly_layoffs"
    clean = st.clean_layoffs(read_stream(spark, root, "layoff_events"))
    weekly = (clean.groupBy(week_of(F.col("laid_off_date")).alias("week_start"))
                   .agg(F.sum("laid_off_count").alias("laid_off_total"),
                        F.count(F.lit(1)).alias("event_count")))
    log = _publish_updates(spark, weekly, base)
    current = _read_or_empty(spark, log, "week_start date, laid_off_total bigint, "
                                         "event_count bigint, batch_id bigint")
    return _latest(current, ["week_start"]).select("week_start", "laid_off_total", "event_count")


def stream_fear_counts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly headline and stand-in fear counts per source group, each article counted once.

    The stream keeps, per article, the month, source group and labels of its
    earliest-loaded staged copy in checkpointed state, beside the columns that
    decide which copy is earliest. Each micro-batch publishes the articles whose
    chosen copy changed, and the counts come from the latest copy of every article.
    """
    base = f"{store_for(spark, root)}/streams/fear_counts"
    heads = stand_in_labels(read_stream(spark, root, "headlines").filter(
        F.col("full_text").isNotNull() & since_ts("published_at", st.STAGE_START)))
    order = F.struct("loaded_at", "full_text", "title", "published_at",
                     F.col("source_name").isNull(), "source_name")
    facts = F.struct(month_of(F.col("published_at")).alias("month"),
                     source_group(F.col("source_name")).alias("source_group"), "is_fear", "is_ai_causal")
    best = heads.groupBy("article_id").agg(F.min_by(facts, order).alias("b"))
    log = _publish_updates(spark, best, base)
    current = _read_or_empty(spark, log, "article_id string, b struct<month:date,source_group:string,"
                             "is_fear:boolean,is_ai_causal:boolean>, batch_id bigint")
    return (_latest(current, ["article_id"]).select("b.*").groupBy("month", "source_group")
                  .agg(F.count(F.lit(1)).alias("headline_count"),
                       F.count_if("is_fear").alias("fear_headline_count"),
                       F.count_if("is_ai_causal").alias("ai_causal_count")))
