"""From raw documents to training tokens, in five stages.

Each stage takes the documents its predecessor kept, decides about all of them, and
returns documents again; the last one returns the list of what it stored. Between
stages the documents are written as Parquet, so a run can go on from the last table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, jobs, mixing, near_dedup, quality
from tidemark.llm.tables import broadcast_if_small, written


# Whether a document d is one that the row n of a table of doc_ids and text hashes stands for.
SAME = "d.doc_id <=> n.doc_id and xxhash64(d.text) = n.text_hash"


def _numbered(docs: DataFrame) -> DataFrame | None:
    """A number for each distinct doc_id and text, rising with doc_id, and how many rows have them.

    None if every row has a doc_id of its own, which then tells the rows apart by itself.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return None
    return written(docs.groupBy("doc_id", F.xxhash64("text").alias("text_hash")).agg(F.count(F.lit(1)).alias("copies"))
                   .orderBy(F.col("doc_id").asc_nulls_last(), "text_hash")
                   .withColumn("number", F.monotonically_increasing_id()), "numbers")


def _matched(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Documents that are (left_semi) or are not (left_anti) among the written ``rows`` of ``_numbered``."""
    return docs.alias("d").join(broadcast_if_small(rows).alias("n"), F.expr(SAME), how).select("d.*")


def _without(docs: DataFrame, numbers: DataFrame | None, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Documents other than those whose doc_id ``rejected`` returns.

    It is asked about doc_id and text. Where doc_ids are null or shared by several texts,
    it gets the ``numbers`` in their place, so each text is decided about by itself.
    """
    if numbers is None:
        ids = written(rejected(docs).select("doc_id").distinct(), "ids")
        return docs.join(broadcast_if_small(ids), "doc_id", "left_anti").select(docs.columns)
    rows = (docs.alias("d").join(broadcast_if_small(numbers).alias("n"), F.expr(SAME))
            .select(F.col("n.number").alias("doc_id"), "d.text"))
    ids = rejected(rows).select(F.col("doc_id").alias("number")).distinct()
    return _matched(docs, written(numbers.join(ids, "number").select("doc_id", "text_hash"), "ids"), "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that fail the quality rules or read unlike trusted ones."""
    numbers, trusted = _numbered(docs), jobs.trusted_documents(spark, sf_dir)
    if numbers is not None:
        trusted = numbers.join(trusted, "doc_id", "left_semi").select(F.col("number").alias("doc_id"))
    return _without(docs, numbers, lambda rows: quality.score_quality(rows, trusted).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of near copies.

    Of rows that repeat both doc_id and text one stays as well.
    """
    numbers = _numbered(docs)
    kept = _without(docs, numbers, lambda rows: near_dedup.near_duplicates(rows).where("not kept"))
    if numbers is None:
        return kept
    repeated = written(numbers.where("copies > 1").select("doc_id", "text_hash"), "repeated")
    return _matched(kept, repeated, "left_anti").union(
        _matched(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, _numbered(docs), lambda rows: decontaminate.find_leaks(rows, items))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights; one row per copy."""
    return mixing.mixed_documents(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids as an addressable store and list each document's place in it."""
    return jobs.token_store_of(spark, docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
