"""The jobs over the raw tables: each reads ``documents`` or ``pages`` whole and returns one row per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (collocations, decontaminate, language, mixing, near_dedup, pieces, quality, sharding,
                          tables, token_counts, token_store, toxicity, warc)

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
SHARDS = 24


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def _fold(parts: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def token_store_of(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Encode documents into a new token store and list what it holds for each."""
    path = tables.new_folder(spark, "tokens")
    token_store.write_tokens(docs, path, tokenizer_path())
    return token_store.read_documents(spark, path)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents in one addressable store, with each document's place and checksum."""
    return token_store_of(spark, _read(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the folds other than 2 of 4."""
    docs = _read(spark, root, "documents")
    held_out = _fold(4) == 2
    named = language.identify_languages(docs, language.train_on(docs, ~held_out))
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_switches")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    return decontaminate.find_leaks(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A training shard and a place in it for every document; each shard has the corpus's mixture of sources."""
    docs = _read(spark, root, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.interleave(docs, "source", ["doc_id", "text_crc32", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 2048."""
    return token_counts.count_tokens(_read(spark, root, "documents"), tokenizer_path())


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the documents labelled good."""
    return _read(spark, root, "labels").where("quality = 1")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts, score and verdict of every document."""
    return quality.score_quality(_read(spark, root, "documents"), trusted_documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Store all pages as web archives and list the records read back from them."""
    folder = tables.new_folder(spark, "warc")
    warc.write_archives(_read(spark, root, "pages"), folder)
    return warc.read_records(warc.read_index(spark, folder), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies that each document belongs to, and whether it is the one to keep."""
    return near_dedup.near_duplicates(_read(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(_read(spark, root, "documents")).select(
        "doc_id", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document and its offending sentences, learned from the folds other than 0 of 5."""
    docs = _read(spark, root, "documents")
    held_out = _fold(5) == 0
    model = toxicity.train_on(docs, _read(spark, root, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "toxic_spans")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best."""
    return collocations.find_collocations(_read(spark, root, "documents"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Number and check values of every document's sentencepiece ids, and of the text decoded from them."""
    return pieces.piece_digests(_read(spark, root, "documents"), tokenizer_path(PIECES))
