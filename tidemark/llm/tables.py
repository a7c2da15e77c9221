"""Intermediate tables of these jobs, and seeded samples of labelled documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root, ship_package


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, in the storage all nodes share."""
    return f"{checkpoint_root(spark)}/tidemark-llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in shared storage and return a reader of it.

    This cuts lineage: later jobs read the table, so a lost executor costs a
    re-read and not a recomputation. The table stays until the folder is cleaned.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(keys: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark a written table of a few narrow columns for broadcasting if it has at most ``rows`` rows.

    A larger one is returned as it is, and joins with it shuffle both sides.
    """
    return F.broadcast(keys) if keys.count() <= rows else keys


def labelled_sample(docs: DataFrame, labelled: DataFrame, label: str, rows: int, each: bool = False,
                    max_chars: int = 100_000_000) -> list[tuple[str, str]]:
    """A bounded training sample on the Spark driver: (text, label) pairs.

    ``labelled`` holds doc_id and the column ``label``. Its ``rows`` rows with the
    smallest hashes of doc_id are taken, or with ``each`` that many of every label, so
    reruns agree. Rows with a null label or text are left out. Only ids and labels are
    ranked; texts are read for the chosen rows. If these have more than ``max_chars``
    characters together, the longest are thinned to sentences from all over the text, so
    that a text counts however long it is. Repeated pairs are returned once.
    """
    known = labelled.select("doc_id", F.col(label).cast("string").alias("label")).where("label is not null")
    place = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("label")]
    if each:
        known = (known.withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy(*place)))
                 .where(F.col("place") <= rows).drop("place"))
    else:
        known = known.orderBy(*place).limit(rows)
    chosen = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(known), "doc_id")
    longest = common_limit([r[0] for r in chosen.select(F.length("text")).collect()], max_chars)
    if longest is not None:
        parts = F.regexp_extract_all("text", F.lit(r"(?s).{0,499}?(?:[.!?\n]|$)|.{500}"), F.lit(0))
        thin = F.filter(parts, lambda part, i: i % F.ceil(F.length("text") / longest) == 0)
        chosen = chosen.withColumn("text", F.when(F.length("text") <= longest, F.col("text")).otherwise(F.array_join(thin, "")))
    found = chosen.select("doc_id", "text", "label").collect()
    return list(dict.fromkeys((r["text"], r["label"])
                              for r in sorted(found, key=lambda r: (r["doc_id"], r["text"], r["label"]))))


def common_limit(sizes: list[int], total: int) -> int | None:
    """The limit that each size must keep for their sum to be ``total``; None if it is no more than that already."""
    left = total
    for i, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - i) > left:
            return max(left // (len(sizes) - i), 1)
        left -= size
    return None


def map_batches(df: DataFrame, function: Callable[[Iterator], Iterator], schema: str) -> DataFrame:
    """``df.mapInArrow`` with a function of this package, which the Python workers may have to fetch."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def look_up(rows: DataFrame, values: DataFrame, keys: list[str], often: int = 10_000) -> DataFrame:
    """Inner join of a written table with one row of ``values`` per key, safe for keys that very many rows share.

    Keys of more than ``often`` rows, at most one in ``often`` rows, are looked up
    separately, so no task gets all rows of such a key.
    """
    frequent = rows.groupBy(keys).count().where(F.col("count") > often).select(keys)
    known = written(values.join(frequent, keys, "left_semi"), "frequent")
    if known.isEmpty():
        return rows.join(values, keys)
    known = broadcast_if_small(known)
    return rows.join(known, keys).unionByName(rows.join(known, keys, "left_anti").join(values, keys))
