"""Text vectors by meaning: words that occur among the same words lie close together.

Words that stand near each other are counted in Spark. The counts, as positive pointwise
mutual information, form a sparse symmetric matrix whose leading singular vectors a
randomised decomposition finds in three passes. A text's vector is the mean of its
words', with common words counting little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import path_exists
from ..functions.text import tokens

# Words share this many hashed places, which bounds the matrix and what a task has to hold.
PLACES = 1 << 14
NEAR = 8          # words apart that still count as near
GATHERED = 1 << 15   # words whose vectors a task looks up at once, besides those of one text
STEPS = 1 << 12      # text vectors keep multiples of 1 / STEPS: so few values are stored in less than half the space
SPARE = 16        # directions more than asked for, which make the decomposition exact enough


def word_places(text: Column) -> Column:
    """The hashed place of each word of a text; all numbers count as one word."""
    return F.transform(tokens(text), lambda w: F.pmod(
        F.xxhash64(F.when(w.rlike(r"^\p{Nd}+$"), F.lit("0")).otherwise(w)), F.lit(PLACES)).cast("int"))


def _near_counts(texts: DataFrame, text: str) -> DataFrame:
    """How often two places stand near each other (a, b, n), each distinct text counted once."""
    words = texts.select(F.col(text).alias("text")).where("text is not null").distinct().select(word_places(F.col("text")).alias("w"))
    near = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(NEAR)), lambda d: F.arrays_zip(
        F.slice("w", F.lit(1), F.greatest(F.size("w") - d, F.lit(0))).alias("a"),
        F.slice("w", d + 1, F.greatest(F.size("w") - d, F.lit(0))).alias("b"))))
    pairs = words.select(F.explode(near).alias("p")).groupBy("p.a", "p.b").count()
    return pairs.select("a", "b", "count").union(pairs.select("b", "a", "count")).groupBy("a", "b").agg(F.sum("count").alias("n"))


def _affinities(both: DataFrame) -> DataFrame:
    """Rows of the matrix: place, columns and values; at most PLACES rows of as many entries."""
    sums = both.groupBy("a").agg(F.sum("n").alias("total"))
    everything = F.broadcast(sums.agg(F.sum("total").alias("all")))
    other = F.broadcast(sums.select(F.col("a").alias("b"), F.col("total").alias("other")))
    value = F.log(F.col("n") * F.col("all") / (F.col("total") * F.col("other")))
    return (both.join(F.broadcast(sums), "a").join(other, "b").crossJoin(everything).withColumn("value", value).where("value > 0")
            .groupBy("a").agg(F.collect_list(F.struct("b", F.col("value").cast("float").alias("value"))).alias("row"),
                              F.max("total").alias("total"))
            .select("a", "row.b", "row.value", "total"))


def _times(matrix: DataFrame, other: np.ndarray) -> np.ndarray:
    """The product of the stored matrix and a tall, narrow one."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                columns = part.column("b")
                sizes = np.diff(columns.offsets.to_numpy())
                found = other[columns.flatten().to_numpy()] * part.column("value").flatten().to_numpy()[:, None]
                rows = np.add.reduceat(found, np.cumsum(sizes) - sizes, axis=0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("a"), pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel(), pa.float32()), rows.shape[1])
                     .cast(pa.list_(pa.float32()))], names=["a", "row"])

    out = np.zeros((PLACES, other.shape[1]), dtype=np.float32)
    found = matrix.select("a", "b", "value").mapInArrow(multiply, "a int, row array<float>").toArrow()
    if found.num_rows:
        out[found["a"].to_numpy()] = found["row"].combine_chunks().flatten().to_numpy().reshape(found.num_rows, -1)
    return out


class WordVectors:
    """A vector for each hashed place of a word."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors

    @classmethod
    def learn(cls, texts: DataFrame, text: str, size: int, folder: str, seed: int = 11) -> WordVectors:
        """Learn from all ``texts``, each counted once; ``folder`` takes the counts and must be new."""
        counts = _near_counts(texts, text).persist(StorageLevel.MEMORY_AND_DISK)  # sums and values both need them
        _affinities(counts).write.parquet(f"{folder}/affinities")
        counts.unpersist()
        matrix = texts.sparkSession.read.parquet(f"{folder}/affinities")
        totals = matrix.select("a", "total").toPandas()
        used = np.sort(totals["a"].to_numpy())
        basis = np.zeros((PLACES, size + 1 + SPARE), dtype=np.float32)
        basis[used] = np.random.default_rng(seed).normal(size=(len(used), basis.shape[1]))
        for _ in range(2):
            found, _ = np.linalg.qr(_times(matrix, basis)[used])
            basis = np.zeros((PLACES, found.shape[1]), dtype=np.float32)
            basis[used] = found
        left, strengths, _ = np.linalg.svd(_times(matrix, basis)[used], full_matrices=False)
        # The leading direction says how common a word is and not what it means.
        vectors = np.zeros((PLACES, size), dtype=np.float32)
        meaning = (left * np.sqrt(strengths))[:, 1:size + 1]
        vectors[used, :meaning.shape[1]] = meaning
        share = np.zeros(PLACES)
        share[totals["a"]] = totals["total"] / max(totals["total"].sum(), 1)
        return cls((vectors * (1e-3 / (1e-3 + share))[:, None]).astype(np.float32))

    def save(self, spark: SparkSession, path: str) -> None:
        used = np.flatnonzero(self.vectors.any(axis=1))
        spark.createDataFrame(pd.DataFrame({"place": np.append(used, PLACES), "vector": [*self.vectors[used].tolist(), [0.0] * self.vectors.shape[1]]}),
                              "place int, vector array<float>").write.parquet(f"{path}/vectors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordVectors | None:
        """The vectors kept below ``path``; None if there are none that were written completely."""
        if not path_exists(spark, f"{path}/vectors/_SUCCESS"):
            return None
        found = spark.read.parquet(f"{path}/vectors").toPandas()
        vectors = np.zeros((PLACES + 1, len(found["vector"].iloc[0])), dtype=np.float32)
        vectors[found["place"]] = np.stack(found["vector"])
        return cls(vectors[:PLACES])

    def embed(self, df: DataFrame, text: str, out: str) -> DataFrame:
        """Add the unit vector of ``text``, rounded; one without any known word gets zeros. Equal texts get equal vectors."""
        vectors = self.vectors

        @F.arrow_udf("array<float>")
        def mean(words: pa.Array) -> pa.Array:
            places, found = words.flatten().to_numpy(), np.zeros((len(words), vectors.shape[1]), dtype=np.float32)
            sizes = pc.list_value_length(words).to_numpy()
            ends = np.cumsum(sizes)
            filled = np.flatnonzero(sizes)
            groups = ends[filled] // GATHERED
            for part in np.split(filled, np.flatnonzero(np.diff(groups)) + 1) if len(filled) else []:
                first = ends[part[0]] - sizes[part[0]]
                found[part] = np.add.reduceat(vectors[places[first:ends[part[-1]]]], ends[part] - sizes[part] - first, axis=0)
            found /= np.maximum(np.linalg.norm(found, axis=1), 1e-12)[:, None]
            rounded = np.round(found * STEPS) / np.float32(STEPS)
            return pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32) * vectors.shape[1], rounded.ravel())

        return df.withColumn(out, mean(word_places(F.col(text))))
