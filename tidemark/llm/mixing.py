"""Mix sources to target weights by hash thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import written

BUCKET_BITS = 12
LEVELS = 4
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Per source: how much of it the mix should hold.

    ``sizes`` holds one row per source with its ``source_size``. Sources are ordered
    by code point, null last, and take ``weights`` in turn, again and again. They
    divide ``share`` times the total size by weight; a target stops at ``most`` times
    its source's size, and what is over is divided among the others by weight.

    With every source that stops marked, one common factor fits the rest, so the
    division needs a running sum over the sources and no repeated rounds. Returns
    source, source_size and target.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (turn % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * F.lit(float(most)))
              .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share))))
    before = (Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    stops = ranked.withColumn("stops", F.col("cap") * heavy <= left * F.col("weight"))
    spare = F.col("budget") - F.sum(F.when(F.col("stops"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("stops"), 0.0).otherwise(F.col("weight"))).over(everything)
    return stops.select("source", "source_size",
                        F.when(F.col("stops"), F.col("cap"))
                        .otherwise(F.try_divide(spare * F.col("weight"), open_weight)).alias("target"))


def _sizes(docs: DataFrame, seed: int) -> DataFrame:
    """Source, id, size in words and seeded hash of every document."""
    return written(docs.select("doc_id", "source",
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                               _hash(seed).alias("hash")), "mix-sizes")


def _hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def _copies() -> Column:
    """Copies of a document with ``hash`` under its source's ``whole`` and ``limit``."""
    return F.col("whole") + (F.shiftrightunsigned("hash", 64 - BUCKET_BITS * LEVELS) < F.col("limit")).cast("int")


def mix_sources(docs: DataFrame, weights: list[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 29) -> DataFrame:
    """Per document: how many ``copies`` of it the mix takes, with its size and its source's target.

    ``docs`` needs doc_id, text and source. A document's size is its number of words
    between white space (0 for a null text). A source's target is met by whole copies
    of all its documents plus those whose seeded hash lies under a threshold, so a
    larger target always keeps what a smaller one held, and reruns agree.

    The threshold comes from histograms: sizes are summed by source and hash bucket,
    and only the bucket in which the budget ends is split further, 12 bits of the hash
    at a time. Nothing is sorted, and a source of any size costs the same few counts.
    The last bucket, which as a rule holds one document, is taken if that comes
    nearer to the target. Repeated doc_ids share a hash and are taken together; null
    ids count as one value, null sources as a source. An empty table gives no rows.

    Returns doc_id, source, size, source_size, target, copies.
    """
    sized = _sizes(docs, seed)
    return (sized.alias("d").join(_plan(sized, weights, share, most).alias("p"), F.expr("d.source <=> p.source"))
            .select("doc_id", "d.source", "size", "source_size", "target", _copies().alias("copies")))


def mixed_documents(docs: DataFrame, weights: list[float] = (5, 2, 1), share: float = 1.5,
                    most: float = 2.0, seed: int = 29) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_sources`` counts copies of it.

    Only the plan, one row per source, meets the documents, so texts are not shuffled.
    """
    plan = written(_plan(_sizes(docs, seed), weights, share, most), "mix-plan")
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("from"), _hash(seed).alias("hash"))
    return (rows.join(plan, F.expr("from <=> source"))
            .select("row", F.explode(F.array_repeat(F.lit(0), _copies()))).select("row.*"))


def _plan(sized: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Per source: its size and target, the whole copies of each document, and the hash limit of one more."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    budgets = written(
        source_targets(sources, list(weights), share, most)
        .withColumn("whole", F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("int"))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")), "mix-budgets")

    # limit: the hash prefix under which documents get one more copy; spent: their size.
    limits = budgets.select("source", "budget", F.lit(0).cast("long").alias("limit"), F.lit(0).cast("long").alias("spent"))
    for level in range(1, LEVELS + 1):
        prefix = F.shiftrightunsigned("hash", 64 - BUCKET_BITS * level)
        inside = sized.withColumn("prefix", prefix)
        if level > 1:
            inside = (inside.alias("d").join(limits.alias("l"), F.expr("d.source <=> l.source"))
                      .where(F.shiftrightunsigned("prefix", BUCKET_BITS) == F.col("limit"))
                      .select("d.source", "prefix", "size"))
        buckets = inside.groupBy("source", "prefix").agg(F.sum("size").alias("here"))
        running = F.sum("here").over(Window.partitionBy("source").orderBy("prefix"))
        ended = (buckets.alias("b").withColumn("upto", running)
                 .join(limits.alias("l"), F.expr("b.source <=> l.source"))
                 .where(F.col("spent") + F.col("upto") > F.col("budget"))
                 .groupBy("b.source").agg(F.min(F.struct("prefix", F.col("upto") - F.col("here"), "here")).alias("edge"))
                 .select("source", F.col("edge.prefix").alias("at"), F.col("edge.col2").alias("more"),
                         F.col("edge.here").alias("last")))
        limits = (limits.alias("l").join(ended.alias("e"), F.expr("l.source <=> e.source"), "left")
                  .select("l.source", "l.budget",
                          # No bucket passes the budget only when nothing is left to split.
                          F.coalesce("at", F.shiftleft("limit", BUCKET_BITS)).alias("limit"),
                          (F.col("spent") + F.coalesce("more", F.lit(0))).alias("spent"),
                          F.coalesce("e.last", F.lit(0)).alias("last")))
        limits = written(limits, f"mix-limits-{level}")
    nearer = F.col("spent") + F.col("last") - F.col("budget") < F.col("budget") - F.col("spent")
    limits = limits.select("source", (F.col("limit") + nearer.cast("long")).alias("limit"))

    return (budgets.alias("b").join(limits.alias("l"), F.expr("b.source <=> l.source"))
            .select("b.source", "source_size", "target", "whole", "limit"))
