"""Deal rows into shards that all have the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import written

# Rows are ranked within cells of their hash, so that a source of any size is
# ranked by many tasks. 2^14 cells keep a cell of a billion-row source near 60,000 rows.
CELL_BITS = 14


def _unit(key: Column) -> Column:
    """A hash as a number from 0 up to, but excluding, 1."""
    return F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))


def interleave(rows: DataFrame, source: str, identity: list[str], shards: int, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... in each shard) to every row.

    Rows are shuffled by a seeded hash within their source and ranked there. The
    rank divided by the source's row count gives each row its place between 0 and
    1; ordered by that place, any stretch of the corpus holds each source in
    proportion. The order is cut into shards whose row counts differ by one at most.

    ``identity`` names the columns that tell rows apart; rows equal in all of them
    are interchangeable. Null sources form one source of their own, null identities
    are ordinary values, and an empty table stays empty. All columns are kept; one
    that is already called shard or slot is replaced.

    Both rankings count rows per hash cell first and then number the rows inside
    each cell, so no source and no shard has to fit one task.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    key = F.xxhash64(F.lit(seed), *identity)
    cell = F.shiftrightunsigned(F.col("key"), 64 - CELL_BITS)
    keyed = (rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                         F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("stratum"),
                         key.alias("key"), F.struct(*identity).alias("identity"))
             .withColumn("cell", cell))

    in_source = Window.partitionBy("stratum")
    cells = (keyed.groupBy("stratum", "cell").agg(F.count("*").alias("here"))
             .withColumn("before", F.sum("here").over(in_source.orderBy("cell")) - F.col("here"))
             .withColumn("of", F.sum("here").over(in_source))
             .drop("here"))
    in_cell = Window.partitionBy("stratum", "cell").orderBy("key", "identity")
    rank = F.col("before") + F.row_number().over(in_cell)
    # A seeded shift per source keeps many small sources from sharing one place.
    place = (rank - _unit(F.xxhash64(F.lit(seed + 1), "stratum"))) / F.col("of")
    placed = (keyed.join(cells, ["stratum", "cell"])
              .withColumn("place", place)
              .select("row", "identity", "key", "stratum", "place",
                      F.least(F.floor(F.col("place") * (1 << CELL_BITS)), F.lit((1 << CELL_BITS) - 1))
                      .cast("int").alias("stretch")))
    placed = written(placed, "interleave")

    stretches = (placed.groupBy("stretch").agg(F.count("*").alias("here"))
                 .withColumn("before", F.sum("here").over(Window.orderBy("stretch")) - F.col("here"))
                 .withColumn("total", F.sum("here").over(Window.partitionBy()))
                 .drop("here"))
    in_stretch = Window.partitionBy("stretch").orderBy("place", "stratum", "key", "identity")
    return (placed.join(stretches, "stretch")
            .withColumn("position", F.col("before") + F.row_number().over(in_stretch) - 1)
            .withColumn("shard", F.expr(f"(position * {shards}) div total"))
            .select("row.*", F.col("shard").cast("int").alias("shard"),
                    F.expr(f"position - (shard * total + {shards - 1}) div {shards}").alias("slot")))
