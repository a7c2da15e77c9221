"""Data-quality checks. Each returns the failures it finds; an empty result means pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """Raised when a quality gate fails; nothing downstream may be written."""


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: NULL count and pass flag, from a single scan of the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    longf = counts.unpivot([], list(columns), "column_name", "null_count")
    return longf.select(F.lit(table).alias("table_name"), "column_name",
                        F.col("null_count").cast("long").alias("null_count"),
                        (F.col("null_count") == 0).alias("passed"))


def key_text(keys: Sequence[str]) -> F.Column:
    """Key values joined by '|'; NULL parts are written 'NULL'."""
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])


def duplicate_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their copy counts.

    A single-column key skips NULLs; a composite key treats NULL as a value.
    Counting is a partial aggregate, so a hot key is combined map-side.
    """
    rows = df.filter(F.col(keys[0]).isNotNull()) if len(keys) == 1 else df
    return (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") > 1)
                .select(F.lit(table).alias("table_name"), key_text(keys).alias("key_text"),
                        "copies"))


def empty_table(df: DataFrame, table: str) -> DataFrame:
    """One failure row when the table holds no rows; reads at most one row."""
    return (df.limit(1).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 0)
              .select(F.lit(table).alias("table_name"), F.lit(1).alias("failure")))
