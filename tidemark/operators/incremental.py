"""Incremental tables: process only unseen keys, append, follow column changes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import path_exists
from .relational import unseen_rows


def _children(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


class IncrementalTable:
    """A Parquet table that only grows, kept as numbered versions under one folder.

    Appends with unchanged columns go into the current version. When the
    producing job's columns change, a new version is written holding the old
    rows (NULL in new columns, removed columns dropped) plus the new ones, so
    old rows are carried over rather than recomputed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _versions(self) -> list[str]:
        return [c for c in _children(self.spark, self.path) if c.startswith("v=")]

    def current_path(self) -> str | None:
        """The newest completely written version; one that was interrupted is passed over."""
        return latest_version(self.spark, self.path)

    def read(self) -> DataFrame | None:
        current = self.current_path()
        return self.spark.read.parquet(current) if current else None

    def append(self, rows: DataFrame) -> None:
        current = self.current_path()
        if current is None:
            rows.write.mode("append").parquet(f"{self.path}/v={len(self._versions()):05d}")
            return
        old = self.spark.read.parquet(current)
        if _layout(old) == _layout(rows):
            rows.write.mode("append").parquet(current)
            return
        carried = sync_columns(old, rows)
        nxt = f"{self.path}/v={len(self._versions()):05d}"
        carried.unionByName(rows).write.mode("errorifexists").parquet(nxt)


def _layout(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def sync_columns(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old rows in the new layout: missing columns NULL, removed columns dropped."""
    have = dict(_layout(old))
    cols = []
    for f in new.schema.fields:
        if have.get(f.name) == f.dataType.simpleString():
            cols.append(F.col(f.name))
        elif f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return old.select(*cols)


def incremental_enrich(spark: SparkSession, source: DataFrame, path: str, keys: Sequence[str],
                       enrich: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Enrich only rows whose key is absent from the table at ``path``, append them, read it back.

    The anti join runs before ``enrich``, so existing rows are never
    recomputed; results are persisted, so each key is enriched once.
    """
    table = IncrementalTable(spark, path)
    existing = table.read()
    pending = source if existing is None else unseen_rows(source, existing, keys)
    table.append(enrich(pending))
    return table.read()


def write_version(df: DataFrame, base: str) -> str:
    """Write ``df`` as the next numbered version under ``base`` and return its folder.

    Earlier versions are left in place, so a reader of the previous version is
    never disturbed and nothing written before is deleted.
    """
    versions = [c for c in _children(df.sparkSession, base) if c.startswith("v=")]
    nxt = f"{base.rstrip('/')}/v={len(versions):05d}"
    df.write.mode("errorifexists").parquet(nxt)
    return nxt


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest completely written version under ``base``, or None."""
    for name in reversed([c for c in _children(spark, base) if c.startswith("v=")]):
        path = f"{base.rstrip('/')}/{name}"
        if path_exists(spark, path + "/_SUCCESS"):
            return path
    return None


def first_readable(spark: SparkSession, base: str, load: Callable[[str], object]) -> object | None:
    """What ``load`` makes of the first folder under ``base`` that it can read; None if there is none."""
    for name in _children(spark, base):
        found = load(f"{base.rstrip('/')}/{name}")
        if found is not None:
            return found
    return None
