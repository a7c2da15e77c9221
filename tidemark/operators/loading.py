"""Idempotent loading: first copy per key, insert only absent keys, append with a load stamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import with_loaded_at
from ..session import ensure_checkpoint_dir
from .relational import first_per_key, unseen_rows


def first_copies(candidates: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One candidate per key: the first by ``order`` (earliest fetch, then id, then position)."""
    return first_per_key(candidates, keys, [F.col(c).asc_nulls_last() for c in order])


def insert_if_absent(candidates: DataFrame, target: DataFrame, keys: Sequence[str],
                     order: Sequence[str]) -> DataFrame:
    """Rows to append: the first copy of every key that ``target`` lacks.

    Keys already present are never updated, so a revised value in a later
    response changes nothing and re-running over the same inputs plus the
    appended rows adds nothing. The first copies are checkpointed, because both the
    search for their keys in ``target`` and the result need them, and deriving
    candidates means parsing every response.
    """
    ensure_checkpoint_dir(candidates.sparkSession)
    return unseen_rows(first_copies(candidates, keys, order).checkpoint(), target, keys, prune_target=True)


def append_rows(rows: DataFrame, path: str, columns: Sequence[str], loaded_at=None) -> None:
    """Append rows to the Parquet table at ``path`` with a load timestamp.

    The anti join that produced ``rows`` reads the same table, so a replayed
    append (after a failed attempt) re-derives an empty set and writes nothing
    twice; a single writer per table is assumed.
    """
    with_loaded_at(rows.select(*columns), loaded_at).write.mode("append").parquet(path)


def materialize(df: DataFrame, name: str, mode: str = "view", path: str | None = None) -> DataFrame:
    """Publish a result under ``name`` and return the published DataFrame.

    'view': a temporary view of the plan. 'replace': the result is written as
    the next version under ``path`` and the view reads that version (earlier
    versions stay, nothing is deleted). 'ignore': written to ``path`` only when
    nothing is there yet, then read from there.
    """
    from .incremental import write_version

    if mode == "view":
        df.createOrReplaceTempView(name)
        return df
    if mode not in ("replace", "ignore") or path is None:
        raise ValueError("tables need a path and mode 'replace' or 'ignore'")
    target = write_version(df, path) if mode == "replace" else path
    if mode == "ignore":
        df.write.mode("ignore").parquet(path)
    published = df.sparkSession.read.parquet(target)
    published.createOrReplaceTempView(name)
    return published
