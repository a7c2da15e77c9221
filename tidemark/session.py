"""Session settings and the shared store that incremental jobs write to."""

from __future__ import annotations

import hashlib
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock for naive timestamps, and adaptive
# execution so shuffle sizes, skewed joins and broadcast choices are re-planned
# from runtime statistics.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "tidemark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Incremental tables, stream checkpoints and lineage cuts live there so that
    they survive the loss of any executor. The setting must name storage every
    node can reach; it is read from the session. Without it, the session's
    table warehouse (``spark.sql.warehouse.dir``), the cluster's configured
    home for managed tables, is used instead.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        value = spark.conf.get("spark.sql.warehouse.dir", None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return value.rstrip("/")


def store_for(spark: SparkSession, data_root: str) -> str:
    """Folder for tables derived from the raw tables under ``data_root``.

    Each raw-table root gets its own folder, so incremental outputs built from
    one set of raw tables are never mixed with those of another.
    """
    digest = hashlib.md5(data_root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tidemark-store/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint()`` a folder when the context has none: the shared root's ``rdd`` folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")


def ship_package(spark: SparkSession) -> None:
    """Give every Python worker this package, once per Spark application.

    Functions that run inside tasks are found by import. Where executors have the
    package installed this changes nothing; elsewhere they fetch the archive from
    the Spark driver, as with ``--py-files``.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    source = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="tidemark-")) / "tidemark-package.zip"
    with zipfile.ZipFile(archive, "w") as package:
        for module in sorted(source.rglob("*.py")):
            package.write(module, module.relative_to(source.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


_shipped: set[str] = set()
