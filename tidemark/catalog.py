"""Raw-table schemas and access to raw tables plus rows appended by loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .functions.times import wall_clock

_S, _D, _I, _L, _DT, _TS = (T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(),
                            T.DateType(), T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Column layout of each raw table; every table also carries loaded_at.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "headlines": _schema(("article_id", _S), ("source_name", _S), ("author", _S), ("title", _S),
                         ("description", _S), ("url", _S), ("published_at", _TS),
                         ("full_text", _S), ("loaded_at", _TS)),
    "api_responses": _schema(("response_id", _L), ("source", _S), ("request_key", _S),
                             ("window_start", _TS), ("window_end", _TS), ("fetched_at", _TS),
                             ("body", _S)),
    "turnover_obs": _schema(("series_id", _S), ("year", _I), ("period", _S), ("period_name", _S),
                            ("value", _D), ("footnotes", _S), ("industry_code", _S),
                            ("industry_name", _S), ("loaded_at", _TS)),
    "survey_obs": _schema(("series_id", _S), ("year", _I), ("period", _S), ("period_name", _S),
                          ("value", _D), ("loaded_at", _TS)),
    "econ_obs": _schema(("series_id", _S), ("observation_date", _DT), ("value", _D),
                        ("loaded_at", _TS)),
    "postings_obs": _schema(("series_id", _S), ("observation_date", _DT), ("value", _D),
                            ("loaded_at", _TS)),
    "price_obs": _schema(("ticker", _S), ("observation_date", _DT), ("close_val", _D),
                         ("loaded_at", _TS)),
    "layoff_events": _schema(("layoff_id", _S), ("company", _S), ("location_hq", _S),
                             ("industry", _S), ("laid_off_count", _L), ("percentage", _D),
                             ("laid_off_date", _DT), ("stage", _S), ("funds_raised_m", _D),
                             ("country", _S), ("source_url", _S), ("loaded_at", _TS)),
    "market_snapshots": _schema(("market_id", _S), ("question", _S), ("outcome", _S),
                                ("probability", _D), ("volume", _D), ("liquidity", _D),
                                ("end_date", _DT), ("snapshot_date", _DT), ("loaded_at", _TS)),
}

# Logical keys that loaders uphold and quality checks verify.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "headlines": ("article_id",),
    "turnover_obs": ("series_id", "year", "period"),
    "survey_obs": ("series_id", "year", "period"),
    "econ_obs": ("series_id", "observation_date"),
    "postings_obs": ("series_id", "observation_date"),
    "price_obs": ("ticker", "observation_date"),
    "layoff_events": ("layoff_id",),
    "market_snapshots": ("market_id", "outcome", "snapshot_date"),
}


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root`` (one Parquet file or folder each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system."""
    return _exists(spark, path)


class Tables:
    """Raw tables under a root folder, optionally extended by loader appends.

    ``appended_root`` holds one Parquet folder per raw table with the rows that
    loaders added; reading a table returns the landed rows plus those, so a
    load followed by a refresh sees its own writes without touching the
    original files. ``store`` is where tables derived from this view of the
    raw data (labels, embeddings, index) are kept, so derived tables of
    different views never mix.
    """

    def __init__(self, spark: SparkSession, root: str, appended_root: str | None = None,
                 store: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.appended_root = appended_root.rstrip("/") if appended_root else None
        self.store = store.rstrip("/") if store else None

    def appended_path(self, name: str) -> str | None:
        return f"{self.appended_root}/{name}" if self.appended_root else None

    def landed(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, name))

    def __call__(self, name: str) -> DataFrame:
        df = self.landed(name)
        extra = self.appended_path(name)
        if extra and _exists(self.spark, extra):
            df = df.unionByName(self.spark.read.parquet(extra), allowMissingColumns=True)
        return df

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], RAW_SCHEMAS[name])


def with_loaded_at(df: DataFrame, loaded_at=None) -> DataFrame:
    """Stamp rows with a load time (the current timestamp unless given)."""
    stamp = wall_clock(loaded_at) if loaded_at is not None \
        else F.localtimestamp()
    return df.withColumn("loaded_at", stamp)
