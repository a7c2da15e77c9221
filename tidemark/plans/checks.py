"""Raw-table quality checks and the gate that stops a refresh before any write."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import RAW_KEYS, Tables
from ..operators import quality as q

# Columns each raw table must fill, in report order.
REQUIRED_COLUMNS = [("headlines", ["article_id"]), ("price_obs", ["ticker", "observation_date"]),
                    ("layoff_events", ["layoff_id"]),
                    ("turnover_obs", ["series_id", "year", "period"]),
                    ("survey_obs", ["series_id", "year", "period"]),
                    ("econ_obs", ["series_id", "observation_date"]),
                    ("postings_obs", ["series_id", "observation_date"]),
                    ("market_snapshots", ["market_id", "snapshot_date"])]
UNIQUE_TABLES = ["headlines", "layoff_events", "turnover_obs", "survey_obs", "econ_obs"]


def null_checks_of(t: Tables) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [q.null_counts(t(tb), tb, cols) for tb, cols in REQUIRED_COLUMNS])


def source_null_checks(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the sixteen required raw-table columns, one row per check."""
    return null_checks_of(Tables(spark, root))


SOURCE_NULL_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT '{tb}' AS table_name, '{c}' AS column_name, count_if({c} IS NULL) AS null_count, "
    f"count_if({c} IS NULL) = 0 AS passed FROM {tb}"
    for tb, cols in REQUIRED_COLUMNS for c in cols)


def duplicates_of(t: Tables) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [q.duplicate_keys(t(tb), tb, RAW_KEYS[tb]) for tb in UNIQUE_TABLES])


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every key value held by more than one row in the five checked raw tables."""
    return duplicates_of(Tables(spark, root))


def _dup_sql(tb: str) -> str:
    keys = RAW_KEYS[tb]
    if len(keys) == 1:
        return (f"SELECT '{tb}' AS table_name, CAST({keys[0]} AS VARCHAR) AS key_text, count(*) AS copies "
                f"FROM {tb} WHERE {keys[0]} IS NOT NULL GROUP BY {keys[0]} HAVING count(*) > 1")
    text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), 'NULL')" for k in keys)
    return (f"SELECT '{tb}' AS table_name, {text} AS key_text, count(*) AS copies FROM {tb} "
            f"GROUP BY {', '.join(keys)} HAVING count(*) > 1")


DUPLICATE_KEYS_SQL = " UNION ALL ".join(_dup_sql(tb) for tb in UNIQUE_TABLES)


def empty_table_check(spark: SparkSession, root: str) -> DataFrame:
    """One failure row when the labour-turnover table is empty."""
    return q.empty_table(Tables(spark, root)("turnover_obs"), "turnover_obs")


EMPTY_TABLE_CHECK_SQL = ("SELECT 'turnover_obs' AS table_name, 1 AS failure "
                         "FROM (SELECT count(*) AS n FROM turnover_obs) WHERE n = 0")


def quality_report_of(t: Tables) -> DataFrame:
    nulls = null_checks_of(t).select(
        F.concat(F.lit("not_null:"), F.col("table_name"), F.lit("."), F.col("column_name"))
        .alias("check_name"), F.col("null_count").alias("failures"))
    unique_parts = []
    for tb in UNIQUE_TABLES:
        dup = q.duplicate_keys(t(tb), tb, RAW_KEYS[tb])
        unique_parts.append(dup.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(f"unique:{tb}.{','.join(RAW_KEYS[tb])}").alias("check_name"), "failures"))
    empty = t("turnover_obs").limit(1).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("not_empty:turnover_obs").alias("check_name"),
        F.when(F.col("n") == 0, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("failures"))
    report = reduce(DataFrame.unionByName, [nulls, *unique_parts, empty])
    return (report.withColumn("passed", F.col("failures") == 0)
                  .withColumn("all_passed", F.min(F.col("passed").cast("int"))
                              .over(Window.partitionBy()) == 1))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """All 22 raw-table checks with pass flags and an overall verdict on every row."""
    return quality_report_of(Tables(spark, root))


QUALITY_GATE_SQL = f"""
WITH r AS (
  SELECT 'not_null:' || table_name || '.' || column_name AS check_name, null_count AS failures
  FROM ({SOURCE_NULL_CHECKS_SQL})
  UNION ALL
  SELECT 'unique:' || t || '.' || k AS check_name, n AS failures FROM (
    {" UNION ALL ".join(f"SELECT '{tb}' AS t, '{','.join(RAW_KEYS[tb])}' AS k, "
                        f"(SELECT count(*) FROM ({_dup_sql(tb)})) AS n" for tb in UNIQUE_TABLES)})
  UNION ALL
  SELECT 'not_empty:turnover_obs', CASE WHEN (SELECT count(*) FROM turnover_obs) = 0 THEN 1 ELSE 0 END
)
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed,
       bool_and(failures = 0) OVER () AS all_passed FROM r
"""


def enforce_gate(report: DataFrame) -> DataFrame:
    """Raise QualityGateError when any check failed; otherwise return the (small) report.

    The report holds one row per check, so bringing it to the driver is bounded.
    """
    failed = [r.check_name for r in report.filter(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise q.QualityGateError(f"quality gate failed: {', '.join(failed)}")
    return report
