"""Landed JSON and CSV files read with an explicit schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON files whose outer array is split into one row per element."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files with a header line and optional double quotes."""
    return (spark.read.schema(schema).option("header", True).option("quote", '"')
                 .option("escape", '"').csv(path))
