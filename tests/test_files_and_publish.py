"""Landed-file readers, publishing and the date window, on files written by the test."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import types as T

from tidemark.operators.loading import materialize
from tidemark.operators.relational import date_range_filter
from tidemark.sources.files import read_csv_records, read_json_records


def test_json_array_file_becomes_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "a.json"), "w") as f:
        json.dump([{"id": 1, "name": "x"}, {"id": 2, "name": None}], f, indent=2)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    rows = sorted(read_json_records(spark, folder, schema).collect())
    assert [(r.id, r.name) for r in rows] == [(1, "x"), (2, None)]


def test_csv_with_quotes(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write('date,sector,value\n2024-01-01,"Data, Science",1.5\n2024-01-02,"say ""hi""",2\n')
    schema = T.StructType([T.StructField("date", T.DateType()), T.StructField("sector", T.StringType()),
                           T.StructField("value", T.DoubleType())])
    rows = sorted(read_csv_records(spark, folder, schema).collect())
    assert [(r.sector, r.value) for r in rows] == [("Data, Science", 1.5), ('say "hi"', 2.0)]


def test_materialize_view_and_tables(spark):
    df = spark.createDataFrame([(1,)], "x int")
    materialize(df, "published_view")
    assert spark.sql("select count(*) from published_view").first()[0] == 1
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    materialize(df, "published_table", "ignore", path)
    materialize(spark.createDataFrame([(2,), (3,)], "x int"), "published_table", "ignore", path)
    assert spark.read.parquet(path).count() == 1
    replaced = materialize(spark.createDataFrame([(2,), (3,)], "x int"), "replaced", "replace",
                           path + "_versions")
    again = materialize(spark.createDataFrame([(4,)], "x int"), "replaced", "replace", path + "_versions")
    assert replaced.count() == 2 and again.count() == 1
    assert spark.sql("select count(*) from replaced").first()[0] == 1


def test_date_range_is_inclusive(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 2, 3)], "d date")
    assert date_range_filter(df, "d", dt.date(2024, 1, 1), dt.date(2024, 1, 2)).count() == 2
    assert date_range_filter(df, "d", hi=dt.date(2024, 1, 1)).count() == 1
