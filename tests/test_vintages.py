"""Facts as known at earlier dates, against the facts over tables cut at each date."""

import datetime as dt

import pytest

from tidemark.plans import marts, vintages

from .conftest import assert_same_rows, duck_over

TABLES = ["econ_obs", "turnover_obs", "layoff_events", "price_obs", "headlines", "market_snapshots"]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_each_date_knows_earlier_loads_only(spark, data_dir, scale):
    con = duck_over(f"{data_dir}/{scale}")
    first, last = con.sql("SELECT min(loaded_at), max(loaded_at) FROM econ_obs").fetchall()[0]
    for name in TABLES:
        con.execute(f"CREATE TABLE all_{name} AS SELECT * FROM {name}")
    month, created = first.year * 12 + first.month, False
    while month <= last.year * 12 + last.month:
        as_of = dt.date(month // 12, month % 12 + 1, 1)
        for name in TABLES:
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM all_{name} WHERE loaded_at < TIMESTAMP '{as_of}'")
        rows = f"SELECT DATE '{as_of}' AS as_of, * FROM ({marts.INTEGRATED_FACTS_SQL})"
        con.execute(f"INSERT INTO facts {rows}" if created else f"CREATE TABLE facts AS {rows}")
        month, created = month + 1, True
    assert_same_rows(vintages.facts_as_known(spark, f"{data_dir}/{scale}"), con, "SELECT * FROM facts")


def test_without_any_load_nothing_was_known(spark, data_dir, tmp_path):
    for name in TABLES:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert vintages.facts_as_known(spark, str(tmp_path)).isEmpty()
