"""Normalisers of landed responses: strict about JSON, lenient about single cells.

Every payload below is made up for the test.
"""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tidemark.catalog import RAW_SCHEMAS
from tidemark.operators.timeseries import detect_spikes
from tidemark.plans import loads
from tidemark.sources import payloads as pl

from .payload_helpers import responses


@pytest.mark.parametrize("body, usable", [
    ('{"articles": []}', True), ("[1, 2]", True), ("null", True), ('"busy"', True), ("17", True),
    ('{"articles": []} <html>', False), ("{'articles': []}", False), ("<html></html>", False),
    ("", False), ('{"articles": [', False), ("1, 2", False)])
def test_only_one_whole_json_value_counts_as_json(spark, body, usable):
    df = responses(spark, [(1, "gdelt", "tides", body)])
    assert df.select(pl.is_json(F.col("body"))).first()[0] is usable
    assert ([r.reason for r in pl.rejected_responses(df).collect()] == ["unparsable"]) is not usable


def test_articles_before_trailing_markup_are_not_read(spark):
    body = ('{"articles": [{"url": "https://harbour.test/a", "title": "Crane drivers retrain",'
            ' "seendate": "20230228T235959Z"}]}')
    good, damaged = responses(spark, [(1, "gdelt", "q", body)]), responses(spark, [(1, "gdelt", "q", body + "<br>")])
    row = pl.normalize_archive_articles(good).first()
    assert (row.source_name, row.published_at) == ("gdelt", dt.datetime(2023, 2, 28, 23, 59, 59))
    assert pl.normalize_archive_articles(damaged).count() == 0


def test_offsets_cross_midnight_and_leap_day(spark):
    times = {"2024-02-29T23:30:00-01:00": dt.datetime(2024, 3, 1, 0, 30),
             "2024-03-01T00:15:00+05:45": dt.datetime(2024, 2, 29, 18, 30),
             "2023-02-29T10:00:00Z": None}
    items = [{"url": f"https://harbour.test/{i}", "title": "Dock", "publishedAt": t} for i, t in enumerate(times)]
    df = responses(spark, [(1, "newsapi", "q", {"status": "ok", "articles": items})])
    got = {r.position: r.published_at for r in pl.normalize_news_api(df).collect()}
    assert got == {i: t for i, t in enumerate(times.values()) if t}


ZONE_SCRIPT = """
import sys
from pyspark.sql import functions as F
from tidemark.functions.filters import attribute_filter
from tidemark.functions.times import epoch_seconds_to_ntz, iso_to_utc_ntz
from tidemark.operators.relational import since_ts
from tidemark.session import build_session
spark = build_session(master="local[1]", conf={"spark.ui.enabled": "false", "spark.sql.warehouse.dir": sys.argv[1]})
row = spark.sql("SELECT timestamp_ntz'2020-01-01 00:00:00' AS t").select(
    iso_to_utc_ntz(F.lit("2026-01-17T11:52:00Z")).cast("string"),
    epoch_seconds_to_ntz(F.lit(86400)).cast("string"), since_ts("t", "2020-01-01"),
    attribute_filter({"@lte": {"t": "2020-01-01"}}, {"t": "timestamp"})).first()
print("ROW", *row, sep="|")
"""


def test_times_do_not_depend_on_the_machines_zone(tmp_path):
    run = subprocess.run([sys.executable, "-c", ZONE_SCRIPT, str(tmp_path)], capture_output=True, text=True,
                         env=os.environ | {"TZ": "America/New_York", "PYTHONPATH": os.pathsep.join(sys.path)})
    assert "ROW|2026-01-17 11:52:00|1970-01-02 00:00:00|True|True" in run.stdout, run.stderr[-2000:]


def test_forum_story_needs_a_page_and_a_time_that_a_date_can_hold(spark):
    hits = [{"title": "Ferry pilots", "created_at_i": 951782400, "objectID": "f7"},
            {"title": "Far future", "created_at_i": 99999999999999, "objectID": "f8"},
            {"title": "No page at all", "created_at_i": 951782400}]
    rows = pl.normalize_forum_stories(responses(spark, [(1, "hn", "q", {"hits": hits})])).collect()
    assert [(r.title, r.published_at) for r in rows] == [("Ferry pilots", dt.datetime(2000, 2, 29))]
    assert rows[0].url.endswith("id=f7") and rows[0].article_id


def test_values_that_no_double_holds_are_null(spark):
    body = {"observations": [{"date": "2021-05-01", "value": "1e999"}, {"date": "2021-06-01", "value": "-2.5e1"}]}
    rows = pl.flatten_dated_series(responses(spark, [(1, "fred", "GAUGE", body)])).collect()
    assert [(r.observation_date.month, r.value) for r in rows] == [(5, None), (6, -25.0)]


def test_one_bad_count_leaves_the_other_layoffs(spark):
    table = {"columns": [{"id": "n", "name": "Company", "type": "text"}, {"id": "k", "name": "# Laid Off", "type": "number"}],
             "rows": [{"id": "1", "cellValuesByColumnId": {"n": "Quay Ltd", "k": 1e30}},
                      {"id": "2", "cellValuesByColumnId": {"n": "Mole Ltd", "k": 12}}]}
    rows = pl.decode_shared_table(responses(spark, [(1, "layoff_grid", "p", {"data": {"table": table}})])).collect()
    assert {r.company: r.laid_off_count for r in rows} == {"Quay Ltd": None, "Mole Ltd": 12}


def test_price_times_out_of_range_are_skipped(spark):
    chart = {"timestamp": [1709164800, 10 ** 15], "indicators": {"quote": [{"close": [4.5, 5.5]}]}}
    rows = pl.flatten_price_chart(responses(spark, [(1, "price_chart", "KAY", {"chart": {"result": [chart]}})])).collect()
    assert [(r.observation_date, r.close_val) for r in rows] == [(dt.date(2024, 2, 29), 4.5)]


def test_csv_line_breaks_inside_quotes_belong_to_the_field(spark):
    text = ('sector_name,date,idx_index\r\n"Boats\nand ""piers""",2022-08-01,41\r\nropes, 2022-08-02 ,"42.5"\r\n'
            'nets,2022-02-30,43\r\n')
    rows = pl.normalize_index_csv(responses(spark, [(1, "postings_csv", "sectors", text)])).collect()
    assert sorted((r.series_id, r.value) for r in rows) == [('BOATS\nAND "PIERS"', 41.0), ("ROPES", 42.5)]


def test_windows_of_a_leap_february(spark):
    span = spark.sql("SELECT timestamp_ntz'2024-02-28 12:00:00' AS a, timestamp_ntz'2024-03-01 00:00:00' AS b")
    cut, = span.select(pl.month_windows(F.col("a"), F.col("b"))).first()
    assert [(w.window_start, w.window_end) for w in cut] == [(dt.datetime(2024, 2, 28, 12), dt.datetime(2024, 3, 1))]


def test_lowest_of_two_postings_files_is_loaded(spark):
    files = [(i, "postings_csv", "US_TOTAL", f"date,all_index\n2025-07-04,{v}\n") for i, v in enumerate((71, 68, 70))]
    none = spark.createDataFrame([], RAW_SCHEMAS["postings_obs"])
    assert [r.value for r in loads.new_postings_rows(responses(spark, files), none).collect()] == [68.0]


def test_constant_series_has_no_spike(spark):
    months = [(dt.date(2022, m, 1), 100 * 5 / 22, 22) for m in range(1, 9)]
    jump = [(dt.date(2022, 9, 1), 30.0, 22)]
    df = spark.createDataFrame(months + jump, "month date, share double, n int")
    flags = [r.is_spike for r in detect_spikes(df, "share", "n").orderBy("month").collect()]
    assert flags == [False] * 8 + [True]


@pytest.mark.parametrize("body", [
    '{"chart": {"result": [{"timestamp": [1709164800, 1709251200, 1709337600, 1709424000], '
    '"indicators": {"quote": [{"close": [4.5, %s, null, 6]}]}}]}}' % bad for bad in ("NaN", '"n/a"', '"NaN"')])
def test_one_bad_close_leaves_the_others(spark, body):
    df = responses(spark, [(1, "price_chart", "KAY", body)])
    assert [r.close_val for r in pl.flatten_price_chart(df).collect()] == [4.5, 6.0]
    assert pl.rejected_responses(df).count() == 0


def test_a_window_with_an_unreadable_response_is_fetched_again(spark):
    months = [dt.datetime(2024, m, 1) for m in (1, 2, 3)]
    rows = [(i, "gdelt", "tides", months[i], months[i + 1], months[2], body)
            for i, body in enumerate(('{"articles": []} <html>', '{"articles": []}'))]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["api_responses"])
    left = loads.backfill_windows(df, months[0].date(), months[2].date()).collect()
    assert [r.window_start for r in left] == [months[0]]


@pytest.mark.parametrize("parse, source", [(pl.normalize_news_api, "newsapi"), (pl.flatten_period_series, "bls")])
def test_bodies_are_parsed_once_though_their_status_is_asked_for(spark, capsys, parse, source):
    parse(responses(spark, [(1, source, "tides", "{}")])).explain()
    assert capsys.readouterr().out.count("from_json(") == 1
