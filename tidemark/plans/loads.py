"""Loads of landed API responses into the raw tables.

Each ``load_*`` job appends the first copy (earliest fetch, then response id, then
position) of every key that the raw table lacks, with a load time, to a store of
appended rows, and returns the rows of that store. ``Tables(..., appended_root=...)``
reads them together with the landed tables; a second run over the same responses
appends nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import RAW_SCHEMAS, Tables
from ..functions.times import wall_clock
from ..operators.loading import append_rows, insert_if_absent
from ..operators.relational import first_per_key, union_feeds
from ..session import store_for
from ..sources import payloads as pl
from .staged import HEADLINE_COLUMNS

ORDER = ["fetched_at", "response_id", "position"]
NEWS_SOURCES = ["newsapi", "gdelt", "hn"]


def _norm_out(df: DataFrame) -> DataFrame:
    return df.select("response_id", F.col("position").cast("int").alias("position"),
                     *pl.HEADLINE_FIELDS)


def normalize_news_api(spark: SparkSession, root: str) -> DataFrame:
    """Landed news-API responses as headline rows."""
    return _norm_out(pl.normalize_news_api(Tables(spark, root)("api_responses")))


def normalize_archive_articles(spark: SparkSession, root: str) -> DataFrame:
    """Landed news-archive responses as headline rows."""
    return _norm_out(pl.normalize_archive_articles(Tables(spark, root)("api_responses")))


def normalize_forum_stories(spark: SparkSession, root: str) -> DataFrame:
    """Landed forum search responses as headline rows."""
    return _norm_out(pl.normalize_forum_stories(Tables(spark, root)("api_responses")))


def news_candidates(responses: DataFrame) -> DataFrame:
    return union_feeds(pl.normalize_news_api(responses), pl.normalize_archive_articles(responses),
                       pl.normalize_forum_stories(responses))


def new_headlines(responses: DataFrame, headlines: DataFrame) -> DataFrame:
    rows = insert_if_absent(news_candidates(responses), headlines, ["article_id"], ORDER)
    return rows.select(*pl.HEADLINE_FIELDS)


def load_news_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Articles of all three news feeds that the headline table lacks, first copy each."""
    return appended_rows(loaded(spark, root, "headlines"), "headlines", pl.HEADLINE_FIELDS)


OBSERVATION_FIELDS = ["series_id", "observation_date", "value"]
PRICE_FIELDS = ["ticker", "observation_date", "close_val"]
LABOUR_KEYS = ["target", "series_id", "year", "period"]
LABOUR_COLUMNS = ["target", "series_id", "year", "period", "period_name", "value", "footnotes"]


def new_labour_rows(responses: DataFrame, turnover: DataFrame, survey: DataFrame) -> DataFrame:
    existing = (turnover.select(F.lit("turnover_obs").alias("target"), "series_id", "year", "period")
                .unionByName(survey.select(F.lit("survey_obs").alias("target"), "series_id",
                                           "year", "period")))
    cands = pl.flatten_period_series(responses)
    rows = insert_if_absent(cands, existing, LABOUR_KEYS,
                            ["fetched_at", "response_id", "series_pos", "position"])
    return rows.select(*LABOUR_COLUMNS)


def load_labour_series(spark: SparkSession, root: str) -> DataFrame:
    """Labour-statistics rows that the turnover and survey tables lack."""
    t = loaded(spark, root, "turnover_obs", "survey_obs")
    turnover = appended_rows(t, "turnover_obs", [c for c in LABOUR_COLUMNS if c != "target"])
    survey = appended_rows(t, "survey_obs", [c for c in LABOUR_COLUMNS if c not in ("target", "footnotes")])
    return (turnover.select(F.lit("turnover_obs").alias("target"), "*")
            .unionByName(survey.select(F.lit("survey_obs").alias("target"), "*",
                                       F.lit(None).cast("string").alias("footnotes"))))


def new_econ_rows(responses: DataFrame, econ: DataFrame) -> DataFrame:
    rows = insert_if_absent(pl.flatten_dated_series(responses), econ,
                            ["series_id", "observation_date"], ORDER)
    return rows.select("series_id", "observation_date", "value")


def load_econ_series(spark: SparkSession, root: str) -> DataFrame:
    """Dated-series observations that the economic series table lacks."""
    return appended_rows(loaded(spark, root, "econ_obs"), "econ_obs", OBSERVATION_FIELDS)


def new_postings_rows(responses: DataFrame, postings: DataFrame) -> DataFrame:
    rows = insert_if_absent(pl.normalize_index_csv(responses), postings,
                            ["series_id", "observation_date"], ["value", *ORDER])
    return rows.select("series_id", "observation_date", "value")


def load_job_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings index rows that the postings table lacks; the lowest landed value wins."""
    return appended_rows(loaded(spark, root, "postings_obs"), "postings_obs", OBSERVATION_FIELDS)


LAYOFF_FIELDS = ["layoff_id", "company", "location_hq", "industry", "laid_off_count",
                 "percentage", "laid_off_date", "stage", "funds_raised_m", "country", "source_url"]


def new_layoff_rows(responses: DataFrame, events: DataFrame) -> DataFrame:
    rows = insert_if_absent(pl.decode_shared_table(responses), events, ["layoff_id"], ORDER)
    return rows.select(*LAYOFF_FIELDS)


def load_layoff_events(spark: SparkSession, root: str) -> DataFrame:
    """Layoff-tracker events whose content id the layoff table lacks."""
    return appended_rows(loaded(spark, root, "layoff_events"), "layoff_events", LAYOFF_FIELDS)


def new_price_rows(responses: DataFrame, prices: DataFrame) -> DataFrame:
    rows = insert_if_absent(pl.flatten_price_chart(responses), prices,
                            ["ticker", "observation_date"], ORDER)
    return rows.select("ticker", "observation_date", "close_val")


def load_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily closes that the price table lacks."""
    return appended_rows(loaded(spark, root, "price_obs"), "price_obs", PRICE_FIELDS)


SNAPSHOT_FIELDS = ["market_id", "question", "outcome", "probability", "volume", "liquidity",
                   "end_date", "snapshot_date"]


def new_snapshot_rows(responses: DataFrame, snapshots: DataFrame) -> DataFrame:
    rows = insert_if_absent(pl.explode_market_outcomes(responses), snapshots,
                            ["market_id", "outcome", "snapshot_date"],
                            ["fetched_at", "response_id", "market_pos", "position"])
    return rows.select(*SNAPSHOT_FIELDS)


def load_market_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Topic-filtered market outcome rows that the snapshot table lacks."""
    return appended_rows(loaded(spark, root, "market_snapshots"), "market_snapshots", SNAPSHOT_FIELDS)


def rejected_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses that loaders set aside, with the reason."""
    return pl.rejected_responses(Tables(spark, root)("api_responses"))


BACKFILL_START = _dt.date(2020, 1, 1)
BACKFILL_END = _dt.date(2026, 7, 1)


def backfill_windows(responses: DataFrame, start: _dt.date = BACKFILL_START,
                     end: _dt.date = BACKFILL_END) -> DataFrame:
    """Month windows per archive or forum query that lack a usable landed response."""
    news = pl.of_source(responses, "gdelt", "hn")
    wanted = (news.select("source", "request_key").distinct()
                  .select("source", "request_key", F.explode(pl.month_windows(
                      wall_clock(start), wall_clock(end)))
                      .alias("w"))
                  .select("source", "request_key", "w.window_start", "w.window_end"))
    done = news.filter(pl.is_json(F.col("body")) & F.json_object_keys("body").isNotNull()) \
        .select("source", "request_key", "window_start", "window_end")
    return wanted.join(done, ["source", "request_key", "window_start", "window_end"], "left_anti")


def pending_backfill_windows(spark: SparkSession, root: str) -> DataFrame:
    """What a stopped news backfill still has to fetch, from 2020-01 up to 2026-07."""
    return backfill_windows(Tables(spark, root)("api_responses"))


# ----------------------------------------------------------------- running loads

# What each raw table receives from landed responses, and the columns appended.
LOADERS = {
    "headlines": (lambda t: new_headlines(t("api_responses"), t("headlines")),
                  HEADLINE_COLUMNS[:-1]),
    "econ_obs": (lambda t: new_econ_rows(t("api_responses"), t("econ_obs")),
                 ["series_id", "observation_date", "value"]),
    "postings_obs": (lambda t: new_postings_rows(t("api_responses"), t("postings_obs")),
                     ["series_id", "observation_date", "value"]),
    "price_obs": (lambda t: new_price_rows(t("api_responses"), t("price_obs")),
                  ["ticker", "observation_date", "close_val"]),
    "layoff_events": (lambda t: new_layoff_rows(t("api_responses"), t("layoff_events")),
                      LAYOFF_FIELDS),
    "market_snapshots": (lambda t: new_snapshot_rows(t("api_responses"), t("market_snapshots")),
                         SNAPSHOT_FIELDS),
}


def run_load(t: Tables, table: str, rows: DataFrame | None = None, loaded_at=None) -> None:
    """Append the new rows for one raw table into the store of appended rows."""
    if t.appended_root is None:
        raise ValueError("Tables needs an appended_root to load into")
    if table in ("turnover_obs", "survey_obs"):
        labour = rows if rows is not None else new_labour_rows(
            t("api_responses"), t("turnover_obs"), t("survey_obs"))
        part = labour.filter(F.col("target") == table).drop("target")
        cols = [c for c in RAW_SCHEMAS[table].fieldNames() if c != "loaded_at"]
        part = part.select(*[F.col(c) if c in part.columns else
                             F.lit(None).cast(RAW_SCHEMAS[table][c].dataType).alias(c) for c in cols])
        append_rows(part, t.appended_path(table), cols, loaded_at)
        return
    build, cols = LOADERS[table]
    append_rows(rows if rows is not None else build(t), t.appended_path(table), cols, loaded_at)


def appended_rows(t: Tables, table: str, columns: list[str]) -> DataFrame:
    """Rows appended to ``table`` under the store so far (empty when none)."""
    from ..catalog import path_exists
    path = t.appended_path(table)
    if path and path_exists(t.spark, path):
        return t.spark.read.parquet(path).select(*columns)
    return t.empty(table).select(*columns)


def loaded(spark: SparkSession, root: str, *names: str) -> Tables:
    """Append what has landed to the given raw tables and return them with their appended rows.

    Appended rows are kept under the shared store with their load time, apart from the
    landed tables. Keys loaded earlier are absent from the next load, so a rerun appends
    nothing.
    """
    t = Tables(spark, root, appended_root=f"{store_for(spark, root)}/loads")
    for name in names:
        run_load(t, name)
    return t


def revisions(stored: DataFrame, landed: DataFrame, keys: list[str], value: str, place: list[str]) -> DataFrame:
    """Stored values that a later response gives differently: keys, stored_value, revised_value, revised_at.

    A key's stored value is that of its first load. Of the values fetched after it, the
    latest counts; ``place`` orders values within one response.
    """
    first = first_per_key(stored.select(*keys, F.col(value).alias("stored_value"), "loaded_at"), keys,
                          [F.col("loaded_at").asc(), F.col("stored_value").desc_nulls_last()])
    later = (landed.select(*keys, F.col(value).alias("revised_value"), "fetched_at", "response_id",
                           *[F.col(c).alias(f"_{c}") for c in place])
             .where("revised_value is not null").join(first, keys).where("fetched_at > loaded_at"))
    latest = first_per_key(later, keys, [F.col("fetched_at").desc(), F.col("response_id").desc(),
                                         *[F.col(f"_{c}").asc() for c in place]])
    return (latest.where("not (revised_value <=> stored_value)")
            .select(*keys, "stored_value", "revised_value", F.col("fetched_at").alias("revised_at")))


def period_key(columns: list[str]) -> Column:
    """An observation's date, or its year and period, as text."""
    return F.concat_ws("-", "year", "period") if "period" in columns else F.col("observation_date").cast("string")


def revised_observations(spark: SparkSession, root: str) -> DataFrame:
    """Stored observations that are outdated, because loads add keys but never update them."""
    t = Tables(spark, root)
    responses = t("api_responses")
    labour = pl.flatten_period_series(responses)
    dated = ["series_id", "observation_date"]
    parts = {
        **{name: revisions(t(name), labour.where(F.col("target") == name), ["series_id", "year", "period"], "value",
                           ["series_pos", "position"]) for name in ("turnover_obs", "survey_obs")},
        "econ_obs": revisions(t("econ_obs"), pl.flatten_dated_series(responses), dated, "value", ["position"]),
        "postings_obs": revisions(t("postings_obs"), pl.normalize_index_csv(responses), dated, "value", ["value"]),
        "price_obs": revisions(t("price_obs"), pl.flatten_price_chart(responses), ["ticker", "observation_date"],
                               "close_val", ["position"]),
    }
    return union_feeds(*[
        part.select(F.lit(name).alias("table_name"), F.col(part.columns[0]).alias("series_id"),
                    period_key(part.columns).alias("period_key"),
                    "stored_value", "revised_value", "revised_at") for name, part in parts.items()])


PENDING_BACKFILL_WINDOWS_SQL = """
WITH q AS (SELECT DISTINCT source, request_key FROM api_responses WHERE source IN ('gdelt', 'hn')),
m AS (SELECT generate_series AS m FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2026-06-01',
                                                        INTERVAL 1 MONTH)),
w AS (SELECT greatest(m, TIMESTAMP '2020-01-01') AS window_start,
             least(m + INTERVAL 1 MONTH, TIMESTAMP '2026-07-01') AS window_end FROM m),
done AS (SELECT source, request_key, window_start, window_end FROM api_responses
         WHERE source IN ('gdelt', 'hn') AND coalesce(json_valid(body), false)
           AND json_type(body) = 'OBJECT')
SELECT q.source, q.request_key, w.window_start, w.window_end FROM q CROSS JOIN w
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.source = q.source AND d.request_key = q.request_key
                    AND d.window_start = w.window_start AND d.window_end = w.window_end)
"""

REJECTED_RESPONSES_SQL = """
WITH h AS (SELECT *, list_transform(string_split(lower(split_part(coalesce(body, ''), chr(10), 1)), ','),
                                    lambda x: trim(replace(x, '"', ''))) AS names FROM api_responses)
SELECT response_id, source, reason FROM (
  SELECT response_id, source, CASE
    WHEN source <> 'postings_csv' AND NOT coalesce(json_valid(body), false) THEN 'unparsable'
    WHEN source = 'bls' AND coalesce(body ->> '$.status', '') <> 'REQUEST_SUCCEEDED' THEN 'failed_status'
    WHEN source = 'newsapi' AND coalesce(body ->> '$.status', '') <> 'ok' THEN 'failed_status'
    WHEN source = 'postings_csv' AND (
         len(list_filter(names, lambda x: x = 'date' OR ends_with(x, '_date'))) = 0
      OR len(list_filter(names, lambda x: contains(x, 'index'))) = 0
      OR (coalesce(request_key, '') <> 'US_TOTAL'
          AND len(list_filter(names, lambda x: x IN ('display_name', 'sector', 'sector_name'))) = 0))
      THEN 'missing_column'
    WHEN source = 'fred' AND coalesce(json_type(body, '$.observations'), 'NULL') <> 'ARRAY' THEN 'no_result'
    WHEN source = 'layoff_grid' AND coalesce(json_type(body, '$.data.table'), 'NULL') <> 'OBJECT'
      THEN 'no_result'
    WHEN source = 'price_chart' AND coalesce(json_type(body, '$.chart.result[0]'), 'NULL') = 'NULL'
      THEN 'no_result'
    WHEN source = 'gamma' AND json_type(body) <> 'ARRAY' THEN 'no_result'
  END AS reason FROM h)
WHERE reason IS NOT NULL
"""

_NUMBER_SQL = r"'^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$'"

LOAD_ECON_SERIES_SQL = f"""
WITH r AS (SELECT response_id, request_key AS series_id, fetched_at,
                  CAST(json_extract(body, '$.observations') AS JSON[]) AS obs
           FROM api_responses
           WHERE source = 'fred' AND coalesce(json_valid(body), false)
             AND json_type(body, '$.observations') = 'ARRAY'),
o AS (SELECT response_id, series_id, fetched_at, i - 1 AS position, obs[i] AS o
      FROM (SELECT *, unnest(range(1, len(obs) + 1)) AS i FROM r)),
c AS (SELECT response_id, series_id, fetched_at, position,
             CAST(try_strptime(left(o ->> '$.date', 10), '%Y-%m-%d') AS DATE) AS observation_date,
             CASE WHEN regexp_matches(o ->> '$.value', {_NUMBER_SQL})
                  THEN TRY_CAST(trim(o ->> '$.value') AS DOUBLE) END AS value
      FROM o),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id, observation_date
                                                  ORDER BY fetched_at, response_id, position) AS rn
                     FROM c WHERE observation_date IS NOT NULL) WHERE rn = 1)
SELECT series_id, observation_date, value FROM f
WHERE NOT EXISTS (SELECT 1 FROM econ_obs e WHERE e.series_id = f.series_id
                    AND e.observation_date = f.observation_date)
"""

LOAD_PRICE_HISTORY_SQL = """
WITH r AS (SELECT response_id, request_key AS ticker, fetched_at,
                  CAST(json_extract(body, '$.chart.result[0].timestamp') AS BIGINT[]) AS ts,
                  CAST(json_extract(body, '$.chart.result[0].indicators.quote[0].close') AS DOUBLE[]) AS cl
           FROM api_responses
           WHERE source = 'price_chart' AND coalesce(json_valid(body), false)
             AND coalesce(json_type(body, '$.chart.result[0]'), 'NULL') <> 'NULL'),
p AS (SELECT response_id, ticker, fetched_at, i - 1 AS position, ts[i] AS t, cl[i] AS close_val
      FROM (SELECT *, unnest(range(1, least(coalesce(len(ts), 0), coalesce(len(cl), 0)) + 1)) AS i FROM r)),
c AS (SELECT response_id, ticker, fetched_at, position,
             CAST(DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER) AS DATE) AS observation_date,
             close_val
      FROM p WHERE close_val IS NOT NULL AND NOT isnan(close_val)),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, observation_date
                                                  ORDER BY fetched_at, response_id, position) AS rn
                     FROM c) WHERE rn = 1)
SELECT ticker, observation_date, close_val FROM f
WHERE NOT EXISTS (SELECT 1 FROM price_obs x WHERE x.ticker = f.ticker
                    AND x.observation_date = f.observation_date)
"""

_KEYWORDS_SQL = " OR ".join(f"contains(lower(m ->> '$.question'), '{k}')" for k in pl.MARKET_KEYWORDS)


def _json_list_sql(field: str) -> str:
    """A market field that is a JSON array or JSON text of an array, as JSON (else NULL)."""
    return (f"CASE WHEN json_type(m, '$.{field}') = 'ARRAY' THEN m -> '$.{field}' "
            f"WHEN json_type(m, '$.{field}') = 'VARCHAR' AND coalesce(json_valid(m ->> '$.{field}'), false) "
            f"AND json_type(CAST(m ->> '$.{field}' AS JSON)) = 'ARRAY' THEN CAST(m ->> '$.{field}' AS JSON) END")


LOAD_MARKET_SNAPSHOTS_SQL = f"""
WITH r AS (SELECT response_id, fetched_at, CAST(fetched_at AS DATE) AS snapshot_date,
                  CAST(body AS JSON) AS j FROM api_responses
           WHERE source = 'gamma' AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'),
mk AS (SELECT response_id, fetched_at, snapshot_date, i - 1 AS market_pos, j -> ('$[' || (i - 1) || ']') AS m
       FROM (SELECT *, unnest(range(1, CAST(json_array_length(j) AS BIGINT) + 1)) AS i FROM r)),
kept AS (SELECT *, {_json_list_sql('outcomes')} AS outs, {_json_list_sql('outcomePrices')} AS prices
         FROM mk WHERE coalesce({_KEYWORDS_SQL}, false)),
ok AS (SELECT * FROM kept WHERE coalesce(json_array_length(outs), 0) > 0
                            AND json_array_length(outs) = json_array_length(prices)),
rows AS (SELECT response_id, fetched_at, snapshot_date, market_pos, k AS position,
                m ->> '$.id' AS market_id, m ->> '$.question' AS question,
                outs ->> ('$[' || k || ']') AS outcome,
                CASE WHEN regexp_matches(prices ->> ('$[' || k || ']'), {_NUMBER_SQL})
                     THEN TRY_CAST(trim(prices ->> ('$[' || k || ']')) AS DOUBLE) END AS probability,
                coalesce(CASE WHEN regexp_matches(m ->> '$.volume', {_NUMBER_SQL})
                              THEN TRY_CAST(trim(m ->> '$.volume') AS DOUBLE) END, 0.0) AS volume,
                coalesce(CASE WHEN regexp_matches(m ->> '$.liquidity', {_NUMBER_SQL})
                              THEN TRY_CAST(trim(m ->> '$.liquidity') AS DOUBLE) END, 0.0) AS liquidity,
                CAST(try_strptime(left(m ->> '$.endDate', 10), '%Y-%m-%d') AS DATE) AS end_date
         FROM (SELECT *, unnest(range(0, CAST(json_array_length(outs) AS BIGINT))) AS k FROM ok)),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market_id, outcome, snapshot_date
                                                  ORDER BY fetched_at, response_id, market_pos, position) AS rn
                     FROM rows WHERE probability IS NOT NULL) WHERE rn = 1)
SELECT market_id, question, outcome, probability, volume, liquidity, end_date, snapshot_date FROM f
WHERE NOT EXISTS (SELECT 1 FROM market_snapshots s WHERE s.market_id = f.market_id
                    AND s.outcome = f.outcome AND s.snapshot_date = f.snapshot_date)
"""

_TRIM_SQL = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _items_sql(source: str, path: str) -> str:
    return f"""SELECT response_id, k AS position, j -> ('$.{path}[' || k || ']') AS a FROM (
      SELECT *, unnest(range(0, CAST(json_array_length(j, '$.{path}') AS BIGINT))) AS k FROM (
        SELECT response_id, CAST(body AS JSON) AS j FROM api_responses
        WHERE source = '{source}' AND coalesce(json_valid(body), false)
          AND json_type(body, '$.{path}') = 'ARRAY'))"""


NORMALIZE_FORUM_STORIES_SQL = f"""
WITH h AS ({_items_sql('hn', 'hits')}),
x AS (SELECT response_id, position, {_TRIM_SQL.format(x="a ->> '$.title'")} AS title,
             CASE WHEN coalesce(a ->> '$.url', '') <> '' THEN a ->> '$.url'
                  ELSE 'https://news.ycombinator.com/item?id=' || (a ->> '$.objectID') END AS url,
             coalesce(a ->> '$.author', '') AS author, a ->> '$.created_at_i' AS epoch FROM h)
SELECT response_id, CAST(position AS INTEGER) AS position, md5(url) AS article_id,
       'Hacker News' AS source_name, author, title, '' AS description, url,
       TIMESTAMP '1970-01-01' + to_seconds(CAST(epoch AS BIGINT)) AS published_at, title AS full_text
FROM x WHERE title IS NOT NULL AND title <> '' AND regexp_matches(epoch, '^-?[0-9]{{1,18}}$')
"""

NORMALIZE_ARCHIVE_ARTICLES_SQL = f"""
WITH h AS ({_items_sql('gdelt', 'articles')}),
x AS (SELECT response_id, position, a ->> '$.url' AS url,
             {_TRIM_SQL.format(x="a ->> '$.title'")} AS title, a ->> '$.seendate' AS seen,
             coalesce(a ->> '$.domain', 'gdelt') AS source_name FROM h)
SELECT response_id, CAST(position AS INTEGER) AS position, md5(url) AS article_id, source_name,
       '' AS author, title, '' AS description, url,
       CAST(try_strptime(seen, '%Y%m%dT%H%M%SZ') AS TIMESTAMP) AS published_at, title AS full_text
FROM x WHERE coalesce(url, '') <> '' AND coalesce(title, '') <> ''
  AND regexp_matches(seen, '^[0-9]{{8}}T[0-9]{{6}}Z$') AND try_strptime(seen, '%Y%m%dT%H%M%SZ') IS NOT NULL
"""

_ISO_SQL = (r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
            r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$'")

NORMALIZE_NEWS_API_SQL = f"""
WITH h AS (SELECT response_id, k AS position, j -> ('$.articles[' || k || ']') AS a FROM (
      SELECT *, unnest(range(0, CAST(coalesce(json_array_length(j, '$.articles'), 0) AS BIGINT))) AS k
      FROM (SELECT response_id, CAST(body AS JSON) AS j FROM api_responses
            WHERE source = 'newsapi' AND coalesce(json_valid(body), false)
              AND body ->> '$.status' = 'ok'))),
x AS (SELECT response_id, position, a ->> '$.url' AS url, a ->> '$.source.name' AS source_name,
             a ->> '$.author' AS author, coalesce(a ->> '$.title', '') AS title,
             coalesce(a ->> '$.description', '') AS description, trim(a ->> '$.publishedAt') AS p FROM h)
SELECT response_id, CAST(position AS INTEGER) AS position, md5(url) AS article_id, source_name, author,
       title, description, url,
       CAST(timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(p, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') THEN p
                                      ELSE p || 'Z' END AS TIMESTAMPTZ)) AS TIMESTAMP) AS published_at,
       trim(title || '. ' || description, '. ') AS full_text
FROM x WHERE coalesce(url, '') <> '' AND regexp_matches(p, {_ISO_SQL})
"""

LOAD_NEWS_HEADLINES_SQL = f"""
WITH c AS (SELECT * FROM ({NORMALIZE_NEWS_API_SQL})
           UNION ALL BY NAME SELECT * FROM ({NORMALIZE_ARCHIVE_ARTICLES_SQL})
           UNION ALL BY NAME SELECT * FROM ({NORMALIZE_FORUM_STORIES_SQL})),
f AS (SELECT c.*, row_number() OVER (PARTITION BY article_id
                                     ORDER BY r.fetched_at, c.response_id, c.position) AS rn
      FROM c JOIN api_responses r ON r.response_id = c.response_id)
SELECT article_id, source_name, author, title, description, url, published_at, full_text FROM f
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM headlines h WHERE h.article_id = f.article_id)
"""

LOAD_LABOUR_SERIES_SQL = f"""
WITH r AS (SELECT response_id, fetched_at, CAST(body AS JSON) AS j FROM api_responses
           WHERE source = 'bls' AND coalesce(json_valid(body), false)
             AND body ->> '$.status' = 'REQUEST_SUCCEEDED'
             AND json_type(body, '$.Results.series') = 'ARRAY'),
s AS (SELECT response_id, fetched_at, si AS series_pos, j -> ('$.Results.series[' || si || ']') AS s
      FROM (SELECT *, unnest(range(0, CAST(json_array_length(j, '$.Results.series') AS BIGINT))) AS si
            FROM r)),
d AS (SELECT response_id, fetched_at, series_pos, s ->> '$.seriesID' AS series_id, di AS position,
             s -> ('$.data[' || di || ']') AS d
      FROM (SELECT *, unnest(range(0, CAST(coalesce(json_array_length(s, '$.data'), 0) AS BIGINT))) AS di
            FROM s)),
c AS (SELECT response_id, fetched_at, series_pos, position,
             CASE WHEN starts_with(series_id, 'JT') THEN 'turnover_obs' ELSE 'survey_obs' END AS target,
             series_id, TRY_CAST(d ->> '$.year' AS INTEGER) AS year, d ->> '$.period' AS period,
             d ->> '$.periodName' AS period_name,
             CASE WHEN regexp_matches(d ->> '$.value', {_NUMBER_SQL})
                  THEN TRY_CAST(trim(d ->> '$.value') AS DOUBLE) END AS value,
             array_to_string(list_filter(
               list_transform(CAST(coalesce(d -> '$.footnotes', CAST('[]' AS JSON)) AS JSON[]),
                              lambda n: n ->> '$.text'),
               lambda t: t IS NOT NULL AND t <> ''), ', ') AS notes
      FROM d),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target, series_id, year, period
                       ORDER BY fetched_at, response_id, series_pos, position) AS rn FROM c) WHERE rn = 1)
SELECT target, series_id, year, period, period_name, value,
       CASE WHEN target = 'turnover_obs' THEN notes END AS footnotes
FROM f
WHERE NOT EXISTS (SELECT 1 FROM turnover_obs x WHERE f.target = 'turnover_obs'
                    AND x.series_id = f.series_id AND x.year = f.year AND x.period = f.period)
  AND NOT EXISTS (SELECT 1 FROM survey_obs x WHERE f.target = 'survey_obs'
                    AND x.series_id = f.series_id AND x.year = f.year AND x.period = f.period)
"""


def _csv_fields_sql(line: str) -> str:
    """Fields of a CSV line: quoted fields may hold commas and doubled quotes."""
    raw = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)"""
    return (f"list_transform({raw}, lambda f: replace(regexp_replace(f, '^\\s*\"(.*)\"\\s*$', '\\1'), "
            f"'\"\"', '\"'))")


def _first_sql(names: str, pred: str) -> str:
    return f"list_position(list_transform({names}, lambda n: coalesce({pred}, false)), true)"


POSTINGS_FIRST_COPIES_SQL = f"""
WITH files AS (SELECT response_id, fetched_at, request_key,
                      regexp_split_to_array(coalesce(body, ''), '\\r?\\n') AS lines
               FROM api_responses WHERE source = 'postings_csv'),
h AS (SELECT *, list_transform({_csv_fields_sql('lines[1]')}, lambda n: lower(trim(n))) AS names
      FROM files),
laid AS (SELECT *, {_first_sql('names', "n = 'date' OR ends_with(n, '_date')")} AS date_idx,
                coalesce({_first_sql('names', "contains(n, 'index') AND (list_contains(string_split(n, '_'), 'sa') OR ends_with(n, '_sa'))")},
                         {_first_sql('names', "contains(n, 'index') AND NOT contains(n, 'nsa')")},
                         {_first_sql('names', "contains(n, 'index')")}) AS value_idx,
                {_first_sql('names', "n IN ('display_name', 'sector', 'sector_name')")} AS sector_idx
         FROM h),
ok AS (SELECT * FROM laid WHERE date_idx IS NOT NULL AND value_idx IS NOT NULL
                              AND (request_key = 'US_TOTAL' OR sector_idx IS NOT NULL)),
l AS (SELECT response_id, fetched_at, request_key, date_idx, value_idx, sector_idx, i - 2 AS position,
             {_csv_fields_sql('lines[i]')} AS f
      FROM (SELECT *, unnest(range(2, CAST(len(lines) AS BIGINT) + 1)) AS i FROM ok)),
c AS (SELECT response_id, fetched_at, position,
             CASE WHEN request_key = 'US_TOTAL' THEN 'US_TOTAL'
                  ELSE upper(regexp_replace(f[sector_idx], '^\\s+|\\s+$', '', 'g')) END AS series_id,
             regexp_replace(f[date_idx], '^\\s+|\\s+$', '', 'g') AS d,
             CASE WHEN regexp_matches(f[value_idx], {_NUMBER_SQL})
                  THEN TRY_CAST(trim(f[value_idx]) AS DOUBLE) END AS value
      FROM l),
v AS (SELECT response_id, fetched_at, position, series_id,
             CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS observation_date, value
      FROM c WHERE length(d) = 10),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id, observation_date
                       ORDER BY value, fetched_at, response_id, position) AS rn
                     FROM v WHERE observation_date IS NOT NULL AND value IS NOT NULL
                       AND series_id IS NOT NULL) WHERE rn = 1)
SELECT series_id, observation_date, value FROM f
"""

LOAD_JOB_POSTINGS_SQL = f"""
SELECT series_id, observation_date, value FROM ({POSTINGS_FIRST_COPIES_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM postings_obs p WHERE p.series_id = f.series_id
                    AND p.observation_date = f.observation_date)
"""


def _grid_field_sql(name: str) -> str:
    """Decoded text of the cell in the column called ``name`` (NULL when absent or unknown)."""
    col = f"list_filter(cols, lambda c: c ->> '$.name' = '{name}')[1]"
    cell_path = f"""'$."' || ({col} ->> '$.id') || '"'"""
    text = f"(cells ->> ({cell_path}))"

    def choice(k: str) -> str:
        return f"""(({col}) -> ('$.typeOptions.choices."' || {k} || '"')) ->> '$.name'"""

    picked = (f"list_filter(list_transform(TRY_CAST(cells -> ({cell_path}) AS VARCHAR[]), "
              f"lambda k: {choice('k')}), lambda x: x IS NOT NULL)")
    return (f"CASE WHEN ({col}) ->> '$.type' = 'select' THEN {choice(text)} "
            f"WHEN ({col}) ->> '$.type' = 'multiSelect' THEN "
            f"CASE WHEN len({picked}) > 0 THEN array_to_string({picked}, ', ') END "
            f"ELSE {text} END")


def _num_sql(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {_NUMBER_SQL}) THEN TRY_CAST(trim({x}) AS DOUBLE) END"


LOAD_LAYOFF_EVENTS_SQL = f"""
WITH r AS (SELECT response_id, fetched_at, CAST(body AS JSON) AS j FROM api_responses
           WHERE source = 'layoff_grid' AND coalesce(json_valid(body), false)
             AND json_type(body, '$.data.table') = 'OBJECT'),
cr AS (SELECT response_id, fetched_at, k AS position,
              CAST(j -> '$.data.table.columns' AS JSON[]) AS cols,
              j -> ('$.data.table.rows[' || k || '].cellValuesByColumnId') AS cells
       FROM (SELECT *, unnest(range(0, CAST(coalesce(json_array_length(j, '$.data.table.rows'), 0)
                                             AS BIGINT))) AS k FROM r)),
d AS (SELECT response_id, fetched_at, position,
             {_grid_field_sql('Company')} AS company, {_grid_field_sql('Location HQ')} AS location_hq,
             {_grid_field_sql('Industry')} AS industry, {_grid_field_sql('# Laid Off')} AS cnt,
             {_grid_field_sql('Date')} AS day, {_grid_field_sql('%')} AS pct,
             {_grid_field_sql('Stage')} AS stage, {_grid_field_sql('$ Raised (mm)')} AS funds,
             {_grid_field_sql('Country')} AS country, {_grid_field_sql('Source')} AS source_url
      FROM cr),
t AS (SELECT response_id, fetched_at, position, company, location_hq, industry,
             CAST(trunc({_num_sql('cnt')}) AS BIGINT) AS laid_off_count, {_num_sql('pct')} AS percentage,
             CAST(try_strptime(left(day, 10), '%Y-%m-%d') AS DATE) AS laid_off_date, stage,
             {_num_sql('funds')} AS funds_raised_m, country, source_url
      FROM d WHERE company IS NOT NULL),
i AS (SELECT *, md5(coalesce(company, '') || '_' || coalesce(CAST(laid_off_date AS VARCHAR), '') || '_'
                    || coalesce(CAST(laid_off_count AS VARCHAR) || '.0', '') || '_'
                    || coalesce(CAST(percentage AS VARCHAR), '')) AS layoff_id FROM t),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY layoff_id
                       ORDER BY fetched_at, response_id, position) AS rn FROM i) WHERE rn = 1)
SELECT layoff_id, company, location_hq, industry, laid_off_count, percentage, laid_off_date, stage,
       funds_raised_m, country, source_url FROM f
WHERE NOT EXISTS (SELECT 1 FROM layoff_events e WHERE e.layoff_id = f.layoff_id)
"""
