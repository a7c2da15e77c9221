"""Normalisers of landed API responses (one response per row) into typed candidate rows.

Each function reads the ``api_responses`` rows of one source and returns the
rows its loader would append, with ``response_id``, ``fetched_at`` and a
``position`` inside the response so that a loader can pick the first copy of
every key. Bodies are parsed with explicit schemas by ``from_json``
inside the JVM; malformed bodies yield no rows instead of errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.formats import parse_number
from ..functions.text import contains_any, strip_chars, strip_whitespace
from ..functions.times import epoch_seconds_to_date, epoch_seconds_to_ntz, iso_to_utc_ntz, parse_ntz

HEADLINE_FIELDS = ["article_id", "source_name", "author", "title", "description", "url",
                   "published_at", "full_text"]
CANDIDATE_FIELDS = ["response_id", "position"]


def of_source(responses: DataFrame, *sources: str) -> DataFrame:
    return responses.filter(F.col("source").isin(list(sources)))


def is_json(body: Column) -> Column:
    """True when the body is exactly one JSON value, with nothing after it."""
    one = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(F.try_parse_json(body).isNotNull() & one, F.lit(False))


def json_body() -> Column:
    """The body where it is JSON; NULL where a lenient parser would read only part of it."""
    return F.when(is_json(F.col("body")), F.col("body"))


def chart_body() -> Column:
    """A price chart's body as JSON: a bare NaN among its numbers, which JSON lacks, becomes null."""
    return F.regexp_replace("body", r"(?<=[\[,:]\s{0,9})NaN(?=\s*[,\]}])", "null")


def _seconds(value: Column) -> Column:
    """Epoch seconds that a date of years 1 to 9999 can hold; NULL for others."""
    number = value.try_cast("long")
    return F.when(number.between(-62135596800, 253402300799), number)


def _date10(text: Column) -> Column:
    """Date from the first ten characters (yyyy-MM-dd); NULL when they are not one."""
    return parse_ntz(F.substring(text, 1, 10), "yyyy-MM-dd").cast("date")


# ------------------------------------------------------------------------- news

NEWSAPI_SCHEMA = ("struct<status:string, articles:array<struct<source:struct<name:string>,"
                  "author:string, title:string, description:string, url:string,"
                  "publishedAt:string>>>")


def normalize_news_api(responses: DataFrame) -> DataFrame:
    """News-API articles: url-hash id, title and description joined, UTC publish time.

    A body that is not JSON or whose status is not 'ok' yields nothing; items
    without a url or with a time that is not ISO-8601 are skipped.
    """
    parsed = (of_source(responses, "newsapi")
              .select("response_id", "fetched_at", F.from_json(json_body(), NEWSAPI_SCHEMA).alias("j")))
    # A filter by status would move below the parsing and parse every body again.
    articles = F.when(F.col("j.status") == "ok", F.col("j.articles"))
    items = parsed.select("response_id", "fetched_at", F.posexplode(articles).alias("position", "a"))
    title = F.coalesce(F.col("a.title"), F.lit(""))
    description = F.coalesce(F.col("a.description"), F.lit(""))
    out = items.select(
        "response_id", "fetched_at", "position",
        F.md5(F.col("a.url")).alias("article_id"), F.col("a.source.name").alias("source_name"),
        F.col("a.author").alias("author"), title.alias("title"), description.alias("description"),
        F.col("a.url").alias("url"), iso_to_utc_ntz(F.col("a.publishedAt")).alias("published_at"),
        strip_chars(F.concat(title, F.lit(". "), description), ". ").alias("full_text"))
    return out.filter(F.col("url").isNotNull() & (F.col("url") != "")
                      & F.col("published_at").isNotNull())


ARCHIVE_SCHEMA = ("struct<articles:array<struct<url:string, title:string, seendate:string,"
                  "domain:string>>>")


def normalize_archive_articles(responses: DataFrame) -> DataFrame:
    """News-archive articles with a url, a non-blank title and a valid seen time."""
    parsed = (of_source(responses, "gdelt")
              .select("response_id", "fetched_at", F.from_json(json_body(), ARCHIVE_SCHEMA).alias("j")))
    items = parsed.select("response_id", "fetched_at",
                          F.posexplode("j.articles").alias("position", "a"))
    title = strip_whitespace(F.col("a.title"))
    seen = F.col("a.seendate")
    published = F.when(seen.rlike(r"^\d{8}T\d{6}Z$"), parse_ntz(seen, "yyyyMMdd'T'HHmmss'Z'"))
    out = items.select(
        "response_id", "fetched_at", "position", F.md5(F.col("a.url")).alias("article_id"),
        F.coalesce(F.col("a.domain"), F.lit("gdelt")).alias("source_name"),
        F.lit("").alias("author"), title.alias("title"), F.lit("").alias("description"),
        F.col("a.url").alias("url"), published.alias("published_at"), title.alias("full_text"))
    return out.filter(F.col("url").isNotNull() & (F.col("url") != "")
                      & F.col("title").isNotNull() & (F.col("title") != "")
                      & F.col("published_at").isNotNull())


FORUM_SCHEMA = ("struct<hits:array<struct<objectID:string, title:string, url:string,"
                "author:string, created_at_i:string>>>")
FORUM_ITEM_URL = "https://news.ycombinator.com/item?id="


def normalize_forum_stories(responses: DataFrame) -> DataFrame:
    """Forum stories with a title and an integer time; a missing url links the discussion."""
    parsed = (of_source(responses, "hn")
              .select("response_id", "fetched_at", F.from_json(json_body(), FORUM_SCHEMA).alias("j")))
    items = parsed.select("response_id", "fetched_at",
                          F.posexplode("j.hits").alias("position", "h"))
    raw_url = F.col("h.url")
    url = F.when(raw_url.isNotNull() & (raw_url != ""), raw_url) \
        .otherwise(F.concat(F.lit(FORUM_ITEM_URL), F.col("h.objectID")))
    title = strip_whitespace(F.col("h.title"))
    epoch = F.col("h.created_at_i")
    out = items.select(
        "response_id", "fetched_at", "position", F.md5(url).alias("article_id"),
        F.lit("Hacker News").alias("source_name"),
        F.coalesce(F.col("h.author"), F.lit("")).alias("author"), title.alias("title"),
        F.lit("").alias("description"), url.alias("url"),
        epoch_seconds_to_ntz(_seconds(F.when(epoch.rlike(r"^-?\d+$"), epoch)))
        .alias("published_at"),
        title.alias("full_text"))
    return out.filter(F.col("title").isNotNull() & (F.col("title") != "")
                      & F.col("url").isNotNull() & F.col("published_at").isNotNull())


# ----------------------------------------------------------------------- labour

LABOUR_SCHEMA = ("struct<status:string, Results:struct<series:array<struct<seriesID:string,"
                 "data:array<struct<year:string, period:string, periodName:string, value:string,"
                 "footnotes:array<struct<code:string, text:string>>>>>>>>")


def flatten_period_series(responses: DataFrame) -> DataFrame:
    """Labour-statistics series x observations as rows, routed to turnover or survey.

    '-' and other non-numbers become NULL values; footnote texts are joined by
    ', ' ('' when none) for turnover rows and NULL for survey rows.
    """
    parsed = (of_source(responses, "bls")
              .select("response_id", "fetched_at", F.from_json(json_body(), LABOUR_SCHEMA).alias("j")))
    succeeded = F.when(F.col("j.status") == "REQUEST_SUCCEEDED", F.col("j.Results.series"))
    series = parsed.select("response_id", "fetched_at", F.posexplode(succeeded).alias("series_pos", "s"))
    obs = series.select("response_id", "fetched_at", "series_pos",
                        F.col("s.seriesID").alias("series_id"),
                        F.posexplode("s.data").alias("position", "d"))
    notes = F.array_join(F.transform(
        F.filter(F.coalesce(F.col("d.footnotes"), F.array()),
                 lambda n: n["text"].isNotNull() & (n["text"] != "")),
        lambda n: n["text"]), ", ")
    target = F.when(F.col("series_id").startswith("JT"), F.lit("turnover_obs")) \
        .otherwise(F.lit("survey_obs"))
    return obs.select(
        "response_id", "fetched_at", "series_pos", "position", target.alias("target"),
        "series_id", F.col("d.year").try_cast("int").alias("year"),
        F.col("d.period").alias("period"), F.col("d.periodName").alias("period_name"),
        parse_number(F.col("d.value")).alias("value"),
        F.when(target == "turnover_obs", notes).alias("footnotes"))


DATED_SCHEMA = "struct<observations:array<struct<date:string, value:string>>>"


def flatten_dated_series(responses: DataFrame, source: str = "fred") -> DataFrame:
    """Dated observations; the series id is the request key, non-finite values are NULL."""
    parsed = (of_source(responses, source)
              .select("response_id", "fetched_at", F.col("request_key").alias("series_id"),
                      F.from_json(json_body(), DATED_SCHEMA).alias("j")))
    obs = parsed.select("response_id", "fetched_at", "series_id",
                        F.posexplode("j.observations").alias("position", "o"))
    return (obs.select("response_id", "fetched_at", "position", "series_id",
                       _date10(F.col("o.date")).alias("observation_date"),
                       parse_number(F.col("o.value")).alias("value"))
               .filter(F.col("observation_date").isNotNull()))


# --------------------------------------------------------------------- postings

SECTOR_NAMES = ["display_name", "sector", "sector_name"]
# A line of CSV; line breaks inside double quotes belong to it.
_CSV_RECORD = r'(?:[^"\r\n]++|"[^"]*+")++'
# A comma outside double quotes: followed by an even number of quote characters.
_CSV_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _csv_fields(line: Column) -> Column:
    """Fields of one CSV line; surrounding double quotes removed and doubled quotes unescaped."""
    return F.transform(F.split(line, _CSV_SPLIT),
                       lambda f: F.regexp_replace(F.regexp_replace(f, r'(?s)^\s*"(.*)"\s*$', "$1"),
                                                  '""', '"'))


def _first_index(names: Column, pred) -> Column:
    """1-based position of the first name matching ``pred``; NULL when none does."""
    pos = F.array_position(F.transform(names, lambda n: F.coalesce(pred(n), F.lit(False))), True)
    return F.when(pos > 0, pos.cast("int"))


def postings_layout(responses: DataFrame) -> DataFrame:
    """Per postings file: header positions of date, value and sector columns, and acceptance.

    Names compare case-insensitively. The value column is the first seasonally
    adjusted index column, else the first that is not non-adjusted, else the
    first index column. A file lacking a needed column is not accepted.
    """
    files = of_source(responses, "postings_csv").select(
        "response_id", "fetched_at", "request_key",
        F.regexp_extract_all(F.coalesce(F.col("body"), F.lit("")), F.lit(_CSV_RECORD), F.lit(0)).alias("lines"))
    names = F.transform(_csv_fields(F.try_element_at("lines", F.lit(1))), lambda n: F.lower(F.trim(n)))
    laid = files.withColumn("names", names)
    def is_index(n: Column) -> Column:
        return n.contains("index")

    laid = laid.select(
        "response_id", "fetched_at", "request_key", "lines",
        _first_index(F.col("names"), lambda n: (n == "date") | n.endswith("_date")).alias("date_idx"),
        F.coalesce(
            _first_index(F.col("names"), lambda n: is_index(n) & (
                F.array_contains(F.split(n, "_"), "sa") | n.endswith("_sa"))),
            _first_index(F.col("names"), lambda n: is_index(n) & ~n.contains("nsa")),
            _first_index(F.col("names"), is_index)).alias("value_idx"),
        _first_index(F.col("names"), lambda n: n.isin(SECTOR_NAMES)).alias("sector_idx"))
    fixed = F.col("request_key") == "US_TOTAL"
    accepted = (F.col("date_idx").isNotNull() & F.col("value_idx").isNotNull()
                & (fixed | F.col("sector_idx").isNotNull()))
    return laid.withColumn("accepted", F.coalesce(accepted, F.lit(False)))


def normalize_index_csv(responses: DataFrame) -> DataFrame:
    """Rows of accepted postings files: series id, date and index value; bad lines dropped.

    The series id is 'US_TOTAL' for the national file, else the sector name
    trimmed and upper-cased.
    """
    laid = postings_layout(responses).filter("accepted")
    lines = laid.select("response_id", "fetched_at", "request_key", "date_idx", "value_idx",
                        "sector_idx", F.posexplode(F.slice("lines", 2, 1 << 30)).alias("position", "line"))
    fields = lines.withColumn("f", _csv_fields(F.col("line")))
    def at(idx: Column) -> Column:
        return F.when(idx.isNotNull(), F.try_element_at(F.col("f"), idx))

    series = F.when(F.col("request_key") == "US_TOTAL", F.lit("US_TOTAL")) \
        .otherwise(F.upper(strip_whitespace(at(F.col("sector_idx")))))
    out = fields.select("response_id", "fetched_at", "position", series.alias("series_id"),
                        _date10(strip_whitespace(at(F.col("date_idx")))).alias("observation_date"),
                        parse_number(at(F.col("value_idx"))).alias("value"),
                        F.length(strip_whitespace(at(F.col("date_idx")))).alias("_dlen"))
    return (out.filter(F.col("observation_date").isNotNull() & (F.col("_dlen") == 10)
                       & F.col("value").isNotNull() & F.col("series_id").isNotNull())
               .drop("_dlen"))


# ---------------------------------------------------------------------- layoffs

GRID_SCHEMA = ("struct<data:struct<table:struct<columns:array<struct<id:string, name:string,"
               "type:string, typeOptions:struct<choices:map<string,struct<name:string>>>>>,"
               "rows:array<struct<id:string, cellValuesByColumnId:map<string,string>>>>>>")
# Column names of the shared layoff table and the fields they fill.
GRID_FIELDS = {"Company": "company", "Location HQ": "location_hq", "Industry": "industry",
               "# Laid Off": "laid_off_count", "Date": "laid_off_date", "%": "percentage",
               "Stage": "stage", "$ Raised (mm)": "funds_raised_m", "Country": "country",
               "Source": "source_url"}


def _decode_cell(cells: Column, columns: Column, name: str) -> Column:
    col = F.try_element_at(F.filter(columns, lambda c: c["name"] == name), F.lit(1))
    cell = F.try_element_at(cells, col["id"])
    choices = col["typeOptions"]["choices"]
    single = F.try_element_at(choices, cell)["name"]
    picked = F.filter(F.transform(F.from_json(cell, "array<string>"),
                                  lambda k: F.try_element_at(choices, k)["name"]),
                      lambda n: n.isNotNull())
    multi = F.when(F.size(picked) > 0, F.array_join(picked, ", "))
    return (F.when(col["type"] == "select", single)
             .when(col["type"] == "multiSelect", multi)
             .otherwise(cell))


def float_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, written as Python writes floats."""
    java = x.cast("string")
    plain = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,18)").cast("string"), "0+$", ""),
                             r"\.$", ".0")
    mant = F.regexp_replace(F.regexp_extract(java, r"^(-?[0-9.]+)E", 1), r"\.0$", "")
    expo = F.regexp_extract(java, r"E(-?)([0-9]+)$", 2)
    sign = F.when(F.regexp_extract(java, r"E(-?)", 1) == "-", F.lit("-")).otherwise(F.lit("+"))
    sci = F.concat(mant, F.lit("e"), sign, F.lpad(expo, 2, "0"))
    small_or_big = (F.abs(x) < 1e-4) | (F.abs(x) >= 1e16)
    return (F.when(x.isNull(), F.lit(None))
             .when(~java.contains("E"), java)
             .when(small_or_big & (x != 0), sci)
             .otherwise(plain))


def layoff_id(company: Column, day: Column, count: Column, share: Column) -> Column:
    """md5 of company, date, count (one decimal) and share joined by '_', NULL as ''."""
    parts = [F.coalesce(company, F.lit("")), F.coalesce(day.cast("string"), F.lit("")),
             F.coalesce(F.concat(count.cast("string"), F.lit(".0")), F.lit("")),
             F.coalesce(float_text(share), F.lit(""))]
    return F.md5(F.concat_ws("_", *parts))


def decode_shared_table(responses: DataFrame) -> DataFrame:
    """Layoff-tracker grid pages to typed events with a content-derived id.

    Cells are keyed by column id; select cells map to their choice name
    (unknown ids NULL), multi-select cells to known names joined by ', '.
    Numbers parse leniently, the date is its first ten characters, and rows
    without a company are dropped.
    """
    parsed = (of_source(responses, "layoff_grid")
              .select("response_id", "fetched_at", F.from_json(json_body(), GRID_SCHEMA).alias("j")))
    rows = parsed.select("response_id", "fetched_at", F.col("j.data.table.columns").alias("cols"),
                         F.posexplode("j.data.table.rows").alias("position", "r"))
    cells = F.col("r.cellValuesByColumnId")
    decoded = rows.select("response_id", "fetched_at", "position", *[
        _decode_cell(cells, F.col("cols"), name).alias(field) for name, field in GRID_FIELDS.items()])
    typed = decoded.select(
        "response_id", "fetched_at", "position", "company", "location_hq", "industry",
        parse_number(F.col("laid_off_count")).try_cast("long").alias("laid_off_count"),
        parse_number(F.col("percentage")).alias("percentage"),
        _date10(F.col("laid_off_date")).alias("laid_off_date"), "stage",
        parse_number(F.col("funds_raised_m")).alias("funds_raised_m"), "country", "source_url")
    typed = typed.filter(F.col("company").isNotNull())
    return typed.withColumn("layoff_id", layoff_id(F.col("company"), F.col("laid_off_date"),
                                                   F.col("laid_off_count"), F.col("percentage")))


# ----------------------------------------------------------------------- prices

CHART_SCHEMA = ("struct<chart:struct<result:array<struct<timestamp:array<long>,"
                "indicators:struct<quote:array<struct<close:array<string>>>>>>>>")


def flatten_price_chart(responses: DataFrame) -> DataFrame:
    """Daily closes of the first chart result, pairing times and closes up to the shorter list.

    Closes that are no number are skipped; the others of the response count.
    """
    parsed = (of_source(responses, "price_chart").withColumn("body", chart_body())
              .select("response_id", "fetched_at", F.col("request_key").alias("ticker"),
                      F.try_element_at(F.from_json(json_body(), CHART_SCHEMA)["chart"]["result"],
                                       F.lit(1)).alias("r")))
    closes = F.try_element_at(F.col("r.indicators.quote"), F.lit(1))["close"]
    n = F.least(F.size("r.timestamp"), F.size(closes))
    pairs = parsed.select("response_id", "fetched_at", "ticker", closes.alias("closes"),
                          F.posexplode(F.slice("r.timestamp", 1, F.greatest(n, F.lit(0))))
                          .alias("position", "ts"))
    close = parse_number(F.try_element_at(F.col("closes"), F.col("position") + 1))
    return (pairs.select("response_id", "fetched_at", "position", "ticker",
                         epoch_seconds_to_date(_seconds(F.col("ts"))).alias("observation_date"),
                         close.alias("close_val"))
                 .filter(F.col("close_val").isNotNull() & ~F.isnan("close_val")
                         & F.col("observation_date").isNotNull()))


# ---------------------------------------------------------------------- markets

MARKETS_SCHEMA = ("array<struct<id:string, question:string, outcomes:string,"
                  "outcomePrices:string, volume:string, liquidity:string, endDate:string>>")
# Topics whose prediction markets are kept.
MARKET_KEYWORDS = ["unemployment", "recession", "layoffs", "artificial intelligence jobs",
                   "ai jobs", "openai ipo", "anthropic ipo", "spacex ipo"]


def explode_market_outcomes(responses: DataFrame, keywords=MARKET_KEYWORDS) -> DataFrame:
    """Topic-filtered prediction markets, one row per outcome with a numeric price.

    Outcome and price lists may be JSON text or native arrays; an empty,
    malformed or unequal pair of lists skips the market. The snapshot date is
    the date of the fetch.
    """
    parsed = (of_source(responses, "gamma")
              .select("response_id", "fetched_at",
                      F.col("fetched_at").cast("date").alias("snapshot_date"),
                      F.from_json(json_body(), MARKETS_SCHEMA).alias("markets")))
    markets = parsed.select("response_id", "fetched_at", "snapshot_date",
                            F.posexplode("markets").alias("market_pos", "m"))
    outcomes = F.from_json(F.col("m.outcomes"), "array<string>")
    prices = F.from_json(F.col("m.outcomePrices"), "array<string>")
    kept = (markets.filter(contains_any(F.col("m.question"), keywords))
                   .withColumn("outcomes", outcomes).withColumn("prices", prices)
                   .filter((F.size("outcomes") > 0) & (F.size("outcomes") == F.size("prices"))))
    rows = kept.select("response_id", "fetched_at", "snapshot_date", "market_pos", "m",
                       F.posexplode(F.arrays_zip("outcomes", "prices")).alias("position", "p"))
    return (rows.select("response_id", "fetched_at", "market_pos", "position",
                        F.col("m.id").alias("market_id"), F.col("m.question").alias("question"),
                        F.col("p.outcomes").alias("outcome"),
                        parse_number(F.col("p.prices")).alias("probability"),
                        F.coalesce(parse_number(F.col("m.volume")), F.lit(0.0)).alias("volume"),
                        F.coalesce(parse_number(F.col("m.liquidity")), F.lit(0.0)).alias("liquidity"),
                        _date10(F.col("m.endDate")).alias("end_date"), "snapshot_date")
                .filter(F.col("probability").isNotNull()))


# -------------------------------------------------------------------- rejection


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses their loaders set aside, with the first applicable reason."""
    layout = postings_layout(responses).select("response_id", F.col("accepted").alias("_csv_ok"))
    responses = responses.withColumn("body", F.when(F.col("source") == "price_chart", chart_body()).otherwise(F.col("body")))
    body, src = F.col("body"), F.col("source")
    status = F.get_json_object(body, "$.status")
    reason = (F.when((src != "postings_csv") & ~is_json(body), F.lit("unparsable"))
               .when((src == "bls") & ~F.coalesce(status == "REQUEST_SUCCEEDED", F.lit(False)),
                     F.lit("failed_status"))
               .when((src == "newsapi") & ~F.coalesce(status == "ok", F.lit(False)),
                     F.lit("failed_status"))
               .when((src == "postings_csv") & ~F.coalesce(F.col("_csv_ok"), F.lit(False)),
                     F.lit("missing_column"))
               .when((src == "fred") & F.json_array_length(
                   F.get_json_object(body, "$.observations")).isNull(), F.lit("no_result"))
               .when((src == "layoff_grid") & F.json_object_keys(
                   F.get_json_object(body, "$.data.table")).isNull(), F.lit("no_result"))
               .when((src == "price_chart") & F.get_json_object(body, "$.chart.result[0]").isNull(),
                     F.lit("no_result"))
               .when((src == "gamma") & F.json_array_length(body).isNull(), F.lit("no_result")))
    return (responses.join(layout, "response_id", "left")
                     .select("response_id", "source", reason.alias("reason"))
                     .filter(F.col("reason").isNotNull()))


# ---------------------------------------------------------------------- windows


def month_windows(start: Column, end: Column) -> Column:
    """Half-open windows that split [start, end) at every month start; empty if start >= end."""
    first = F.trunc(start.cast("date"), "month")
    last = F.trunc(end.cast("date"), "month")
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    wins = F.transform(months, lambda m: F.struct(
        F.greatest(m.cast("timestamp_ntz"), start).alias("window_start"),
        F.least(F.add_months(m, 1).cast("timestamp_ntz"), end).alias("window_end")))
    return F.when(start < end, F.filter(wins, lambda w: w["window_start"] < w["window_end"]))
