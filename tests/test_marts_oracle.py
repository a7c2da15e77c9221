"""Each staged view and mart equals its DuckDB statement over the same tables."""

import pytest

from tidemark.plans import checks, dashboard, layoffs, loads, marts, news, staged

from .conftest import assert_same_rows, duck_over

CASES = [
    (staged.dedupe_headlines, staged.DEDUPE_HEADLINES_SQL),
    (staged.staged_headlines, staged.STAGED_HEADLINES_SQL),
    (staged.staged_labour_series, staged.STAGED_LABOUR_SERIES_SQL),
    (staged.staged_dated_series, staged.STAGED_DATED_SERIES_SQL),
    (staged.layoffs_clean, staged.LAYOFFS_CLEAN_SQL),
    (marts.stock_monthly_performance, marts.STOCK_MONTHLY_PERFORMANCE_SQL),
    (marts.monthly_series_means, marts.MONTHLY_SERIES_MEANS_SQL),
    (marts.series_yoy_change, marts.SERIES_YOY_CHANGE_SQL),
    (marts.macro_monthly, marts.MACRO_MONTHLY_SQL),
    (marts.macro_panel_long, marts.MACRO_PANEL_LONG_SQL),
    (marts.rebased_market_index, marts.REBASED_MARKET_INDEX_SQL),
    (marts.rebased_ticker_index, marts.REBASED_TICKER_INDEX_SQL),
    (marts.market_sentiment_monthly, marts.MARKET_SENTIMENT_MONTHLY_SQL),
    (marts.market_odds_wide, marts.MARKET_ODDS_WIDE_SQL),
    (marts.digest_facts, marts.DIGEST_FACTS_SQL),
    (marts.integrated_facts, marts.INTEGRATED_FACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def test_digest_months_newest_first(spark, root, duck):
    assert_same_rows(marts.digest_months(spark, root), duck, marts.DIGEST_MONTHS_SQL, ordered=True)


MORE = [
    (news.overall_fear_share, news.OVERALL_FEAR_SHARE_SQL),
    (news.fear_spikes, news.FEAR_SPIKES_SQL),
    (news.fear_layoff_correlation, news.FEAR_LAYOFF_CORRELATION_SQL),
    (news.layoff_series_correlation, news.LAYOFF_SERIES_CORRELATION_SQL),
    (news.yearly_picture, news.YEARLY_PICTURE_SQL),
    (news.layoff_news_coverage, news.LAYOFF_NEWS_COVERAGE_SQL),
    (layoffs.weekly_layoff_totals, layoffs.WEEKLY_LAYOFF_TOTALS_SQL),
    (layoffs.monthly_tech_layoffs, layoffs.MONTHLY_TECH_LAYOFFS_SQL),
    (layoffs.top_layoff_industries, layoffs.TOP_LAYOFF_INDUSTRIES_SQL),
    (layoffs.top_funding_stages, layoffs.TOP_FUNDING_STAGES_SQL),
    (layoffs.largest_layoff_events, layoffs.LARGEST_LAYOFF_EVENTS_SQL),
    (layoffs.turnover_latest_change, layoffs.TURNOVER_LATEST_CHANGE_SQL),
    (layoffs.industry_layoffs_wide, layoffs.INDUSTRY_LAYOFFS_WIDE_SQL),
    (dashboard.key_figures, dashboard.KEY_FIGURES_SQL),
    (dashboard.series_coverage, dashboard.SERIES_COVERAGE_SQL),
    (dashboard.events_in_range, dashboard.EVENTS_IN_RANGE_SQL),
    (dashboard.latest_headlines_by_company, dashboard.LATEST_HEADLINES_BY_COMPANY_SQL),
    (dashboard.search_filter_candidates, dashboard.SEARCH_FILTER_CANDIDATES_SQL),
    (checks.source_null_checks, checks.SOURCE_NULL_CHECKS_SQL),
    (checks.duplicate_keys, checks.DUPLICATE_KEYS_SQL),
    (checks.empty_table_check, checks.EMPTY_TABLE_CHECK_SQL),
    (checks.quality_gate, checks.QUALITY_GATE_SQL),
    (marts.monthly_series_gaps, marts.MONTHLY_SERIES_GAPS_SQL),
    (marts.calendar_yoy_change, marts.CALENDAR_YOY_CHANGE_SQL),
    (news.fear_spikes_by_source_group, news.FEAR_SPIKES_BY_SOURCE_GROUP_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_match_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def test_spike_months_newest_first(spark, root, duck):
    assert_same_rows(news.spike_months_with_layoffs(spark, root), duck,
                     news.SPIKE_MONTHS_WITH_LAYOFFS_SQL, ordered=True)


PAYLOAD_SQL = [(loads.pending_backfill_windows, loads.PENDING_BACKFILL_WINDOWS_SQL),
               (loads.rejected_responses, loads.REJECTED_RESPONSES_SQL),
               (loads.load_econ_series, loads.LOAD_ECON_SERIES_SQL),
               (loads.load_price_history, loads.LOAD_PRICE_HISTORY_SQL),
               (loads.load_market_snapshots, loads.LOAD_MARKET_SNAPSHOTS_SQL),
               (loads.normalize_forum_stories, loads.NORMALIZE_FORUM_STORIES_SQL),
               (loads.normalize_archive_articles, loads.NORMALIZE_ARCHIVE_ARTICLES_SQL),
               (loads.normalize_news_api, loads.NORMALIZE_NEWS_API_SQL),
               (loads.load_news_headlines, loads.LOAD_NEWS_HEADLINES_SQL),
               (loads.load_labour_series, loads.LOAD_LABOUR_SERIES_SQL),
               (loads.load_job_postings, loads.LOAD_JOB_POSTINGS_SQL),
               (loads.load_layoff_events, loads.LOAD_LAYOFF_EVENTS_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("job,sql", PAYLOAD_SQL, ids=[c[0].__name__ for c in PAYLOAD_SQL])
def test_payload_jobs_match_sql(spark, data_dir, scale, job, sql):
    con = duck_over(f"{data_dir}/{scale}")
    assert_same_rows(job(spark, f"{data_dir}/{scale}"), con, sql)
    con.close()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_postings_first_copies_match_sql(spark, data_dir, scale):
    """Every key already sits in the postings table here, so compare the rows before that step."""
    from tidemark.catalog import Tables
    from tidemark.operators.loading import first_copies
    from tidemark.sources import payloads as pl

    root = f"{data_dir}/{scale}"
    got = first_copies(pl.normalize_index_csv(Tables(spark, root)("api_responses")),
                       ["series_id", "observation_date"],
                       ["value", "fetched_at", "response_id", "position"]) \
        .select("series_id", "observation_date", "value")
    con = duck_over(root)
    assert_same_rows(got, con, loads.POSTINGS_FIRST_COPIES_SQL)
    con.close()
