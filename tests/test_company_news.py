"""Headlines per employer, and correlations of every date range, against SQL statements of the same figures."""

import pytest

from tidemark.plans import news

from .conftest import assert_same_rows, duck_over


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_company_figures_equal_their_sql(spark, data_dir, tables):
    con = duck_over(f"{data_dir}/{tables}")
    for job, sql in ((news.company_fear_vs_layoffs, news.COMPANY_FEAR_VS_LAYOFFS_SQL), (news.layoff_news_coverage, news.LAYOFF_NEWS_COVERAGE_SQL)):
        assert_same_rows(job(spark, f"{data_dir}/{tables}"), con, sql)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_correlations_of_every_range_equal_their_sql(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    found = news.correlations_by_date_range(spark, root)
    assert_same_rows(found, duck_over(root), news.CORRELATIONS_BY_DATE_RANGE_SQL)
