"""Monthly figures after stored observations take their revised values."""

import pytest

from tidemark.plans import corrections, loads, marts

from .conftest import duck_over


def test_repeated_rows_take_the_revised_value_too(spark):
    """Rows and revisions are made up."""
    rows = spark.createDataFrame([("a", 2024, "M01", 1.0), ("a", 2024, "M01", 2.0), ("a", 2024, "M02", 3.0), (None, 2024, "M01", 4.0), ("b", 2024, "M01", None)],
                                 "series_id string, year int, period string, value double")
    revised = spark.createDataFrame([("a", "2024-M01", 9.0), ("b", "2024-M01", 8.0)], "series_id string, period_key string, revised_value double")
    got = sorted(map(tuple, corrections.corrected(rows, revised, "series_id", "value").collect()), key=str)
    assert got == sorted([("a", 2024, "M01", 9.0), ("a", 2024, "M01", 9.0), ("a", 2024, "M02", 3.0), (None, 2024, "M01", 4.0), ("b", 2024, "M01", 8.0)], key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_changed_figures_equal_those_of_corrected_files(spark, data_dir, tmp_path, scale):
    """The corrected tables are built here by DuckDB, which then calculates both sets of figures."""
    root = f"{data_dir}/{scale}"
    got = {(r.month, r.measure): (r.stored_value, r.corrected_value) for r in corrections.apply_revisions(spark, root).collect()}
    revised = loads.revised_observations(spark, root).toPandas()
    con = duck_over(root)
    con.register("revised", revised)
    keys = {"turnover_obs": "year || '-' || period", "survey_obs": "year || '-' || period"}
    figures = []
    for fixed in (False, True):
        if fixed:
            for name, (series, value) in corrections.OBSERVED.items():
                con.sql(f"""CREATE TABLE fixed_{name} AS SELECT o.* REPLACE (coalesce(r.revised_value, o.{value}) AS {value})
                            FROM {name} o LEFT JOIN revised r ON r.table_name = '{name}' AND r.series_id = o.{series}
                             AND r.period_key = {keys.get(name, 'CAST(observation_date AS VARCHAR)')}""")
                con.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM fixed_{name}")
        panel = con.sql(marts.MACRO_PANEL_LONG_SQL).fetchall()
        digest = con.sql(f"SELECT month, 'total_layoffs_k', total_layoffs_k FROM ({marts.DIGEST_FACTS_SQL}) WHERE total_layoffs_k IS NOT NULL").fetchall()
        figures.append({(m, name): v for m, name, v in panel + digest})
    stored, new = figures
    want = {k for k in stored.keys() | new.keys() if k not in stored or k not in new
            or abs(stored[k] - new[k]) > 1e-9 * max(abs(stored[k]), abs(new[k]))}
    assert set(got) == want and want
    for k, (a, b) in got.items():
        assert (a is None) == (k not in stored) and (b is None) == (k not in new)
        assert a is None or abs(a - stored[k]) <= 1e-7 * abs(a) + 1e-9
        assert b is None or abs(b - new[k]) <= 1e-7 * abs(b) + 1e-9
