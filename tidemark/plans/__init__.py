"""Jobs over raw tables: each takes (spark, root) and returns a lazy DataFrame.

``root`` is the folder that holds the raw tables, one Parquet dataset per
table. Beside many jobs sits a DuckDB statement (``*_SQL``) that states the
same result independently; the tests compare the two.
"""
