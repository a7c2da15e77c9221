"""tidemark: news-versus-labour-data analytics as composable Spark DataFrame jobs.

Landed API payloads become typed raw tables, raw tables become staged views and
monthly marts, headlines are labelled, embedded, summarised and searched through
pluggable text backends, and the results are checked by data-quality gates.
Every job is a lazy DataFrame plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
