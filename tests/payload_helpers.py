"""Builders of made-up landed responses for normaliser tests."""

from __future__ import annotations

import datetime as dt
import json

from tidemark.catalog import RAW_SCHEMAS


def responses(spark, items):
    """items: (response_id, source, request_key, body) with bodies as dicts/lists or raw text."""
    rows = []
    for i, (rid, source, key, body) in enumerate(items):
        text = body if isinstance(body, str) else json.dumps(body)
        rows.append((rid, source, key, None, None, dt.datetime(2026, 1, 1, 0, 0, i), text))
    return spark.createDataFrame(rows, RAW_SCHEMAS["api_responses"])
