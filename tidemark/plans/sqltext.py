"""Composition of the DuckDB statements that state job results independently."""

from __future__ import annotations


def with_views(views: dict[str, str], body: str) -> str:
    """``WITH name AS (sql), ... body``; later views may use earlier ones."""
    parts = ",\n".join(f"{name} AS ({sql})" for name, sql in views.items())
    return f"WITH {parts}\n{body}"
