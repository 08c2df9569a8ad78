"""Assembling self-contained reference SQL from named relations.

The warehouse's reference SQL (DuckDB dialect, over the six extracts
registered as views under their table names) is written per relation; this
helper prefixes a query with the relations it builds on as CTEs.
"""

from __future__ import annotations

from collections.abc import Sequence


def with_relations(body: str, relations: Sequence[tuple[str, str]]) -> str:
    """``WITH name AS (sql), ... body``; a body with its own ``WITH`` joins the same list."""
    ctes = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in relations)
    body = body.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
