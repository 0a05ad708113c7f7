"""Assembly of reference SQL texts from named parts.

Each query module keeps a plain SQL text of what it computes, written for
an engine that sees the input tables as views under their own names. Later
queries reuse earlier ones as named subqueries; this module only strings
them together.
"""

from __future__ import annotations


def with_views(views: list[tuple[str, str]], body: str) -> str:
    """``WITH name AS (sql), ... body`` for the given named subqueries."""
    if not views:
        return body
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in views)
    return f"WITH {parts}\n{body}"


def sql_list(values: tuple[str, ...] | list[str]) -> str:
    """A parenthesised list of SQL string literals."""
    quoted = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
    return f"({quoted})"
