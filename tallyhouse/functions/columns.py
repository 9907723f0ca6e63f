"""Helpers for column aliasing and SQL quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names, for `agg` and `select`."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
