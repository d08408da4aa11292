"""Helpers for building SQL fragments and applying named SQL expressions to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def comma_join(expressions: Iterable[str]) -> str:
    """Join expressions into a comma-separated list."""
    return ", ".join(expressions)


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_literals(values: Iterable[str]) -> str:
    """Format ``values`` as a comma-separated list of SQL string literals."""
    return comma_join(map(literal, values))


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def add_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the original input columns."""
    return (
        rows.withColumns({name: expr(sql) for name, sql in expressions.items()})
        if expressions
        else rows
    )


def aggregate(rows: DataFrame, keys: Iterable[str], /, **expressions: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in expressions.items())
    )
