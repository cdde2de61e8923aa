"""Quoting helpers for SQL expression strings, which keep 200-column projections cheap to build."""

from collections.abc import Iterable


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: str | int) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def sql_literals(values: Iterable[str | int]) -> str:
    """Format values as comma-separated SQL literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def sql_let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within the expression ``body``, so that the value is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
