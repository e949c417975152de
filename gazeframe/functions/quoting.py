"""Quoting and escaping of Python values and column names for SQL expressions."""

from collections.abc import Iterable

Scalar = str | int | float | bool | None


def literal(value: Scalar) -> str:
    """Render a value as a SQL literal. Floats are cast to double, since a bare ``0.5`` parses as a decimal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def sql_literals(values: Iterable[Scalar]) -> str:
    """Render values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def identifier(name: str) -> str:
    """Backtick-quote a column name, which may contain spaces, dots or hyphens."""
    return "`" + name.replace("`", "``") + "`"


def sql_identifiers(names: Iterable[str]) -> str:
    """Render column names as comma-separated quoted identifiers."""
    return ", ".join(map(identifier, names))
