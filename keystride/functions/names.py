"""Helpers for quoting and referencing column names that may contain spaces or dots."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def column(name: str, table_alias: str | None = None) -> Column:
    """Return the column with this exact name, optionally qualified by a table alias."""
    return col(f"{quoted(table_alias)}.{quoted(name)}" if table_alias else quoted(name))


def quoted(name: str) -> str:
    """Quote a name as a single Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def columns(names: Iterable[str]) -> list[Column]:
    """Return the columns with these exact names."""
    return [column(name) for name in names]


def validate_alias(alias: str) -> str:
    """Return ``alias``, or raise ValueError if it contains a backtick, which could break out of SQL quoting."""
    if "`" in alias:
        raise ValueError(f"a name must not contain a backtick: {alias!r}")
    return alias
