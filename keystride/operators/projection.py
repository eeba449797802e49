"""Build select lists at runtime from column names and expressions."""

import json
from collections import Counter
from collections.abc import Sequence
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from keystride.functions.names import validate_alias, column


def resolve_column_name(df: DataFrame, name: str) -> str | None:
    """Resolve a column name case-insensitively, returning the name as it appears in ``df`` or None if absent."""
    if name in df.columns:
        return name
    return min(
        (col_name for col_name in df.columns if col_name.lower() == name.lower()),
        default=None,
    )


def existing_columns(
    df: DataFrame,
    names: str | Sequence[str],
    prefix: str = "",
    postfix: str = "",
    alias: str | None = None,
) -> list[Column]:
    """Return the columns in ``names`` (a list or JSON array text) that exist in ``df``, in the requested order.

    Each is aliased as ``prefix`` + resolved name + ``postfix``. Duplicate columns get the suffix
    ``__2``, ``__3`` and so on. If ``alias`` is given, columns are qualified against
    ``df.alias(alias)``, which disambiguates the two sides of a self-join.
    """
    validate_alias(alias or "")
    validate_alias(prefix)
    validate_alias(postfix)
    name_counts: Counter[str] = Counter()
    selected = []
    for name in filter(
        None,
        (
            resolve_column_name(df, name)
            for name in _as_list(names)
            if isinstance(name, str)
        ),
    ):
        name_counts[name] += 1
        duplicate_suffix = f"__{name_counts[name]}" if name_counts[name] > 1 else ""
        selected.append(
            column(name, alias).alias(f"{prefix}{name}{postfix}{duplicate_suffix}")
        )
    return selected


def apply_aliases(
    expressions: str | Sequence[str | Column],
    aliases: str | Sequence[str | None] | None = None,
) -> list[Column]:
    """Apply aliases by position to expressions given as SQL text or Columns.

    An expression whose alias is null or missing keeps its original name. Either list may be JSON text.
    """
    selected = []
    for expression, alias in zip(
        _as_list(expressions), chain(_as_list(aliases or ()), repeat(None))
    ):
        value = expr(expression) if isinstance(expression, str) else lit(expression)
        selected.append(value if alias is None else value.alias(validate_alias(alias)))
    return selected


def _as_list(items: str | Sequence) -> list:
    parsed = json.loads(items) if isinstance(items, str) else list(items)
    if not isinstance(parsed, list):
        raise ValueError(f"expected a JSON array, got {items}")
    return parsed
