"""Lexicographic comparison and ordering of key tuples.

Comparisons are expanded into per-column predicates. Unlike Spark's struct comparison, these follow
SQL null semantics and are pushed down to the Parquet reader.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import chain, repeat
from operator import and_
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct

from keystride.functions.names import column, columns

Operands = Sequence[Any]


def tuple_gt(left: Operands, right: Operands) -> Column:
    """Return ``left > right``. Elements are Columns or Python values; strings are literals, not column names."""
    return _lexicographic_gt(left, right, or_equal=False)


def tuple_ge(left: Operands, right: Operands) -> Column:
    """Return ``left >= right``."""
    return _lexicographic_gt(left, right, or_equal=True)


def tuple_lt(left: Operands, right: Operands) -> Column:
    """Return ``left < right``."""
    return _lexicographic_gt(right, left, or_equal=False)


def tuple_le(left: Operands, right: Operands) -> Column:
    """Return ``left <= right``."""
    return _lexicographic_gt(right, left, or_equal=True)


def _lexicographic_gt(left: Operands, right: Operands, or_equal: bool) -> Column:
    if len(left) != len(right) or len(left) == 0:
        raise ValueError(
            f"cannot compare tuples of lengths {len(left)} and {len(right)}"
        )
    *leading_pairs, (last_left, last_right) = [
        (lit(a), lit(b)) for a, b in zip(left, right)
    ]
    predicate = last_left >= last_right if or_equal else last_left > last_right
    for a, b in reversed(leading_pairs):
        predicate = (a > b) | ((a == b) & predicate)
    return predicate


def in_key_range(
    key_columns: Sequence[str],
    start: Operands | None = None,
    end: Operands | None = None,
) -> Column:
    """Return whether a row's key is between ``start`` (exclusive) and ``end`` (inclusive). Both bounds are optional."""
    in_range = lit(True)
    if start is not None:
        in_range &= tuple_gt(columns(key_columns), start)
    if end is not None:
        in_range &= tuple_le(columns(key_columns), end)
    return in_range


def any_of(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree, since chaining hundreds of key ranges would overflow the analyzer's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def has_non_null_key(key_columns: Sequence[str]) -> Column:
    """Return whether all key columns are non-null. Key order is only defined for such rows."""
    return reduce(and_, [key_column.isNotNull() for key_column in columns(key_columns)])


def key_tuple(key_columns: Sequence[str]) -> Column:
    """Combine the key columns into a typed, orderable struct."""
    return struct(*columns(key_columns))


class SortKey(NamedTuple):
    """A sort column and its direction. Nulls sort first when ascending and last when descending."""

    name: str
    descending: bool = False

    def order(self) -> Column:
        """Return the sort expression for ``orderBy``."""
        return column(self.name).desc() if self.descending else column(self.name).asc()


def build_sort_keys(
    names: Sequence[str],
    descending: Sequence[int | None] | None = None,
    default: str | None = None,
) -> list[SortKey]:
    """Build sort keys by pairing column names with direction flags by position.

    A flag of 1 means descending and 0 ascending. A null or missing flag falls back to ``default``
    ('asc' or 'desc'), or to ascending if no default is given.
    """
    direction = (default or "asc").lower()
    if direction not in ("asc", "desc"):
        raise ValueError(
            f"the default direction must be 'asc' or 'desc', not {default!r}"
        )
    flags = chain(descending or (), repeat(None))
    return [
        SortKey(name, direction == "desc" if flag is None else bool(flag))
        for name, flag in zip(names, flags)
    ]
