"""Filters on a named table: equality, membership and inclusive range, joined by AND.

A filter set is a mapping from column name to value. The value's Python type picks the
operator, as in the lookup service's keyword filters:

* ``None`` -- the filter is unset and dropped (it never means ``IS NULL``);
* a ``list`` (or ``set``/``frozenset``) -- membership; an empty list matches nothing;
* a ``tuple`` ``(lo, hi)`` -- inclusive range; a ``None`` end is open; ``lo > hi`` matches nothing;
* anything else -- equality; ``0`` and ``''`` are real values.

Null column values fail every filter. Literals are cast to the column's type, so Catalyst pushes
the predicate into the Parquet scan (``PushedFilters``) and prunes date partitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType


def _lit(value, dtype: DataType | None) -> Column:
    """``value`` in the column's type, so that the filter reaches the scan. A fractional number
    equals no integer and bounds it where it lies, so it keeps its own type."""
    c = F.lit(value)
    fractional = isinstance(value, (float, Decimal)) and value != int(value)
    return c if dtype is None or (fractional and isinstance(dtype, IntegralType)) else c.cast(dtype)


def filter_equals(column: str, value, dtype: DataType | None = None) -> Column:
    """``column = value``; null fails."""
    return F.col(column) == _lit(value, dtype)


def filter_in(column: str, values, dtype: DataType | None = None) -> Column:
    """``column IN values``; an empty list passes no row, repeats change nothing."""
    values = list(dict.fromkeys(values))
    if not values:
        return F.lit(False)
    return F.col(column).isin([_lit(v, dtype) for v in values])


def filter_range(column: str, bounds, dtype: DataType | None = None) -> Column:
    """``lo <= column <= hi``; a ``None`` end is open on that side."""
    if len(bounds) != 2:
        raise ValueError(f"a range filter on {column!r} needs two items, got {len(bounds)}")
    lo, hi = bounds
    c = F.col(column)
    parts = []
    if lo is not None:
        parts.append(c >= _lit(lo, dtype))
    if hi is not None:
        parts.append(c <= _lit(hi, dtype))
    if not parts:
        return c.isNotNull()
    return reduce(lambda a, b: a & b, parts)


def column_filter(column: str, value, dtype: DataType | None = None) -> Column | None:
    """The predicate for one filter, chosen by the value's type; None for an unset filter."""
    if value is None:
        return None
    if isinstance(value, tuple):
        return filter_range(column, value, dtype)
    if isinstance(value, (list, set, frozenset)):
        return filter_in(column, value, dtype)
    return filter_equals(column, value, dtype)


def filter_optional(filters: Mapping[str, object], schema=None) -> Column:
    """Fold the set filters with AND, starting from ``true``; unset ones are dropped."""
    types = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    preds = [column_filter(k, v, types.get(k)) for k, v in filters.items()]
    return reduce(lambda a, b: a & b, [p for p in preds if p is not None], F.lit(True))


def table_query(table: DataFrame, filters: Mapping[str, object] | None = None) -> DataFrame:
    """All columns of the rows of ``table`` that pass ``filters`` (see module docs)."""
    filters = dict(filters or {})
    missing = [k for k in filters if k not in table.columns]
    if missing:
        raise ValueError(f"unknown filter columns: {missing}")
    return table.where(filter_optional(filters, table.schema))
