"""Literal maps and arrays built as one SQL expression.

A literal with dozens of entries built through ``F.lit`` costs one gateway
round trip per entry; parsing a single SQL expression costs one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_literal(value: object) -> str:
    """A Spark SQL literal for a string, number, bool or None."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def literal_map(pairs: Mapping[object, object]) -> Column:
    """A ``map(k1, v1, ...)`` literal column."""
    body = ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in pairs.items())
    return F.expr(f"map({body})")


def literal_array(values: Sequence[object]) -> Column:
    """An ``array(v1, ...)`` literal column."""
    return F.expr("array(" + ", ".join(sql_literal(v) for v in values) + ")")
