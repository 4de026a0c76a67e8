"""Whole-table cleaning steps built from native column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls per column with a constant (numbers, text or flags)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def blank_as_null(col: Column | str) -> Column:
    """Empty text becomes null; anything else is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "", F.lit(None)).otherwise(c)


def replace_cells(
    df: DataFrame, columns: Sequence[str], to_null: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Whole-cell swaps: a cell equal to one of ``to_null`` (no trimming) becomes null.

    ``count_as`` adds the number of cells changed in each row.
    """
    hits = {c: F.col(c).isin(list(to_null)) for c in columns}
    out = df
    if count_as:
        # Counted on the original cells, before they are replaced.
        n = sum((F.coalesce(h, F.lit(False)).cast("int") for h in hits.values()), F.lit(0))
        out = out.withColumn(count_as, n)
    return out.withColumns(
        {c: F.when(hits[c], F.lit(None).cast("string")).otherwise(F.col(c)) for c in columns}
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str], default: float = 0.0) -> DataFrame:
    """Dirty text -> double: trimmed and read as a number; anything unreadable becomes ``default``."""
    return df.withColumns(
        {c: F.coalesce(F.trim(F.col(c)).try_cast("double"), F.lit(default)) for c in columns}
    )


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no null in ``subset`` (or in any column)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def status_split(status: Column | str, train_value: str = "Final") -> Column:
    """'train' when the status equals ``train_value`` exactly, else 'predict' (null included)."""
    c = F.col(status) if isinstance(status, str) else status
    return F.when(c.eqNullSafe(F.lit(train_value)), F.lit("train")).otherwise(F.lit("predict"))


def any_null(columns: Sequence[str], nan_columns: Sequence[str] = ()) -> Column:
    """True when any listed column is null (or NaN for the floating ones)."""
    nan_set = set(nan_columns)
    tests = [
        (F.col(c).isNull() | F.isnan(c)) if c in nan_set else F.col(c).isNull()
        for c in columns
    ]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out
