"""Keyed reductions and window operators: latest row, best row, history sums.

All of these partition by an entity key.  Where the raw data may hold a hot
key (one id carrying a large share of the rows), the first step is a
``groupBy`` whose partial aggregation collapses the hot key on the map side
before anything is shuffled; windows only ever see one row per entity-period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], count_as: str | None = None
) -> DataFrame:
    """One row per key: the row that is greatest by ``order``, then by every other column.

    The row is packed into a struct whose leading fields are the ordering
    expressions, so ``max`` picks it deterministically and the reduction is a
    plain aggregate with map-side combining (no window, no per-key sort of
    the raw rows).  ``count_as`` adds the number of distinct rows per key.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(c) for c in rest])
    aggs = [F.max(packed).alias("_row")]
    source = df
    if count_as:
        source = df.dropDuplicates()
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = source.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_row.{c}").alias(c) for c in rest]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def running_totals(
    df: DataFrame, entity: Sequence[str], order: str, measures: Sequence[str],
    prefix: str = "cum_",
) -> DataFrame:
    """Sums of each measure over the entity's strictly earlier rows; 0 for the first."""
    w = Window.partitionBy(*entity).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {f"{prefix}{m}": F.coalesce(F.sum(m).over(w), F.lit(0.0)) for m in measures}
    )


def prior_period_sums(
    df: DataFrame, entity: Sequence[str], period: str, measures: Sequence[str],
    lookback: int, prefix: str = "prev_",
) -> DataFrame:
    """Sums over the entity's rows in periods ``period-lookback .. period-1``; 0 if none.

    A RANGE frame on the period value, so a missing period inside the window
    simply contributes nothing and is never bridged.
    """
    w = Window.partitionBy(*entity).orderBy(period).rangeBetween(-lookback, -1)
    return df.withColumns(
        {f"{prefix}{m}": F.coalesce(F.sum(m).over(w), F.lit(0.0)) for m in measures}
    )


def fill_next_rank(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """A missing rank becomes the group's maximum known rank plus one, or 1.

    The group maxima are a partial (map-side combined) aggregate joined back
    by broadcast (null keys match each other), so the rows themselves are
    neither shuffled nor sorted and a group of any size stays where it is.
    Groups must be few against the rows, like the positions of a team-week.
    ``df`` is read twice.
    """
    by = list(by)
    tops = df.groupBy(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(by)]).agg(
        F.max(column).alias("_top"))
    cond = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(by)]
    filled = F.coalesce(F.col(column), F.col("_top") + 1, F.lit(1))
    return df.join(F.broadcast(tops), cond, "left").select(
        *[filled.alias(c) if c == column else F.col(c) for c in df.columns])


def best_per_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per key holding the smallest ``value`` (nulls last)."""
    return df.groupBy(*keys).agg(F.min(value).alias(value))
