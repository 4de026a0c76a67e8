"""Categorical codes, indicators, scaling and imputation fitted on the data.

Every fitted quantity (a mean, a deviation, a median) has one row per group
and is broadcast to the rows, so groups must be few, like positions or seasons,
and a group of any size stays where it is.  Categorical vocabularies are numbered with the
distributed global ordering and joined back too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportsframe.operators.ordering import global_row_numbers


def _column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-null values of all columns as text: ``_col``, ``_value``."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("_col"), F.col(c).cast("string").alias("_value"))
        for c in columns
    ]))).where(F.col("_value").isNotNull()).distinct()


def fit_sorted_vocabularies(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Sorted distinct non-null values per column, for columns whose values are a fixed list."""
    vocab: dict[str, list] = {c: [] for c in columns}
    for r in _column_values(df, columns).collect():
        vocab[r["_col"]].append(r["_value"])
    return {c: sorted(v) for c, v in vocab.items()}


def encode_sorted(
    df: DataFrame, columns: Sequence[str], suffix: str = "_code", missing: int = -1,
) -> DataFrame:
    """Add ``<column>_code``: the value's position in sorted order of distinct values; null -> ``missing``.

    One distributed sort numbers the values of all columns; a value's code is
    its number less the column's smallest.  The codes are joined back, by
    broadcast where the runtime size of a vocabulary allows it.
    """
    numbered = global_row_numbers(_column_values(df, columns), [F.col("_col").asc(), F.col("_value").asc()], "_n")
    first = {r["_col"]: r["_n"] for r in numbered.groupBy("_col").agg(F.min("_n").alias("_n")).collect()}
    out = df
    for c in columns:
        codes = numbered.where(F.col("_col") == c).select(
            "_value", (F.col("_n") - first.get(c, 0)).cast("int").alias("_code"))
        out = out.join(codes, out[c].cast("string") == codes["_value"], "left")
        out = out.withColumn(f"{c}{suffix}", F.coalesce("_code", F.lit(missing))).drop("_value", "_code")
    return out


def first_seen_codes(
    occurrences: DataFrame, value: str, order: Sequence[str], code: str = "code"
) -> DataFrame:
    """Codes from 1 in order of each value's first occurrence (``order`` columns, ascending)."""
    first = occurrences.groupBy(value).agg(
        F.min(F.struct(*[F.col(o) for o in order])).alias("_first")
    )
    numbered = global_row_numbers(first, [F.col("_first").asc(), F.col(value).asc()], "_n")
    return numbered.select(value, F.col("_n").cast("int").alias(code))


def one_hot(df: DataFrame, column: str, levels: Sequence[str], prefix: str) -> DataFrame:
    """One 0/1 column per level, none dropped; null or other text gives all zeros."""
    return df.withColumns(
        {f"{prefix}{lv}": F.coalesce((F.col(column) == lv).cast("int"), F.lit(0)) for lv in levels}
    )


def one_hot_own(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One 0/1 column ``<column>_<value>`` per value found in this table, for columns with few values."""
    for c, levels in fit_sorted_vocabularies(df, columns).items():
        df = one_hot(df, c, levels, f"{c}_")
    return df


def align_features(
    train: DataFrame, test: DataFrame, exclude: Sequence[str] = ()
) -> list[str]:
    """Numeric feature columns present in both tables, in the test table's order."""
    numeric = {"double", "float", "int", "bigint", "smallint", "tinyint"}
    have = {c for c, t in train.dtypes if t in numeric}
    return [c for c, t in test.dtypes if t in numeric and c in have and c not in exclude]


def standardize(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], fit_on: Column | None = None,
    suffix: str = "_z",
) -> DataFrame:
    """z-score with the population deviation per ``by`` group; zero deviation -> 0; null stays null.

    ``fit_on`` restricts the rows the means and deviations are fitted on
    (for example the training split); the scores are applied to every row.
    """
    fit = df.where(fit_on) if fit_on is not None else df
    stats = fit.groupBy(*by).agg(
        *[F.avg(c).alias(f"_m_{c}") for c in columns],
        *[F.stddev_pop(c).alias(f"_s_{c}") for c in columns],
    )
    joined = df.join(F.broadcast(stats), list(by), "left")
    scored = joined.withColumns({
        f"{c}{suffix}": F.when(F.col(c).isNull(), F.lit(None).cast("double"))
        .when(F.coalesce(F.col(f"_s_{c}"), F.lit(0.0)) == 0, F.lit(0.0))
        .otherwise((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
        for c in columns
    })
    return scored.drop(*[f"_m_{c}" for c in columns], *[f"_s_{c}" for c in columns])


def impute_mean(df: DataFrame, column: str, by: Sequence[str], floor: bool = False) -> DataFrame:
    """Null ``column`` becomes the mean of its ``by`` group (floored if asked); all-null stays null."""
    stat = F.avg(column)
    if floor:
        stat = F.floor(stat).cast("double")
    means = df.groupBy(*by).agg(stat.alias("_fill"))
    return (
        df.join(F.broadcast(means), list(by), "left")
        .withColumn(column, F.coalesce(F.col(column), F.col("_fill")))
        .drop("_fill")
    )


def impute_median(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Null ``column`` becomes the exact median of its group (even count: mean of the middle two).

    Spark's ``median`` is the exact percentile; its partial aggregates are
    value counts, so a large group is combined on the map side.
    """
    meds = df.groupBy(*by).agg(F.median(column).alias("_fill"))
    return (
        df.join(F.broadcast(meds), list(by), "left")
        .withColumn(column, F.coalesce(F.col(column), F.col("_fill")))
        .drop("_fill")
    )


def most_frequent(df: DataFrame, column: str) -> DataFrame:
    """One-row table: the commonest non-null value, ties to the smallest in binary order."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col(column).asc()).limit(1).select(
        F.col(column).alias("_mode")
    )
