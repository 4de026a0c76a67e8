"""Data-quality audits of the weekly player feed and the game results.

Audits are aggregates first: counts per key or per column are computed with
map-side combining, and only then joined back to rows where the audit
returns rows.  The counts are stored first: Spark can split a join partition
that a hot key makes large only when neither side was just grouped by the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportsframe.operators.clean import any_null
from sportsframe.operators.encode import one_hot, standardize
from sportsframe.session import staged
from sportsframe.sources.tables import read_table


def duplicate_rows(df: DataFrame, keys: Sequence[str], count_as: str = "n") -> DataFrame:
    """Every row whose key occurs in two or more rows, with the key's row count."""
    counts = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as)).where(F.col(count_as) > 1)
    )
    return df.join(staged(counts, "key_counts"), list(keys), "inner")


def incomplete_entities(df: DataFrame, entity: Sequence[str], count_as: str = "rows") -> DataFrame:
    """Distinct entities having a row with a null in any column, with the number of such rows."""
    nan_cols = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    flagged = df.where(any_null(df.columns, nan_cols))
    return flagged.groupBy(*entity).agg(F.count(F.lit(1)).alias(count_as))


def null_profile(df: DataFrame) -> DataFrame:
    """Null counts per column (NaN counts as null) plus a '*' row: rows with any null."""
    floats = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}

    def is_missing(c: str):
        return (F.col(c).isNull() | F.isnan(c)) if c in floats else F.col(c).isNull()

    aggs = [F.count_if(is_missing(c)).alias(f"_{i}") for i, c in enumerate(df.columns)]
    aggs.append(F.count_if(any_null(df.columns, sorted(floats))).alias("_all"))
    one = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column"), F.col(f"_{i}").alias("nulls"))
             for i, c in enumerate(df.columns)]
    pairs.append(F.struct(F.lit("*").alias("column"), F.col("_all").alias("nulls")))
    out = one.select(F.inline(F.array(*pairs)))
    return out.select("column", "nulls", (F.col("nulls") > 0).alias("has_nulls"))


def check_differences(
    df: DataFrame, a: str, b: str, stated, rel_tol: float = 1e-6
) -> F.Column:
    """True when ``stated`` equals ``a - b`` within a relative tolerance."""
    diff = F.col(a) - F.col(b)
    return F.abs(diff - stated) <= F.lit(rel_tol) * F.greatest(F.abs(diff), F.abs(stated))


# ------------------------------------------------------------------ jobs

def run_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    stats = read_table(spark, root, "player_stats")
    out = duplicate_rows(stats, ["season", "week", "player_id"])
    return out.select("player_id", "season", "week", "loaded_at", "fantasy_points_ppr", "n")


def run_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    stats = read_table(spark, root, "player_stats")
    return incomplete_entities(stats, ["player_id", "position_group"])


def run_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(read_table(spark, root, "player_stats"))


def run_check_differences(spark: SparkSession, root: str) -> DataFrame:
    games = read_table(spark, root, "cbb_games")
    margin = F.col("w_score") - F.col("l_score")
    stated = F.abs(margin)
    return games.select(
        "game_key", margin.alias("margin"),
        check_differences(games, "w_score", "l_score", stated).alias("ok"),
    )


def run_one_hot(spark: SparkSession, root: str) -> DataFrame:
    stats = read_table(spark, root, "player_stats")
    out = one_hot(stats, "position_group", ["QB", "RB", "WR", "TE"], "is_")
    return out.select("player_id", "season", "week", "is_QB", "is_RB", "is_WR", "is_TE")


def run_standardize(spark: SparkSession, root: str) -> DataFrame:
    stats = read_table(spark, root, "player_stats").select(
        "player_id", "season", "week", "position_group",
        F.nanvl("passing_yards", F.lit(None)).alias("passing_yards"),
        F.nanvl("receptions", F.lit(None)).alias("receptions"),
    )
    out = standardize(stats, ["passing_yards", "receptions"], ["position_group"])
    return out.select("player_id", "season", "week", "passing_yards_z", "receptions_z")
