"""Which player stands behind a name: links from other sources to the ids of the weekly feed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sportsframe.plans import statpages
from sportsframe.session import staged
from sportsframe.sources.tables import read_table

POSITIONS = ["QB", "RB", "WR", "TE"]
SUFFIXES = {"jr", "sr", "ii", "iii", "iv", "v"}


def plain_name(name: str) -> str:
    """Letters and digits of a name without case, accents and a generation suffix."""
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    words = [w for w in ("".join(filter(str.isalnum, part)) for part in bare.casefold().split()) if w]
    return "".join(words[:-1] if len(words) > 1 and words[-1] in SUFFIXES else words)


@F.pandas_udf(T.StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def source_names(rosters: DataFrame, depth: DataFrame, injuries: DataFrame, salaries: DataFrame) -> DataFrame:
    """Distinct names per source and position, as each source writes them."""
    sources = {"rosters": rosters, "depth_charts": depth.withColumnRenamed("full_name", "player_name"),
               "injuries": injuries, "salaries": salaries}
    names = None
    for source, rows in sources.items():
        found = rows.select(F.lit(source).alias("source"), "position", "player_name")
        names = found if names is None else names.union(found)
    return names.where(F.col("position").isin(POSITIONS) & F.col("player_name").isNotNull()).distinct()


def link_player_names(names: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``player_id``, ``match`` and ``candidates`` to names with a ``position``.

    Candidates are the players of that position with exactly this name or, if
    there are none, those whose name is equal but for case, accents, spaces,
    punctuation and a suffix like Jr.  An id is given when there is one candidate.
    """
    # Reduced before any name is taken apart: a player has very many rows but few names.
    players = staged(stats.select("player_id", F.col("position_group").alias("position"),
                                  F.col("player_display_name").alias("player_name")).where("player_name is not null").distinct().withColumn(
        "plain", _plain_names("player_name")), "player_names")

    def candidates(key: str, prefix: str) -> DataFrame:
        return players.groupBy("position", key).agg(
            F.count_distinct("player_id").alias(f"{prefix}_n"), F.min("player_id").alias(f"{prefix}_id"))

    loose = candidates("plain", "loose").where("plain != ''")
    found = names.withColumn("plain", _plain_names("player_name")).join(
        candidates("player_name", "exact"), ["position", "player_name"], "left").join(
        loose, ["position", "plain"], "left")
    exact = F.col("exact_n").isNotNull()
    n = F.coalesce("exact_n", "loose_n", F.lit(0)).cast("long")
    return found.select(
        "source", "position", "player_name",
        F.when(n == 1, F.when(exact, F.col("exact_id")).otherwise(F.col("loose_id"))).alias("player_id"),
        F.when(n == 0, "none").when(n > 1, "ambiguous").when(exact, "exact").otherwise("loose").alias("match"),
        n.alias("candidates"))


def run_link_player_names(spark: SparkSession, root: str) -> DataFrame:
    """Links of all names in rosters, depth charts, injury reports and salary pages."""
    pages = read_table(spark, root, "stat_pages")
    names = source_names(read_table(spark, root, "rosters"), read_table(spark, root, "depth_charts"),
                         statpages.injury_reports(pages), statpages.salaries(pages))
    return link_player_names(names, read_table(spark, root, "player_stats"))
