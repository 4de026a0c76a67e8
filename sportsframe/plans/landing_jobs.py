"""Landing, merge, stream and checkpoint jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sportsframe.plans import players
from sportsframe.session import run_dir
from sportsframe.sources import landing
from sportsframe.sources.files import scan_seasons, write_by_season
from sportsframe.sources.tables import read_table, table_path
from sportsframe.streaming import feeds


def run_land_player_stats(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "land_player_stats")
    out = landing.land_player_stats(read_table(spark, root, "player_stats"),
                                    f"{base}/table", f"{base}/quarantine")
    return out.select("player_id", "season", "week", "season_type", "team", "opponent",
                      "position_group", "fantasy_points_ppr", "loaded_at",
                      *[c for c in out.columns if c not in (
                          "player_id", "season", "week", "season_type", "team", "opponent",
                          "position_group", "fantasy_points_ppr", "loaded_at")])


def run_scan_seasons(spark: SparkSession, root: str) -> DataFrame:
    """The weekly statistics of the seasons from 2021 to 2024, from a table stored by season."""
    stats = read_table(spark, root, "player_stats")
    path = run_dir(spark, "stats_by_season")
    write_by_season(stats, path)
    return scan_seasons(spark, path, [2021, 2022, 2023, 2024], schema=stats.schema).select(
        "player_id", "season", "week", "recent_team", "fantasy_points_ppr", "loaded_at")


def run_upsert_player_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into a fresh stored table and read its current rows."""
    table = landing.PlayerWeekTable(spark, run_dir(spark, "player_weeks_table"))
    table.merge(read_table(spark, root, "player_stats"))
    return table.table()


def run_stream_player_weeks(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_player_weeks")
    return feeds.stream_player_weeks(spark, table_path(root, "player_stats"), f"{base}/table",
                                     f"{base}/checkpoint")


def run_land_stat_pages(spark: SparkSession, root: str) -> DataFrame:
    return landing.land_stat_pages(read_table(spark, root, "stat_pages"),
                                   run_dir(spark, "land_stat_pages"))


def run_stream_stat_pages(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_stat_pages")
    return feeds.stream_stat_pages(spark, table_path(root, "stat_pages"), f"{base}/table",
                                   f"{base}/checkpoint")


def run_checkpoint_stage(spark: SparkSession, root: str) -> DataFrame:
    weeks = players.run_player_weeks(spark, root)
    return landing.checkpoint_stage(weeks, run_dir(spark, "player_weeks_stage"), "season")
