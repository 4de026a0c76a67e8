"""Player-week tables: current rows, depth ranks and history features.

Flow: raw feed -> one current row per (player_id, season, week) -> canonical
teams, nulls as 0, depth rank -> history features (earlier seasons' totals and
season-to-date sums).  The raw feed holds a hot id (unattributed team-total
rows); it is collapsed by the keyed aggregate before the first shuffle, and
every later window partitions by player over already-reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportsframe.functions.teams import canonical_team
from sportsframe.operators.ordering import global_row_numbers
from sportsframe.operators.windows import (
    fill_next_rank,
    latest_rows,
    prior_period_sums,
    running_totals,
)
from sportsframe.session import staged
from sportsframe.sources.tables import STAT_COLUMNS, read_table

PLAYER_WEEK_KEY = ["player_id", "season", "week"]
HISTORY_MEASURES = ["points"] + STAT_COLUMNS


def current_player_stats(stats: DataFrame, with_versions: bool = False) -> DataFrame:
    """The current row of each player-week: latest ``loaded_at``, then greatest points (nulls last).

    Exact repeats count once.  ``with_versions`` adds ``versions``, the number
    of distinct rows seen for the key.
    """
    pts = F.col("fantasy_points_ppr")
    order = [F.col("loaded_at"), pts.isNotNull(), pts]
    return latest_rows(
        stats, PLAYER_WEEK_KEY, order, count_as="versions" if with_versions else None
    )


def depth_ranks(depth: DataFrame) -> DataFrame:
    """Best (smallest) depth per season, week, canonical team, player and position."""
    return (
        depth.select(
            "season", "week",
            canonical_team("club_code").alias("team"),
            "full_name", "position",
            F.col("depth_team").try_cast("int").alias("depth"),
        )
        .groupBy("season", "week", "team", "full_name", "position")
        .agg(F.min("depth").alias("depth"))
    )


def player_weeks(stats: DataFrame, depth: DataFrame) -> DataFrame:
    """Weekly player rows: canonical team, statistics and points null as 0, depth rank.

    The depth chart is matched on season, week, team, exact display name and
    position; a player without a chart entry takes the team-week-position
    maximum plus one, or 1 when the group has no known depth.  The matched rows
    are stored once, as the maxima are taken over them before they are filled.
    """
    cur = current_player_stats(stats).select(
        "player_id", "player_display_name", "position_group", "season", "week",
        canonical_team("recent_team").alias("team"),
        canonical_team("opponent_team").alias("opponent"),
        F.coalesce("fantasy_points_ppr", F.lit(0.0)).alias("points"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in STAT_COLUMNS],
    )
    ranks = depth_ranks(depth)
    joined = cur.join(
        ranks,
        (cur.season == ranks.season) & (cur.week == ranks.week) & (cur.team == ranks.team)
        & (cur.player_display_name == ranks.full_name)
        & (cur.position_group == ranks.position),
        "left",
    ).select(cur["*"], ranks.depth)
    filled = fill_next_rank(staged(joined, "ranked_weeks"), "depth", ["season", "week", "team", "position_group"])
    head = ["player_id", "player_display_name", "position_group", "season", "week",
            "team", "opponent", "points", "depth"]
    return filled.select(*head, *STAT_COLUMNS)


def player_history(weeks: DataFrame, lookback: int = 3) -> DataFrame:
    """What was known before each week: ``prev_*`` earlier-season sums and ``cum_*`` season-to-date.

    ``prev_s`` sums the player's rows in seasons ``season-lookback .. season-1``
    (a RANGE frame, so gaps are not bridged); ``cum_s`` sums the same season's
    strictly earlier weeks.  Same-week statistics are left out; ``points`` is
    the target.  The player-level window runs first so that its hash
    partitioning also serves the player-season window without a second shuffle.
    """
    base = weeks.select(
        *PLAYER_WEEK_KEY, "player_display_name", "position_group", "team", "opponent",
        "depth", *HISTORY_MEASURES,
    )
    prev = prior_period_sums(base, ["player_id"], "season", HISTORY_MEASURES, lookback)
    cum = running_totals(prev, ["player_id", "season"], "week", HISTORY_MEASURES)
    lead = ["player_id", "season", "week", "points", "prev_points", "cum_points",
            "prev_passing_yards", "cum_passing_yards"]
    others = [f"{p}{m}" for m in HISTORY_MEASURES for p in ("prev_", "cum_")
              if f"{p}{m}" not in lead]
    return cum.select(*lead, "player_display_name", "position_group", "team", "opponent",
                      "depth", *others)


def running_player_totals(stats: DataFrame) -> DataFrame:
    """Season-to-date points and receptions before each week of each player."""
    cur = current_player_stats(stats).select(
        *PLAYER_WEEK_KEY,
        F.coalesce("fantasy_points_ppr", F.lit(0.0)).alias("points"),
        F.coalesce("receptions", F.lit(0.0)).alias("receptions"),
    )
    out = running_totals(cur, ["player_id", "season"], "week", ["points", "receptions"])
    return out.select(*PLAYER_WEEK_KEY, "cum_points", "cum_receptions")


def prior_player_totals(stats: DataFrame, lookback: int = 3) -> DataFrame:
    """Points and rushing yards of each player over the ``lookback`` earlier seasons; 0 for newcomers.

    Rows are reduced to season totals before the window, so the window sees
    one row per player-season.
    """
    cur = current_player_stats(stats)
    totals = cur.groupBy("player_id", "season").agg(
        F.sum(F.coalesce("fantasy_points_ppr", F.lit(0.0))).alias("points"),
        F.sum(F.coalesce("rushing_yards", F.lit(0.0))).alias("rushing_yards"),
    )
    out = prior_period_sums(totals, ["player_id"], "season", ["points", "rushing_yards"],
                            lookback)
    return out.select("player_id", "season", "prev_points", "prev_rushing_yards")


def depth_with_next_rank(depth: DataFrame) -> DataFrame:
    """Every depth-chart row with missing depth filled by the group's maximum plus one, or 1."""
    base = depth.select(
        "season", "week", canonical_team("club_code").alias("team"), "position", "full_name",
        F.col("depth_team").try_cast("int").alias("depth"),
    )
    return fill_next_rank(base, "depth", ["season", "week", "team", "position"])


def best_depth_rows(depth: DataFrame) -> DataFrame:
    """One depth-chart row per season, week, team, player and position: the best depth."""
    return depth_ranks(depth).select("season", "week", "team", "full_name", "position", "depth")


def sorted_player_rows(stats: DataFrame) -> DataFrame:
    """Every stat row with its 1-based position in the report order.

    Order: points descending with nulls last, then player, season, week and
    load time ascending.  The global position is computed without a
    single-partition window: a range-partitioned sort, a per-partition row
    count (one small row per partition), and offsets added back.
    """
    base = stats.select("player_id", "season", "week", "fantasy_points_ppr", "loaded_at")
    order = [F.col("fantasy_points_ppr").desc_nulls_last(), F.col("player_id").asc_nulls_last(),
             F.col("season").asc_nulls_last(), F.col("week").asc_nulls_last(),
             F.col("loaded_at").asc_nulls_last()]
    out = global_row_numbers(base, order, "ord")
    return out.select("ord", "player_id", "season", "week", "fantasy_points_ppr")


# ---------------------------------------------------------------- jobs (spark, root)

def run_player_weeks(spark: SparkSession, root: str) -> DataFrame:
    return player_weeks(read_table(spark, root, "player_stats"),
                        read_table(spark, root, "depth_charts"))


def run_player_history(spark: SparkSession, root: str) -> DataFrame:
    return player_history(run_player_weeks(spark, root), lookback=3)


def run_running_totals(spark: SparkSession, root: str) -> DataFrame:
    return running_player_totals(read_table(spark, root, "player_stats"))


def run_prior_totals(spark: SparkSession, root: str) -> DataFrame:
    return prior_player_totals(read_table(spark, root, "player_stats"), lookback=3)


def run_fill_next_rank(spark: SparkSession, root: str) -> DataFrame:
    return depth_with_next_rank(read_table(spark, root, "depth_charts"))


def run_dedupe_first(spark: SparkSession, root: str) -> DataFrame:
    return best_depth_rows(read_table(spark, root, "depth_charts"))


def run_sort_rows(spark: SparkSession, root: str) -> DataFrame:
    return sorted_player_rows(read_table(spark, root, "player_stats"))

