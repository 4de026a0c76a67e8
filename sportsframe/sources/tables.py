"""Declared schemas and readers for the landed sports tables.

Every table is read with its schema stated up front, so a feed that drifts
(a column renamed, a type widened) fails at the scan instead of deep inside a
join.  Readers return lazy DataFrames; Catalyst prunes the columns and pushes
the filters of whatever query is built on top down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STAT_COLUMNS = [
    "completions", "attempts", "passing_yards", "passing_tds", "interceptions",
    "sacks", "carries", "rushing_yards", "rushing_tds", "receptions", "targets",
    "receiving_yards", "receiving_tds", "fumbles_lost", "target_share",
]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "player_stats": _struct(
        [("player_id", S), ("player_display_name", S), ("position_group", S),
         ("season", I), ("week", I), ("season_type", S), ("recent_team", S),
         ("opponent_team", S)]
        + [(c, D) for c in STAT_COLUMNS]
        + [("fantasy_points_ppr", D), ("loaded_at", TS)]
    ),
    "rosters": _struct(
        [("season", I), ("team", S), ("player_name", S), ("position", S), ("age", D),
         ("week", I), ("jersey_number", I), ("player_id", S)]
    ),
    "depth_charts": _struct(
        [("club_code", S), ("season", I), ("week", I), ("full_name", S), ("position", S),
         ("depth_team", S)]
    ),
    "schedules": _struct(
        [("game_id", S), ("season", I), ("game_type", S), ("week", I), ("gameday", S),
         ("weekday", S), ("gametime", S), ("away_team", S), ("away_score", I),
         ("home_team", S), ("home_score", I), ("div_game", I), ("roof", S), ("surface", S),
         ("temp", D), ("wind", D), ("referee", S), ("stadium", S)]
    ),
    "line_ranks": _struct([("year", I), ("side", S), ("rank", I), ("team", S)]),
    "stat_pages": _struct(
        [("page_id", L), ("kind", S), ("url", S), ("season", I), ("week", I),
         ("season_type", S), ("fetched_at", TS), ("html", S)]
    ),
    "cbb_teams": _struct(
        [("team_id", L), ("team_name", S), ("first_d1_season", I), ("last_d1_season", I)]
    ),
    "cbb_games": _struct(
        [("game_key", L), ("season", I), ("day_num", I), ("w_team_id", L), ("l_team_id", L),
         ("w_score", I), ("l_score", I), ("w_fgm", I), ("l_fgm", I), ("w_fgm3", I),
         ("l_fgm3", I), ("w_to", I), ("l_to", I), ("w_loc", S)]
    ),
    "cbb_seeds": _struct([("season", I), ("seed", S), ("team_id", L)]),
    "seed_slots": _struct(
        [("seed", S), ("game_round", I), ("game_slot", S), ("early_day_num", I),
         ("late_day_num", I)]
    ),
    "network_weights": _struct([("layer", I), ("unit", I), ("input", I), ("weight", D)]),
    "scoreboard": _struct(
        [("game_id", S), ("game_status", S), ("home_team", S), ("away_team", S),
         ("home_record", S), ("away_record", S), ("game_day", S), ("arena", S),
         ("home_rank", D), ("away_rank", D), ("attendance", D), ("home_score", I),
         ("away_score", I), ("num_ots", I), ("home_win", B), ("is_conference", B),
         ("is_neutral", B), ("is_postseason", B)]
    ),
    "race_entries": _struct(
        [("entry_id", L), ("race_year", I), ("race_name", S), ("horse", S), ("trainer", S),
         ("jockey", S), ("sire", S), ("dam", S), ("dams_sire", S), ("morning_line", S),
         ("last_prep_finish", S), ("last_beyer", S), ("second_beyer", S),
         ("third_back_beyer", S), ("bris_dist", S), ("tomlinson_dst", S),
         ("tomlinson_wet", S), ("awd_sire", S), ("awd_dams_sire", S), ("dosage_index", S),
         ("kd_place", I)]
    ),
    "review_fixes": _struct(
        [("fix_id", L), ("season", I), ("week", I), ("player_id", S), ("action", S),
         ("field", S), ("value", D), ("reviewed_at", TS)]
    ),
    "documents": _struct(
        [("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)]
    ),
}

SCHEMAS["page_updates"] = SCHEMAS["stat_pages"]
SCHEMAS["steady_stats"] = SCHEMAS["player_stats"]


def table_path(root: str, name: str) -> str:
    """Location of a landed table below a data root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
