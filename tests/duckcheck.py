"""DuckDB comparison helpers for the tests: run a statement over the tables and compare rows."""

from __future__ import annotations

import math
import os

import duckdb

PROJECT_TABLES = [
    "player_stats", "rosters", "depth_charts", "schedules", "line_ranks", "stat_pages",
    "cbb_teams", "cbb_games", "cbb_seeds", "seed_slots", "network_weights", "scoreboard", "race_entries",
    "documents", "page_updates", "review_fixes",
]


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck: list[tuple], columns: list[str] | None = None):
    cols = columns or spark_df.columns
    got = normalize([tuple(r) for r in spark_df.select(*cols).collect()])
    want = normalize(duck)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
