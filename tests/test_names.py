"""Links from names to players, on small rows and against a plain version over the tables."""

from collections import defaultdict

import pytest

from sportsframe.plans import names
from sportsframe.sources.tables import read_table


def test_plain_names():
    same = ["Zoë D'Arcy-Smith Jr.", "zoe darcy smith", "ZOE\u0308 DARCYSMITH III", " Zoe  D.Arcy Smith , Sr "]
    assert {names.plain_name(n) for n in same} == {"zoedarcysmith"}
    assert names.plain_name("V") == "v" and names.plain_name("Jr. V") == "jr" and names.plain_name(" .'- ") == ""


def test_exact_names_win_over_loose_ones(spark):
    stats = spark.createDataFrame([
        ("1", "QB", "Al Bo"), ("1", "QB", "Al Bo"), ("2", "QB", "Al Bo Jr."), ("3", "WR", "Cy Do"), ("4", "WR", "Cy Do"),
        ("5", "TE", "É Fa"), ("6", "TE", "--")], "player_id string, position_group string, player_display_name string")
    asked = [("QB", "Al Bo"), ("QB", "al bo"), ("WR", "Cy Do"), ("TE", "e fa"), ("TE", "."), ("RB", "Al Bo")]
    df = spark.createDataFrame([("rosters", *a) for a in asked], "source string, position string, player_name string")
    got = {(r.position, r.player_name): tuple(r)[3:] for r in names.link_player_names(df, stats).collect()}
    assert got == {("QB", "Al Bo"): ("1", "exact", 1), ("QB", "al bo"): (None, "ambiguous", 2),
                   ("WR", "Cy Do"): (None, "ambiguous", 2), ("TE", "e fa"): ("5", "loose", 1),
                   ("TE", "."): (None, "none", 0), ("RB", "Al Bo"): (None, "none", 0)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_table_names_against_a_plain_version(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact, loose = defaultdict(set), defaultdict(set)
    for r in read_table(spark, root, "player_stats").select(
            "player_id", "position_group", "player_display_name").distinct().collect():
        exact[r.position_group, r.player_display_name].add(r.player_id)
        loose[r.position_group, names.plain_name(r.player_display_name or "")].add(r.player_id)
    rows = names.run_link_player_names(spark, root).collect()
    assert len({tuple(r)[:3] for r in rows}) == len(rows) > 0
    assert {r.source for r in rows} == {"rosters", "depth_charts", "injuries", "salaries"}
    for r in rows:
        plain = names.plain_name(r.player_name)
        ids = exact.get((r.position, r.player_name)) or (loose.get((r.position, plain)) if plain else None) or set()
        assert r.candidates == len(ids) and r.player_id == (min(ids) if len(ids) == 1 else None)
