"""Corrections, the join audit, the played bracket and the unit forecasts."""

import datetime as dt

from pyspark.sql import functions as F

from sportsframe.plans import bracket, training
from sportsframe.plans.statpages import remark_codes


def test_bracket_of_three_teams(spark):
    seeds = spark.createDataFrame([(1, "W01", 10), (1, "W02a", 20), (1, "W02b", 30)],
                                  "season int, seed string, team_id long")
    slots = spark.createDataFrame(
        [("W02a", 0, "W02"), ("W02b", 0, "W02"), ("W01", 1, "R1"), ("W02a", 1, "R1"), ("W02b", 1, "R1")],
        "seed string, game_round int, game_slot string")
    scored = spark.createDataFrame(
        [(1, 10, 20, 0.9), (1, 20, 10, 0.8), (1, 10, 30, 0.4), (1, 30, 10, 0.7), (1, 20, 30, None),
         (1, 30, 20, 0.1)], "season int, team_1 long, team_2 long, p double")
    odds = bracket.favoured_odds(scored, seeds)
    games = bracket.fill_bracket(seeds, slots, odds).orderBy("game_round").collect()
    assert [tuple(g) for g in games] == [(1, 0, "W02", 20, 30, None, 30), (1, 1, "R1", 10, 30, 0.4, 30)]
    chance = {(r.team_id, r.game_round): round(r.chance, 9)
              for r in bracket.title_odds(seeds, slots, odds).collect()}
    assert [chance[t, 0] for t in (10, 20, 30)] == [1.0, 0.5, 0.5]
    assert [chance[t, 6] for t in (10, 20, 30)] == [0.65, 0.05, 0.3]


def test_full_brackets(spark, sf01):
    games = bracket.run_fill_bracket(spark, sf01).toPandas()
    for _, season in games.groupby("season"):
        assert len(season) == 67
        losers = [a + b - w for a, b, w in zip(season.team_1, season.team_2, season.winner)]
        champion = season[season.game_slot == "R6CH"].winner.iloc[0]
        assert len(set(losers)) == 67 and champion not in losers
    chances = bracket.run_title_odds(spark, sf01).where("game_round = 6").groupBy("season").agg(
        F.sum("chance").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in chances)


def test_remark_codes_number_first_words_in_page_order(spark):
    rows = spark.createDataFrame(
        [(1, 1, ""), (1, 2, "Interim after week 3"), (1, 3, "Fired after week 3"), (1, 4, None),
         (1, 5, "Interim after week 9"), (2, 1, "Fired after week 1")],
        "page_id long, row_no int, remark string")
    got = {(r.page_id, r.row_no): r.remark for r in remark_codes(rows).collect()}
    assert got == {(1, 1): 0, (1, 2): 1, (1, 3): 2, (1, 4): 0, (1, 5): 1, (2, 1): 1}


def test_team_context_is_broadcast_to_the_history(spark, monkeypatch, capsys):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    monkeypatch.setattr(training, "staged", lambda df, name: df)
    try:
        name = "player_name string, position string"
        history = spark.createDataFrame([("p", 2020, 1, "A B", "QB", "AMB")],
                                        "player_id string, season int, week int, player_display_name string, "
                                        "position_group string, team string")
        context = spark.createDataFrame([(2020, 1, "AMB", *[1] * len(training.CONTEXT_COLUMNS))],
                                        "season int, week int, team string, "
                                        + ", ".join(f"{c} int" for c in training.CONTEXT_COLUMNS))
        out = training.joined_rows(
            history, spark.createDataFrame([], f"season int, {name}, age double, tenure int"),
            spark.createDataFrame([], f"season int, week int, {name}, "
                                  + ", ".join(f"{c} int" for c in training.INJURY_CODES)),
            spark.createDataFrame([], f"{name}, " + ", ".join(f"{m} double" for m in training.SALARY_MEASURES)), context)
        out.explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
        assert [(r.player_id, r.coach) for r in out.collect()] == [("p", 1)]
    finally:
        spark.conf.set(key, before)
