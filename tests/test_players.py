from duckcheck import assert_same_rows, duck_rows

from sportsframe.plans import players, sql_text


def test_player_history_matches_sql(spark, sf01):
    out = players.run_player_history(spark, sf01)
    cols = ["player_id", "season", "week", "points", "prev_points", "cum_points",
            "prev_passing_yards", "cum_passing_yards"]
    assert_same_rows(out, duck_rows(sf01, sql_text("player_history")), cols)


def test_player_history_one_row_per_key(spark, sf001):
    out = players.run_player_history(spark, sf001)
    assert out.count() == out.select("player_id", "season", "week").distinct().count()
