"""The matchup network: features known before each game, training and saved weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sportsframe.plans import bracket, network_training
from sportsframe.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module")
def tournament(spark):
    # Made-up seasons in which every team keeps a strength that decides its games.
    rng = np.random.default_rng(11)
    games, seeds = [], []
    for season in range(2018, 2025):
        strength = rng.normal(size=69)
        seeds += [(season, f"{'WXYZ'[t % 4]}{t // 4 + 1:02}", t) for t in range(68)]
        for day in range(1, 27):
            teams = rng.permutation(69)
            for a, b in zip(teams[:34], teams[34:68]):
                margin = int(round(8 * (strength[a] - strength[b]) + rng.normal() * 4)) or 1
                w, l = (a, b) if margin > 0 else (b, a)
                games.append((len(games), season, day, int(w), int(l), 70 + abs(margin), 70, 25, 22, 7, 6, 10, 12, "N"))
    return spark.createDataFrame(games, SCHEMAS["cbb_games"]), spark.createDataFrame(seeds, SCHEMAS["cbb_seeds"])


def test_network_learns_and_its_saved_weights_score_alike(spark, tournament, tmp_path):
    games, seeds = tournament
    out = network_training.train_matchup_network(games, seeds, str(tmp_path / "w")).toPandas()
    assert set(out["season"]) == {2024} and out["game_key"].is_unique
    known = out.dropna(subset=["p"])
    assert 0 < len(out) - len(known) <= 34  # games of the first day
    past = network_training.played_matchups(games, seeds).where("season < 2024")
    assert past.count() >= 5000
    share = past.agg(F.avg(F.col("team_1_won").cast("double"))).first()[0]
    won = known["team_1_won"].astype(float)
    assert ((won - known["p"]) ** 2).mean() < 0.8 * ((won - share) ** 2).mean()

    table = spark.read.parquet(str(tmp_path / "w"))
    assert table.schema.simpleString() == SCHEMAS["network_weights"].simpleString()
    sizes = bracket.NETWORK_SIZES
    assert table.count() == sum((i + 1) * o for i, o in zip(sizes[:-1], sizes[1:]))
    again = bracket.network_scores(network_training.played_matchups(games, seeds).where("season = 2024"),
                                   bracket.table_weights(table)).toPandas().set_index("game_key")["p"]
    assert np.allclose(again.loc[known["game_key"]].to_numpy(), known["p"].to_numpy())


def test_last_season_does_not_change_the_weights(spark, tournament, tmp_path):
    games, seeds = tournament
    few = games.where("season >= 2022")
    other = few.withColumn("w_score", F.when(F.col("season") == 2024, 200).otherwise(F.col("w_score")))
    saved = []
    for name, df in (("a", few), ("b", other)):
        network_training.train_matchup_network(df, seeds, str(tmp_path / name))
        saved.append(spark.read.parquet(str(tmp_path / name)).orderBy("layer", "unit", "input").toPandas()["weight"])
    assert np.allclose(saved[0], saved[1], rtol=1e-6)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_features_are_those_of_earlier_days(spark, folder, request):
    root = request.getfixturevalue(folder)
    games, seeds = (read_table(spark, root, t) for t in ("cbb_games", "cbb_seeds"))
    found = network_training.played_matchups(games, seeds).toPandas().set_index("game_key")
    rows = bracket.unique_games(games).toPandas()
    field = {}
    for s in seeds.collect():
        number = int("".join(c for c in s.seed if c.isdigit()))
        field[s.season, s.team_id] = min(number, field.get((s.season, s.team_id), 99))
    expected = {}
    for g in rows[rows["season"] == rows["season"].max()].itertuples():
        sides = sorted((field[g.season, t], t) for t in {g.w_team_id, g.l_team_id} if (g.season, t) in field)
        if len(sides) < 2:
            continue
        before = rows[(rows["season"] == g.season) & (rows["day_num"] < g.day_num)]
        means = []
        for _, team in sides:
            won, lost = before[before["w_team_id"] == team], before[before["l_team_id"] == team]
            means.append([np.mean([*(won[f"w_{m}"] - won[f"l_{m}"]), *(lost[f"l_{m}"] - lost[f"w_{m}"])])
                          if len(won) + len(lost) else np.nan for m in bracket.MEASURES])
        one, two = np.array(means)
        expected[g.game_key] = (sides[0][1], sides[1][1], sides[0][1] == g.w_team_id,
                                [sides[1][0] - sides[0][0], *(one - two), *two])
    assert expected.keys() == set(found.index[found["season"] == rows["season"].max()])
    for key, (team_1, team_2, won, features) in expected.items():
        row = found.loc[key]
        assert (row["team_1"], row["team_2"], row["team_1_won"]) == (team_1, team_2, won)
        assert np.allclose(row[bracket.FEATURES].astype(float), features, equal_nan=True)


def test_without_past_seasons_every_chance_is_even(tournament, tmp_path):
    games, seeds = tournament
    out = network_training.train_matchup_network(games.where("season = 2024"), seeds, str(tmp_path / "w"))
    assert {r.p for r in out.select("p").distinct().collect()} == {None, 0.5}
