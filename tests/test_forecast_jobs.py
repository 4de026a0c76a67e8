"""Forecast jobs on small built rows with a planted signal."""

import datetime as dt

import numpy as np
import pytest

from sportsframe.plans import  statpages, training
from sportsframe.sources.tables import SCHEMAS, read_table

POSITIONS = ["QB", "RB", "WR", "TE"]


@pytest.fixture(scope="module")
def matrix(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(1200):
        a, b, c = map(float, rng.normal(size=3))
        rows.append((f"p{i}", 2020 + i % 4, i % 17 + 1, POSITIONS[i // 4 % 4], 5 * a + 2 * b + 10, a, b, c))
    df = spark.createDataFrame(
        rows, "player_id string, season int, week int, position_group string, points double, "
              "a double, b double, c double")
    return training.with_split(df)


@pytest.fixture(scope="module")
def games(spark):
    # Made-up games: the better ranked side scores more.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(160):
        home, away = (int(x) for x in rng.integers(1, 26, 2))
        done = i < 140
        rows.append((f"g{i:03}", "Final" if done else "Scheduled", f"T{i % 12}", f"T{(i + 5) % 12}", "10-2", "8-4",
                     f"2025-02-{10 + i % 10}", "Hall", float(home), float(away), 5000.0,
                     100 - 2 * home if done else None, 100 - 2 * away if done else None, 0,
                     home < away, True, False, False))
    return spark.createDataFrame(rows, SCHEMAS["scoreboard"])


@pytest.fixture(scope="module")
def entries(spark):
    # Made-up runners: seven a year, three finishing places, the favourites in front.
    names = SCHEMAS["race_entries"].fieldNames()
    rows = []
    for year in (2020, 2021, 2022):
        for i in range(7):
            known = {"entry_id": year * 10 + i, "race_year": year, "race_name": "Cup", "horse": f"H{i}",
                     "trainer": "T", "jockey": None if i == 3 else "J", "sire": "S", "dam": "D", "dams_sire": "G",
                     "morning_line": "evens" if i == 6 else f"{i + 1}-1", "kd_place": (1, 2, 9, 2, 9, 9, 1)[i]}
            rows.append(tuple(known.get(n) for n in names))
    return spark.createDataFrame(rows, SCHEMAS["race_entries"])


@pytest.mark.parametrize("job", [statpages.salaries, statpages.injury_reports, statpages.down_stats,
                                 statpages.coach_weeks, statpages.defense_weeks])
def test_pages_are_not_shuffled(spark, sf001, job, capsys):
    job(read_table(spark, sf001, "stat_pages")).explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    shuffles = [n for n in nodes if n.strip().startswith("(") and ") Exchange" in n.split("\n")[0]]
    assert shuffles and not any("html" in n for n in shuffles)
