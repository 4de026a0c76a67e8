"""Page jobs and audits on small hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from sportsframe.plans import quality, statpages
from sportsframe.sources.tables import SCHEMAS

FETCHED = dt.datetime(2024, 1, 1)


def page(spark, kind, html, season=2023, week=None):
    return spark.createDataFrame([(1, kind, "u", season, week, "REG", FETCHED, html)], SCHEMAS["stat_pages"])


def test_down_rates_come_from_the_eighth_and_eleventh_number(spark):
    head = "<tr><th>Team</th>" + "".join(f"<th>c{i}</th>" for i in range(1, 12)) + "</tr>"
    cells = "".join(f"<td>{i}</td>" for i in range(101, 112))
    html = f"<table><thead><tr><th colspan=12>g</th></tr>{head}</thead><tbody><tr><td>Dunmore BadgersDunmore</td>{cells}</tr></tbody></table>"
    got = {r.season: tuple(r)[2:] for r in statpages.down_stats(page(spark, "downs", html)).collect()}
    assert got == {2023: (0, 0, 0, 0, 0.0, 0.0), 2024: (101, 102, 103, 104, 108.0, 111.0)}


def test_kicker_takes_the_earliest_team_when_all_roster_rows_are_later(spark):
    row = "<tr><td>{} (AMB)</td><td>1</td><td>2</td><td>50.0</td><td>9</td></tr>"
    html = ("<table><thead><tr><th>Player</th><th>FG</th><th>FGA</th><th>PCT</th><th>FPTS</th></tr></thead><tbody>"
            + row.format("Al Foot") + row.format("Bo Boot") + row.format("Cy Toe") + "</tbody></table>")
    schema = "season int, team string, player_name string, week int"
    rosters = spark.createDataFrame([
        (2023, "FOX", "Al Foot", 9), (2023, "DUN", "Al Foot", 7), (2023, "FOX", "Bo Boot", 1), (2023, "DUN", "Bo Boot", 5),
        (2023, "GRY", "Bo Boot", 6)], schema)
    got = {r.player_name: r.team for r in statpages.kicker_weeks(page(spark, "kicker", html, week=5), rosters).collect()}
    assert got == {"Al Foot": "DUN", "Bo Boot": "DUN", "Cy Toe": "AMB"}


def test_a_frequent_duplicate_key_is_split_over_tasks(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB"}
    rows = spark.range(60_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id"))).alias("k"), "id")
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        out = quality.duplicate_rows(rows, ["k"])
        assert {(r.k, r.n) for r in out.collect()} == {("hot", 20_000)}
        assert "SortMergeJoin(skew=true)" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
