"""Hand-worked cases of the generic operators and text functions on small built rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from sportsframe.functions import text as tx
from sportsframe.functions.teams import canonical_team, team_from_name, team_id
from sportsframe.operators import encode, windows
from sportsframe.operators.ordering import global_row_numbers, top_k_per_group
from sportsframe.plans import bracket, statpages
from sportsframe.sources.tables import read_table


def col(df, name):
    return [r[0] for r in df.select(name).collect()]


def test_running_totals_exclude_current_week(spark):
    df = spark.createDataFrame([("a", 2020, 1, 10.0), ("a", 2020, 2, 20.0), ("a", 2020, 4, 5.0)],
                               "p string, season int, week int, x double")
    out = windows.running_totals(df, ["p", "season"], "week", ["x"]).orderBy("week")
    assert col(out, "cum_x") == [0.0, 10.0, 30.0]


def test_prior_period_sums_and_newcomer(spark):
    df = spark.createDataFrame(
        [("a", 2019, 100.0), ("a", 2020, 50.0), ("a", 2021, 0.0), ("b", 2021, 7.0),
         ("c", 2016, 9.0), ("c", 2021, 1.0)],
        "p string, season int, x double")
    out = windows.prior_period_sums(df, ["p"], "season", ["x"], 3)
    got = {(r.p, r.season): r.prev_x for r in out.collect()}
    assert got[("a", 2021)] == 150.0
    assert got[("b", 2021)] == 0.0
    assert got[("c", 2021)] == 0.0  # 2016 is outside the three-season window


def test_fill_next_rank(spark):
    df = spark.createDataFrame(
        [("t", 1, 1), ("t", 2, 2), ("t", 3, None), ("t", 4, None), ("u", 1, None), ("u", 2, None)],
        "g string, i int, depth int")
    out = windows.fill_next_rank(df, "depth", ["g"]).orderBy("g", "i")
    assert col(out, "depth") == [1, 2, 3, 3, 1, 1]


def test_fill_next_rank_null_keys_and_repeats(spark):
    df = spark.createDataFrame(
        [(None, 1, 3), (None, 2, None), (None, 2, None), ("t", 1, 5), ("t", 1, 5), ("t", 2, None),
         ("", 1, None)],
        "g string, i int, depth int")
    out = windows.fill_next_rank(df, "depth", ["g"])
    assert out.columns == ["g", "i", "depth"]
    got = sorted(("~" if r.g is None else r.g, r.i, r.depth) for r in out.collect())
    assert got == [("", 1, 1), ("t", 1, 5), ("t", 1, 5), ("t", 2, 6),
                   ("~", 1, 3), ("~", 2, 4), ("~", 2, 4)]


def test_latest_rows_ties_and_versions(spark):
    df = spark.createDataFrame(
        [("a", 1, 5.0), ("a", 2, None), ("a", 2, 3.0), ("a", 2, 3.0), ("b", 1, None)],
        "k string, loaded int, pts double")
    out = windows.latest_rows(df, ["k"], [F.col("loaded"), F.col("pts").isNotNull(), F.col("pts")],
                              count_as="versions")
    got = {r.k: (r.loaded, r.pts, r.versions) for r in out.collect()}
    assert got["a"] == (2, 3.0, 3)
    assert got["b"] == (1, None, 1)


def test_remark_week_ranges_and_expansion(spark):
    df = spark.createDataFrame(
        [(1, "Fired after week 5"), (2, "Interim after week 5"), (3, ""), (4, "Interim after week 22"),
         (5, None), (6, "FIRED, no number")],
        "row_no int, remark string")
    first, last = tx.remark_weeks("remark")
    ranges = df.select("row_no", first.alias("first_week"), last.alias("last_week"))
    got = {r.row_no: (r.first_week, r.last_week) for r in ranges.collect()}
    assert got == {1: (1, 5), 2: (6, 22), 3: (1, 22), 4: (23, 22), 5: (1, 22), 6: (1, 22)}
    weeks = statpages.expand_week_ranges(ranges, ["row_no"])
    counts = {r.row_no: r["count"] for r in weeks.groupBy("row_no").count().collect()}
    assert counts.get(4) is None and counts[1] == 5 and counts[2] == 17


def test_money_percent_odds_finish_and_names(spark):
    df = spark.createDataFrame(
        [("$1,250,000", "45.5%", "5-2", "2nd, Spring Cup", "Big  Horse"),
         ("n/a", "", "1-1", "Did Not Run", " Éclair\tRun"),
         (None, None, "evens", None, None),
         ("$0", "100%", "5-0", "3RD,   Harbor  Stakes", "x")],
        "money string, pct string, odds string, finish string, name string")
    out = df.select(
        tx.money_amount("money").alias("m"), tx.percent_fraction("pct").alias("p"),
        tx.odds_value("odds").alias("o"), tx.finish_place("finish").alias("place"),
        tx.finish_race("finish").alias("race"), tx.snake_name("name").alias("n"),
    ).withColumn("w", tx.odds_weight("o")).collect()
    assert out[0].m == 1250000.0 and math.isclose(out[0].p, 0.455)
    assert math.isclose(out[0].o, 2.5) and math.isclose(out[0].w, 3.364722, rel_tol=1e-6)
    assert math.isclose(out[1].w, 6.931472, rel_tol=1e-6)
    assert (out[2].o, out[2].w) == (0.0, 0.0) and (out[3].o, out[3].w) == (0.0, 0.0)
    assert out[1].m is None and out[1].p is None
    assert (out[0].place, out[0].race) == (2, "spring_cup")
    assert (out[1].place, out[1].race) == (0, "did_not_run")
    assert (out[2].place, out[2].race) == (0, "nan")
    assert (out[3].place, out[3].race) == (3, "harbor__stakes")
    assert out[0].n == "big_horse" and out[1].n == "_éclair_run" and out[2].n is None


def test_glued_suffix_seed_number_split_name(spark):
    df = spark.createDataFrame(
        [("River City OttersRiver City", "W11a", "Jean-Luc O'Neil Jr. (KPO)"),
         ("plain", "X01", "No Code Here"), ("ABC", "Zz", "A (B) (CD)")],
        "t string, seed string, cell string")
    name, code = tx.split_name_code("cell")
    out = df.select(tx.cut_glued_suffix("t").alias("t"), tx.digits_number("seed").alias("s"),
                    name.alias("name"), code.alias("code")).collect()
    assert [r.t for r in out] == ["River City Otters", "plain", "ABC"]
    assert [r.s for r in out] == [11, 1, None]
    assert (out[0].name, out[0].code) == ("Jean-Luc O'Neil Jr.", "KPO")
    assert (out[1].name, out[1].code) == ("No Code Here", None)
    assert (out[2].name, out[2].code) == ("A (B)", "CD")


def test_team_codes_names_and_ids(spark):
    df = spark.createDataFrame([(" kpo ",), ("JF",), ("hgm",), ("Zzz",), ("Hollis Bay",),
                                ("Amberfield Otters",)], "t string")
    out = df.select(canonical_team("t").alias("c"), team_from_name("t").alias("n"))
    got = [(r.c, r.n) for r in out.collect()]
    assert got == [("KPT", None), ("JUF", None), ("HGM", None), (None, None), (None, "HBY"),
                   (None, "AMB")]
    ids = spark.createDataFrame([("AMB",), ("ZPC",)], "c string").select(team_id("c").alias("i"))
    assert col(ids, "i") == [1, 32]


def test_exact_median_and_mode(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 10.0), ("a", None)],
                               "g string, x double")
    out = encode.impute_median(df, "x", ["g"])
    assert sorted(col(out, "x")) == [1.0, 2.0, 3.0, 4.0, 10.0]
    m = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,)], "j string")
    assert encode.most_frequent(m, "j").first()[0] == "a"


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("a", 2.0, 5.0), ("a", 3.0, 5.0), ("a", None, 5.0)],
                               "g string, x double, c double")
    out = encode.standardize(df, ["x", "c"], ["g"]).orderBy(F.col("x").asc_nulls_last())
    xs = col(out, "x_z")
    assert [round(v, 6) for v in xs[:3]] == [-1.224745, 0.0, 1.224745] and xs[3] is None
    assert col(out, "c_z") == [0.0, 0.0, 0.0, 0.0]


def test_encode_sorted_and_first_seen(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("",), ("b",)], "v string")
    out = encode.encode_sorted(df, ["v"])
    assert col(out.orderBy(F.col("v").asc_nulls_first()), "v_code") == [-1, 0, 1, 2, 2]
    occ = spark.createDataFrame([("x", "d2", "g1", 0), ("y", "d1", "g9", 1), ("x", "d1", "g9", 0)],
                                "team string, day string, game string, side int")
    codes = encode.first_seen_codes(occ, "team", ["day", "game", "side"])
    assert {r.team: r.code for r in codes.collect()} == {"x": 1, "y": 2}


def test_global_row_numbers_match_python(spark):
    rng = np.random.default_rng(3)
    rows = [(int(a), float(b)) for a, b in zip(rng.integers(0, 50, 500), rng.normal(size=500))]
    df = spark.createDataFrame(rows, "a int, b double").repartition(7)
    out = global_row_numbers(df, [F.col("a").desc(), F.col("b").asc()], "ord")
    got = [(r.a, r.b) for r in out.orderBy("ord").collect()]
    assert got == sorted(rows, key=lambda t: (-t[0], t[1]))
    assert col(out.orderBy("ord"), "ord") == list(range(1, 501))


def test_top_k_per_group_matches_python(spark):
    rng = np.random.default_rng(5)
    rows = [(int(g), i, float(v)) for i, (g, v) in
            enumerate(zip(rng.integers(0, 3, 400), rng.integers(0, 20, 400)))]
    df = spark.createDataFrame(rows, "g int, id int, v double")
    top = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 5, "r",
                          salt_of=F.col("id"), salt_buckets=8)
    got = sorted((r.g, r.r, r.id) for r in top.collect())
    want = []
    for g in range(3):
        grp = sorted([t for t in rows if t[0] == g], key=lambda t: (-t[2], t[1]))[:5]
        want += [(g, i + 1, t[1]) for i, t in enumerate(grp)]
    assert got == sorted(want)


def test_team_season_stats_case(spark):
    g = spark.createDataFrame(
        [(1, 2020, 1, 10, 20, 70, 60, 25, 20, 5, 4, 10, 12, "H"),
         (2, 2020, 2, 20, 10, 80, 75, 30, 28, 6, 6, 11, 9, "A"),
         (2, 2020, 2, 20, 10, 80, 75, 30, 28, 6, 6, 11, 9, "A")],
        "game_key long, season int, day_num int, w_team_id long, l_team_id long, w_score int, "
        "l_score int, w_fgm int, l_fgm int, w_fgm3 int, l_fgm3 int, w_to int, l_to int, w_loc string")
    out = {r.team_id: r for r in bracket.team_season_stats(g).collect()}
    assert out[10].games == 2 and out[10].score_mean == 72.5 and out[10].score_margin_mean == 2.5
    assert out[10].score_margin_mean + out[20].score_margin_mean == 0


def test_earliest_meeting_and_network(spark):
    slots = spark.createDataFrame(
        [("W04", 1, "R1W4"), ("W13", 1, "R1W4"), ("W04", 2, "R2W4"), ("W12", 2, "R2W4"),
         ("W12", 1, "R1W5"), ("W04", 6, "R6CH"), ("W12", 6, "R6CH"), ("W13", 6, "R6CH")],
        "seed string, game_round int, game_slot string")
    seeds = spark.createDataFrame([(2020, "W04", 4), (2020, "W12", 12), (2020, "W13", 13)],
                                  "season int, seed string, team_id long")
    meet = bracket.earliest_meeting(bracket.seeded_slots(slots, seeds))
    got = {(r.team_1, r.team_2): (r.game_round, r.game_slot) for r in meet.collect()}
    assert got[(4, 12)] == (2, "R2W4") and got[(4, 13)] == (1, "R1W4")
    assert got[(12, 13)] == (6, "R6CH")
    feats = spark.createDataFrame([(2020, 1, 2, *([1.0] * 9)), (2020, 2, 1, None, *([1.0] * 8))],
                                  "season int, team_1 long, team_2 long, " +
                                  ", ".join(f"f{i} double" for i in range(1, 10)))
    scored = bracket.verdicts(bracket.network_scores(feats, bracket.zero_weights()))
    rows = {r.team_1: r for r in scored.collect()}
    assert rows[1].p == 0.5 and rows[1].winner == 2 and rows[1].confidence == 0.5
    assert rows[2].p is None and rows[2].winner is None


def test_network_matches_numpy(spark):
    rng = np.random.default_rng(11)
    weights = [(rng.normal(size=(o, i)), rng.normal(size=o))
               for i, o in zip(bracket.NETWORK_SIZES[:-1], bracket.NETWORK_SIZES[1:])]
    x = rng.normal(size=(20, 9))
    df = spark.createDataFrame([(2020, i, i + 100, *map(float, row)) for i, row in enumerate(x)],
                               "season int, team_1 long, team_2 long, " +
                               ", ".join(f"f{i} double" for i in range(1, 10)))
    got = {r.team_1: r.p for r in bracket.network_scores(df, weights).collect()}
    h = x
    for w, b in weights:
        h = 1 / (1 + np.exp(-(h @ w.T + b)))
    for i in range(20):
        assert got[i] == pytest.approx(h[i, 0], rel=1e-9)


def test_aligned_tables_share_their_columns(spark):
    from sportsframe.plans import training

    schema = "player_id string, season int, week int, team string, opponent string, position_group string, depth int, x double"
    train = spark.createDataFrame([("a", 2020, 1, "AMB", "DUN", "QB", 1, 5.0), ("b", 2020, 1, "DUN", "AMB", "RB", None, 2.0)], schema)
    test = spark.createDataFrame([("a", 2021, 1, "AMB", "FOX", "WR", 1, 1.0)], schema)
    left, right = training.aligned_tables(train, test)
    assert left.columns == right.columns == ["player_id", "season", "week", "x", "team_AMB", "depth_1"]
    assert sorted(tuple(r) for r in left.collect()) == [("a", 2020, 1, 5.0, 1, 1), ("b", 2020, 1, 2.0, 0, 0)]
    weeks = train.withColumn("split", F.lit("train")).union(test.withColumn("split", F.lit("test")))
    got = {(r.column_name, r.level): (r.train_rows, r.test_rows, r.kept) for r in training.level_counts(weeks).collect()}
    assert got["team", "AMB"] == (1, 1, True) and got["opponent", "FOX"] == (0, 1, False)
    assert got["depth", "1"] == (1, 1, True) and len(got) == 9


def test_carry_prior_season_tiers(spark):
    from sportsframe.plans.statpages import carry_prior_season

    rows = [
        # season, week, coach, team, measure
        (2020, 1, "stays", "AAA", 5), (2021, 1, "stays", "AAA", 0),
        (2020, 1, "moves", "BBB", 7), (2020, 1, "moves", "CCC", 8), (2021, 1, "moves", "DDD", 0),
        (2021, 1, "new", "EEE", 0),
        (2019, 1, "gap", "FFF", 9), (2021, 1, "gap", "FFF", 0),
    ]
    df = spark.createDataFrame(rows, "season int, week int, coach string, team string, w int")
    out = carry_prior_season(df, ["season", "week", "coach", "team"], ["season", "week", "coach"],
                             "team", ["w"]).where("season = 2021")
    got = {r.coach: (r.w, r.same_team) for r in out.collect()}
    assert got == {"stays": (5, 1), "moves": (7, 0), "new": (0, 0), "gap": (0, 0)}


def test_carry_prior_season_matches_brute_force(spark):
    from sportsframe.plans.statpages import carry_prior_season

    # Repeated keys with different measures, a null team, a null measure and exact repeats.
    rows = [
        (2020, 1, "a", "BBB", 3, 1), (2020, 1, "a", "BBB", 2, 9), (2020, 1, "a", "CCC", 1, 1),
        (2020, 1, "a", None, 4, 4), (2021, 1, "a", "BBB", 0, 0), (2021, 1, "a", "DDD", 0, 0),
        (2020, 2, "b", "CCC", None, 5), (2020, 2, "b", "CCC", 6, 1), (2021, 2, "b", "EEE", 0, 0),
        (2020, 3, "c", "AAA", 1, 1), (2020, 3, "c", "AAA", 1, 1), (2021, 3, "c", "AAA", 0, 0),
        (2021, 3, "c", None, 0, 0),
    ]
    df = spark.createDataFrame(rows, "season int, week int, coach string, team string, w int, l int")
    out = carry_prior_season(df, ["season", "week", "coach", "team"], ["season", "week", "coach"],
                             "team", ["w", "l"])
    got = sorted((r.season, r.week, r.coach, r.team or "", r.w, r.l, r.same_team)
                 for r in out.collect())

    def key_min(items, key):
        # Ascending order with nulls first, field by field, as the carry orders rows.
        return min(items, key=lambda t: tuple((v is not None, v if v is not None else 0)
                                              for v in key(t)))

    want = []
    for s, wk, c, t, _, _ in rows:
        prev = [r for r in rows if r[0] == s - 1 and r[1] == wk and r[2] == c]
        same = [r for r in prev if t is not None and r[3] == t]
        if same:
            m, flag = key_min(same, lambda r: (r[4], r[5])), 1
        elif prev:
            # A row without a team is taken only when no row has one.
            m, flag = min(prev, key=lambda r: (r[3] is None, r[3] or "", r[4] is not None, r[4] or 0,
                                               r[5])), 0
        else:
            m, flag = None, 0
        w, l_ = (0, 0) if m is None else (m[4] if m[4] is not None else 0,
                                          m[5] if m[5] is not None else 0)
        want.append((s, wk, c, t or "", w, l_, flag))
    assert got == sorted(want)


def test_kicker_team_from_roster(spark):
    import datetime as dt

    from sportsframe.plans.statpages import kicker_weeks

    # Made-up kicker page for the test.
    html = ("<table><thead><tr><th>Rank</th><th>Player</th><th>FG</th><th>FGA</th><th>PCT</th>"
            "<th>FPTS</th></tr></thead><tbody>"
            "<tr><td>1</td><td>Ann Lee-Ray Jr. (BRP)</td><td>2</td><td>3</td><td>66.7</td>"
            "<td>9</td></tr><tr><td>2</td><td>Bo Kay (kpo)</td><td>0</td><td>0</td><td>-</td>"
            "<td>0</td></tr></tbody></table>")
    ts = dt.datetime(2020, 10, 1)
    pages = spark.createDataFrame(
        [(1, "kicker", "u1", 2020, 5, "REG", ts, html),
         (2, "kicker", "u1", 2020, 5, "REG", ts - dt.timedelta(days=1), "<html>old</html>")],
        "page_id long, kind string, url string, season int, week int, season_type string, "
        "fetched_at timestamp_ntz, html string")
    rosters = spark.createDataFrame(
        [(2020, "AMB", "Ann Lee-Ray Jr.", "K", 30.0, 1, 1, "x"),
         (2020, "CHB", "Ann Lee-Ray Jr.", "K", 30.0, 6, 1, "x")],
        "season int, team string, player_name string, position string, age double, week int, "
        "jersey_number int, player_id string")
    got = {r.player_name: (r.team, r.fg, r.fga, r.pct, r.fpts)
           for r in kicker_weeks(pages, rosters).collect()}
    assert got == {"Ann Lee-Ray Jr.": ("AMB", 2, 3, 66.7, 9), "Bo Kay": ("KPT", 0, 0, None, 0)}


def test_row_numbers_of_whole_rows_are_complete(spark, sf01):
    """Columns outside the sort order must not cost rows or repeat numbers."""
    stats = read_table(spark, sf01, "player_stats")
    numbered = global_row_numbers(stats, [F.col("season").asc(), F.col("week").asc()])
    n = stats.count()
    got = numbered.agg(F.count("ord"), F.countDistinct("ord"), F.min("ord"), F.max("ord")).first()
    assert tuple(got) == (n, n, 1, n)


def test_fill_next_rank_leaves_the_rows_in_place(spark, capsys):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        df = spark.createDataFrame([(1, "a", 2), (2, "a", None), (3, None, None)], "i int, g string, depth int")
        out = windows.fill_next_rank(df, "depth", ["g"])
        out.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert {r.i: r.depth for r in out.collect()} == {1: 2, 2: 3, 3: 1}
    finally:
        spark.conf.set(key, before)
