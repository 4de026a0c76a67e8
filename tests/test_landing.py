"""Landing, keyed merges, streams, stage checkpoints, CSV export and page extraction round trips."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from sportsframe.plans import players
from sportsframe.sources import landing, pages
from sportsframe.sources.tables import SCHEMAS, read_table
from sportsframe.streaming import feeds


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(spark, root):
    return read_table(spark, root, "player_stats")


def test_land_player_stats_quarantines_invalid(spark, odd):
    base = scratch()
    raw = _rows(spark, odd)
    bad_week = raw.limit(3).withColumn("week", F.lit(30))
    bad_team = raw.limit(2).withColumn("recent_team", F.lit("XXX"))
    feed = raw.unionByName(bad_week).unionByName(bad_team)
    out = landing.land_player_stats(feed, f"{base}/t", f"{base}/q")
    q = spark.read.parquet(f"{base}/q")
    landed = out.count()
    assert landed + q.count() == feed.count()
    reasons = {r.reason for r in q.select("reason").distinct().collect()}
    assert {"week out of range", "unknown team"} <= reasons
    assert out.where(F.col("team").isNull()).count() == 0
    # A rerun over the same feed leaves the same table; one over a single season keeps the others.
    again = landing.land_player_stats(feed, f"{base}/t", f"{base}/q")
    assert again.count() == landed
    less = feed.where("season = 2020").limit(5)
    valid = less.where(landing.player_row_problem(less).isNull()).count()
    part = landing.land_player_stats(less, f"{base}/t", f"{base}/q")
    assert part.count() == landed - out.where("season = 2020").count() + valid


def test_landing_gathers_rows_by_season(spark):
    seasons = F.array(*[F.lit(y) for y in (2020, 2021, 2022)])
    row = {f.name: F.lit(None).cast(f.dataType) for f in SCHEMAS["player_stats"].fields}
    row |= {"player_id": F.concat(F.lit("p"), F.col("id")), "season": F.element_at(seasons, (F.col("id") % 3 + 1).cast("int")),
            "week": F.lit(1), "season_type": F.lit("REG"), "recent_team": F.lit("KPT")}
    feed = spark.range(0, 600, 1, 6).select(*[c.alias(n) for n, c in row.items()])
    base = scratch()
    out = landing.land_player_stats(feed, f"{base}/t", f"{base}/q")
    assert out.count() == 600
    # Every one of the six input partitions has rows of each season.
    assert len(spark.read.parquet(f"{base}/t").inputFiles()) == 3


def test_upsert_is_order_free_and_idempotent(spark, odd):
    feed = _rows(spark, odd)
    parts = [feed.where(F.pmod(F.xxhash64(*feed.columns), F.lit(3)) == i) for i in range(3)]
    one = landing.PlayerWeekTable(spark, scratch())
    one.merge(feed)
    other = landing.PlayerWeekTable(spark, scratch())
    for p in (parts[2], parts[0], parts[1], parts[0]):
        other.merge(p)
    a = sorted(tuple(r) for r in one.table().collect())
    b = sorted(tuple(r) for r in other.table().collect())
    assert a == b
    cur = players.current_player_stats(feed, with_versions=True).select(
        "player_id", "season", "week", "fantasy_points_ppr", "loaded_at", "versions")
    assert sorted(tuple(r) for r in cur.collect()) == a


def test_merge_keeps_null_seasons_and_hot_keys(spark):
    schema = "player_id string, season int, week int, fantasy_points_ppr double, loaded_at timestamp_ntz"
    day = dt.datetime(2024, 1, 1)
    table = landing.PlayerWeekTable(spark, scratch())
    table.merge(spark.createDataFrame([("a", None, 1, 1.0, day)], schema))
    table.merge(spark.createDataFrame([("b", None, 1, 2.0, day)], schema))
    hot = [("hot", 2024, 1, float(i % 500), day + dt.timedelta(minutes=i % 500)) for i in range(1000)]
    table.merge(spark.createDataFrame(hot, schema))
    want = [("a", None, 1, 1.0, day, 1), ("b", None, 1, 2.0, day, 1),
            ("hot", 2024, 1, 499.0, day + dt.timedelta(minutes=499), 500)]
    assert sorted((tuple(r) for r in table.table().collect()), key=str) == want
    table = table.compacted(scratch())
    table.merge(spark.createDataFrame([("a", None, 1, 1.0, day), ("a", None, 1, None, day)], schema))
    want[0] = ("a", None, 1, 1.0, day, 2)
    assert sorted((tuple(r) for r in table.table().collect()), key=str) == want


def test_page_merge_follows_a_url_across_seasons(spark, sf001):
    page = read_table(spark, sf001, "stat_pages").limit(1)
    later = page.withColumns({"season": F.lit(1999), "page_id": F.lit(-1).cast("long"),
                              "fetched_at": F.col("fetched_at") + F.expr("interval 1 day")})
    table = landing.PageTable(spark, scratch())
    table.merge(later)
    table.merge(page)
    assert [(r.page_id, r.season) for r in table.table().collect()] == [(-1, 1999)]
    table = table.compacted(scratch())
    assert [(r.page_id, r.season) for r in table.table().collect()] == [(-1, 1999)]


def test_stream_restart_equals_batch(spark, odd):
    src = scratch()
    feed = _rows(spark, odd)
    for i in range(4):
        feed.where(F.pmod(F.xxhash64("player_id", "loaded_at"), F.lit(4)) == i).coalesce(1) \
            .write.parquet(f"{src}/part{i}")
    files = []
    for d in sorted(os.listdir(src)):
        files += [f"{src}/{d}/{f}" for f in os.listdir(f"{src}/{d}") if f.endswith(".parquet")]
    live = f"{src}/live"
    os.makedirs(live)
    base = scratch()
    # First run sees two files, then stops; the second run sees all four and resumes.
    for f in files[:2]:
        os.link(f, f"{live}/{os.path.basename(os.path.dirname(f))}.parquet")
    feeds.stream_player_weeks(spark, live, f"{base}/t", f"{base}/c")
    for f in files[2:]:
        os.link(f, f"{live}/{os.path.basename(os.path.dirname(f))}.parquet")
    out = feeds.stream_player_weeks(spark, live, f"{base}/t", f"{base}/c")
    want = players.current_player_stats(feed).select(
        "player_id", "season", "week", "fantasy_points_ppr", "loaded_at")
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in want.collect())


def test_stream_pages_equal_landed(spark, sf001):
    src = scratch()
    pg = read_table(spark, sf001, "stat_pages")
    for i in range(3):
        pg.where(F.pmod(F.col("page_id"), F.lit(3)) == i).coalesce(1).write.parquet(f"{src}/p{i}")
    live = f"{src}/live"
    os.makedirs(live)
    for i in (2, 0, 1):
        for f in os.listdir(f"{src}/p{i}"):
            if f.endswith(".parquet"):
                os.link(f"{src}/p{i}/{f}", f"{live}/p{i}.parquet")
    base = scratch()
    out = feeds.stream_stat_pages(spark, live, f"{base}/t", f"{base}/c", files_per_batch=1)
    landed = landing.land_stat_pages(pg, scratch()).select("url", "page_id", "kind", "fetched_at",
                                                           "valid")
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in landed.collect())


def test_land_stat_pages_resumes(spark, sf001):
    pg = read_table(spark, sf001, "stat_pages")
    path = scratch()
    first = pg.where(F.col("page_id") % 2 == 0)
    landing.land_stat_pages(first, path)
    out = landing.land_stat_pages(pg, path)
    full = landing.land_stat_pages(pg, scratch())
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in full.collect())
    assert full.count() == pg.select("url").distinct().count()


def test_checkpoint_stage_round_trip(spark, sf001):
    weeks = players.run_player_weeks(spark, sf001)
    back = landing.checkpoint_stage(weeks, scratch(), "season")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in weeks.schema]
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in weeks.collect())


def test_pages_render_and_parse_back(spark):
    # Made-up page rows for the test: a table, a grid, a live feed and an error page.
    table = ("<html><body><table><thead><tr class='g'><th colspan=2>x</th></tr>"
             "<tr><th>Rank</th><th>Player</th><th>PCT</th></tr></thead><tbody>"
             "<tr><td> 1 </td><td> Zoë D'Arcy-Smith Jr. (KPO) </td><td> - </td></tr>"
             "<tr><td>2</td><td><a href='#'>Al &amp; Bo</a> (HB)</td><td>50.0</td></tr>"
             "</tbody></table><table><tr><td>other</td></tr></table></body></html>")
    grid = ('<div class="divtable-mobile"><div class="tr"><div class="td">Head</div></div>'
            '<div class="tr"><div class="td">Ann Lee (QB)</div><div class="td">Knee</div>'
            '<div class="td">DNP</div><div class="td">--</div><div class="td">Full</div>'
            '<div class="td">(09/08) Out @ Abc</div></div>'
            '<div class="tr"><div class="td">Bob K (K)</div><div class="td">x</div>'
            '<div class="td">a</div><div class="td">b</div><div class="td">c</div>'
            '<div class="td">d</div></div></div><div class="foot">f</div>'
            '<div class="tr"><div class="td">After Grid (QB)</div>' + '<div class="td">x</div>' * 5 + "</div>")
    feed = ('<script>window.__feed = [\n{"logo": {"href": "/i.png"}, "alt": "Cé \\"Q\\" Doe",'
            ' "position": "WR", "status": "injury-4", "description": "sore knee"},\n'
            '{"logo": {"href": "/j.png"}, "alt": "Dee", "position": "TE", "status": "injury-2",'
            ' "description": "illness"}\n];</script>')
    df = spark.createDataFrame(
        [(1, "kicker", table), (2, "injury", grid), (3, "injury_live", feed),
         (4, "kicker", "<html>error 500</html>")], "page_id long, kind string, html string")
    t = pages.extract_page_tables(df).orderBy("page_id", "row_no").collect()
    assert [r.page_id for r in t] == [1, 1]
    assert t[0].headers == ["Rank", "Player", "PCT"]
    assert t[0].cells == ["1", "Zoë D'Arcy-Smith Jr. (KPO)", "-"]
    assert t[1].cells == ["2", "Al & Bo (HB)", "50.0"]
    g = pages.extract_div_grid(df).collect()
    assert [(r.row_no, r.player_name, r.position, r.game) for r in g] == [
        (1, "Ann Lee", "QB", "(09/08) Out @ Abc")]
    e = pages.extract_embedded_records(df).orderBy("rec_no").collect()
    assert [(r.rec_no, r.player_name, r.position, r.status) for r in e] == [
        (1, 'Cé "Q" Doe', "WR", "injury-4"), (2, "Dee", "TE", "injury-2")]
    ok = df.select("page_id", pages.page_structure_ok("kind", "html").alias("v")).collect()
    assert {r.page_id: r.v for r in ok} == {1: True, 2: True, 3: True, 4: False}


def test_latest_fetch_ties(spark):
    ts = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(1, "u", ts, "a"), (2, "u", ts, "b"), (3, "v", ts, "c"), (4, "v", ts - dt.timedelta(1), "d")],
        "page_id long, url string, fetched_at timestamp_ntz, html string")
    got = {r.url: r.page_id for r in pages.latest_fetch(df).collect()}
    assert got == {"u": 2, "v": 3}
    assert SCHEMAS["stat_pages"]["fetched_at"].dataType.typeName() == "timestamp_ntz"
