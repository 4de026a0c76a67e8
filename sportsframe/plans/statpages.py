"""Jobs over stored statistics pages: kickers, defences, coaches, downs, injuries, salaries.

Each job keeps the latest fetch of every url, extracts the page structure
natively (see ``sportsframe.sources.pages``), types the cells and resolves
team codes.  Season, week and season type come from page metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sportsframe.functions import injuries as inj
from sportsframe.functions.teams import canonical_team, team_from_name
from sportsframe.functions.text import (
    cut_glued_suffix,
    money_amount,
    percent_fraction,
    remark_weeks,
    split_name_code,
    strip_ws,
    week_range,
)
from sportsframe.sources import pages as P
from sportsframe.sources.tables import read_table

COACH_RECORD = ["season_g", "season_w", "season_l", "season_t",
                "w_team_g", "w_team_w", "w_team_l", "w_team_t",
                "career_g", "career_w", "career_l", "career_t",
                "playoffs_g", "playoffs_w", "playoffs_l",
                "po_w_team_g", "po_w_team_w", "po_w_team_l",
                "po_career_g", "po_career_w", "po_career_l"]


def _pages(spark: SparkSession, root: str, kinds: list[str]) -> DataFrame:
    return read_table(spark, root, "stat_pages").where(F.col("kind").isin(kinds))


def _int(c) -> F.Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "").try_cast("int")


def _dbl(c) -> F.Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "").try_cast("double")


# ------------------------------------------------------------------ generic extracts

def run_extract_page_tables(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root, ["kicker", "defense", "salary"])
    return P.extract_page_tables(pages).select("page_id", "row_no", "headers", "cells")


def grouped_rows(pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return P.extract_grouped_table(
        pages, {"coach": P.COACH_SUFFIXES, "downs": P.DOWNS_SUFFIXES}, carry
    )


def run_extract_grouped_table(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root, ["coach", "downs"])
    return grouped_rows(pages).select("page_id", "row_no", "names", "cells")


def run_extract_div_grid(spark: SparkSession, root: str) -> DataFrame:
    return P.extract_div_grid(_pages(spark, root, ["injury"]))


def run_extract_embedded_records(spark: SparkSession, root: str) -> DataFrame:
    return P.extract_embedded_records(_pages(spark, root, ["injury_live"]))


# ------------------------------------------------------------------ cell parsers

def name_team_cells(tables: DataFrame) -> DataFrame:
    """Split the 'Name (TEAM)' Player cells into name and team code."""
    name, code = split_name_code(P.cell_named("headers", "cells", "Player"))
    return tables.select("page_id", "row_no", name.alias("name"), code.alias("team"))


def run_split_name_team(spark: SparkSession, root: str) -> DataFrame:
    tables = P.extract_page_tables(_pages(spark, root, ["kicker", "defense"]))
    return name_team_cells(tables)


def run_strip_glued_suffix(spark: SparkSession, root: str) -> DataFrame:
    rows = grouped_rows(_pages(spark, root, ["downs"]))
    return rows.select("page_id", "row_no",
                       cut_glued_suffix(F.element_at("cells", 1)).alias("team_name"))


def coach_remark_ranges(rows: DataFrame) -> DataFrame:
    first, last = remark_weeks(P.cell_named("names", "cells", "Remark"))
    return rows.select("page_id", "row_no", first.alias("first_week"), last.alias("last_week"))


def run_remark_week_ranges(spark: SparkSession, root: str) -> DataFrame:
    return coach_remark_ranges(grouped_rows(_pages(spark, root, ["coach"])))


def expand_week_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """One row per week of each inclusive range; a reversed range gives none."""
    return ranges.select(*keys, F.explode(week_range("first_week", "last_week")).alias("week"))


def run_expand_ranges(spark: SparkSession, root: str) -> DataFrame:
    ranges = run_remark_week_ranges(spark, root)
    return expand_week_ranges(ranges, ["page_id", "row_no"])


def grid_status_codes(grid: DataFrame) -> DataFrame:
    return grid.select(
        "page_id", "row_no",
        inj.practice_status_code("wed").alias("wed"),
        inj.practice_status_code("thu").alias("thu"),
        inj.practice_status_code("fri").alias("fri"),
        inj.game_status_code("game").alias("game_status"),
    )


def run_encode_statuses(spark: SparkSession, root: str) -> DataFrame:
    return grid_status_codes(run_extract_div_grid(spark, root))


def run_classify_injuries(spark: SparkSession, root: str) -> DataFrame:
    """Injury codes of grid cells (label mode) and of live descriptions (free-text mode)."""
    grid = run_extract_div_grid(spark, root)
    labels = grid.select("page_id", "row_no", inj.injury_code("injury").alias("injury_code"))
    live = run_extract_embedded_records(spark, root).select(
        "page_id", F.col("rec_no").alias("row_no"),
        inj.injury_code("description", free_text=True).alias("injury_code"))
    return labels.unionByName(live)


def live_status(records: DataFrame) -> DataFrame:
    game, practice = inj.live_status_codes("status")
    return records.select(
        "page_id", "rec_no", game.alias("game_status"),
        practice.alias("wed"), practice.alias("thu"), practice.alias("fri"),
    )


def run_expand_live_status(spark: SparkSession, root: str) -> DataFrame:
    return live_status(run_extract_embedded_records(spark, root))


SALARY_MONEY = {"Total Value": "total_value", "APY": "apy",
                "Total Guaranteed": "total_guaranteed",
                "Avg. Guarantee/Year": "avg_guarantee_per_year"}


def salary_amounts(tables: DataFrame) -> DataFrame:
    return tables.select(
        "page_id", "row_no",
        *[money_amount(P.cell_named("headers", "cells", h)).alias(n)
          for h, n in SALARY_MONEY.items()],
        percent_fraction(P.cell_named("headers", "cells", "% Guaranteed")).alias("pct_guaranteed"),
    )


def run_clean_amounts(spark: SparkSession, root: str) -> DataFrame:
    tables = P.extract_page_tables(_pages(spark, root, ["salary"]))
    return salary_amounts(tables)


# ------------------------------------------------------------------ weekly page jobs

def kicker_weeks(pages: DataFrame, rosters: DataFrame) -> DataFrame:
    """Kicker rows per page week with the team taken from the season roster.

    The roster team is the canonical team of the player's latest roster row
    at or before the page week (the earliest row when all are later); a
    player missing from the roster keeps the page's code, made canonical.
    """
    pg = pages.where(F.col("kind") == "kicker")
    tables = P.of_latest_fetch(
        P.extract_page_tables(pg.where(F.col("week").between(1, 22)), ["season", "week"]), pg)
    name, code = split_name_code(P.cell_named("headers", "cells", "Player"))
    rows = tables.select(
        "page_id", "row_no", "season", "week", name.alias("player_name"),
        canonical_team(code).alias("page_team"),
        _int(P.cell_named("headers", "cells", "FG")).alias("fg"),
        _int(P.cell_named("headers", "cells", "FGA")).alias("fga"),
        _dbl(F.nullif(strip_ws(P.cell_named("headers", "cells", "PCT")), F.lit("-"))).alias("pct"),
        _int(P.cell_named("headers", "cells", "FPTS")).alias("fpts"),
    )
    roster = rosters.select(
        F.col("season").alias("r_season"), F.col("player_name").alias("r_name"),
        F.col("week").alias("r_week"), canonical_team("team").alias("r_team"),
    ).dropDuplicates()
    joined = rows.join(
        roster, (rows.season == roster.r_season) & (rows.player_name == roster.r_name), "left"
    )
    # Preference: a roster row at or before the week (latest first), else the earliest later row.
    before = F.col("r_week") <= F.col("week")
    pref = F.struct(
        F.coalesce(before, F.lit(False)).alias("before"),
        F.when(before, F.col("r_week")).otherwise(-F.col("r_week")).alias("wk"),
        F.col("r_team").alias("team"),
    )
    values = ["season", "week", "player_name", "page_team", "fg", "fga", "pct", "fpts"]
    best = joined.groupBy("page_id", "row_no").agg(
        F.max(pref).alias("_r"), *[F.first(c).alias(c) for c in values])
    return best.select(
        "season", "week", "player_name",
        F.coalesce(F.col("_r.team"), F.col("page_team")).alias("team"),
        "fg", "fga", "pct", "fpts",
    )


def run_kicker_weeks(spark: SparkSession, root: str) -> DataFrame:
    return kicker_weeks(read_table(spark, root, "stat_pages"), read_table(spark, root, "rosters"))


def defense_weeks(pages: DataFrame) -> DataFrame:
    """Team-defence rows per season and week; a team repeated on a page keeps its lowest Rank."""
    pg = pages.where(F.col("kind") == "defense")
    t = P.of_latest_fetch(P.extract_page_tables(pg, ["season", "week"]), pg)
    _, code = split_name_code(P.cell_named("headers", "cells", "Player"))

    def cell(h):
        return P.cell_named("headers", "cells", h)

    rows = t.select(
        "season", "week", canonical_team(code).alias("team"),
        _int(cell("Rank")).alias("rank"),
        _int(cell("SACK")).alias("sacks"), _int(cell("INT")).alias("ints"),
        _int(cell("FR")).alias("fr"), _int(cell("FF")).alias("ff"),
        _int(cell("DEF TD")).alias("def_td"), _int(cell("SFTY")).alias("safety"),
        _dbl(cell("FPTS/G")).alias("fpts_g"), percent_fraction(cell("ROST")).alias("rost"),
        "page_id", "row_no",
    ).where(F.col("team").isNotNull())
    measures = ["sacks", "ints", "fr", "ff", "def_td", "safety", "fpts_g", "rost"]
    best = rows.groupBy("season", "week", "team").agg(
        F.min(F.struct(F.coalesce("rank", F.lit(2**31 - 1)), "page_id", "row_no", *measures))
        .alias("_b")
    )
    return best.select("season", "week", "team", *[F.col(f"_b.{m}").alias(m) for m in measures])


def run_defense_weeks(spark: SparkSession, root: str) -> DataFrame:
    return defense_weeks(read_table(spark, root, "stat_pages"))


def salaries(pages: DataFrame) -> DataFrame:
    """Contract measures per player; a player listed twice keeps the greatest total value."""
    pg = pages.where(F.col("kind") == "salary")
    t = P.of_latest_fetch(P.extract_page_tables(pg), pg)

    def cell(h):
        return P.cell_named("headers", "cells", h)

    rows = t.select(
        cell("Player").alias("player_name"), cell("Pos.").alias("position"),
        canonical_team(cell("Team")).alias("team"),
        *[money_amount(cell(h)).alias(n) for h, n in SALARY_MONEY.items()],
        percent_fraction(cell("% Guaranteed")).alias("pct_guaranteed"),
    ).where(F.col("position").isin("QB", "RB", "WR", "TE"))
    keys = ["player_name", "position", "team"]
    measures = list(SALARY_MONEY.values()) + ["pct_guaranteed"]
    best = rows.groupBy(*keys).agg(
        F.max(F.struct(F.col("total_value").isNotNull(), "total_value", *measures[1:])).alias("_b")
    )
    return best.select(*keys, F.col("_b.total_value").alias("total_value"),
                       *[F.col(f"_b.{m}").alias(m) for m in measures[1:]])


def run_salaries(spark: SparkSession, root: str) -> DataFrame:
    return salaries(read_table(spark, root, "stat_pages"))


# ------------------------------------------------------------------ coaches

def remark_codes(rows: DataFrame) -> DataFrame:
    """Code each remark by its first word, numbered from 1 as the words first appear on a page; blank is 0."""
    word = F.nullif(F.regexp_extract(F.coalesce("remark", F.lit("")), r"(?U)^\s*(\S+)", 1), F.lit(""))
    same_word = Window.partitionBy("page_id", "_word")
    page = Window.partitionBy("page_id").orderBy(F.col("_first").asc_nulls_last())
    return (
        rows.withColumn("_word", word)
        .withColumn("_first", F.when(F.col("_word").isNotNull(), F.min("row_no").over(same_word)))
        .withColumn("remark", F.when(F.col("_word").isNull(), 0).otherwise(F.dense_rank().over(page)))
        .drop("_word", "_first")
    )


def coach_week_rows(pages: DataFrame) -> DataFrame:
    """One row per week in charge, coach and team, from the latest fetch of each coach page.

    A coach listed twice for a week and team counts by the upper row.
    """
    pg = pages.where(F.col("kind") == "coach")
    cells = F.col("cells")
    remark = P.cell_named("names", "cells", "Remark")
    first, last = remark_weeks(remark)
    record = [_int(F.try_element_at(cells, F.lit(i + 3))).alias(n)
              for i, n in enumerate(COACH_RECORD)]
    rows = remark_codes(P.of_latest_fetch(grouped_rows(pg, ("season",)), pg).select(
        "page_id", "row_no", "season", F.element_at(cells, 1).alias("coach"),
        canonical_team(F.element_at(cells, 2)).alias("team"), *record, remark.alias("remark"),
        week_range(first, last).alias("_weeks")))
    weeks = rows.withColumn("week", F.explode("_weeks"))
    keys = ["season", "week", "coach", "team"]
    values = [*COACH_RECORD, "remark"]
    upper = weeks.groupBy(*keys).agg(F.min(F.struct("row_no", "page_id", *values)).alias("_r"))
    return upper.select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values])


def carry_prior_season(
    rows: DataFrame, keys: list[str], fallback: list[str], order: str, measures: list[str],
    period: str = "season",
) -> DataFrame:
    """Replace measures with the matching row of the previous period.

    Tier one matches every key; tier two matches the ``fallback`` keys and
    takes the row with the lowest ``order`` value (a null one last).  The matched row supplies
    all measures as one struct (no per-column mixing); no match gives zeros.
    ``same_<order>`` is 1 only when the tier-one match was found.  Both
    tiers are equi-joins on ``period - 1``, so a gap year is never bridged.
    """
    prev = rows.select(
        (F.col(period) + 1).alias(period), *[k for k in keys if k != period],
        F.struct(*measures).alias("_m"),
    )
    tier1 = prev.groupBy(*keys).agg(F.min("_m").alias("_t1"))
    # With the full key = fallback + order, the lowest (order, measures) of a fallback group is
    # the lowest (order, tier-one row) over its tier-one rows, so tier two is an aggregate of
    # the small tier-one table instead of a second pass over the rows.
    source, measures_col = (
        (tier1, "_t1") if set(keys) == set(fallback) | {order} else (prev, "_m"))
    tier2 = source.groupBy(*fallback).agg(
        F.min(F.struct(F.col(order).isNull().alias("_n"), F.col(order).alias("_o"),
                       F.col(measures_col).alias("_m"))).alias("_t2")
    )
    base = rows.drop(*measures)
    out = base.join(tier1, keys, "left").join(tier2, fallback, "left")
    chosen = F.coalesce(F.col("_t1"), F.col("_t2._m"))
    return out.select(
        *[c for c in base.columns],
        *[F.coalesce(chosen[m], F.lit(0)).alias(m) for m in measures],
        F.when(F.col("_t1").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias(f"same_{order}"),
    )


def coach_weeks(pages: DataFrame) -> DataFrame:
    """The coach of each team-week with the coach's record and remark of the season before."""
    measures = [*COACH_RECORD, "remark"]
    carried = carry_prior_season(
        coach_week_rows(pages), ["season", "week", "coach", "team"], ["season", "week", "coach"],
        "team", measures)
    lead = ["season_w", "season_l", "career_w", "remark"]
    return carried.select(
        "season", "week", "team", "coach", *[F.col(m).alias(f"prev_{m}") for m in lead],
        "same_team", *[F.col(m).alias(f"prev_{m}") for m in measures if m not in lead])


def updated_pages(spark: SparkSession, root: str) -> DataFrame:
    """The stored pages together with their later fetches."""
    return read_table(spark, root, "stat_pages").unionByName(read_table(spark, root, "page_updates"))


def run_coach_weeks(spark: SparkSession, root: str) -> DataFrame:
    return coach_weeks(updated_pages(spark, root))


def run_carry_prior_season(spark: SparkSession, root: str) -> DataFrame:
    out = coach_weeks(read_table(spark, root, "stat_pages"))
    return out.select("season", "week", "team", "coach", "prev_season_w", "prev_career_w",
                      "same_team")


# ------------------------------------------------------------------ downs

# Cell of each field: after the team come five numbers of first downs (Tot, Rush, Pass, Pen, Pct),
# then three each of third and fourth downs (Att, Made, Pct).
DOWN_FIELDS = [("tot_fds", 2, "int"), ("rush_fds", 3, "int"), ("pass_fds", 4, "int"),
               ("pen_fds", 5, "int"), ("pct_tde", 9, "double"), ("pct_fde", 12, "double")]


def down_stats(pages: DataFrame) -> DataFrame:
    """Previous season's down statistics per team; zeros for a team without a previous row."""
    pg = pages.where(F.col("kind") == "downs")
    rows = P.of_latest_fetch(grouped_rows(pg, ("season",)), pg)
    cells = F.col("cells")
    vals = rows.select(
        "season",
        team_from_name(cut_glued_suffix(F.element_at(cells, 1))).alias("team"),
        *[F.regexp_replace(F.try_element_at(cells, F.lit(i)), r"(?U)^\s+|\s+$", "")
          .try_cast(t).alias(n) for n, i, t in DOWN_FIELDS],
    ).where(F.col("team").isNotNull())
    per_team = vals.groupBy("season", "team").agg(
        F.min(F.struct(*[n for n, _, _ in DOWN_FIELDS])).alias("_v"))
    keys = per_team.select("season", "team").union(
        per_team.select((F.col("season") + 1).alias("season"), "team")).distinct()
    prev = per_team.select((F.col("season") + 1).alias("season"), "team", "_v")
    out = keys.join(prev, ["season", "team"], "left")
    return out.select(
        "season", "team",
        *[F.coalesce(F.col(f"_v.{n}"), F.lit(0).cast(t)).alias(n) for n, _, t in DOWN_FIELDS],
    )


def run_down_stats(spark: SparkSession, root: str) -> DataFrame:
    return down_stats(read_table(spark, root, "stat_pages"))


# ------------------------------------------------------------------ injuries

def injury_reports(pages: DataFrame) -> DataFrame:
    """Archived grids and live feeds in one coded table; the live row wins on a shared key.

    Post-season archive weeks restart at 1 on the pages and are numbered 18 + n.
    """
    pg = pages.where(F.col("kind").isin("injury", "injury_live"))
    carry = ["season", "week", "season_type", "fetched_at"]
    grid = P.extract_div_grid(pg.where(F.col("kind") == "injury"), carry=carry)
    archive = grid.select(
        "season",
        (F.col("week") + F.when(F.col("season_type") == "POST", 18).otherwise(0)).alias("week"),
        "player_name", "position",
        inj.injury_code("injury").alias("injury_code"),
        inj.practice_status_code("wed").alias("wed"),
        inj.practice_status_code("thu").alias("thu"),
        inj.practice_status_code("fri").alias("fri"),
        inj.game_status_code("game").alias("game_status"),
        F.lit("archive").alias("source"), "fetched_at", "page_id", "row_no",
    )
    recs = P.extract_embedded_records(pg.where(F.col("kind") == "injury_live"), carry=carry)
    game, practice = inj.live_status_codes("status")
    live = recs.select(
        "season", "week", "player_name", "position",
        inj.injury_code("description", free_text=True).alias("injury_code"),
        practice.alias("wed"), practice.alias("thu"), practice.alias("fri"),
        game.alias("game_status"),
        F.lit("live").alias("source"), "fetched_at", "page_id",
        F.col("rec_no").alias("row_no"),
    )
    both = P.of_latest_fetch(archive.unionByName(live), pg)
    keys = ["season", "week", "player_name", "position"]
    values = ["injury_code", "wed", "thu", "fri", "game_status", "source"]
    best = both.groupBy(*keys).agg(F.max(F.struct(
        (F.col("source") == "live").alias("_live"), "fetched_at", "page_id",
        (-F.col("row_no")).alias("_r"), *values)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{v}").alias(v) for v in values])


def run_injury_reports(spark: SparkSession, root: str) -> DataFrame:
    return injury_reports(read_table(spark, root, "stat_pages"))
