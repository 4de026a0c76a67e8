"""Team context, the player-week training table and its encoded model matrix.

Every right side is made unique on its join key before the join, so the
left joins keep exactly one row per player-week; null keys never match.
Fills fitted on the data (salary means, age and tenure medians, scaling
statistics) are small per-position aggregates joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sportsframe.operators.encode import align_features, fit_sorted_vocabularies, one_hot, one_hot_own, standardize
from sportsframe.plans import players, rosters, schedules, statpages
from sportsframe.session import run_dir, staged
from sportsframe.sources.tables import read_table

INJURY_CODES = ["injury_code", "wed", "thu", "fri", "game_status"]
SALARY_MEASURES = ["total_value", "apy", "total_guaranteed", "avg_guarantee_per_year",
                   "pct_guaranteed"]
CONTEXT_COLUMNS = ["coach", "same_team", "tot_fds", "rush_fds", "pass_fds", "pen_fds",
                   "pct_tde", "pct_fde", "offense_rank", "defense_rank", "home", "bye",
                   "div_game", "roof_code", "surface_code", "temp", "wind"]
KEY = ["player_id", "season", "week"]
CATEGORICAL = ["team", "opponent", "position_group"]


def _first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in order + rest])


def team_context(
    coaches: DataFrame, downs: DataFrame, games: DataFrame, ranks: DataFrame
) -> DataFrame:
    """One row per team-week with a game: coach, previous-season downs and line ranks."""
    g = _first_per_key(games, ["season", "week", "team"], ["opponent"])
    c = _first_per_key(coaches.select("season", "week", "team", "coach", "same_team"),
                       ["season", "week", "team"], ["coach"])
    r = ranks.withColumnRenamed("year", "season")
    out = (
        g.join(c, ["season", "week", "team"], "inner")
        .join(downs, ["season", "team"], "inner")
        .join(r, ["season", "team"], "left")
    )
    lead = ["season", "week", "team", "coach", "same_team", "tot_fds", "offense_rank",
            "defense_rank", "home", "bye"]
    extra = ["rush_fds", "pass_fds", "pen_fds", "pct_tde", "pct_fde", "div_game", "roof_code",
             "surface_code", "temp", "wind"]
    return out.select(*lead, *extra)


def joined_rows(
    history: DataFrame, experience: DataFrame, injuries: DataFrame, salaries: DataFrame,
    context: DataFrame,
) -> DataFrame:
    """Player-weeks with experience, injuries, salaries and team context; injury misses are 0.

    The rows are stored once, as fills are fitted on them before they are filled.
    """
    h = history.alias("h")
    exp = experience.select(
        F.col("season").alias("e_season"), F.col("player_name").alias("e_name"),
        F.col("position").alias("e_pos"), "age", "tenure")
    inj = injuries.select(
        F.col("season").alias("i_season"), F.col("week").alias("i_week"),
        F.col("player_name").alias("i_name"), F.col("position").alias("i_pos"), *INJURY_CODES)
    sal_unique = salaries.groupBy("player_name", "position").agg(
        F.max(F.struct(F.col("total_value").isNotNull().alias("_nn"), *SALARY_MEASURES))
        .alias("_s"))
    sal = sal_unique.select(
        F.col("player_name").alias("s_name"), F.col("position").alias("s_pos"),
        *[F.col(f"_s.{m}").alias(m) for m in SALARY_MEASURES])
    # One row per team-week.
    ctx = F.broadcast(context.select(F.col("season").alias("c_season"), F.col("week").alias("c_week"),
                                     F.col("team").alias("c_team"), *CONTEXT_COLUMNS))
    j = (
        h.join(exp, (F.col("season") == F.col("e_season"))
               & (F.col("player_display_name") == F.col("e_name"))
               & (F.col("position_group") == F.col("e_pos")), "left")
        .join(inj, (F.col("season") == F.col("i_season")) & (F.col("week") == F.col("i_week"))
              & (F.col("player_display_name") == F.col("i_name"))
              & (F.col("position_group") == F.col("i_pos")), "left")
        .join(sal, (F.col("player_display_name") == F.col("s_name"))
              & (F.col("position_group") == F.col("s_pos")), "left")
        .join(ctx, (F.col("season") == F.col("c_season")) & (F.col("week") == F.col("c_week"))
              & (F.col("team") == F.col("c_team")), "left")
    )
    j = j.drop("e_season", "e_name", "e_pos", "i_season", "i_week", "i_name", "i_pos",
               "s_name", "s_pos", "c_season", "c_week", "c_team")
    j = j.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in INJURY_CODES})
    return staged(j, "training_rows")


def fill_rows(j: DataFrame, fit_on: Column | None = None) -> DataFrame:
    """Fill missing salaries by their position's mean, missing age and tenure by its exact median.

    Both are taken over the joined rows, so weighted by weeks played;
    ``fit_on`` limits them to some rows.  Context misses stay null.
    """
    fills = (j if fit_on is None else j.where(fit_on)).groupBy("position_group").agg(
        *[F.avg(m).alias(f"_mean_{m}") for m in SALARY_MEASURES],
        F.median("age").alias("_med_age"), F.median("tenure").alias("_med_tenure"),
    )
    # One row per position.
    j = j.join(F.broadcast(fills), "position_group", "left")
    j = j.withColumns({
        **{m: F.coalesce(F.col(m), F.col(f"_mean_{m}")) for m in SALARY_MEASURES},
        "age": F.coalesce(F.col("age"), F.col("_med_age")),
        "tenure": F.coalesce(F.col("tenure").cast("double"), F.col("_med_tenure")),
    }).drop(*[f"_mean_{m}" for m in SALARY_MEASURES], "_med_age", "_med_tenure")
    lead = ["player_id", "season", "week", "position_group", "points", "age", "tenure",
            "injury_code", "total_value", "coach"]
    return j.select(*lead, *[c for c in j.columns if c not in lead])


def training_table(
    history: DataFrame, experience: DataFrame, injuries: DataFrame, salaries: DataFrame,
    context: DataFrame,
) -> DataFrame:
    """Player-week training rows, joined and filled over all seasons."""
    return fill_rows(joined_rows(history, experience, injuries, salaries, context))


def with_split(table: DataFrame) -> DataFrame:
    """split = 'test' for the last season present, else 'train'; a split that the table has is kept."""
    if "split" in table.columns:
        return table
    last = table.agg(F.max("season")).first()[0]
    return table.withColumn(
        "split", F.when(F.col("season") == F.lit(last), "test").otherwise("train"))


def model_matrix(table: DataFrame, levels: dict[str, list[str]] | None = None) -> DataFrame:
    """One-hot categories, pass-through keys/split/points, z-scores fitted on train rows per position.

    ``levels`` are the category vocabularies; by default they are the levels
    seen in the table: canonical team codes and positions, both fixed lists.
    """
    t = with_split(table)
    if levels is None:
        levels = fit_sorted_vocabularies(t, CATEGORICAL)
    numeric = [
        f.name for f in t.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in ("season", "week", "points")
    ]
    scaled = standardize(t, numeric, ["position_group"], fit_on=F.col("split") == "train")
    out = scaled
    for c in CATEGORICAL:
        out = one_hot(out, c, levels[c], f"{c}_")
    onehots = [f"{c}_{lv}" for c in CATEGORICAL for lv in levels[c]]
    zs = [f"{c}_z" for c in numeric]
    lead = ["player_id", "season", "week", "split", "points"]
    first = [z for z in ["age_z"] if z in zs] + [o for o in ["position_group_QB"] if o in onehots]
    return out.select(*lead, *first, "position_group",
                      *[z for z in zs if z not in first], *[o for o in onehots if o not in first])


# ------------------------------------------------------------------ tables encoded on their own

LEVEL_COLUMNS = ["team", "opponent", "position_group", "depth"]


def level_counts(weeks: DataFrame) -> DataFrame:
    """Rows of both splits per category level; ``kept`` tells the levels that both have."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
                       for c in LEVEL_COLUMNS])
    return weeks.select("split", F.inline(values)).where("level is not null").groupBy("column_name", "level").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    ).withColumn("kept", (F.col("train_rows") > 0) & (F.col("test_rows") > 0))


def aligned_tables(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with indicators of their own levels, cut to the features that both have.

    Keys and other text columns stay as long as both tables have them; no row is
    dropped, so one whose level only its own table has is 0 in all its indicators.
    """
    train, test = (one_hot_own(t, LEVEL_COLUMNS) for t in (train, test))
    skip = [*KEY, *LEVEL_COLUMNS]
    features = align_features(train, test, exclude=skip)
    return train.select(*KEY, *features), test.select(*KEY, *features)


# ------------------------------------------------------------------ jobs

def run_align_features(spark: SparkSession, root: str) -> DataFrame:
    """Store aligned training and test rows of the weekly statistics, and list every level."""
    weeks = with_split(staged(players.run_player_weeks(spark, root), "player_weeks"))
    sides = [weeks.where(F.col("split") == s).drop("split") for s in ("train", "test")]
    base = run_dir(spark, "aligned_features")
    for name, side in zip(("train", "test"), aligned_tables(*sides)):
        side.write.parquet(f"{base}/{name}")
    return level_counts(weeks)


def build_team_context(spark: SparkSession, root: str) -> DataFrame:
    pages = read_table(spark, root, "stat_pages")
    return team_context(
        statpages.coach_weeks(pages), statpages.down_stats(pages),
        schedules.team_games(read_table(spark, root, "schedules")),
        schedules.line_rank_table(read_table(spark, root, "line_ranks")),
    )


def build_joined_rows(spark: SparkSession, root: str, stats: DataFrame) -> DataFrame:
    """The joined player-weeks of a weekly statistics feed."""
    pages = read_table(spark, root, "stat_pages")
    weeks = players.player_weeks(stats, read_table(spark, root, "depth_charts"))
    return joined_rows(
        players.player_history(weeks),
        rosters.player_experience(read_table(spark, root, "rosters")),
        statpages.injury_reports(pages),
        statpages.salaries(pages),
        build_team_context(spark, root),
    )


def build_training_table(spark: SparkSession, root: str) -> DataFrame:
    return fill_rows(build_joined_rows(spark, root, read_table(spark, root, "player_stats")))


def run_team_context(spark: SparkSession, root: str) -> DataFrame:
    return build_team_context(spark, root)


def run_training_table(spark: SparkSession, root: str) -> DataFrame:
    return build_training_table(spark, root)


def run_model_matrix(spark: SparkSession, root: str) -> DataFrame:
    return model_matrix(staged(build_training_table(spark, root), "training_table"))
