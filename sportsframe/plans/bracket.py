"""College tournament: team-season statistics, the seeded bracket and matchup scoring.

The bracket template (seed label x round -> slot) is joined to each season's
field; every pair of a season's field is resolved with equi-joins on
(season, round, slot) and reduced with ``min`` -- no per-pair loop.  The
field per season is fixed in size, so the pair tables grow only with seasons.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sportsframe.functions.text import digits_number
from sportsframe.sources.tables import read_table

MEASURES = ["score", "fgm", "fgm3", "to"]
NETWORK_SIZES = [9, 64, 32, 16, 8, 4, 1]
FEATURES = [f"f{i}" for i in range(1, 10)]


def unique_games(games: DataFrame) -> DataFrame:
    """One row per game_key (repeated rows count once; differing repeats keep the greatest row)."""
    rest = [c for c in games.columns if c != "game_key"]
    best = games.groupBy("game_key").agg(F.max(F.struct(*rest)).alias("_g"))
    return best.select("game_key", *[F.col(f"_g.{c}").alias(c) for c in rest])


def unpivot_sides(games: DataFrame) -> DataFrame:
    """Each game as the winner's and the loser's row, in one scan."""
    def side(tag: str, me: str, them: str, won: int):
        return F.struct(
            F.lit(tag).alias("side"), F.col(f"{me}_team_id").alias("team_id"),
            F.col(f"{them}_team_id").alias("opponent_id"),
            *[F.col(f"{me}_{m}").alias(m) for m in MEASURES],
            *[F.col(f"{them}_{m}").alias(f"opp_{m}") for m in MEASURES],
            F.lit(won).alias("won"),
        )

    return games.select("game_key", "season", "day_num",
                        F.inline(F.array(side("W", "w", "l", 1), side("L", "l", "w", 0))))


def team_season_stats(games: DataFrame) -> DataFrame:
    """Per (season, team): games, sums and means of each measure and the mean of each margin."""
    sides = unpivot_sides(unique_games(games))
    aggs = [F.count(F.lit(1)).alias("games")]
    for m in MEASURES:
        aggs += [F.sum(m).cast("long").alias(f"{m}_sum"), F.avg(m).alias(f"{m}_mean")]
    for m in MEASURES:
        aggs += [F.sum(F.col(m) - F.col(f"opp_{m}")).cast("long").alias(f"{m}_margin_sum"),
                 F.avg(F.col(m) - F.col(f"opp_{m}")).alias(f"{m}_margin_mean")]
    out = sides.groupBy("season", "team_id").agg(*aggs)
    lead = ["season", "team_id", "games", "score_sum", "score_mean", "fgm_mean", "fgm3_mean",
            "to_mean", "score_margin_mean", "fgm_margin_mean", "fgm3_margin_mean",
            "to_margin_mean"]
    return out.select(*lead, *[c for c in out.columns if c not in lead])


def season_field(seeds: DataFrame) -> DataFrame:
    """Distinct (season, seed, team_id) with the seed number (digits of the label)."""
    return seeds.select("season", "seed", "team_id").distinct().withColumn(
        "seed_number", digits_number("seed"))


def seeded_slots(slots: DataFrame, seeds: DataFrame) -> DataFrame:
    """Bracket slots of each season's field, the seed label replaced by its team."""
    template = slots.select("seed", "game_round", "game_slot").distinct()
    field = seeds.select("season", "seed", "team_id").distinct()
    return field.join(template, "seed", "inner").select(
        "season", "seed", "game_round", "game_slot", "team_id")


def slot_candidates(seeded: DataFrame) -> DataFrame:
    """Teams that can reach each (season, round, slot), ordered by seed label."""
    out = seeded.groupBy("season", "game_round", "game_slot").agg(
        F.sort_array(F.collect_list(F.struct("seed", "team_id"))).alias("_c"))
    return out.select("season", "game_round", "game_slot",
                      F.transform("_c", lambda s: s["team_id"]).alias("teams"))


def earliest_meeting(seeded: DataFrame) -> DataFrame:
    """For every ordered pair of a season's field: the lowest round (and its slot) shared by both."""
    a = seeded.select("season", "game_round", "game_slot", F.col("team_id").alias("team_1"))
    b = seeded.select("season", "game_round", "game_slot", F.col("team_id").alias("team_2"))
    pairs = a.join(b, ["season", "game_round", "game_slot"]).where(
        F.col("team_1") != F.col("team_2"))
    best = pairs.groupBy("season", "team_1", "team_2").agg(
        F.min(F.struct("game_round", "game_slot")).alias("_m"))
    return best.select("season", "team_1", "team_2", F.col("_m.game_round").alias("game_round"),
                       F.col("_m.game_slot").alias("game_slot"))


def matchup_features(stats: DataFrame, seeds: DataFrame) -> DataFrame:
    """Nine features for every ordered pair of distinct seeded teams of a season.

    f1 = seed_2 - seed_1; f2..f5 = team 1 minus team 2 in mean score, fgm,
    fgm3 and to margins; f6..f9 = team 2's own four mean margins.  A team
    without games gives null features.
    """
    field = season_field(seeds).groupBy("season", "team_id").agg(
        F.min("seed_number").alias("seed_number"))
    margins = [f"{m}_margin_mean" for m in MEASURES]
    s = stats.select("season", "team_id", *margins)
    one = field.join(s, ["season", "team_id"], "left").select(
        "season", F.col("team_id").alias("team_1"), F.col("seed_number").alias("seed_1"),
        *[F.col(m).alias(f"{m}_1") for m in margins])
    two = field.join(s, ["season", "team_id"], "left").select(
        "season", F.col("team_id").alias("team_2"), F.col("seed_number").alias("seed_2"),
        *[F.col(m).alias(f"{m}_2") for m in margins])
    pairs = one.join(two, "season").where(F.col("team_1") != F.col("team_2"))
    feats = [(F.col("seed_2") - F.col("seed_1")).cast("int").alias("f1")]
    feats += [(F.col(f"{m}_1") - F.col(f"{m}_2")).alias(f"f{i}")
              for i, m in enumerate(margins, start=2)]
    feats += [F.col(f"{m}_2").alias(f"f{i}") for i, m in enumerate(margins, start=6)]
    return pairs.select("season", "team_1", "team_2", *feats)


# ------------------------------------------------------------------ network scoring

def zero_weights(sizes: Sequence[int] = NETWORK_SIZES) -> list[tuple[np.ndarray, np.ndarray]]:
    """All-zero weights and biases for a network of the given layer sizes."""
    return [(np.zeros((o, i)), np.zeros(o)) for i, o in zip(sizes[:-1], sizes[1:])]


def table_weights(
    table: DataFrame, sizes: Sequence[int] = NETWORK_SIZES
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights and biases from (layer, unit, input, weight) rows; input 0 is the bias.

    The network's size bounds the table, so it is fetched whole.  A missing
    weight is 0.
    """
    layers = zero_weights(sizes)
    for r in table.distinct().collect():
        w, b = layers[r["layer"] - 1]
        if r["input"]:
            w[r["unit"] - 1, r["input"] - 1] = r["weight"]
        else:
            b[r["unit"] - 1] = r["weight"]
    return layers


def network_scores(
    features: DataFrame, weights: Sequence[tuple[np.ndarray, np.ndarray]],
    columns: Sequence[str] = FEATURES, keys: Sequence[str] = ("season", "team_1", "team_2"),
) -> DataFrame:
    """p = sigmoid after every affine layer, applied to the unscaled features.

    Runs as an Arrow-batched pandas UDF: each batch is one matrix product per
    layer.  The weights are a few thousand numbers, shipped with the function.
    A row with a null feature gets a null p.
    """
    layers = [(np.asarray(w, dtype=np.float64), np.asarray(b, dtype=np.float64))
              for w, b in weights]
    cols = list(columns)

    @F.pandas_udf(T.DoubleType())
    def forward(x: pd.DataFrame) -> pd.Series:
        m = x.to_numpy(dtype=np.float64, na_value=np.nan)
        bad = np.isnan(m).any(axis=1)
        h = np.nan_to_num(m)
        for w, b in layers:
            h = 1.0 / (1.0 + np.exp(-(h @ w.T + b)))
        p = h[:, 0]
        p[bad] = np.nan
        return pd.Series(p)

    packed = F.struct(*[F.col(c).cast("double").alias(c) for c in cols])
    scored = features.withColumn("p", forward(packed))
    return scored.withColumn("p", F.nanvl("p", F.lit(None).cast("double")))


def verdicts(scored: DataFrame) -> DataFrame:
    """Edge per measure (team 1 when its difference is above 0), winner and confidence."""
    def edge(f: str):
        return F.when(F.col(f) > 0, F.col("team_1")).otherwise(F.col("team_2"))

    p = F.col("p")
    return scored.withColumns({
        "edge_seed": edge("f1"), "edge_score": edge("f2"), "edge_fgm": edge("f3"),
        "edge_fgm3": edge("f4"), "edge_to": edge("f5"),
        "winner": F.when(p.isNull(), F.lit(None)).when(p > 0.5, F.col("team_1"))
        .otherwise(F.col("team_2")),
        "confidence": F.greatest(p, 1 - p),
    })


def predict_matchups(
    games: DataFrame, seeds: DataFrame, slots: DataFrame,
    weights: Sequence[tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Meeting round, win probability and verdict for every ordered pair of seeded teams."""
    meet = earliest_meeting(seeded_slots(slots, seeds))
    feats = matchup_features(team_season_stats(games), seeds)
    scored = verdicts(network_scores(feats, weights))
    out = meet.join(scored, ["season", "team_1", "team_2"], "inner")
    return out.select("season", "team_1", "team_2", "game_round", "p", "winner", "confidence",
                      "edge_score", "edge_to", "game_slot", *FEATURES)


# ------------------------------------------------------------------ playing the bracket

def favoured_odds(scored: DataFrame, seeds: DataFrame) -> DataFrame:
    """(season, team_1, team_2, p) with team_1 the lower seed number, then the lower team id."""
    field = season_field(seeds).groupBy("season", "team_id").agg(F.min("seed_number").alias("n"))
    one = field.select("season", F.col("team_id").alias("team_1"), F.col("n").alias("_n1"))
    two = field.select("season", F.col("team_id").alias("team_2"), F.col("n").alias("_n2"))
    pairs = scored.join(one, ["season", "team_1"]).join(two, ["season", "team_2"])
    return pairs.where(F.struct("_n1", "team_1") < F.struct("_n2", "team_2")).select(
        "season", "team_1", "team_2", "p")


def _play_season(slots: pd.DataFrame, odds: pd.DataFrame) -> pd.DataFrame:
    """Play one season's slots in round order; a beaten team leaves all its later slots."""
    p_of = {(a, b): p for a, b, p in zip(odds["team_1"], odds["team_2"], odds["p"])}
    out_of_it: set[int] = set()
    games = []
    for (rnd, slot), group in slots.groupby(["game_round", "game_slot"], sort=True):
        teams = group.sort_values(["seed_number", "team_id"])["team_id"].drop_duplicates()
        alive = [int(t) for t in teams if t not in out_of_it]
        if not alive:
            continue
        winner, other, p = alive[0], None, None
        first = winner
        for challenger in alive[1:]:
            first, other = winner, challenger
            p = p_of.get((first, other))
            p = None if p is None or np.isnan(p) else float(p)
            winner = first if p is not None and p > 0.5 else other
            out_of_it.add(other if winner == first else first)
        games.append((int(slots["season"].iloc[0]), int(rnd), slot, first, other, p, winner))
    out = pd.DataFrame(games, columns=["season", "game_round", "game_slot", "team_1", "team_2",
                                       "p", "winner"])
    return out.astype({"team_2": "Int64", "p": "Float64"})


def fill_bracket(seeds: DataFrame, slots: DataFrame, odds: DataFrame) -> DataFrame:
    """Winner of every bracket slot, each round played by the winners of the one before.

    Team 1 wins when its probability is above 0.5, else team 2, also when it
    is unknown; a lone team advances.  A season is one group: its field is 68
    teams, so a group holds a few thousand pairs however many seasons there are.
    """
    field = seeded_slots(slots, seeds).withColumn("seed_number", digits_number("seed"))
    return field.groupBy("season").cogroup(odds.groupBy("season")).applyInPandas(
        _play_season, "season int, game_round int, game_slot string, team_1 long, team_2 long, "
                      "p double, winner long")


def _survive_season(meetings: pd.DataFrame) -> pd.DataFrame:
    """Chance of each team of one season to be in after every round."""
    season = int(meetings["season"].iloc[0])
    chance = dict.fromkeys(meetings["team_id"].astype(int), 1.0)
    pairs = meetings.dropna(subset=["opponent"])
    rows = []
    for rnd in range(7):
        now = pairs[pairs["game_round"] == rnd]
        part = now["opponent"].astype(int).map(chance) * now["beats"]
        won = part.groupby(now["team_id"].astype(int)).sum()
        chance = {t: c * won[t] if t in won.index else c for t, c in chance.items()}
        rows += [(season, t, rnd, float(c)) for t, c in chance.items()]
    return pd.DataFrame(rows, columns=["season", "team_id", "game_round", "chance"])


def title_odds(seeds: DataFrame, slots: DataFrame, odds: DataFrame) -> DataFrame:
    """Chance of every team to survive each round over all opponents it may meet there.

    An unknown probability counts as one half.  Grouped by season as in
    ``fill_bracket``.
    """
    p = F.coalesce("p", F.lit(0.5))
    beats = odds.select("season", F.explode(F.array(
        F.struct(F.col("team_1").alias("team_id"), F.col("team_2").alias("opponent"),
                 p.alias("beats")),
        F.struct(F.col("team_2").alias("team_id"), F.col("team_1").alias("opponent"),
                 (1 - p).alias("beats")))).alias("_b")).select("season", "_b.*")
    meet = earliest_meeting(seeded_slots(slots, seeds)).select(
        "season", F.col("team_1").alias("team_id"), F.col("team_2").alias("opponent"), "game_round")
    meetings = meet.join(beats, ["season", "team_id", "opponent"])
    field = seeds.select("season", "team_id").distinct()
    return field.join(meetings, ["season", "team_id"], "left").groupBy("season").applyInPandas(
        _survive_season, "season int, team_id long, game_round int, chance double")


# ------------------------------------------------------------------ jobs

def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, "cbb_games"), read_table(spark, root, "cbb_seeds"),
            read_table(spark, root, "seed_slots"))


def run_team_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return team_season_stats(read_table(spark, root, "cbb_games"))


def run_unpivot_sides(spark: SparkSession, root: str) -> DataFrame:
    out = unpivot_sides(read_table(spark, root, "cbb_games"))
    return out.select("game_key", "side", "team_id", "opponent_id", "score",
                      F.col("opp_score"), "won")


def run_seed_numbers(spark: SparkSession, root: str) -> DataFrame:
    s = read_table(spark, root, "cbb_seeds")
    return s.select("season", "seed", "team_id", digits_number("seed").alias("seed_number"))


def run_seeded_slots(spark: SparkSession, root: str) -> DataFrame:
    _, seeds, slots = _tables(spark, root)
    return seeded_slots(slots, seeds)


def run_slot_candidates(spark: SparkSession, root: str) -> DataFrame:
    _, seeds, slots = _tables(spark, root)
    return slot_candidates(seeded_slots(slots, seeds))


def run_earliest_meeting(spark: SparkSession, root: str) -> DataFrame:
    _, seeds, slots = _tables(spark, root)
    return earliest_meeting(seeded_slots(slots, seeds))


def run_matchup_features(spark: SparkSession, root: str) -> DataFrame:
    games, seeds, _ = _tables(spark, root)
    return matchup_features(team_season_stats(games), seeds)


def run_network_scores(spark: SparkSession, root: str) -> DataFrame:
    feats = run_matchup_features(spark, root)
    return network_scores(feats, table_weights(read_table(spark, root, "network_weights"))).select("season", "team_1", "team_2", "p")


def run_matchup_verdicts(spark: SparkSession, root: str) -> DataFrame:
    out = verdicts(network_scores(run_matchup_features(spark, root), table_weights(read_table(spark, root, "network_weights"))))
    return out.select("season", "team_1", "team_2", "edge_seed", "edge_score", "winner",
                      "confidence", "edge_fgm", "edge_fgm3", "edge_to")


def run_predict_matchups(spark: SparkSession, root: str) -> DataFrame:
    games, seeds, slots = _tables(spark, root)
    return predict_matchups(games, seeds, slots, table_weights(read_table(spark, root, "network_weights")))


def run_fill_bracket(spark: SparkSession, root: str) -> DataFrame:
    _, seeds, slots = _tables(spark, root)
    return fill_bracket(seeds, slots, favoured_odds(run_network_scores(spark, root), seeds))


def run_title_odds(spark: SparkSession, root: str) -> DataFrame:
    _, seeds, slots = _tables(spark, root)
    return title_odds(seeds, slots, favoured_odds(run_network_scores(spark, root), seeds))
