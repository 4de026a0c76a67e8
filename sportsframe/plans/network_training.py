"""Training the matchup network on the tournament field's past games.

Every game is described by what was known before it: the margins of both
teams on earlier days of the season.  The network is fitted by Spark's
multilayer perceptron, whose gradients are summed over all partitions, and its
weights are kept as the table that the bracket jobs read.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sportsframe.plans import bracket
from sportsframe.session import run_dir, staged
from sportsframe.sources.tables import SCHEMAS, read_table


def played_matchups(games: DataFrame, seeds: DataFrame) -> DataFrame:
    """Games between two teams of a season's field, with features f1 to f9 as known before the game.

    Team 1 has the lower seed number, then the lower id.  The means cover each
    team's games on earlier days against any opponent; before its first game
    they are null.
    """
    earlier = (Window.partitionBy("season", "team_id").orderBy("day_num")
               .rangeBetween(Window.unboundedPreceding, -1))
    margins = {m: F.avg(F.col(m) - F.col(f"opp_{m}")).over(earlier) for m in bracket.MEASURES}
    field = bracket.season_field(seeds).groupBy("season", "team_id").agg(
        F.min("seed_number").alias("seed_number"))
    sides = bracket.unpivot_sides(bracket.unique_games(games)).select(
        "game_key", "season", "team_id", "won", *[c.alias(f"{m}_margin") for m, c in margins.items()])
    side = F.struct("seed_number", "team_id", "won", *[f"{m}_margin" for m in margins])
    # The smaller of a game's two sides is team 1, so one grouping pairs them up.
    pairs = sides.join(field, ["season", "team_id"]).groupBy("season", "game_key").agg(
        F.min(side).alias("one"), F.max(side).alias("two"))
    gaps = [(F.col(f"one.{m}_margin") - F.col(f"two.{m}_margin")).alias(f"f{i}")
            for i, m in enumerate(margins, start=2)]
    own = [F.col(f"two.{m}_margin").alias(f"f{i}") for i, m in enumerate(margins, start=6)]
    return pairs.where(F.col("one.team_id") != F.col("two.team_id")).select(
        "season", "game_key", F.col("one.team_id").alias("team_1"), F.col("two.team_id").alias("team_2"),
        (F.col("one.won") == 1).alias("team_1_won"),
        (F.col("two.seed_number") - F.col("one.seed_number")).cast("int").alias("f1"), *gaps, *own)


def _start_weights(sizes: Sequence[int], seed: int) -> np.ndarray:
    """Uniform start weights wide enough for a signal to pass all sigmoid layers.

    A unit's bias centres it on inputs of one half, the middle of a sigmoid.
    """
    rng = np.random.RandomState(seed)
    flat = []
    for layer, (n_in, n_out) in enumerate(zip(sizes[:-1], sizes[1:])):
        reach = 2 * np.sqrt(6 / (n_in + n_out))
        w = rng.uniform(-reach, reach, (n_out, n_in))
        flat += [w.ravel(order="F"), -w.sum(axis=1) / 2 if layer else np.zeros(n_out)]
    return np.concatenate(flat)


def fit_network(
    rows: DataFrame, label: str, features: Sequence[str] = tuple(bracket.FEATURES),
    sizes: Sequence[int] = tuple(bracket.NETWORK_SIZES), max_iter: int = 50, seed: int = 1,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights and biases per layer of a sigmoid network giving the chance that ``label`` is true.

    Rows with a null feature or label are left out; without any others all
    weights are 0.  Spark's classifier ends in two softmax units, which equal one
    sigmoid unit of their difference, and learns from standardised features, whose
    scaling is worked into the first layer.
    """
    known = staged(rows.select(*[F.col(c).cast("double").alias(c) for c in features],
                               F.col(label).cast("double").alias("label")).dropna(), "network_rows")
    if known.isEmpty():
        return bracket.zero_weights(sizes)
    layers = [*sizes[:-1], 2]
    network = MultilayerPerceptronClassifier(layers=layers, maxIter=max_iter, seed=seed)
    network.setInitialWeights(Vectors.dense(_start_weights(layers, seed)))
    fitted = Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        network,
    ]).fit(known)
    _, scaler, model = fitted.stages

    flat, out = model.weights.toArray(), []
    for n_in, n_out in zip(layers[:-1], layers[1:]):
        w, b, flat = np.split(flat, [n_in * n_out, n_in * n_out + n_out])
        out.append((w.reshape((n_out, n_in), order="F"), b))
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    w, b = out[0]
    w = w * np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)
    out[0] = (w, b - w @ mean)
    w, b = out[-1]
    out[-1] = (w[1:] - w[:1], b[1:] - b[:1])
    return out


def weight_rows(spark: SparkSession, layers: Sequence[tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """The weights as (layer, unit, input, weight) rows, all but the weight counted from 1; input 0 is the bias."""
    rows = [(n, unit, i, float(value))
            for n, (w, b) in enumerate(layers, start=1)
            for unit, values in enumerate(np.column_stack([b, w]), start=1)
            for i, value in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMAS["network_weights"])


def train_matchup_network(games: DataFrame, seeds: DataFrame, save_to: str, seed: int = 1) -> DataFrame:
    """Chances of the last season's games by a network that learned from all earlier seasons.

    Its weights are saved at ``save_to``, and the chances are computed from what
    was saved.  A game in which a team has no earlier one has a null chance.
    """
    spark = games.sparkSession
    played = staged(played_matchups(games, seeds), "played_matchups")
    last = played.agg(F.max("season")).first()[0]
    layers = fit_network(played.where(F.col("season") < last), "team_1_won", seed=seed)
    weight_rows(spark, layers).coalesce(1).write.parquet(save_to)
    saved = spark.read.schema(SCHEMAS["network_weights"]).parquet(save_to)
    scored = bracket.network_scores(played.where(F.col("season") == last), bracket.table_weights(saved))
    return scored.select("season", "game_key", "team_1", "team_2", "team_1_won", "p")


def run_train_matchup_network(spark: SparkSession, root: str) -> DataFrame:
    """The matchup network trained on past seasons and judged on the last one."""
    return train_matchup_network(read_table(spark, root, "cbb_games"), read_table(spark, root, "cbb_seeds"),
                                 run_dir(spark, "matchup_network"))
