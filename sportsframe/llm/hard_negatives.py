"""Hard negatives from candidate lists that clusters of anchors share.

Anchors that point in similar directions form a cluster.  For every cluster the
candidates are sorted once by an upper bound of their inner product with any
member: the candidate's length times the cosine of the least angle it can have
to a member.  Every member walks down that list and stops as soon as the bound
shows that no later candidate can enter its result, so results are exact.

The list is cut into blocks of candidates that are walked side by side; each
anchor tile meets each block once, and the short results are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportsframe.llm.common import stage

TILE_ROWS = 8_192
CLUSTER_ANCHORS = 256
STRIDE = 512
SEARCHES = 2_048
CLUSTERED = "id long, label string, v array<double>, size int, tile int, cluster int"
FOUND = "id long, positive_id long, positive_score double, vec_id long, score double"


def cluster_anchors(vectors: np.ndarray, size: int = CLUSTER_ANCHORS, rounds: int = 5) -> np.ndarray:
    """Cluster number of each vector by direction, about ``size`` to a cluster (spherical k-means)."""
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)[:, None]
    centres = units[:: max(1, size)].copy()
    for _ in range(rounds):
        own = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        norms = np.linalg.norm(sums, axis=1)
        centres[norms > 0] = sums[norms > 0] / norms[norms > 0][:, None]
    return np.argmax(units @ centres.T, axis=1)


def upper_bounds(members: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Per vector, a bound of its inner product with any member, divided by the member's length."""
    lengths = np.linalg.norm(vectors, axis=1)
    units = members / np.maximum(np.linalg.norm(members, axis=1), 1e-300)[:, None]
    centre = units.sum(axis=0)
    if not np.linalg.norm(centre):
        return lengths
    centre /= np.linalg.norm(centre)

    def angle(cosine: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(cosine, -1, 1))

    widest = angle(units @ centre).max()
    least = np.maximum(angle(vectors @ centre / np.maximum(lengths, 1e-300)) - widest, 0)
    return lengths * (np.cos(least) + 1e-6)  # the last term is above all rounding errors


def walk_list(searches: pd.DataFrame, block: pd.DataFrame, vectors: np.ndarray, bound: np.ndarray,
              order: np.ndarray, k: int, same_label: bool) -> pd.DataFrame:
    """Walk down one list, ``order``, for all searches at once, until none can gain from what follows."""
    ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
    own_id, own_label = searches["id"].to_numpy(), searches["label"].to_numpy()
    low, high = searches["low"].to_numpy(), searches["high"].to_numpy()
    first = ~searches["id"].duplicated().to_numpy()
    members = np.stack(searches["v"][first])
    place = np.cumsum(first) - 1  # searches of an anchor stand together
    length = np.linalg.norm(members, axis=1)[place]
    best = np.full((len(searches), k), -np.inf)
    best_id = np.full((len(searches), k), np.iinfo(np.int64).max)
    for at in range(0, len(order), STRIDE):
        live = np.flatnonzero(100 * length * bound[order[at]] >= np.maximum(low, 100 * best[:, -1]))
        if not len(live):
            break
        step = order[at:at + STRIDE]
        used, back = np.unique(place[live], return_inverse=True)
        score = (members[used] @ vectors[step].T)[back]
        fits = (labels[step] == own_label[live, None]) == same_label
        fits &= (ids[step] != own_id[live, None])
        fits &= (100 * score >= low[live, None]) & (100 * score <= high[live, None])
        last, last_id = best[live, -1][:, None], best_id[live, -1][:, None]
        fits &= (score > last) | ((score == last) & (ids[step] < last_id))
        if len(step) > k:
            score = np.where(fits, score, -np.inf)
            fits &= score >= np.partition(score, -k, axis=1)[:, -k][:, None]
        row, col = np.nonzero(fits)
        if not len(row):
            continue
        # Old and new results of the searches that gain, best first, cut to k each.
        gained, slot = np.unique(row, return_inverse=True)
        gained = live[gained]
        owner = np.concatenate([np.repeat(np.arange(len(gained)), k), slot])
        scores = np.concatenate([best[gained].ravel(), score[row, col]])
        names = np.concatenate([best_id[gained].ravel(), ids[step][col]])
        rank = np.lexsort((names, -scores, owner))
        kept = rank[np.searchsorted(owner[rank], np.arange(len(gained)))[:, None] + np.arange(k)]
        best[gained], best_id[gained] = scores[kept], names[kept]
    row, col = np.nonzero(best > -np.inf)
    return searches.iloc[row][["id", "positive_id", "positive_score"]].assign(
        vec_id=best_id[row, col], score=best[row, col])


def walk_lists(searches: pd.DataFrame, block: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """The best ``k`` candidates of a block for every search.

    A search is an anchor (``id``, ``label``, ``v``, ``cluster``) with the least
    and greatest hundredfold score wanted, ``low`` and ``high``.  It takes
    candidates with its label or only those with other ones.
    """
    codes = pd.factorize(pd.concat([searches["label"], block["label"]]))[0]
    searches = searches.assign(label=codes[:len(searches)]).sort_values(["cluster", "id"])
    block, vectors = block.assign(label=codes[len(searches):]), np.stack(block["v"])
    found = []
    for _, cluster in searches.groupby("cluster"):
        bound = upper_bounds(np.stack(cluster["v"]), vectors)
        order = np.lexsort((block["id"].to_numpy(), -bound))
        found += [walk_list(cluster.iloc[at:at + SEARCHES], block, vectors, bound, order, k, same_label)
                  for at in range(0, len(cluster), SEARCHES)]
    return pd.concat(found)


def search_blocks(searches: DataFrame, n_left: int, candidates: DataFrame, n_right: int, k: int,
                  same_label: bool) -> DataFrame:
    """The best ``k`` of all candidates per search.  Each tile of anchors meets each block of candidates once."""

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = searches.withColumnRenamed("tile", "q").select("*", every(n_right).alias("c"))
    right = candidates.withColumnRenamed("tile", "c").select("*", every(n_left).alias("q"))

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame(columns=["id", "positive_id", "positive_score", "vec_id", "score"])
        return walk_lists(a, b, k, same_label)

    keys = ["size", "q", "c"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(compare, FOUND)
    best = Window.partitionBy("id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 5,
                   least: int = 80, most: int = 100, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Vectors of other labels that score nearly as high as an anchor's positives.

    A score is the inner product with the anchor; higher ones come first, ties
    by smaller id.  An anchor's positives are its best other vectors with its
    label.  For each of them the best vectors of other labels are returned whose
    score is from ``least`` to ``most`` per cent of the positive's: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Scores of whole numbers are exact up to 2**46.

    Rows with a null id, label or vector and those with a null or non-finite
    component take no part; a zero vector does.  Only vectors of equal length
    are compared.  An id that repeats counts once, with its smallest label and
    vector.  Other columns are ignored.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("v")
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                         F.col(vector_col).cast("array<double>").alias("v"))
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size(v) > 0) & finite)
        rows = rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("r"))
        return rows.select("id", "r.label", "r.v", F.size("r.v").alias("size"))

    def tiles(df: DataFrame) -> tuple[DataFrame, int]:
        n = max(1, -(-df.count() // TILE_ROWS))
        return df.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")), n

    def add_clusters(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id")
        return tile.assign(cluster=cluster_anchors(np.stack(tile["v"])))

    right, n_right = tiles(stage(usable(vectors), "candidates"))
    left, n_left = tiles(stage(usable(anchors), "anchors"))
    left = stage(left.groupBy("size", "tile").applyInPandas(add_clusters, CLUSTERED), "anchor-clusters")

    free = left.withColumns({"positive_id": F.lit(-1).cast("long"), "positive_score": F.lit(0.0),
                             "low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    near = search_blocks(free, n_left, right, n_right, positives, same_label=True)
    near = stage(near.select("id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                 "positives")
    bounded = left.join(near, "id").withColumns({
        "low": F.col("positive_score") * least, "high": F.col("positive_score") * most})
    found = search_blocks(bounded, n_left, right, n_right, negatives, same_label=False)
    return found.select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
