"""Boosted trees for several classes at once.

Each class has a binary model of its own, with logistic loss.  The trees of all
classes grow together: a pass over the rows sums up what every class needs for
its next level, so the number of Spark jobs does not grow with the classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportsframe.models.forest import BINS, bin_limits, bins_of, cut_gain

BLOCK_ROWS = 20_000
UNIT = 2.0**-24   # gradients are multiples of it, so that their sums do not depend on the order of rows
STEP = 0.1
KEEP_EVERY = 10   # rounds after which the margins are written to the checkpoint folder


class Block(NamedTuple):
    """Rows of a partition: ids, bins by feature, number of the class (-1: none), and each class's margins."""

    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray
    margins: np.ndarray


class Trees(NamedTuple):
    """A tree per class; the children of node i are 2i+1 and 2i+2, and a leaf has feature -1."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def leaves(self, x: np.ndarray, cls: int) -> np.ndarray:
        at, rows = np.zeros(x.shape[1], np.int64), np.arange(x.shape[1])
        while len(rows := rows[self.feature[cls, at[rows]] >= 0]):
            now = at[rows]
            at[rows] = 2 * now + 1 + (x[self.feature[cls, now], rows] > self.cut[cls, now])
        return at


def _gradients(block: Block, cls: int, first: bool) -> np.ndarray:
    sign = np.where(block.y == cls, 1.0, -1.0)
    if first:
        return sign
    return np.round(4 * sign / (1 + np.exp(2 * sign * block.margins[cls])) / UNIT) * UNIT


def _sums(blocks: Iterator[Block], trees: Trees, depth: int, first: bool) -> Iterator[np.ndarray]:
    """Rows and gradients per class, node of this depth, feature and bin, over the rows that have a class."""
    out = None
    for block in blocks:
        if out is None:
            out = np.zeros((2, len(block.margins), 2**depth, len(block.x), BINS))
        known = np.flatnonzero(block.y >= 0)
        block = Block(block.ids[known], block.x[:, known], block.y[known], block.margins[:, known])
        for cls in range(len(block.margins)):
            node = trees.leaves(block.x, cls) - (2**depth - 1)
            rows = np.flatnonzero(node >= 0)
            cells, gradient = node[rows] * BINS, _gradients(block, cls, first)[rows]
            for i, column in enumerate(block.x[:, rows]):
                cell = cells + column
                out[0, cls, :, i] += np.bincount(cell, minlength=BINS * 2**depth).reshape(-1, BINS)
                out[1, cls, :, i] += np.bincount(cell, gradient, BINS * 2**depth).reshape(-1, BINS)
    if out is not None:
        yield out


def _split(trees: Trees, depth: int, n: np.ndarray, total: np.ndarray) -> bool:
    """Cut every node of this depth where it helps most; false if none is cut."""
    left, lsum = n.cumsum(axis=-1), total.cumsum(axis=-1)
    size, whole = left[..., -1:], lsum[..., -1:]
    if not depth:
        trees.value[:, 0] = (whole / size)[:, 0, 0, 0]
    gain = cut_gain(left, lsum, np.maximum(size, 1), whole, 1).reshape(*n.shape[:2], -1)
    cls, node = np.nonzero(gain.max(axis=-1) > 0)
    feature, cut = np.divmod(gain.argmax(axis=-1)[cls, node], BINS)
    at, cell = node + 2**depth - 1, (cls, node, feature, cut)
    trees.feature[cls, at], trees.cut[cls, at] = feature, cut
    trees.value[cls, 2 * at + 1] = lsum[cell] / left[cell]
    trees.value[cls, 2 * at + 2] = (whole[cls, node, feature, 0] - lsum[cell]) / (size[cls, node, feature, 0] - left[cell])
    return len(cls) > 0


def boosted_probabilities(rows: DataFrame, classes: list, rounds: int, max_depth: int) -> DataFrame:
    """``id`` and ``probs``: the probability of each class by its own model, for every row.

    ``rows`` has ``id``, the features ``x`` as an array and the class ``y``;
    models learn from the rows with a class.
    """
    spark = rows.sparkSession
    count, features = rows.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    cuts = bin_limits(rows.where(F.col("y").isNotNull()), features)
    number = {c: i for i, c in enumerate(classes)}

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            y = b.y.map(number).fillna(-1).to_numpy(np.int64)
            yield pd.DataFrame({"ids": [b.id.to_numpy(np.int64).tobytes()], "x": [bins_of(b.x, cuts).T.tobytes()],
                                "y": [y.tobytes()]} if len(b) else {"ids": [], "x": [], "y": []})

    def unpack(row) -> Block:
        ids = np.frombuffer(row.ids, np.int64)
        return Block(ids, np.frombuffer(row.x, np.uint8).reshape(features, -1), np.frombuffer(row.y, np.int64),
                     np.zeros((len(classes), len(ids))))

    # Few rows stay in one partition, as every pass is a short job with a task per partition.
    parts = math.ceil(count / BLOCK_ROWS) or 1
    state = rows.select("id", "x", "y").repartition(parts).mapInPandas(
        pack, "ids binary, x binary, y binary").rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)
    for done in range(rounds):
        nodes = 2 ** (max_depth + 1) - 1
        trees = Trees(np.full((len(classes), nodes), -1), np.zeros((len(classes), nodes), int), np.zeros((len(classes), nodes)))
        for depth in range(max_depth):
            # As large as one level of the trees, however many rows there are.
            n, total = state.mapPartitions(lambda b, t=trees, d=depth, f=not done: _sums(b, t, d, f)).treeReduce(np.add)
            if not _split(trees, depth, n, total):
                break
        before, state = state, state.map(_adder(trees, STEP if done else 1.0)).persist(StorageLevel.MEMORY_AND_DISK)
        if done % KEEP_EVERY == KEEP_EVERY - 1 and spark.sparkContext.getCheckpointDir():
            state.checkpoint()
        state.count()
        before.unpersist()

    def read(block: Block) -> list[tuple]:
        return [*zip(block.ids.tolist(), (1 / (1 + np.exp(-2 * block.margins.T))).tolist())]

    return spark.createDataFrame(state.flatMap(read), "id long, probs array<double>")


def _adder(trees: Trees, step: float):
    def add(block: Block) -> Block:
        gained = [trees.value[cls, trees.leaves(block.x, cls)] for cls in range(len(block.margins))]
        return block._replace(margins=block.margins + step * np.stack(gained))
    return add
