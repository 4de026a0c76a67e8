"""Packing documents into training sequences by vector best fit.

Documents are tokenised and closed by a separator id; only those longer than a
sequence are cut.  A sequence has three capacities: tokens, documents and
attention cost (the sum of squared piece lengths).  Pieces are placed longest
first into the open sequence that fits best under all three.  Placement runs
side by side over shards of pieces; each shard leaves at most a few sequences
partly filled, so the number of sequences stays near the least possible.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportsframe.llm.common import read_table, stage, text_or_empty

SEQUENCE_TOKENS = 2048
SHARD_PIECES = 20_000
# The public pre-tokenisation pattern that belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The faster tokenizer gives up on longer runs of white space.
LONG_SPACE = re.compile(r"(?<!\s)\s{10000}")
PIECES = "doc_id long, row_no long, piece int, start long, length long, ids_crc32 long"


@cache
def _encoder(folder: str) -> Callable[[str], list[int]]:
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special = [t.content for t in full.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        # Both files hold one vocabulary; only the second knows the special tokens.
        if any(s in text for s in special) or LONG_SPACE.search(text):
            return full.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def piece_bounds(n: int, size: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of n tokens; all but the first have full size."""
    first = n % size or size
    return [(0, first), *((s, size) for s in range(first, n, size))]


def token_pieces(docs: DataFrame, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                 text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Pieces of every tokenised document with the checksum of their ids.

    ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit numbers.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(folder)
        for b in batches:
            out = []
            for doc, row, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)):
                ids = np.array([*encode(text.as_py()), 0], "<u4")
                out += [(doc, row, k, s, n, zlib.crc32(ids[s:s + n]))
                        for k, (s, n) in enumerate(piece_bounds(len(ids), size))]
            cols = [pa.array(c, t) for c, t in zip(zip(*out), [
                pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])]
            if cols:
                yield pa.record_batch(cols, names=[c.split()[0] for c in PIECES.split(", ")])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.monotonically_increasing_id().alias("row_no"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(run, PIECES)


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float], rule: str = "dot",
             weights: tuple[float, float, float] = (1.0, 0.1, 0.1)) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each piece, placed longest first.

    ``capacity`` bounds tokens, documents and attention cost of a bin.  Among
    the bins that hold the piece under every bound, ``dot`` takes the one whose
    residual has the smallest weighted dot product with the demand, ``norm`` the
    one with the smallest weighted norm of what is left; both are taken in
    shares of the capacity.  Ties go to the oldest bin.
    """
    if rule not in ("dot", "norm"):
        raise ValueError(f"unknown rule {rule!r}")
    cap, w = np.array(capacity, float), np.array(weights, float)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    least = lengths.min(initial=0)
    left, number = np.empty((0, 3)), np.empty(0, np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        fits = np.flatnonzero((left >= need).all(axis=1))
        if len(fits):
            rest = left[fits] / cap
            score = rest @ (w * need / cap) if rule == "dot" else ((rest - need / cap) ** 2) @ w
            at = fits[np.argmin(score)]
        else:
            left, number = np.vstack([left, cap]), np.append(number, opened)
            at, opened = len(left) - 1, opened + 1
        bins[i], offsets[i] = number[at], cap[0] - left[at, 0]
        left[at] -= need
        if (left[at] < (least, 1, least ** 2)).any():  # nothing fits any more
            left, number = np.delete(left, at, axis=0), np.delete(number, at)
    return bins, offsets


def pack_documents(docs: DataFrame, size: int = SEQUENCE_TOKENS, max_documents: int | None = None,
                   max_attention: float | None = None, rule: str = "dot", id_col: str = "doc_id",
                   text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Place every document's tokens in sequences of at most ``size`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  ``max_documents`` and
    ``max_attention`` default to what a full sequence can hold at most.  A null
    or empty text is one separator token; repeated rows are packed as often as
    they come; other columns are ignored.
    """
    capacity = (size, max_documents or size, max_attention or float(size) ** 2)
    if capacity[2] < 1:
        raise ValueError("max_attention must hold at least one token")
    longest = min(size, int(capacity[2] ** 0.5))
    pieces = stage(token_pieces(docs, longest, id_col, text_col, folder), "token-pieces")
    full = pieces.where(F.col("length") == size)
    rest = pieces.where(F.col("length") < size)
    shards = max(1, -(-rest.count() // SHARD_PIECES))

    def place(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "row_no", "piece"], ascending=[False, True, True])
        bins, offsets = best_fit(shard["length"].to_numpy(), capacity, rule)
        # Sequence numbers: the shard in the upper part, the bin in the lower.
        return shard.assign(sequence_id=shard["shard"].to_numpy() * (1 << 32) + bins, offset=offsets).drop(
            columns="shard")

    out = f"{PIECES}, sequence_id long, offset long"
    packed = rest.withColumn("shard", F.pmod(F.xxhash64("row_no", "piece"), F.lit(shards)))
    packed = packed.groupBy("shard").applyInPandas(place, out)
    # A full piece is a sequence by itself; its number is negative, as no shard's is.
    alone = full.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return packed.unionByName(alone).drop("row_no")


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in sequences of at most 2,048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
