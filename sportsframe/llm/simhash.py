"""Near-duplicate detection by SimHash fingerprints and pigeonhole blocks.

A fingerprint's 64 bits are cut into five blocks.  Two fingerprints that
differ in at most three bits agree on at least two whole blocks, so they meet
under one of the ten pairs of blocks; the Hamming distance is then verified.
Buckets never emit all their close pairs: each gives a spanning forest, and
connected components put the groups together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportsframe.llm.common import connected_components, drop_rows, read_table, stage, text_or_empty

BUCKET_ROWS = 2048
_COUNT_BLOCK = 60_000


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    hashes = map(xxhash.xxh64_intdigest,
                 map(b" ".join, zip(*(words[i:] for i in range(k)))), repeat(42))
    n = len(words) - k + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _COUNT_BLOCK):
        block = np.fromiter(hashes, np.uint64, min(_COUNT_BLOCK, n - start))
        bits = np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3, digest: bool = False) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every row.

    With ``digest`` each row also has its ``text_sha256``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = [fingerprint(t.as_py(), shingle_words) for t in b.column(1)]
            yield pa.record_batch([b.column(0), pa.array(np.array(bits, np.uint64).view(np.int64)), *b.columns[2:]],
                                  names=["doc_id", "bits", *b.schema.names[2:]])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    schema = "doc_id long, bits long"
    if digest:
        rows, schema = rows.withColumn("text_sha256", F.sha2("text", 256)), f"{schema}, text_sha256 string"
    return rows.mapInArrow(run, schema)


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Masks that keep ``blocks - max_bits`` of the blocks, one per choice, as signed longs."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_forest(bits: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Index pairs within ``max_bits`` that connect whatever such pairs connect."""
    rest, links = np.arange(1, len(bits)), []
    frontier = [0] if len(bits) else []
    while frontier:
        at = frontier.pop()
        near = np.bitwise_count(bits[rest] ^ bits[at]) <= max_bits
        found, rest = rest[near], rest[~near]
        links += [(at, int(i)) for i in found]
        frontier += found.tolist()
        if not frontier and len(rest):
            frontier, rest = [int(rest[0])], rest[1:]
    return links


def close_links(nodes: DataFrame, max_bits: int = 3, blocks: int = 5,
                bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` of each other.

    ``nodes`` has one row per distinct fingerprint: ``node`` and ``bits``.
    A bucket of more than ``bucket_rows`` rows is dealt into parts, and every
    pair of parts is compared as a task of its own.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("t"), F.col("bits").bitwiseAND(F.lit(m)).alias("k"))
                      for i, m in enumerate(block_masks(max_bits, blocks))])
    keyed = nodes.select("node", "bits", F.explode(masks).alias("b")).select("node", "bits", "b.t", "b.k")
    sizes = keyed.groupBy("t", "k").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / bucket_rows).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    # With one part all rows share cell (0, 0); else each row meets every other part.
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1),
                      lambda o: (F.col("parts") == 1) | (o != F.col("own")))
    cells = (keyed.join(sizes, ["t", "k"]).withColumn("parts", parts).withColumn("own", own)
             .withColumn("o", F.explode(others))
             .select("node", "bits", F.xxhash64("t", "k", F.least("own", "o"), F.greatest("own", "o"))
                     .alias("cell")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            found = []
            for part in np.split(rows, np.flatnonzero(np.diff(rows[0])) + 1, axis=1):
                pairs = spanning_forest(part[2].view(np.uint64), max_bits)
                found += [(int(part[1, i]), int(part[1, j])) for i, j in pairs]
            a, b = zip(*found) if found else ((), ())
            return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            cols = [batch.column(n).to_numpy() for n in ("cell", "node", "bits")]
            held = np.concatenate([held, np.stack(cols)], axis=1)
            cut = int(np.searchsorted(held[0], held[0, -1])) if held.shape[1] else 0
            if cut:  # the last cell may go on in the next batch
                yield links(held[:, :cut])
                held = held[:, cut:]
        if held.shape[1]:
            yield links(held)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Near-duplicate groups: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    Fingerprints link at ``max_bits`` or fewer differing bits, and a group is
    whatever links connect; its id is the smallest document id in it.  A null
    text counts as empty; texts without words share fingerprint zero.  Rows
    with a null id are left out, repeated rows are returned as often as they
    come, and other columns are ignored.
    """
    prints = stage(fingerprints(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words),
                   "fingerprints")
    nodes = stage(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    # The same id may come with several texts: such nodes are one document and link by themselves.
    roots = connected_components(close_links(nodes, max_bits))
    groups = nodes.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def run_near_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_groups(read_table(spark, root, "documents"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    Columns stay as they were.  Rows that share an id are documents of their
    own if their texts differ.  Rows with a null id belong to no group and stay.
    """
    prints = stage(fingerprints(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words, digest=True),
                   "fingerprints")
    nodes = stage(prints.groupBy("bits").agg(F.min(F.struct("doc_id", "text_sha256")).alias("first")),
                  "fingerprint-nodes")
    # Fingerprints stand for themselves here: an id that comes twice would link what is not alike.
    roots = connected_components(close_links(nodes.select(F.col("bits").alias("node"), "bits"), max_bits))
    groups = nodes.join(roots, F.col("bits") == F.col("node"), "left").groupBy(F.coalesce("root", "bits"))
    kept = groups.agg(F.min("first").alias("first")).select("first.*")
    return drop_rows(docs, prints.join(kept, ["doc_id", "text_sha256"], "left_anti"), id_col, text_col)
