"""The trie of conversation beginnings, with totals over every subtree.

Conversations that begin with the same turns share those nodes, so a trie
shows how much text would be saved by storing or computing shared beginnings
once.  A node is addressed by sums of the digests of its turns, which running
sums over parts of a conversation give without holding the conversation.

Totals are rolled up in bands of depth: a node adds its own values only to its
ancestors in its band.  The nodes at the top of a band are then a trie of their
own, 32 times flatter, which is rolled up in the same way, and their finished
totals are added to the ancestors in the band above.  No node is ever copied
more than 32 times at once, and the rounds grow with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportsframe.llm.common import part_sums, running_sums, stage, text_or_empty

BAND = 32
PART_TURNS = 1_024
LIST_IDS = 10_000
DIGEST = ["h0", "h1", "h2", "h3"]
NO_IDS = hashlib.sha256(b"").hexdigest()


def _address(depth: Column, sums: list[Column]) -> Column:
    return F.substring(F.sha2(F.concat_ws(":", depth, *sums), 256), 1, 32)


def conversation_paths(turns: DataFrame, conversations: DataFrame, id_col: str, turn_col: str, role_col: str,
                       text_col: str) -> DataFrame:
    """One row per conversation and node on its way: ``conv_id``, ``depth``, ``node``, ``parent``, ``bytes``, ``ends``."""
    role, text = text_or_empty(role_col), text_or_empty(text_col)
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("said"),
        F.octet_length(text).cast("long").alias("bytes"), F.lit(1).cast("long").alias("one"))
    # Null turns come first, so their part has the smallest number.
    rows = stage(rows.withColumn("part", F.coalesce(
        F.floor(F.col("turn") / PART_TURNS), F.lit(-(1 << 62)))), "turn-digests")
    order = ["turn", "said"]
    placed = running_sums(rows, part_sums(rows, "conv_id", "part", ["one"]), "conv_id", "part", order, ["one"])
    placed = placed.withColumns({"depth": F.col("before_one") + 1, "ends": F.col("before_one") + 1 == F.col("all_one")})

    # The digest of a turn covers its place, so a sum of digests tells the order too.
    mixed = F.sha2(F.concat_ws(":", "depth", "said"), 256)
    placed = placed.withColumn("mixed", mixed).select("conv_id", "part", "depth", "bytes", "ends", *[
        F.conv(F.substring("mixed", 1 + 8 * i, 8), 16, 10).cast("long").alias(h) for i, h in enumerate(DIGEST)])
    placed = stage(placed, "turn-places")
    summed = running_sums(placed, part_sums(placed, "conv_id", "part", DIGEST), "conv_id", "part", ["depth"], DIGEST)
    before = [F.col(f"before_{h}") for h in DIGEST]
    nodes = summed.select(
        "conv_id", "depth", _address(F.col("depth"), [b + F.col(h) for b, h in zip(before, DIGEST)]).alias("node"),
        _address(F.col("depth") - 1, before).alias("parent"), "bytes", "ends")

    zero = F.lit(0).cast("long")
    held = rows.select("conv_id").distinct().withColumn("has_turns", F.lit(True))
    every = conversations.select(F.col(id_col).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    roots = every.join(held, "conv_id", "full").select(
        "conv_id", zero.alias("depth"), _address(zero, [zero] * len(DIGEST)).alias("node"),
        F.lit(None).cast("string").alias("parent"), zero.alias("bytes"), F.col("has_turns").isNull().alias("ends"))
    return stage(nodes.union(roots), "conversation-paths")


def subtree_totals(own: DataFrame, paths: DataFrame, values: list[str], deepest: int, step: int = 1) -> DataFrame:
    """Sums of ``values`` over each node and all below it: ``node`` and the values.

    ``own`` has ``conv_id``, ``depth``, ``node`` and the values, ``conv_id`` being
    any conversation that passes the node; all depths are multiples of ``step``.
    """
    band = step * BAND
    lines = paths.where(F.col("depth") % step == 0).groupBy("conv_id", F.floor(F.col("depth") / band).alias("band"))
    lines = lines.agg(F.collect_list(F.struct("depth", "node")).alias("line"))  # at most BAND nodes

    def to_ancestors(rows: DataFrame, at: Column) -> DataFrame:
        met = rows.withColumn("band", F.floor(at / band)).join(lines, ["conv_id", "band"])
        above = F.filter("line", lambda x: x["depth"] <= F.col("depth"))
        return met.select(F.explode(above["node"]).alias("node"), *values)

    def total(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node").agg(*[F.sum(v).alias(v) for v in values])

    inside = total(to_ancestors(own, F.col("depth")))
    if deepest < band:
        return inside
    inside = stage(inside, "band-totals")
    tops = own.where(F.col("depth") % band == 0).select("conv_id", "depth", "node")
    finished = stage(subtree_totals(tops.join(inside, "node"), paths, values, deepest, band), "finished-tops")
    higher = to_ancestors(tops.where("depth > 0").join(finished, "node"), F.col("depth") - 1)
    return total(inside.union(higher))


def id_list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of each ``node``: ``node``, ``ends_sha256``.

    Ids are first joined in runs, side by side; the runs of a node are then read
    in order as a stream, so a list of any length needs little memory.
    """
    runs = ends.groupBy("node", F.floor(F.col("conv_id") / LIST_IDS).alias("run")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for b in batches:
            done = []
            for n, ids in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if n == node:
                    sha.update(b",")
                else:
                    done += [(node, sha.hexdigest())] if sha else []
                    node, sha = n, hashlib.sha256()
                sha.update(ids.encode())
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
        if sha:
            yield pa.record_batch([pa.array([node]), pa.array([sha.hexdigest()])], names=["node", "ends_sha256"])

    ordered = runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids")
    return ordered.mapInArrow(digest, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct beginning of conversations, the empty one (depth 0) included.

    ``conv_id`` is the smallest member, that is conversation that begins so; it
    and ``depth`` identify the node.  ``parent_conv_id`` is that of the node one
    turn shorter, ``n_convs`` the number of members, ``n_children`` that of nodes
    one turn longer, ``n_leaves`` that of childless nodes in the subtree, the
    node itself included.  ``saved_tokens`` is what storing each shared turn once
    saves: the sum over the subtree of (members - 1) times the UTF-8 bytes of
    the node's last text.  ``ends_sha256`` covers the members that end here.

    Turns are taken in order of turn, null first; equal ones in a fixed order of
    their content, and repeated rows are turns of their own.  Null roles and
    texts count as empty.  Rows without a conversation are left out.
    Conversations without turns can be named by ``conversations``, which needs
    the id column only; they are members of the root.  Other columns are
    ignored.  No conversations, no rows.
    """
    paths = conversation_paths(turns, turns if conversations is None else conversations,
                               id_col, turn_col, role_col, text_col)
    nodes = stage(paths.groupBy("node", "parent", "depth", "bytes").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "trie-nodes")
    kids = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    nodes = stage(nodes.join(kids, "node", "left").fillna(0, ["n_children"]), "trie-nodes")

    own = nodes.select("conv_id", "depth", "node", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(own, paths, ["n_leaves", "saved_tokens"], deepest)

    # Both sides lie in files, so Spark can split the join where one parent has very many children.
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, "parent", "left")
    found = found.join(totals, "node").join(id_list_digests(paths.where("ends")), "node", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
