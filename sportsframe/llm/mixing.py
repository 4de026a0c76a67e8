"""Mixing sources to target weights.

Every source gets a budget of words from its weight.  Its documents are put in
a random but repeatable order by a hash of their ids, running sums of their
sizes are taken over ranges of that order side by side, and the source is cut
where the budget ends.  A budget above the source's size repeats it in epochs.
All work is done by DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sportsframe.llm.common import part_sums, read_table, running_sums, stage, text_or_empty

SPACES = " \t\n\x0b\f\r"


def count_words(text: Column) -> Column:
    """Number of runs without white space.  Each run and the space after it shrink to one character."""
    return F.length(F.ltrim(F.regexp_replace(text, r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*+", "x"),
                            F.lit(SPACES))).cast("long")


def source_targets(sources: DataFrame, weight: str, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table with one row per source and its size, ``all_size``.

    The sources share ``share`` times the sum of all sizes by ``weight``.  None
    gets more than ``max_epochs`` times its size; what is above goes to the
    others by weight.  Sources are taken in order of the size they can give per
    weight: once those before one are full, the rest per weight left is the
    level it could get, and the highest such level is the one that all share.
    """
    everything = Window.partitionBy()
    full_first = Window.orderBy(F.try_divide("limit", "weight").asc_nulls_last(), "source_key")
    earlier = full_first.rowsBetween(Window.unboundedPreceding, -1)

    def left(total: Column, used: str) -> Column:
        return total - F.coalesce(F.sum(used).over(earlier), F.lit(0.0))

    ranked = sources.withColumn("source_no", F.row_number().over(Window.orderBy("source_key")) - 1)
    ranked = ranked.withColumns({"weight": F.expr(weight).cast("double"), "limit": F.col("all_size") * F.lit(float(max_epochs))})
    budget = F.sum("all_size").over(everything) * F.lit(float(share))
    ranked = ranked.withColumn("level", F.try_divide(left(budget, "limit"),
                                                     left(F.sum("weight").over(everything), "weight")))
    level = F.coalesce(F.max("level").over(everything), F.lit(0.0))
    return ranked.select("source_key", F.least("limit", level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weight: str, share: float = 1.0, max_epochs: float = 2.0, seed: int = 42,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How many words of each document a mixture takes.

    ``weight`` is an SQL expression over ``source`` and ``source_no``, the source's
    place by code point from 0 (null last).  One row per row of ``docs``:
    ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` of the
    source and ``taken``, repeats counted.  The sum of ``taken`` is the target
    to the nearest word: the document where a budget ends is taken in part.  The
    same rows and seed give the same mixture.

    A null text has no words.  Repeated rows count as often as they come.  A
    source without words gets nothing.  Other columns are ignored.
    """
    source = F.col(source_col).cast("string")
    rows = stage(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), source.alias("source"),
        F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("source_key"),  # never null; sorts null last
        F.xxhash64(F.lit(seed), F.col(id_col).cast("long")).alias("key"),
        count_words(text_or_empty(text_col)).alias("size")), "document-sizes")

    # The upper half of a key tells its range: ranges are equal, so parts are about equal too.
    # With as many ranges as rows in a range, neither a range nor a source's list of sums grows large.
    parts = max(1, math.isqrt(rows.count()))
    upper = F.shiftright("key", 32) + F.lit(1 << 31)
    rows = rows.withColumn("part", F.shiftright(upper * F.lit(parts), 32))
    sums = part_sums(rows, "source_key", "part", ["size"])
    sources = rows.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("all_size"))
    sums = sums.join(source_targets(sources, weight, share, max_epochs), "source_key")
    placed = running_sums(rows, sums, "source_key", "part", ["key", "doc_id", "size"], ["size"])

    budget, whole = F.round("target").cast("long"), F.greatest("all_size", F.lit(1))
    epochs, rest = F.floor(budget / whole), budget % whole
    last = F.least(F.greatest(rest - F.col("before_size"), F.lit(0)), "size")
    return placed.select("doc_id", "source", "size", F.col("all_size").alias("source_size"), "target",
                         (epochs * F.col("size") + last).cast("long").alias("taken"))


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixture's documents: one row per document and ``epoch`` (from 1), with unique ids.

    In its last epoch a document may be taken in part: its first words, with
    the white space before each.
    """
    taken = mix.where("taken > 0").select(F.col("doc_id").alias("__id"), F.col("size").alias("__size"),
                                          F.col("taken").alias("__taken"))
    rows = docs.join(taken, F.col(id_col).cast("long") == F.col("__id"))
    rows = rows.withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("__taken") / F.col("__size")))))
    left = F.col("__taken") - (F.col("epoch") - 1) * F.col("__size")
    words = F.regexp_extract_all(F.col(text_col), F.lit(r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.when(left >= F.col("__size"), F.col(text_col)).otherwise(
        F.array_join(F.slice(words, 1, left.cast("int")), ""))
    return rows.withColumn(text_col, cut).drop("__id", "__size", "__taken")


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed to one and a half times their words, sources weighing 3, 1 and 2 in turn."""
    mix = mix_sources(read_table(spark, root, "documents"), "array(3, 1, 2)[source_no % 3]", share=1.5, max_epochs=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken")
