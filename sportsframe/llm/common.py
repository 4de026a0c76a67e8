"""What the corpus operators share: table reads, staged results and connected components."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sportsframe.session import run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table below a data root."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never forces the work before this point to be done again, and row
    numbers given before the write stay what they are.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(col: str) -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def drop_rows(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that are not in ``found``, by its ``doc_id`` and ``text_sha256``.

    Rows that share an id but not the text are told apart.
    """
    found = found.select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__sha")).distinct()
    rows = docs.withColumns({"__own": F.col(id_col).cast("long"),
                             "__text": F.sha2(text_or_empty(text_col), 256)})
    same = F.col("__own").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__sha"))
    return rows.join(found, same, "left_anti").drop("__own", "__text")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``max_bytes``; a longer text comes alone."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        start = held = 0
        for i, n in enumerate(sizes):
            if held and held + n > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < len(sizes):
            yield batch.slice(start)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node per node: columns ``node`` and ``root``.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and
    loops do not matter, and nodes without a link are absent from the result.
    Each round hangs every neighbour of a node on the smallest node seen from
    there (first over larger neighbours, then over smaller ones), which ends
    in one star per component after a logarithmic number of rounds.  A node
    with very many links is only ever aggregated or joined, never gathered.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stage(edges.where("a != b").distinct(), "links")
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stage(small.union(low.select("a", "m")).distinct(), "links")
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def part_sums(rows: DataFrame, group: str, part: str, values: list[str]) -> DataFrame:
    """Per group and part, each value's sum over earlier parts (``before_``) and the whole group (``all_``).

    ``part`` numbers runs of consecutive rows of a group.  Only one row per part
    is gathered for a group, so a group may hold any share of all rows.
    """
    sums = rows.groupBy(group, part).agg(*[F.sum(v).alias(v) for v in values])
    whole = Window.partitionBy(group)
    earlier = whole.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(group, part, *[c for v in values for c in (
        F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"before_{v}"), F.sum(v).over(whole).alias(f"all_{v}"))])


def running_sums(rows: DataFrame, parts: DataFrame, group: str, part: str, order: list[str],
                 values: list[str]) -> DataFrame:
    """The rows with all columns of ``parts``; ``before_`` becomes the sum over all earlier rows of the group."""
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(parts, [group, part]).withColumns({
        f"before_{v}": F.col(f"before_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in values})
