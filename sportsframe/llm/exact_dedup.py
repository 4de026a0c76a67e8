"""Exact deduplication by content-defined chunk recipes.

Texts are cut where their own content says so: at the first sentence or line
end after 512 characters, or after 4,096 characters without one.  Each chunk
gets a 64-bit identifier, and the identifiers are verified against SHA-256
digests over the whole corpus: one that stands for two different chunks is
replaced by the digest itself.  Two texts are equal exactly when their ordered
identifier lists are, so only lists travel between executors and a long text
is read once, where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sportsframe.llm.common import read_table, stage, text_or_empty

CHUNK = r"(?s).{512,4096}?(?:[.!?]\s|\n)|.{1,4096}"


def content_chunks(text: Column) -> Column:
    """The text cut into chunks; joined again they give the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 id_bits: int = 64) -> DataFrame:
    """Groups of documents with identical text.

    One row per input row: ``doc_id``, ``keep_id`` (the largest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``.  A null text counts
    as empty, a null id is smaller than any other, and of rows repeated with
    the same id and text one is kept.  Other columns are ignored.
    ``id_bits`` is the width of chunk identifiers.

    Identifiers that clash are collected to the driver: among n distinct chunks
    about n²/2^65 do, some hundreds in 100 TB of text.
    """
    chunks = content_chunks(F.col("text"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    rows = stage(rows.select(
        F.monotonically_increasing_id().alias("row_no"), "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks, lambda c: F.struct(
            F.shiftrightunsigned(F.xxhash64(c), 64 - id_bits).alias("id"),
            F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks"),
    ), "chunk-recipes")
    known = rows.select(F.explode("chunks").alias("c")).select("c.id", "c.digest").distinct()
    clashes = [r.id for r in known.groupBy("id").count().where("count > 1").select("id").collect()]

    def verified(c: Column) -> Column:
        plain = F.hex(c["id"])
        return F.when(c["id"].isin(clashes), F.hex(c["digest"])).otherwise(plain) if clashes else plain

    rows = rows.withColumn("recipe", F.transform("chunks", verified)).drop("chunks")
    groups = rows.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row_no")).alias("keep"), F.count("*").alias("group_size"))
    # From files, both sides of the join can be split where one text is very frequent.
    groups = stage(groups, "chunk-groups")
    return rows.join(groups, "recipe").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row_no") == F.col("keep.row_no")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies, all columns as they were."""
    kept = exact_groups(docs, id_col, text_col).where("kept")
    kept = kept.select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__sha"))
    rows = docs.withColumns({"__own": F.col(id_col).cast("long"),
                             "__text": F.sha2(text_or_empty(text_col), 256)})
    same = F.col("__own").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__sha"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["__own", "__text"]).drop("__own", "__text")


def run_exact_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return exact_groups(read_table(spark, root, "documents"))
