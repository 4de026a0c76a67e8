"""Secret scanning with an incremental ledger of scanned blobs.

Every version of a text is addressed by its SHA-256 digest.  The ledger, an
append-only Parquet folder, has one row per digest and rule version that was
ever scanned, with the places found.  A run scans only the pairs the ledger
does not have yet, appends them, and joins the findings back to every document
that holds the text.  All work is done by DataFrame functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sportsframe.llm.common import read_table, stage, text_or_empty
from sportsframe.session import run_dir


class Rule(NamedTuple):
    """One kind of secret: matches of ``pattern`` whose ``check`` pattern also holds."""

    kind: str
    pattern: str
    check: str
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
RULES = (
    # A credential word given a value of six or more characters.
    Rule("assign", _ASSIGN + r"[A-Za-z0-9+/_.=-]+", "^" + _ASSIGN + r"[A-Za-z0-9+/_.=-]{6}"),
    # Cloud access key ids of 20 or more characters.
    Rule("access", r"AKIA[A-Z0-9]{16,}", ""),
    # Lower-case hexadecimal runs of 24 or more characters.
    Rule("hex", r"[0-9a-f]{24,}", ""),
)

LEDGER = "blob string, rule string, spans array<struct<start:int,end:int>>"


def match_spans(text: Column, rule: Rule) -> Column:
    """Start and end, in code points, of a rule's non-overlapping matches from the left."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    steps = F.transform(found, lambda m, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), m.alias("m")))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,m:string>>)")

    def place(acc: Column, s: Column) -> Column:
        start = F.coalesce(F.try_element_at(acc, F.lit(-1))["end"], F.lit(0)) + s["gap"]
        return F.concat(acc, F.array(F.struct(
            start.alias("start"), (start + F.length(s["m"])).alias("end"), s["m"].alias("m"))))

    # Most texts have no match: one search settles that before any array is built.
    spans = F.when(text.rlike(rule.pattern), F.aggregate(steps, empty, place)).otherwise(empty)
    kept = F.filter(spans, lambda s: s["m"].rlike(rule.check)) if rule.check else spans
    return F.transform(kept, lambda s: F.struct(s["start"], s["end"]))


def scan_blobs(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Scan what the ledger lacks; return ``doc_id``, ``blob`` of every row and the ledger's spans.

    The result has one row per input row with ``findings``: an array of
    ``start``, ``end``, ``kind_no`` (the rule's place in ``rules``) and
    ``kind``, ordered by start, then rule.  A null text counts as empty.  Rows
    with equal text share one scan.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    rows = rows.withColumn("blob", F.sha2("text", 256))
    paths = stage(rows.select("doc_id", "blob"), "blob-paths")

    # An empty first batch makes the ledger readable before anything was scanned.
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    done = spark.read.schema(LEDGER).parquet(ledger)
    wanted = paths.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).withColumn(
        "rule", F.explode(F.array(*[F.lit(r.key) for r in rules])))
    unseen = wanted.join(done.select("blob", "rule"), ["blob", "rule"], "left_anti")
    unseen = unseen.groupBy("blob", "doc_id").agg(F.collect_set("rule").alias("todo"))
    # One document speaks for each blob, so the join has no frequent key and moves a text once.
    same = (F.col("d.blob") == F.col("u.blob")) & F.col("d.doc_id").eqNullSafe(F.col("u.doc_id"))
    scanned = rows.alias("d").join(unseen.alias("u"), same).select("d.blob", F.explode(F.array(*[
        F.when(F.array_contains("u.todo", r.key),
               F.struct(F.lit(r.key).alias("rule"), match_spans(F.col("d.text"), r).alias("spans")))
        for r in rules])).alias("s")).where("s is not null").select("blob", "s.rule", "s.spans")
    scanned.write.mode("append").parquet(ledger)

    number = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.key), F.lit(i))])
    kind = F.create_map(*[x for r in rules for x in (F.lit(r.key), F.lit(r.kind))])
    found = (spark.read.schema(LEDGER).parquet(ledger)
             .where(F.col("rule").isin([r.key for r in rules])).where(F.size("spans") > 0)
             .dropDuplicates(["blob", "rule"])
             .select("blob", F.transform("spans", lambda s: F.struct(
                 s["start"].alias("start"), s["end"].alias("end"), number[F.col("rule")].alias("kind_no"),
                 kind[F.col("rule")].alias("kind"))).alias("spans"))
             .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("findings")))
    found = stage(found, "blob-findings")  # Spark can then split the join where very many documents share a text
    none = F.expr("cast(array() as array<struct<start:int,end:int,kind_no:int,kind:string>>)")
    return paths.join(found, "blob", "left").select(
        "doc_id", "blob", F.coalesce("findings", none).alias("findings"))


def redact_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES,
                   id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with every finding replaced by ``mark``; overlapping ones become one mark.

    Texts without a finding stay as they are, null included, and so do the
    other columns.
    """
    found = scan_blobs(docs, ledger, rules, id_col, text_col).where(F.size("findings") > 0)
    found = found.select(F.col("blob").alias("__blob"), F.col("findings").alias("__found"))
    found = stage(found.dropDuplicates(["__blob"]), "redactions")
    text = F.col(text_col)

    def cut(acc: Column, s: Column) -> Column:
        new = s["start"] >= acc["at"]
        kept = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(
            F.when(new, F.concat(acc["out"], kept, F.lit(mark))).otherwise(acc["out"]).alias("out"),
            F.greatest(acc["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    clean = F.aggregate("__found", start, cut,
                        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    rows = docs.withColumn("__text", F.sha2(text_or_empty(text_col), 256))
    rows = rows.join(found, F.col("__text") == F.col("__blob"), "left")
    return rows.withColumn(text_col, F.when(F.col("__found").isNotNull(), clean).otherwise(text)).select(
        *docs.columns)


def _digest_text(findings: Column) -> Column:
    place = F.transform(findings, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(place, ",")


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per kind, the places and their digest."""
    found = scan_blobs(read_table(spark, root, "documents"), run_dir(spark, "secret-ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_digest_text(F.col("findings")), 256).alias("base_sha256"),
                        _digest_text(F.col("findings")).alias("spans"))
