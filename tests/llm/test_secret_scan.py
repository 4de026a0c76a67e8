"""Secret scans against Python's own regular expressions.  All credentials here are made up."""

import random
import re

from pyspark.sql import functions as F

from sportsframe.llm import secret_scan
from tests.llm.helpers import DOCS, docs, with_clashes

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_spans(text):
    out = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    order = ["assign", "access", "hex"]
    return sorted(out, key=lambda s: (s[0], order.index(s[2])))


def texts():
    random.seed(4)
    parts = ["token", "secret", "=", ": ", "'", "abc123", "AKIA", "ABCDEF0123456789", "0123456789abcdef" * 2,
             " ", "\n", "😀", "api_key", "API-KEY", "passwd", "x", "é", "=="]
    return [*("".join(random.choices(parts, k=random.randint(0, 14))) for _ in range(400)), None, "",
            "a" * 50_000, "token=" + "z" * 30_000, "secret=token : abcdefg"]


def found(df):
    return {r.doc_id: [(s.start, s.end, s.kind) for s in r.findings] for r in df.collect()}


def test_spans_match_plain_search(spark, tmp_path):
    rows = texts()
    got = found(secret_scan.scan_blobs(with_clashes(docs(spark, rows)), str(tmp_path / "ledger")))
    assert got == {i: plain_spans(t or "") for i, t in enumerate(rows)}


def test_ledger_scans_only_unseen_pairs(spark, tmp_path):
    path = str(tmp_path / "ledger")
    first = docs(spark, ["token=abcdef1", "plain", "token=abcdef1"])
    secret_scan.scan_blobs(first, path).collect()
    assert spark.read.parquet(path).count() == 2 * 3  # two blobs, three rules
    more = first.union(docs(spark, ["new"], start=3))
    got = found(secret_scan.scan_blobs(more, path))
    assert got == {0: [(0, 13, "assign")], 1: [], 2: [(0, 13, "assign")], 3: []}
    assert spark.read.parquet(path).count() == 3 * 3
    newer = (secret_scan.RULES[0]._replace(version=2), *secret_scan.RULES[1:])
    secret_scan.scan_blobs(more, path, newer).collect()
    ledger = spark.read.parquet(path)
    assert ledger.count() == 4 * 3
    assert ledger.where(F.col("rule") == "assign@2").count() == 3


def test_redaction_merges_overlaps_and_keeps_the_rest(spark, tmp_path):
    hexa = "0123456789abcdef" * 2
    df = docs(spark, [f"😀 token={hexa} end", "clean", None, hexa])
    out = secret_scan.redact_secrets(df, str(tmp_path / "ledger"))
    assert out.columns == df.columns
    assert {r.doc_id: r.text for r in out.collect()} == {0: "😀 [secret] end", 1: "clean", 2: None, 3: "[secret]"}


def test_empty_table(spark, tmp_path):
    assert secret_scan.scan_blobs(spark.createDataFrame([], DOCS), str(tmp_path / "ledger")).count() == 0
