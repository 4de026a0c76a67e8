"""Exact groups and SimHash groups against brute force."""

import hashlib
import random
from itertools import combinations

import pytest
import xxhash

from sportsframe.llm import exact_dedup, simhash
from sportsframe.llm.common import connected_components
from tests.llm.helpers import DOCS, docs, with_clashes

LONG = "Some words that fill a line. " * 4000


def texts():
    random.seed(3)
    many = [" ".join(random.choices("alpha beta gamma delta epsilon".split(), k=random.randint(0, 5)))
            for _ in range(150)]
    return [*many, None, "", LONG, LONG, LONG + "x", "x" * 9000, "x" * 9000, "x" * 9001, " ", "é 😀"]


@pytest.mark.parametrize("bits", [64, 2])
def test_exact_groups_match_brute_force(spark, bits):
    rows = texts()
    got = {r.doc_id: r for r in exact_dedup.exact_groups(with_clashes(docs(spark, rows)), id_bits=bits).collect()}
    same = {}
    for i, t in enumerate(rows):
        same.setdefault(t or "", []).append(i)
    assert len(got) == len(rows)
    for t, ids in same.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()


def test_chunks_join_to_the_text(spark):
    df = docs(spark, [LONG, "a\n" * 3000, "y" * 5000, ""])
    for r in df.select("text", exact_dedup.content_chunks(df.text).alias("c")).collect():
        assert "".join(r.c) == r.text


def test_exact_copies_and_repeated_rows_leave_one(spark):
    df = docs(spark, ["a", "a", "b", None, ""]).union(docs(spark, ["b"], start=2))
    kept = exact_dedup.drop_exact_copies(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "a"), (2, "b"), (4, "")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact_dedup.exact_groups(none).count() == 0
    assert simhash.near_groups(none).count() == 0


def plain_fingerprint(text):
    import re
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    k = min(3, len(words))
    grams = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups_match_brute_force(spark):
    random.seed(5)
    base = [" ".join(random.choice(["Ab", "cd", "É", "fg", "hi", "jk"]) for _ in range(40)) for _ in range(12)]
    rows = [*base, *(b + " more" for b in base), *(b.replace("cd", "CD") for b in base), *texts()]
    got = {r.doc_id: r for r in simhash.near_groups(with_clashes(docs(spark, rows))).collect()}
    prints = [plain_fingerprint(t) for t in rows]
    root = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3:
            a, b = root[i], root[j]
            root = [min(a, b) if r in (a, b) else r for r in root]
    for i, p in enumerate(prints):
        assert got[i].fingerprint == f"{p:016x}"
        assert got[i].component_id == root[i]


def test_large_buckets_in_parts_keep_every_group(spark):
    random.seed(8)
    centres = [random.getrandbits(64) for _ in range(4)]
    values = {c ^ 1 << b for c in centres for b in range(40)} | {random.getrandbits(64) for _ in range(50)}
    values = sorted(values)
    nodes = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)],
                                  "node long, bits long")
    roots = {}
    for rows in (7, 2048):
        links = simhash.close_links(nodes, bucket_rows=rows)
        roots[rows] = sorted(map(tuple, connected_components(links).collect()))
    assert roots[7] == roots[2048]
    assert len(roots[7]) == 4 * 39


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).selectExpr("id + 1 as a", "id as b")
    got = connected_components(edges).collect()
    assert len(got) == 300 and {r.root for r in got} == {0}


def test_one_document_of_each_near_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    df = docs(spark, [text, text + " end", "other words here", text])
    kept = simhash.drop_near_copies(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_unique_text_stays_when_its_id_also_has_a_near_copy(spark):
    text = " ".join(f"w{i}" for i in range(400))
    df = docs(spark, [text, "other words here"]).union(docs(spark, [text + " end"], start=1))
    df = df.union(docs(spark, [text + " more"]))
    kept = simhash.drop_near_copies(df).collect()
    assert len(kept) == 2 and {r.doc_id for r in kept} == {0, 1}
    assert "other words here" in {r.text for r in kept}
