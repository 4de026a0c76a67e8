"""The conversation trie against a plain one built in memory.  All turns here are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from sportsframe.llm import prefix_trie
from tests.llm.helpers import with_clashes

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = {}
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        out[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below), saved,
            hashlib.sha256(ends.encode()).hexdigest())
    return out


def found(df):
    rows = df.collect()
    out = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("band", [2, 32])
def test_matches_a_plain_trie(spark, monkeypatch, band):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    monkeypatch.setattr(prefix_trie, "PART_TURNS", 3)
    monkeypatch.setattr(prefix_trie, "LIST_IDS", 4)
    random.seed(4)
    says = [("user", "é😀"), ("user", "a"), ("usera", ""), ("assistant", "a b"), (None, None), ("", "x" * 1000)]
    convs = {}
    for c in range(60):
        base = convs[random.randrange(c)] if c else []
        convs[c] = base[:random.randint(0, 12)] + random.choices(says[:3] if c % 2 else says, k=random.randint(0, 4))
    convs |= {c: convs[7] for c in range(100, 130)}  # one frequent conversation
    rows = [(c, None if i == 0 and c % 3 == 0 else i * 2, r, t)
            for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    random.shuffle(rows)
    rows.append((None, 1, "user", "left out"))
    df = with_clashes(spark.createDataFrame(rows, SCHEMA))
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    want = plain_trie({c: [(r or "", t or "") for r, t in turns] for c, turns in convs.items()})
    assert found(prefix_trie.prefix_trie(df, ids)) == want


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, 1, "user", "a"), (1, 1, "user", "a"), (2, 5, "user", "a")]
    got = found(prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)))
    assert got == plain_trie({1: [("user", "a")] * 2, 2: [("user", "a")]})
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
