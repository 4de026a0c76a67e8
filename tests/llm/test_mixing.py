"""Source mixtures against a plain version that reshares by weight until no source is above its limit."""

import random
import re
from collections import Counter

from sportsframe.llm import mixing
from tests.llm.helpers import DOCS, with_clashes

WEIGHT = "array(3, 1, 2)[source_no % 3]"


def plain_targets(sizes, share, max_epochs):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left, full = {}, share * sum(sizes.values()), set()
    while len(full) < len(order):
        weight = sum(weights[s] for s in order if s not in full)
        target |= {s: left * weights[s] / weight for s in order if s not in full}
        above = {s for s in order if s not in full and target[s] > max_epochs * sizes[s]}
        if not above:
            break
        target |= {s: max_epochs * sizes[s] for s in above}
        left -= sum(target[s] for s in above)
        full |= above
    return target


def check(rows, got, share=1.5, max_epochs=2):
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += size[r[0]]
    target = plain_targets(sizes, share, max_epochs)
    taken = Counter()
    assert sorted(r.doc_id for r in got) == sorted(size)
    for r in got:
        assert r.size == size[r.doc_id] and r.source_size == sizes[r.source]
        assert abs(r.target - target[r.source]) < 1e-6
        assert 0 <= r.taken <= max_epochs * r.size
        taken[r.source] += r.taken
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 0.5 + 1e-6, s


def test_budgets_are_met_exactly(spark):
    random.seed(3)
    names = ["web"] * 6 + ["a", "B", "é", "😀", "", None]
    rows = [(i, random.choice(["", " ", "\t\n"]) + random.choice([" ", "\n ", "\x0b"]).join(
        ["w\u00a0x"] * random.randint(0, 30)), None, random.choice(names), None) for i in range(600)]
    rows += [(1000, None, None, "web", None), (1001, "w " * 50_000, None, "a", None), (1002, " " * 100_000, None, "nil", None)]
    df = with_clashes(spark.createDataFrame(rows, DOCS))
    got = mixing.mix_sources(df, WEIGHT, share=1.5).collect()
    check(rows, got)
    again = mixing.mix_sources(df.repartition(5), WEIGHT, share=1.5).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str)
    other = mixing.mix_sources(df, WEIGHT, share=0.3, seed=1).collect()
    check(rows, other, share=0.3)


def test_every_source_can_be_full_and_tables_can_be_empty(spark):
    rows = [(i, "a b c", None, s, None) for i, s in enumerate(["x", "x", "y"])]
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS), WEIGHT, share=9).collect()
    assert [r.taken for r in got] == [6, 6, 6]
    blank = spark.createDataFrame([(1, None, None, None, None)], DOCS)
    assert [(r.target, r.taken) for r in mixing.mix_sources(blank, WEIGHT).collect()] == [(0.0, 0)]
    assert mixing.mix_sources(spark.createDataFrame([], DOCS), WEIGHT).count() == 0


def test_repeated_documents_hold_the_words_taken(spark):
    rows = [(i, f" w{i} b\n c  d ", None, "ab"[i % 2], None) for i in range(9)]
    df = spark.createDataFrame(rows, DOCS)
    mix = mixing.mix_sources(df, WEIGHT, share=1.3)
    want = {r.doc_id: r.taken for r in mix.collect()}
    got = Counter()
    for r in mixing.repeat_documents(df, mix).collect():
        assert rows[r.doc_id][1].startswith(r.text)
        got[r.doc_id] += len(r.text.split())
    assert got == {k: v for k, v in want.items() if v}
