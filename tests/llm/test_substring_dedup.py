"""Repeated passages against a search of all windows."""

import random

from sportsframe.llm import substring_dedup
from tests.llm.helpers import DOCS, docs, with_clashes


def plain(rows, window):
    """Words and kept words per document, by looking up every window."""
    seen, out = set(), {}
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone[i:i + window] = [True] * window
            seen.add(key)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        out[doc] = (len(words), sum(gone), kept)
    return out


def check(spark, texts, **options):
    got = substring_dedup.remove_repeated_passages(with_clashes(docs(spark, texts)), **options)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got.collect()}
    assert got == plain(enumerate(texts), options.get("window", 20))
    return sum(r[1] for r in got.values())


def texts(n):
    random.seed(6)
    pool = [" ".join(random.choices("abcdefgh", k=random.randint(15, 60))) for _ in range(15)]
    fresh = lambda: " ".join(f"w{random.randint(0, 10**6)}" for _ in range(random.randint(0, 30)))
    many = ["\n".join([fresh(), random.choice(pool), fresh(), random.choice(pool)]) for _ in range(n)]
    return [*many, None, "", "x " * 500, "é  😀\t" * 40, "x" * 10_000, many[0], many[0]]


def test_matches_plain_search(spark):
    assert check(spark, texts(150)) > 1000


def test_frequent_keys_in_parts_give_the_same(spark):
    assert check(spark, texts(60), window=6, gram=3, part_segments=3, shard_words=50) > 1000


def test_empty_table(spark):
    assert substring_dedup.remove_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0
