"""Removal of repeated passages by suffix automata of reference shards.

The reference of a document is everything before it in the corpus, so the
automata cannot be sent to every task: passages are routed to them instead.

1. The smallest hash of five words within a window of twenty is a key that
   depends on the window alone.  Keys that occur once cannot belong to a
   repeated window and are dropped by counting.
2. The remaining windows of a document form segments, runs under one key.  A
   very frequent key is dealt into parts by a hash of the window.  Equal
   windows therefore always meet in one shard, and no shard grows with a
   passage's number of copies: equal segments are one row with its first place.
3. Each shard is one suffix automaton over its segments in corpus order.
   Matching statistics give, for every window, where it ends first; windows
   that end earlier elsewhere are joined to maximal spans.
4. The spans of each document are cut out of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sportsframe.llm.common import read_table, stage, text_or_empty, text_slices

WINDOW = 20
GRAM = 5
PART_SEGMENTS = 2_000
SHARD_WORDS = 60_000
REMEMBERED_SEGMENTS = 500_000
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str) -> list[bytes]:
    """Words of a text: whatever stands between ASCII white space."""
    return text.encode("utf-8", "replace").split()


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _PRIME
    return h ^ (h >> np.uint64(29))


def _sequence_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n values."""
    out = np.zeros(len(h) - n + 1, np.uint64)
    for j in range(n):
        out = out * _PRIME + h[j:len(h) - n + 1 + j]
    return _mixed(out)


def window_keys(words: list[bytes], window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per window its key and its own hash; and the hashes of all grams.

    Keys have 48 bits: a chance clash only lets a window through to the
    automata, which compare words.
    """
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    grams = _sequence_hashes(h, gram) >> np.uint64(16)
    width = window - gram + 1
    keys, have = grams, 1
    while have < width:  # minimum over `have` grams, doubled until it covers the window
        step = min(have, width - have)
        keys = np.minimum(keys[:-step], keys[step:])
        have += step
    return keys.view(np.int64), _sequence_hashes(h, window), grams.view(np.int64)


class SuffixAutomaton:
    """Suffix automaton of a sequence, with the first end of every substring."""

    def __init__(self, sequence: list[int]) -> None:
        nexts: list[dict[int, int]] = [{}]
        link, length, first = [-1], [0], [-1]
        last = 0
        for at, symbol in enumerate(sequence):
            state = len(nexts)
            nexts.append({})
            length.append(length[last] + 1)
            first.append(at)
            link.append(0)
            p = last
            while p >= 0 and symbol not in nexts[p]:
                nexts[p][symbol] = state
                p = link[p]
            if p >= 0:
                q = nexts[p][symbol]
                if length[q] != length[p] + 1:
                    copy = len(nexts)
                    nexts.append(nexts[q].copy())
                    length.append(length[p] + 1)
                    first.append(first[q])
                    link.append(link[q])
                    while p >= 0 and nexts[p].get(symbol) == q:
                        nexts[p][symbol] = copy
                        p = link[p]
                    link[q] = copy
                    q = copy
                link[state] = q
            last = state
        self.nexts, self.link, self.length, self.first = nexts, link, length, first

    def first_ends(self, sequence: list[int], window: int) -> list[int]:
        """Where the last ``window`` symbols before each position end first; -1 where fewer match."""
        nexts, link, length, first = self.nexts, self.link, self.length, self.first
        state = matched = 0
        out = []
        for symbol in sequence:
            while state and symbol not in nexts[state]:
                state = link[state]
                matched = min(matched, length[state])
            if symbol in nexts[state]:
                state = nexts[state][symbol]
                matched = min(matched + 1, window)
                while length[link[state]] >= matched:
                    state = link[state]
            out.append(first[state] if matched == window else -1)
        return out


def repeated_spans(segments: list[list[bytes]], window: int) -> list[list[tuple[int, int]]]:
    """Maximal spans of each segment covered by windows that also end earlier in the segments."""
    codes: dict[bytes, int] = {}
    sequence: list[int] = []
    for i, words in enumerate(segments):
        sequence += [codes.setdefault(w, len(codes)) for w in words]
        sequence.append(-1 - i)  # a separator of its own: no match runs across it
    ends = SuffixAutomaton(sequence).first_ends(sequence, window)
    out, at = [], 0
    for words in segments:
        spans: list[tuple[int, int]] = []
        for i in range(window - 1, len(words)):
            if 0 <= ends[at + i] < at + i:
                start = i - window + 1
                if spans and start <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], i + 1)
                else:
                    spans.append((start, i + 1))
        out.append(spans)
        at += len(words) + 1
    return out


def _key_counts(rows: DataFrame, window: int, gram: int) -> DataFrame:
    """Keys of every document with the number of places where the key's words stand in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches):
            docs, keys, counts = [], [], []
            for doc, text in zip(b.column(0).to_pylist(), b.column(1)):
                words = split_words(text.as_py())
                if len(words) < window:
                    continue
                own, _, grams = window_keys(words, window, gram)
                own = np.unique(own)
                grams.sort()
                docs.append(np.full(len(own), doc, np.int64))
                keys.append(own)
                counts.append(np.searchsorted(grams, own, "right") - np.searchsorted(grams, own))
            if docs:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in (docs, keys, counts)],
                                      names=["doc_id", "key", "n"])

    return rows.mapInArrow(run, "doc_id long, key long, n long")


def _segments(marked: DataFrame, window: int, gram: int, part_segments: int,
              with_words: bool) -> DataFrame:
    """Runs of windows under one shared key: ``shard_key``, ``digest``, ``doc_id``, ``start``, ``n``, ``words``.

    Without words every segment is a row.  With words, a task returns equal
    segments once, at their first place in its documents, which come in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for b in text_slices(batches):
            out = []
            if len(seen) > REMEMBERED_SEGMENTS:  # some then come again: the shard merges them
                seen.clear()
            for doc, text, known, totals in zip(b.column(0).to_pylist(), b.column(1), b.column(2), b.column(3)):
                words = split_words(text.as_py())
                if len(words) < window:
                    continue
                keys, hashes, _ = window_keys(words, window, gram)
                known, totals = known.values.to_numpy(), totals.values.to_numpy()
                order = np.argsort(known)
                known, totals = known[order], totals[order]
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                shared = known[at] == keys
                # Dealt windows stand alone, and a place has up to window - gram + 1 of them.
                parts = np.where(totals[at] > part_segments, totals[at] * (window - gram + 1) // part_segments + 1, 1)
                parts = parts.astype(np.uint64)
                routes = _mixed(keys.view(np.uint64) + hashes % parts * _PRIME).view(np.int64)
                cuts = np.flatnonzero((np.diff(routes) != 0) | (np.diff(shared) != 0)) + 1
                for s, e in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
                    if shared[s]:
                        passage = b" ".join(words[s:e + window - 1])
                        place = (int(routes[s]), xxhash.xxh64_intdigest(passage) - (1 << 63))
                        if not with_words or place not in seen:
                            out.append((*place, doc, s, e - s + window - 1, passage if with_words else None))
                        if with_words:
                            seen.add(place)
            if out:
                cols = zip(*out)
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(cols, [pa.int64()] * 5 + [pa.binary()])],
                    names=["shard_key", "digest", "doc_id", "start", "n", "words"])

    return marked.sortWithinPartitions("doc_id").mapInArrow(
        run, "shard_key long, digest long, doc_id long, start long, n long, words binary")


def _shard_spans(segments: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Spans repeated from earlier segments, per distinct segment at its first place."""
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # segments for the next automaton
        alone: list[tuple] = []  # segments that cannot repeat anything
        same: dict[bytes, tuple] = {}  # distinct segments of the key being read, at their first place
        key, size = None, 0

        def settle() -> None:
            """Put the segments of a complete key where they belong."""
            nonlocal size
            found = list(same.values())
            words = found[0][4].split(b" ")
            # A window found twice in one segment makes `window` of its words repeats.
            if len(found) == 1 and len(set(words)) > len(words) - window:
                alone.append(found[0])
            else:
                held.extend(found)
                size += len(found) * len(words)

        def matched() -> pa.RecordBatch:
            held.sort(key=lambda r: (r[2], r[3]))
            spans = repeated_spans([r[4].split(b" ") for r in held], window)
            cols = [pa.array(c, pa.int64()) for c in list(zip(*(held + alone)))[:4]]
            spans = [[{"start": s, "end": e} for s, e in x] for x in spans] + [[]] * len(alone)
            return pa.record_batch([*cols, pa.array(spans, spans_type)],
                                   names=["shard_key", "digest", "first_doc", "first_start", "spans"])

        for b in text_slices(batches, "words"):
            for row in zip(*(c.to_pylist() for c in b.columns)):
                if same and row[0] != key:
                    settle()
                    same = {}
                    if size >= shard_words or len(alone) >= shard_words:
                        yield matched()
                        held, alone, size = [], [], 0
                key = row[0]
                same[row[4]] = min(row, same.get(row[4], row), key=lambda r: r[2:4])
        if same:
            settle()
            yield matched()

    first = segments.select("shard_key", "digest", "doc_id", "start", "words")
    return first.repartition("shard_key").sortWithinPartitions("shard_key").mapInArrow(
        run, "shard_key long, digest long, first_doc long, first_start long, "
             "spans array<struct<start:long,end:long>>")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, gram: int = GRAM,
                             id_col: str = "doc_id", text_col: str = "text",
                             part_segments: int = PART_SEGMENTS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Cut every passage of ``window`` or more words that stands earlier in the corpus.

    Earlier means in a document with a smaller id, or before it in the same
    document.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the
    kept words joined by one space, per input row.  Null texts have no words.
    Rows with a null id, and rows shorter than the window, stay whole.  An id
    names one text: if rows share it, a place found in one is cut in all.
    Keys with more than ``part_segments`` places are dealt into parts of about
    that many windows, and an automaton takes whole keys until it has
    ``shard_words`` words.
    """
    doc_id = F.col(id_col)
    if (id_col, docs.schema[id_col].dataType) != ("doc_id", T.LongType()):
        doc_id = doc_id.cast("long").alias("doc_id")  # only then: unrenamed, all joins below share one shuffle
    rows = docs.select(doc_id, text_or_empty(text_col).alias("text"))
    nameless, rows = rows.where("doc_id is null"), rows.where("doc_id is not null")
    keys = _key_counts(rows, window, gram)
    # Stored, so that Spark can split the join below where a passage is very common.
    totals = stage(keys.groupBy("key").agg(F.sum("n").alias("total")).where("total > 1"), "passage-keys")
    known = keys.join(totals, "key").groupBy("doc_id").agg(F.collect_list(F.struct("key", "total")).alias("k"))
    marked = rows.join(known, "doc_id").select("doc_id", "text", F.col("k.key").alias("keys"),
                                               F.col("k.total").alias("totals"))
    places = _segments(marked, window, gram, part_segments, with_words=False).drop("words")
    segments = _segments(marked, window, gram, part_segments, with_words=True)
    first = (F.col("doc_id") == F.col("first_doc")) & (F.col("start") == F.col("first_start"))
    # Every later copy of a segment repeats all of it.
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n").alias("end")))
    cuts = (places.join(_shard_spans(segments, window, shard_words), ["shard_key", "digest"])
            .select("doc_id", "start", F.explode(F.when(first, F.col("spans")).otherwise(whole)).alias("s"))
            .groupBy("doc_id").agg(F.collect_list(F.struct(
                (F.col("start") + F.col("s.start")).alias("start"),
                (F.col("start") + F.col("s.end")).alias("end"))).alias("cuts")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches):
            n_words, n_removed, texts = [], [], []
            for text, spans in zip(b.column(1), b.column(2).to_pylist()):
                words = split_words(text.as_py())
                gone = np.zeros(len(words), bool)
                for s in spans or []:
                    gone[s["start"]:s["end"]] = True
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if n_removed[-1] else words
                texts.append(b" ".join(kept).decode())
            yield pa.record_batch([b.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                   pa.array(texts, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    whole = nameless.select("*", F.lit(None).cast(cuts.schema["cuts"].dataType).alias("cuts"))
    return rows.join(cuts, "doc_id", "left").union(whole).mapInArrow(
        run, "doc_id long, n_words long, n_removed long, text string")


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words and removed words of every document, with a digest of what is kept."""
    out = remove_repeated_passages(read_table(spark, root, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
