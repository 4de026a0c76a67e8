"""Exact merge-type piece encoding and decoding by backtracking.

A text is encoded the way a merge-trained (BPE) piece vocabulary does it, but
without replaying merges over the text: an Aho-Corasick automaton lists the
pieces that match at each position, the longest is tried first, and a piece is
accepted when merging its text together with its predecessor's gives exactly
these two pieces again.  Positions from which no continuation is accepted are
marked in a bitfield and never tried twice, so the work stays linear.

No piece joins a character to a space that follows it.  Texts therefore fall
into units, each a run of spaces with the characters up to the next space, and
a unit's encoding depends on nothing outside it.  Each distinct unit of a batch
is encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportsframe.llm.common import read_table, text_or_empty, text_slices, tokenizer_file

SPACE = "▁"  # stands for a space inside pieces
REMEMBERED_UNITS = 300_000
REMEMBERED_PAIRS = 500_000
_UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceCodec:
    """Encoder and decoder for one merge-type vocabulary with byte fallback."""

    def __init__(self, model_file: str) -> None:
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.texts = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(self.texts)) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.score = {self.texts[i]: model.get_score(i) for i in plain}
        self.ids = {self.texts[i]: i for i in plain}
        self.byte = {int(self.texts[i][3:5], 16): i for i in range(len(self.texts)) if model.is_byte(i)}
        self.bytes = [b"" if model.is_control(i) else t.replace(SPACE, " ").encode()
                      for i, t in enumerate(self.texts)]
        for value, i in self.byte.items():
            self.bytes[i] = bytes([value])
        self.size = [len(t) for t in self.texts]
        self.matcher = ahocorasick.Automaton()
        # Pieces that merging their own characters does not give are never used.
        self.reached = {t: i for t, i in self.ids.items() if self._merged(t) == (t,)}
        for text, i in self.reached.items():
            self.matcher.add_word(text, (i, len(text) - 1))
        self.matcher.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.units: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def _merged(self, text: str) -> tuple[str, ...]:
        """Merge characters, best score first and leftmost among equals, until none can be."""
        parts = list(text)
        while True:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return tuple(parts)
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _compatible(self, a: int, b: int) -> bool:
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        left, right = self.texts[a], self.texts[b]
        found = self.pairs[a, b] = self._merged(left + right) == (left, right)
        return found

    def _backtrack(self, text: str) -> list[int]:
        """Encode text whose every character is a piece."""
        if text in self.reached:
            return [self.reached[text]]
        size, pairs = self.size, self.pairs
        at: list[list[int]] = [[] for _ in text]  # pieces by start, shortest first
        for end, (i, before) in self.matcher.iter(text):
            at[end - before].append(i)
        # Most words need no step back: take the longest match while neighbours are compatible.
        path, start = [at[0][-1]], size[at[0][-1]]
        while start < len(text):
            piece = at[start][-1]
            if not pairs.get((path[-1], piece)):
                break
            path.append(piece)
            start += size[piece]
        else:
            return path
        failed = bytearray(len(text) // 8 + 1)
        path, tried, start = [], [len(at[0])], 0
        while start < len(text):
            step = tried[-1] = tried[-1] - 1
            if step < 0:  # nothing continues from here: mark the position and step back
                failed[start >> 3] |= 1 << (start & 7)
                tried.pop()
                start -= size[path.pop()]
                continue
            piece = at[start][step]
            after = start + size[piece]
            if failed[after >> 3] >> (after & 7) & 1:
                continue
            if path:
                fits = pairs.get((path[-1], piece))
                if not (self._compatible(path[-1], piece) if fits is None else fits):
                    continue
            path.append(piece)
            start = after
            tried.append(len(at[start]) if start < len(text) else 0)
        return path

    def encode_unit(self, unit: str) -> list[int]:
        """Encode one unit; characters outside the vocabulary become their UTF-8 bytes."""
        if unit in self.reached:
            return [self.reached[unit]]
        if self.ids.keys() >= set(unit):
            return self._backtrack(unit)
        out, run = [], []
        for ch in unit:
            if ch in self.ids:
                run.append(ch)
                continue
            if run:
                out += self._backtrack("".join(run))
                run = []
            out += [self.byte[b] for b in ch.encode("utf-8")]
        return out + (self._backtrack("".join(run)) if run else [])

    def encode_batch(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the place where each text's ids end."""
        # A space is added in front of every text that is not empty.
        lists = [_UNIT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        flat = pa.array(chain.from_iterable(lists), pa.string()).dictionary_encode()
        if len(self.units) > REMEMBERED_UNITS:  # the units of the last round stay at hand
            self.older, self.units = self.units, {}
        known = []
        for unit in flat.dictionary.to_pylist():
            ids = self.units.get(unit)
            if ids is None:
                ids = self.older.get(unit) or tuple(self.encode_unit(unit))
                if len(unit) < 64:
                    self.units[unit] = ids
            known.append(ids)
        return _gather(known, flat.indices.to_numpy(), counts)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids: bytes joined, spaces restored, the added first space dropped."""
        parts = [self.bytes[i] for i in ids]
        text = b"".join(parts).decode("utf-8", "replace")
        return text[1:] if parts and parts[0].startswith(b" ") else text


def _gather(known: list[tuple[int, ...]], codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, known), np.int64, len(known))
    flat = np.fromiter(chain.from_iterable(known), np.int32, int(sizes.sum()))
    starts = np.cumsum(sizes) - sizes
    n = sizes[codes] if len(codes) else np.empty(0, np.int64)
    ends = np.cumsum(n)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[codes] - (ends - n), n)
    return flat[at], np.concatenate([[0], ends])[np.cumsum(counts)]


@cache
def _codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_documents(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Piece ids of every text and the text that decoding them gives: ``doc_id``, ``ids``, ``decoded``.

    A null or empty text has no ids.  Repeated rows come back as often as they
    are there; other columns are ignored.
    """
    model_file = model_file or tokenizer_file("piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for b in text_slices(batches):
            ids, ends = codec.encode_batch(b.column(1).to_pylist())
            starts = np.concatenate([[0], ends]).astype(np.int32)
            texts = [codec.decode(ids[s:e].tolist()) for s, e in zip(starts, starts[1:])]
            yield pa.record_batch([b.column(0), pa.ListArray.from_arrays(starts, pa.array(ids)),
                                   pa.array(texts, pa.string())], names=["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def run_encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the decoded text."""
    out = encode_documents(read_table(spark, root, "documents"))
    return out.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
