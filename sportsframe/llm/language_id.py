"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut the word
into pieces, which a forward pass over its characters gives; a text's score is
the product over its words.  The probabilities are fitted by expectation
maximisation over the words of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sportsframe.llm.common import read_table, stage, text_slices, tokenizer_file

SAMPLE_DOCUMENTS = 5_000  # of each language
EM_ROUNDS = 3
REMEMBERED_WORDS = 200_000
OTHER = 1e-7  # probability of a character as a piece of its own, at least
# Runs of letters; longer ones are scored in parts of 32.
WORDS = re.compile(r"[^\W\d_]{1,32}")


def find_words(text: str) -> list[str]:
    """Lower-case letter runs of a text; none if all it has are signs like ½ and ², which the pattern takes too."""
    words = WORDS.findall(text.lower())
    return words if any(c.isalpha() for w in words for c in w) else []


class Pieces:
    """The letter pieces of a vocabulary file and the places where they match."""

    def __init__(self, model_file: str) -> None:
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        texts = {model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size())}
        self.texts = sorted(t for t in texts if t.strip().isalpha() and t == t.lower() and " " not in t[1:])
        self.matcher = ahocorasick.Automaton()
        for i, t in enumerate(self.texts):
            self.matcher.add_word(t, i << 8 | len(t))
        self.matcher.make_automaton()

    def lattice(self, words: list[str]) -> Lattice:
        """All matches in the words, each with a leading space as its start mark."""
        joined = " ".join(["", *words])
        hits = np.array([(end, v) for end, v in self.matcher.iter(joined)], np.int64).reshape(-1, 2)
        ends, piece, size = hits[:, 0] + 1, hits[:, 1] >> 8, hits[:, 1] & 255
        # Any single character may also stand alone, so every word has a segmentation.
        n = len(joined)
        ends = np.concatenate([ends, np.arange(1, n + 1)])
        piece = np.concatenate([piece, np.full(n, len(self.texts))])
        size = np.concatenate([size, np.ones(n, np.int64)])
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        return Lattice(ends - size, ends, piece, np.cumsum(lengths) - lengths, lengths)


class Lattice:
    """Piece matches between character positions of many words laid end to end."""

    def __init__(self, start: np.ndarray, end: np.ndarray, piece: np.ndarray, first: np.ndarray,
                 length: np.ndarray) -> None:
        self.first, self.length, self.n = first, length, int(length.sum())
        word = np.repeat(np.arange(len(first)), length)
        self.word = word[start]
        # Positions of a word are numbered with one place more than it has characters.
        self.start, self.end, self.piece = start + self.word, end + self.word, piece
        self.depth_start = start - first[self.word]
        self.depth_end = end - first[self.word]

    def _sweep(self, probs: np.ndarray, source: np.ndarray, target: np.ndarray, depth: np.ndarray,
               seeds: np.ndarray, backward: bool) -> np.ndarray:
        order = np.lexsort((target, depth))
        cuts = np.flatnonzero(np.diff(depth[order])) + 1
        total = np.zeros((self.n + len(self.first), probs.shape[1]))
        total[seeds] = 1
        for level in np.split(order, cuts)[::-1 if backward else 1]:
            to = target[level]
            edge = np.flatnonzero(np.diff(to, prepend=-1))
            total[to[edge]] = np.add.reduceat(total[source[level]] * probs[self.piece[level]], edge, axis=0)
        return total

    def forward(self, probs: np.ndarray) -> np.ndarray:
        """Summed probability of all segmentations up to each position, per language."""
        seeds = self.first + np.arange(len(self.first))
        return self._sweep(probs, self.start, self.end, self.depth_end, seeds, False)

    def word_probs(self, probs: np.ndarray) -> np.ndarray:
        """Probability of each word per language."""
        return self.forward(probs)[self.first + self.length + np.arange(len(self.first))]

    def expected(self, probs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece per language, given how often each word occurs in it."""
        last = self.first + self.length + np.arange(len(self.first))
        ahead = self.forward(probs)
        behind = self._sweep(probs, self.end, self.start, self.depth_start, last, True)
        share = ahead[self.start] * probs[self.piece] * behind[self.end]
        share *= (counts / ahead[last])[self.word]
        return np.stack([np.bincount(self.piece, share[:, k], len(probs)) for k in range(probs.shape[1])], axis=1)


@cache
def _pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


def _smoothed(counts: np.ndarray) -> np.ndarray:
    counts = counts + 0.01
    probs = counts / counts.sum(axis=0)
    probs[-1] = OTHER  # the same for every language: it tells none apart
    return probs


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                  id_col: str = "doc_id", model_file: str | None = None,
                  sample_documents: int = SAMPLE_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Language names and the piece probabilities of each, from labelled documents.

    Fits on about ``sample_documents`` rows of each language, drawn by a hash
    of the id among all with a text; a language with fewer gives all it has,
    so a rare one is learned however large the table is.  Per round only
    expected counts reach the driver: vocabulary size times the number of
    languages.
    """
    model_file = model_file or tokenizer_file("piece_bpe_32k.model")
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    known = known.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
                         F.pmod(F.xxhash64(F.lit(7), id_col), F.lit(1 << 52)).alias("draw"))
    bars = known.groupBy("lang").agg((sample_documents / F.count("*") * (1 << 52)).alias("bar"))
    known = known.join(F.broadcast(bars), "lang").where("draw < bar")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(frame["lang"], frame["text"]):
                words[lang].update(find_words(text))
            for lang, found in ((lang, found) for lang, found in words.items() if found):
                yield pd.DataFrame({"lang": lang, "word": list(found), "n": list(found.values())})

    counted = known.select("lang", "text").mapInPandas(count, "lang string, word string, n long")
    table = stage(counted.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    langs = sorted(r.lang for r in table.select("lang").distinct().collect())
    probs = _smoothed(np.ones((len(_pieces(model_file).texts) + 1, len(langs))))
    if not langs:
        return [], probs
    # Languages are numbered: names that differ only in case can't both be columns.
    number = F.array_position(F.array(*map(F.lit, langs)), F.col("lang"))
    words = table.groupBy("word", number.alias("no")).agg(F.sum("n").alias("n"))
    words = words.groupBy("word").pivot("no", list(range(1, len(langs) + 1))).sum("n").fillna(0)
    words = stage(words, "language-word-counts")

    def expect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(probs)
        for frame in frames:
            for at in range(0, len(frame), 20_000):
                part = frame.iloc[at:at + 20_000]
                lattice = _pieces(model_file).lattice(part["word"].tolist())
                total += lattice.expected(probs, part.iloc[:, 1:].to_numpy(float))
        piece, lang = np.nonzero(total)
        yield pd.DataFrame({"piece": piece, "lang": lang, "n": total[piece, lang]})

    for _ in range(EM_ROUNDS):
        uses = words.mapInPandas(expect, "piece int, lang int, n double").groupBy("piece", "lang").agg(
            F.sum("n").alias("n")).toPandas()
        total = np.zeros_like(probs)
        total[uses["piece"], uses["lang"]] = uses["n"]
        probs = _smoothed(total)
    return langs, probs


def predict_languages(docs: DataFrame, langs: list[str], probs: np.ndarray, id_col: str = "doc_id",
                      text_col: str = "text", model_file: str | None = None, digest: bool = False) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the posterior probability, of every text.

    A null text or one without a letter gets ``und`` and score 0, as does every
    text when no language was learned.  Ties go to the first name in order.
    With ``digest`` each row also has its ``text_sha256``.
    """
    model_file = model_file or tokenizer_file("piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[str, int] = {}
        table = np.empty((0, len(langs)))
        for b in text_slices(batches):
            lists = [find_words(t) for t in b.column(1).to_pylist()]
            new = list({w for words in lists for w in words} - rows.keys())
            if len(rows) > REMEMBERED_WORDS:
                rows, table = {}, table[:0]
                new = list({w for words in lists for w in words})
            parts = [np.log(_pieces(model_file).lattice(new[i:i + 20_000]).word_probs(probs))
                     for i in range(0, len(new), 20_000)]
            rows.update(zip(new, range(len(rows), len(rows) + len(new))))
            table = np.concatenate([table, *parts])
            pred, score = [], []
            for words in lists:
                if not words or not langs:
                    pred.append("und")
                    score.append(0.0)
                    continue
                total = table[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))].sum(axis=0)
                chance = np.exp(total - total.max())
                pred.append(langs[int(total.argmax())])
                score.append(float(chance.max() / chance.sum()))
            yield pa.record_batch([b.column(0), pa.array(pred, pa.string()), pa.array(score, pa.float64()),
                                   *b.columns[2:]], names=["doc_id", "lang_pred", "score", *b.schema.names[2:]])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = "doc_id long, lang_pred string, score double"
    if digest:
        rows, schema = rows.withColumn("text_sha256", F.sha2("text", 256)), f"{schema}, text_sha256 string"
    return rows.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of documents that is kept from fitting."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    langs, probs = fit_languages(docs.where(~held_out()))
    return predict_languages(docs, langs, probs).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
