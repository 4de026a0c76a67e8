"""Packing and piece encoding against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sportsframe.llm import packing, piece_encoding
from tests.llm.helpers import DOCS, docs, with_clashes

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "   a", "a  b   c ", "\n\n", "▁", "a▁▁b", "日本語 テキスト", "😀 ok 😀", "a" * 500,
       "<s> </s> <|endoftext|> x", "\t\r\n x", "ﬁ①½ 　x", "don't we'll", "x" * 5000, "word " * 6000]


def mixed():
    random.seed(2)
    return [*ODD, *("".join(random.choice("ab e\nth .é0") for _ in range(random.randint(0, 300)))
                    for _ in range(300))]


@pytest.mark.parametrize("limits", [{}, {"rule": "norm", "max_documents": 3, "max_attention": 1e6}])
def test_sequences_hold_every_token_once(spark, limits):
    rows = mixed()
    got = packing.pack_documents(with_clashes(docs(spark, rows)), size=1024, **limits).toPandas()
    tok = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for doc, pieces in got.sort_values("start").groupby("doc_id"):
        ids = np.array([*tok.encode(rows[doc] or "", add_special_tokens=False).ids, 0], "<u4")
        assert list(pieces.piece) == list(range(len(pieces)))
        assert pieces.length.sum() == len(ids) and (pieces.length[1:] == pieces.length.max()).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    assert got.doc_id.nunique() == len(rows)
    for _, seq in got.sort_values("offset").groupby("sequence_id"):
        assert list(seq.offset) == [0, *np.cumsum(seq.length)[:-1]]
        assert seq.length.sum() <= 1024
        assert len(seq) <= limits.get("max_documents", 1024)
        assert (seq.length ** 2).sum() <= limits.get("max_attention", 1024 ** 2)
    if not limits:
        assert got.sequence_id.nunique() <= got.length.sum() / 1024 + 2


@pytest.mark.parametrize("space", [" ", "\n"])
def test_very_long_white_space(spark, space):
    text = "a" + space * 1_000_000 + "b"
    tok = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    ids = np.array([*tok.encode(text, add_special_tokens=False).ids, 0], "<u4")
    got = packing.token_pieces(docs(spark, [text])).collect()
    assert sum(p.length for p in got) == len(ids)
    assert all(p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes()) for p in got)


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = packing.best_fit(np.array([6, 5, 4, 3, 2]), (10, 10, 100))
    assert list(bins) == [0, 1, 0, 1, 1] and list(offsets) == [0, 0, 6, 5, 8]


def test_pieces_equal_the_library(spark):
    rows = mixed()
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    got = {r.doc_id: r for r in piece_encoding.encode_documents(with_clashes(docs(spark, rows))).collect()}
    for i, t in enumerate(rows):
        ids = model.encode(t or "")
        assert got[i].ids == ids, t
        assert got[i].decoded == model.decode(ids)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert packing.pack_documents(none).count() == 0
    assert piece_encoding.encode_documents(none).count() == 0
