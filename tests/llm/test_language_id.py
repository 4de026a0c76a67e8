"""Language identification: the forward pass against brute force, and held-out accuracy."""

import numpy as np

from sportsframe.llm import language_id
from sportsframe.llm.common import tokenizer_file
from tests.llm.helpers import DOCS, docs, with_clashes


def test_forward_sums_all_segmentations():
    pieces = language_id.Pieces(tokenizer_file("piece_bpe_32k.model"))
    probs = np.random.default_rng(1).random((len(pieces.texts) + 1, 2)) * 0.1
    number = {t: i for i, t in enumerate(pieces.texts)}

    def total(text):
        if not text:
            return np.ones(2)
        out = probs[-1] * total(text[1:])
        for n in range(1, len(text) + 1):
            if text[:n] in number:
                out = out + probs[number[text[:n]]] * total(text[n:])
        return out

    words = ["the", "größe", "x", "ça", "ж日", "heighten"]
    lattice = pieces.lattice(words)
    assert np.allclose(lattice.word_probs(probs), [total(" " + w) for w in words])
    # Each word uses pieces that together cover its characters and the start mark.
    uses = lattice.expected(probs, np.ones((len(words), 2)))
    sizes = np.array([*map(len, pieces.texts), 1])
    assert np.allclose(sizes @ uses, sum(len(w) + 1 for w in words))


def test_held_out_languages_are_recognised(spark, sf01):
    table = spark.read.parquet(f"{sf01}/documents.parquet")
    langs, probs = language_id.fit_languages(table.where(~language_id.held_out()))
    rest = table.where(language_id.held_out())
    got = {r.doc_id: r.lang_pred for r in language_id.predict_languages(with_clashes(rest), langs, probs).collect()}
    right = [got[r.doc_id] == r.lang for r in rest.collect()]
    assert len(right) > 100 and np.mean(right) > 0.97


def test_odd_texts_and_empty_tables(spark):
    labelled = docs(spark, ["the cat and the dog", "le chat et le chien", "x", None], langs=["en", "fr", None, "en"])
    langs, probs = language_id.fit_languages(labelled)
    assert langs == ["en", "fr"]
    odd = docs(spark, [None, "", "123 !?", "the dog", "chien " * 9000, "a" * 5000, "日本"])
    got = {r.doc_id: r for r in language_id.predict_languages(odd, langs, probs).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "fr"]
    assert all(0 <= r.score <= 1 for r in got.values())
    none = spark.createDataFrame([], DOCS)
    nothing, probs = language_id.fit_languages(none)
    assert nothing == []
    assert {r.lang_pred for r in language_id.predict_languages(odd, nothing, probs).collect()} == {"und"}
    assert language_id.predict_languages(none, langs, probs).count() == 0


def test_labels_that_differ_in_case_and_number_signs(spark):
    labelled = docs(spark, ["the cat and the dog", "le chat et le chien"], langs=["en", "EN"])
    langs, probs = language_id.fit_languages(labelled)
    assert langs == ["EN", "en"]
    got = language_id.predict_languages(docs(spark, ["½ ²", "le chien", "the dog"]), langs, probs).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {0: "und", 1: "EN", 2: "en"}


def test_rare_language_is_learned_from_a_bounded_sample(spark):
    texts = ["the cat and the dog"] * 3000 + ["le chat et le chien"] * 3
    labelled = docs(spark, texts, langs=["en"] * 3000 + ["fr"] * 3)
    langs, probs = language_id.fit_languages(labelled, sample_documents=30)
    assert langs == ["en", "fr"]
    got = language_id.predict_languages(docs(spark, ["le chien", "the dog"]), langs, probs).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {0: "fr", 1: "en"}
