"""The corpus pipeline on made-up documents; the credential is invented."""

import corpus_pipeline
from tests.llm.helpers import DOCS, docs as table_of


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    words = " ".join(f"word{i}" for i in range(300))
    rows = [(1, words), (2, words), (3, words + " end"), (4, "password = hunter22 and more words"),
            (5, None), (6, "123 456"), (7, "x")]
    root = str(tmp_path / "root")
    table = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCS)
    table.write.parquet(f"{root}/documents.parquet")
    docs, left = table, []
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, root)
        assert docs.columns == table.columns
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 3, 4, 7], [2, 3, 4, 7], [2, 4, 7], [2, 4, 7]]
    assert {r.text for r in docs.collect() if r.doc_id == 4} == {"[secret] and more words"}
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == {2, 4, 7}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_language_stage_drops_only_texts_without_letters(spark, tmp_path):
    # Made-up texts: the last four are as likely in any of the three languages, or have no letter.
    texts = ["taxi hotel", "taxi hotel", "taxi hotel", "taxi", "hotel", "12 !?", None]
    for langs in (["de", "en", "fr", None, None, None, None], [None] * 7):
        kept = corpus_pipeline.keep_known_languages(spark, table_of(spark, texts, langs=langs), str(tmp_path))
        assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4]


def test_language_stage_tells_rows_with_one_id_apart(spark, tmp_path):
    table = table_of(spark, ["the cat", "a dog"]).union(table_of(spark, ["", None]))
    kept = corpus_pipeline.keep_known_languages(spark, table, str(tmp_path))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(0, "the cat"), (1, "a dog")]
