"""Small made-up tables for the corpus operators."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs(spark, texts, start=0, langs=None):
    """A documents table of the given texts with consecutive ids."""
    rows = [(start + i, t, langs[i] if langs else None, None, None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def with_clashes(df):
    """The table with more columns, named like ones the operators make."""
    from pyspark.sql import functions as F

    return df.withColumns({c: F.lit(1) for c in (
        "recipe", "group_size", "kept", "bits", "blob", "row_no", "length", "ids", "score", "word", "node")})
