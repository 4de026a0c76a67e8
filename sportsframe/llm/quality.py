"""Quality classifier trained on weak labels.

Simple checks of a text vote on whether it is well-formed prose.  How far each
check can be trusted is estimated from how the checks agree over the whole
corpus, by expectation maximisation; that turns each document's votes into a
probability.  These probabilities, not the votes, train a linear model on
hashed word shapes, which then scores every document.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sportsframe.llm.common import read_table, stage, text_or_empty

SAMPLE_DOCUMENTS = 10_000
HASHED_FEATURES = 4_096
EM_ROUNDS = 100


def votes(text: Column) -> dict[str, Column]:
    """1 for good, 0 for bad, 2 for no opinion, per check."""
    words = F.split(F.trim(text), r"\s+")
    lines = F.filter(F.split(text, r"\n+"), lambda x: F.trim(x) != "")
    n_words, n_chars = F.size(words), F.greatest(F.length(text), F.lit(1))

    def share_without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")) / n_chars

    def vote(good: Column, enough: Column) -> Column:
        return F.when(~enough, 2).when(good, 1).otherwise(0)

    some = n_words >= 5
    return {
        "letters": vote(share_without(r"\P{L}+") >= 0.7, F.length(text) > 0),
        "capitals": vote(share_without(r"\P{Lu}+") <= 0.15, some),
        "symbols": vote(share_without(r"[\p{L}\p{N}\s.,;:!?'\"()-]+") <= 0.03, F.length(text) > 0),
        # Even a long text of natural words has more different ones than this.
        "variety": vote(F.size(F.array_distinct(words)) >= 2 * F.sqrt(n_words), n_words >= 20),
        "lines": vote(F.size(F.array_distinct(lines)) >= 0.7 * F.size(lines), F.size(lines) >= 3),
        "sentences": vote(F.size(F.filter(lines, lambda x: x.rlike(r"[.!?]\W*$"))) >= 0.5 * F.size(lines), some),
    }


def label_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = EM_ROUNDS) -> np.ndarray:
    """Probability of good for each vote pattern.

    ``patterns`` has a row per combination of votes (0, 1 or 2) and ``counts``
    how many documents gave it.  Each check's chance of each vote among good
    and among bad documents is estimated together with the share of good ones.
    """
    cast = [(patterns == v).sum(axis=1) for v in (0, 1)]
    good = (cast[1] + 1) / (cast[0] + cast[1] + 2)
    for _ in range(rounds):
        total = np.stack([(1 - good) * counts, good * counts])
        log = np.log(total.sum(axis=1) + 1)[:, None] + np.zeros(len(patterns))
        for check in patterns.T:
            per_vote = np.stack([total[:, check == v].sum(axis=1) for v in range(3)], axis=1) + 1
            log += np.log(per_vote / per_vote.sum(axis=1, keepdims=True))[:, check]
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
    return good


def weak_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``good``, the probability its votes give, of every row.

    At most 3^6 vote patterns and their counts reach the driver.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    checks = votes(F.col("text"))
    # One digit per check makes the pattern a number.
    code = sum((c * 3 ** i for i, c in enumerate(checks.values())), F.lit(0))
    rows = stage(rows.select("doc_id", code.cast("int").alias("pattern")), "quality-votes")
    seen = rows.groupBy("pattern").count().toPandas()
    digits = seen["pattern"].to_numpy()[:, None] // 3 ** np.arange(len(checks)) % 3
    good = label_posteriors(digits.astype(int), seen["count"].to_numpy(float))
    table = docs.sparkSession.createDataFrame(
        [(int(p), float(g)) for p, g in zip(seen["pattern"], good)], "pattern int, good double")
    return rows.join(F.broadcast(table), "pattern").select("doc_id", "good")


def _shapes(text: Column) -> Column:
    """Words with letters and digits replaced by their kind and runs shortened: ``Ab``, ``A!!``, ``|``."""
    for pattern, kind in ((r"\p{Lu}+", "A"), (r"[\p{L}&&[^A]]+", "b"), (r"\p{N}+", "9")):
        text = F.regexp_replace(text, pattern, kind)
    return F.split(F.trim(text), r"\s+")


def fit_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                sample_documents: int = SAMPLE_DOCUMENTS) -> PipelineModel | None:
    """Linear model on hashed pairs of word shapes; None for a table without rows.

    Checks vote on every document; the model is fitted on about
    ``sample_documents`` of them, drawn by a hash of the id.
    """
    labels = weak_labels(docs, id_col, text_col)
    n = labels.count()
    if not n:
        return None
    drawn = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1 << 20)) < int(min(1, sample_documents / n) * (1 << 20))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), _shapes(text_or_empty(text_col)).alias("shapes"))
    train = rows.where(drawn).join(labels.where(drawn).dropDuplicates(["doc_id"]), "doc_id")
    # A probability is two weighted examples, one of each class.
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
                              F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight"))))
    train = stage(train.select("shapes", sides.alias("s")).select("shapes", "s.*").where("weight > 0.001"),
                  "quality-examples")
    return Pipeline(stages=[
        NGram(n=2, inputCol="shapes", outputCol="pairs"),
        HashingTF(numFeatures=HASHED_FEATURES, inputCol="pairs", outputCol="counts"),
        Normalizer(p=1, inputCol="counts", outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=40),
    ]).fit(train)


def score_quality(docs: DataFrame, model: PipelineModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``keep`` (0.5 or more) of every row.

    Null texts count as empty.  Texts without words are never kept; their
    score is 0.  Repeated rows are scored alike; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), _shapes(text_or_empty(text_col)).alias("shapes"))
    good = vector_to_array("probability")[1]
    score = F.when(F.array_join("shapes", "") == "", 0.0).otherwise(good)
    return model.transform(rows).select("doc_id", score.alias("score")).withColumn("keep", F.col("score") >= 0.5)


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a model trained on its own corpus."""
    docs = read_table(spark, root, "documents")
    model = fit_quality(docs)
    if model is None:
        return spark.createDataFrame([], "doc_id long, score double, keep boolean")
    return score_quality(docs, model)
