"""Toxic documents by a chain of linear classifiers.

Labels are predicted one after the other, and each model also sees the probabilities that
the models before it gave. For training these come from models that have not seen the
document (out of fold), so that a later model learns how far an earlier one can be trusted
on new text.

A document's features are the words it holds and the beginnings of its words, since a
stem shows itself in many endings. The vocabulary, those features that go most with one
of the labels, and the models are learned from at most ``max_labelled`` labelled
documents, chosen by a hash of their id; every document is scored, over its whole text.

Null and empty texts have no words and are scored by the models' intercepts. A row that
lacks one label still trains the models of its others; one without any trains nothing. The
probabilities are null for a label that no row has, and for those after it. Repeated rows are scored alike. An empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .staging import saved

FOLDS = 3
MAX_LABELLED = 20_000
MAX_WORDS = 4_000
BEGINNINGS = (3, 4, 5)
PARTITIONS = 4  # few enough that each step of a fit is one stage, without a tree of sums


def _beginnings(words: Column, length: int) -> Column:
    return F.transform(F.filter(words, lambda x: F.length(x) > length),
                       lambda x: F.concat(F.substring(x, 1, length), F.lit("*")))


def _with_words(docs: DataFrame, *extra) -> DataFrame:
    """The ``extra`` columns and the distinct ``words`` and beginnings of words of the text."""
    text = F.lower(F.coalesce("text", F.lit("")))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)))
    return docs.select(*extra, words.alias("words")).withColumn("words", F.array_distinct(
        F.concat("words", *[_beginnings(F.col("words"), n) for n in BEGINNINGS])))


def _telling_words(sample: DataFrame, labels: int, most: int, min_docs: int) -> list[str]:
    """The words whose documents differ most from the others in a label, by the chi-squared
    statistic; at most ``most``, an equal number for each label."""
    names = [f"y{i}" for i in range(labels)]
    sums = [f(y).alias(name + y) for y in names for f, name in ((F.count, "n_"), (F.sum, ""))]
    total = sample.agg(*sums).first()
    words = saved(sample.select(*names, F.explode("words").alias("word")).groupBy("word").agg(*sums).where(
        F.greatest(*[f"n_{y}" for y in names], F.lit(0)) >= min_docs))
    chosen: dict[str, None] = {}
    for y in names:
        rows = total[f"n_{y}"]  # a missing label says nothing about it
        expected = F.col(f"n_{y}") * ((total[y] or 0.0) + 0.5) / (rows + 1)
        telling = F.try_divide((F.coalesce(y, F.lit(0.0)) - expected) ** 2, expected * (rows + 1 - F.col(f"n_{y}")))
        best = words.orderBy(telling.desc_nulls_last(), "word").limit(most // labels)
        chosen.update(dict.fromkeys(r["word"] for r in best.select("word").collect()))
    return list(chosen)


@dataclass
class ToxicityChain:
    """A vocabulary and one model for each label, in the order they are predicted."""

    labels: list[str]
    vocabulary: CountVectorizerModel | None
    models: list[LogisticRegressionModel]

    def score(self, docs: DataFrame, into: str = "scores") -> DataFrame:
        """``docs`` with a struct ``into``: each label's probability."""
        row = F.struct(*[c for c in docs.columns if c.lower() != into]).alias("row")
        if self.vocabulary is None:
            scored = docs.select(row)
            probabilities = [F.lit(None).cast("double").alias(x) for x in self.labels]
        else:
            scored = self.vocabulary.transform(_with_words(docs, row)).drop("words")
            for i, model in enumerate(self.models):
                scored = _predict(model, _features(scored, i), i)
            probabilities = [(F.col(f"p{i}") if i < len(self.models) else F.lit(None).cast("double")).alias(x)
                             for i, x in enumerate(self.labels)]
        return scored.select("row.*", F.struct(*probabilities).alias(into))


def _features(df: DataFrame, earlier: int) -> DataFrame:
    inputs = ["present"] + [f"p{i}" for i in range(earlier)]
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(df)


def _predict(model: LogisticRegressionModel, df: DataFrame, number: int) -> DataFrame:
    scored = model.transform(df).withColumn(f"p{number}", vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "probability", "prediction")


def _fit_all(regression: LogisticRegression, samples: list[DataFrame]) -> list[LogisticRegressionModel]:
    """One model for each sample, fitted side by side, as a fit is a row of short jobs.

    A fitted model keeps a summary with the session in it, which tasks can't be sent; the
    same model saved and loaded has none."""
    spark = samples[0].sparkSession

    def fit(sample: DataFrame) -> LogisticRegressionModel:
        path = scratch_path(spark, "classifier")
        regression.fit(sample).save(path)
        return LogisticRegressionModel.load(path)

    with ThreadPool(len(samples)) as pool:
        return pool.map(inheritable_thread_target(spark)(fit), samples)


def fit_chain(docs: DataFrame, marks: DataFrame, labels: list[str], folds: int = FOLDS,
              max_labelled: int = MAX_LABELLED, max_words: int = MAX_WORDS, min_docs: int = 3,
              penalty: float = 0.0001) -> ToxicityChain:
    """Fit a chain on documents with ``doc_id`` and ``text``, and their ``marks``: ``doc_id`` and
    a 0/1 column for each label. The chosen marks go to the documents, so no text is shuffled
    that is not learned from."""
    known = (marks.select("doc_id", *labels).dropna("all", subset=labels).dropDuplicates()
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    key = F.xxhash64(F.col("doc_id"), F.lit("labelled"))
    chosen = known.select("doc_id").distinct().orderBy(key, "doc_id").limit(max_labelled)
    chosen_marks = known.join(F.broadcast(chosen), "doc_id", "left_semi")  # max_labelled ids at most
    sample = saved(_with_words(
        docs.select("doc_id", "text").join(F.broadcast(chosen_marks), "doc_id"),
        F.pmod(key, F.lit(folds)).alias("fold"),
        *[F.col(x).cast("double").alias(f"y{i}") for i, x in enumerate(labels)])
        .repartition(PARTITIONS))
    words = _telling_words(sample, len(labels), max_words, min_docs)
    if not words:
        return ToxicityChain(labels, None, [])
    vocabulary = CountVectorizerModel.from_vocabulary(words, "words", "present").setBinary(True)
    train, models = vocabulary.transform(sample).drop("words").cache(), []
    for i in range(len(labels)):
        regression = LogisticRegression(labelCol=f"y{i}", regParam=penalty, maxIter=40,
                                        standardization=False, family="binomial")
        with_features = _features(train, i).cache()
        chained = i + 1 < len(labels)
        marked = with_features.where(F.col(f"y{i}").isNotNull())
        present = [r["fold"] for r in marked.select("fold").distinct().collect()]
        if not present:
            break
        held_out = range(folds) if chained and len(present) > 1 else []
        full, *partial = _fit_all(regression, [marked] + [marked.where(F.col("fold") != fold) for fold in held_out])
        models.append(full)
        if chained:
            unseen = [_predict(model, with_features.where(F.col("fold") == fold), i)
                      for fold, model in zip(held_out, partial)] or [_predict(full, with_features, i)]
            following = unseen[0]
            for part in unseen[1:]:
                following = following.unionByName(part)
            following = saved(following).coalesce(PARTITIONS).cache()
            train.unpersist()
            train = following
        with_features.unpersist()
    train.unpersist()
    return ToxicityChain(labels, vocabulary, models)
