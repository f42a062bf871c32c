"""The corpus jobs over the tables of a data folder, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (identifiers, leaks, licenses, lines, merges, mixing, neighbours, packing, simhash, topk,
               toxicity, whitening)
from .vectors import finite, usable

TOXIC_LABELS = ["quality", "toxic"]
TOXIC_FROM = 0.4


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens, one row per piece."""
    docs = read_table(spark, root, "documents")
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of sources at their target weights."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    mixed = mixing.mix_sources(docs, F.col("words"))
    return mixed.select("doc_id", "mix.*").drop("passes", "rest")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What dropping lines that stand in many documents leaves of each document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select(
        "doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"))


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and component of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def score_toxicity(chain: toxicity.ToxicityChain, docs: DataFrame) -> DataFrame:
    """``docs`` with ``scores`` and whether the document is ``toxic``."""
    scored = chain.score(docs)
    return scored.withColumn("toxic", F.coalesce(F.col("scores.toxic") >= TOXIC_FROM, F.lit(False)))


def fit_toxicity(spark: SparkSession, root: str) -> toxicity.ToxicityChain:
    """The classifier chain learned from the labelled documents of the data folder."""
    return toxicity.fit_chain(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                              TOXIC_LABELS)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic, and the decision."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return score_toxicity(fit_toxicity(spark, root), docs).select(
        "doc_id", "toxic", F.col("scores.toxic").alias("toxic_probability"),
        F.col("scores.quality").alias("quality_probability"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return merges.token_counts(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector, exactly, on components in 256ths."""
    rows = usable(read_table(spark, root, "embeddings"), "vec_id", "embedding").withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    found = topk.top_products(rows.where("id % 50 = 0"), rows, k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """About the twenty nearest vectors of every twentieth vector."""
    rows = usable(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return neighbours.near_vectors(rows.where("id % 20 = 0"), rows, k=20)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and in which."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = leaks.find_leaks(docs, read_table(spark, root, "benchmark"), window=10)
    return found.select("doc_id", F.col("leaks.words").alias("n_words"), F.col("leaks.hit").alias("n_hit"),
                        F.size("leaks.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
                        (F.col("leaks.hit") > 0).alias("contaminated"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the eight leading components of all, with components in 1024ths from 100,000."""
    rows = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(finite(F.col("vector"))).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * 1024).cast("double") + 100000))
    fitted = whitening.fit_whitening(rows, components=8)
    total = F.array(*[F.lit(int(x)) for x in fitted.total]).cast("array<long>")
    apart = F.zip_with(whitening.filled(F.col("vector"), len(fitted.total)).cast("array<long>"), total,
                       lambda x, s: x * fitted.count - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda whole, x: F.try_add(whole, F.try_multiply(x, x)))
    return whitening.whitened_components(rows.withColumn("deviation", deviation), fitted).select(
        "vec_id", "component", F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(fitted.identity_error).alias("identity_error"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return licenses.scan(read_table(spark, root, "documents").select("doc_id", "text"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and where."""
    found = identifiers.find_identifiers(read_table(spark, root, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("known", _of_kind(i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(identifiers.KINDS)]
    return found.select("doc_id", *counts,
                        F.sha2(identifiers.described(F.col("known")), 256).alias("base_sha256"),
                        identifiers.described(F.concat("known", "learned")).alias("spans"))


def _of_kind(number: int):
    return lambda span: span["kind"] == number
