"""Turn the documents of a data folder into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``, with what the stage before it left of the
documents, and returns a DataFrame; ``run`` writes each result as Parquet in the folder
that all executors share and reads it again for the next stage, so a lost executor never
reaches back beyond one stage. All stages but the last keep the columns of the documents,
whatever their names, and values other than ``text`` and ``n_chars``.

Documents without text or source go through all stages; empty ones are near-duplicates of
each other, so one stays. Of equal rows, too, one stays. Mixing may then repeat a document.
An empty table gives no sequences.

``spark-submit corpus_pipeline.py FOLDER OUTPUT`` runs them all and saves the sequences,
piece by piece with the token identifiers; ``packing.sequences`` joins the pieces.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import jobs, lines, mixing, packing, simhash
from basketlens.session import delete_folder, scratch_path
from basketlens.sources.tables import read_table


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """Only the columns that a stage needs, beside the whole row, which no name can clash with."""
    return docs.select(F.struct(*docs.columns).alias("row"), *needed)


def _with_new_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows with their ``text`` as a stage left it, and ``n_chars`` in line with it."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic."""
    scored = jobs.score_toxicity(jobs.fit_toxicity(spark, sf_dir), _packed(docs, "text"))
    return scored.where(~F.col("toxic")).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that newer documents repeat."""
    return _with_new_text(lines.drop_repeated_lines(_packed(docs, "doc_id", "text")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the sources' weights, repeated where a source is short."""
    mixed = mixing.mix_sources(_packed(docs, "doc_id", "source", "text"))
    return _with_new_text(mixing.mixed_documents(mixed), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents, with their tokens and their places in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_path("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:  # the stage before has been read for the last time
            delete_folder(spark, f"{folder}/{number - 1}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
