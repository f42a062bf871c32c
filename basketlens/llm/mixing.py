"""Mix the documents of many sources so that each contributes its share of the words.

Sources get weights, and targets in proportion to them; a target stops at ``limit`` times
the source's size and the excess is shared out again. Within a source the documents stand
in the order of a hash of their content. Running totals of their sizes along that order
say where the budget ends: whole passes over the source first, then a last one up to the
exact word. Everything is built-in column functions.

A source of n documents is cut into about sqrt(n) equal ranges of the hash, so that no
sort and no running total ever holds more than about sqrt(n) rows of it, even if one
source holds most of the corpus.

Null and empty texts have no words. A null source is a source of its own, after all
others. Repeated rows are documents like any other. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
MIX = "size long, source_size long, target double, taken long, passes long, rest long"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   share: float = 1.5, limit: float = 2.0) -> DataFrame:
    """Each source's ``target`` in words, from one row per source with its ``source_size``.

    Weights repeat along the sources' code point order, nulls last. The targets add up to
    ``share`` times all sizes. Taking the sources by how soon they reach their limit, the
    words left for the others, per unit of weight, rise until the last one that is full
    and fall after it; the highest such level is what every source gets per unit of weight.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((number - 1) % len(weights) + 1))
    most = F.col("source_size") * F.lit(float(limit))
    ranked = sources.withColumns({"number": number, "weight": weight, "most": most})
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "number")
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    full = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("level").over(Window.partitionBy())
    return ranked.withColumn("level", (total - full) / left).withColumn(
        "target", F.least("most", F.greatest(F.col("weight") * level, F.lit(0.0)))).drop(
        "weight", "most", "level")


def mix_sources(docs: DataFrame, size: Column | None = None, **targets) -> DataFrame:
    """``docs`` with a struct ``mix``: the document's ``size`` and its source's
    ``source_size`` and ``target``, the words ``taken`` of it, repeats counted, and how
    they are made up: whole ``passes`` over it and ``rest`` words of one more.

    ``size`` is the size to count by, words unless told otherwise. Needs the columns
    ``doc_id``, ``source`` and ``text``, or ``size`` instead of ``text``; a column ``mix``
    is replaced. Options go to :func:`source_targets`.
    """
    columns = [c for c in docs.columns if c.lower() != "mix"]
    order = [F.col("doc_id")] + [F.col("text")] * ("text" in columns)
    rows = docs.select(F.struct(*columns).alias("row"), "source", "doc_id",
                       (word_count(F.col("text")) if size is None else size).alias("size"),
                       F.xxhash64(*order).alias("key"))
    sources = saved(source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                   F.count("*").alias("documents")), **targets))
    known = sources.withColumnRenamed("source", "name")
    part = F.floor((F.col("key") / F.lit(2.0 ** 64) + 0.5) * F.ceil(F.sqrt("documents")))
    placed = rows.join(known, F.col("source").eqNullSafe(F.col("name"))).withColumn("part", part)

    parts = placed.groupBy("number", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("number", "part", F.coalesce(
        F.sum("part_size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("number", "part").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    end = F.col("before") + F.col("within")
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))
                   ).otherwise(0)
    left = F.col("budget") - F.col("whole") * F.col("source_size")
    once_more = (F.col("left") > 0) & (F.col("end") <= F.col("left"))
    rest = F.when(once_more, 0).otherwise(
        F.greatest(F.col("left") - F.col("end") + F.col("size"), F.lit(0)))
    mixed = (placed.withColumn("within", F.sum("size").over(within)).join(parts, ["number", "part"])
             .withColumns({"end": end, "budget": budget}).withColumn("whole", whole)
             .withColumn("left", left)
             .withColumns({"passes": F.col("whole") + once_more.cast("long"), "rest": rest})
             .withColumn("taken", F.col("passes") * F.col("size") + F.col("rest")))
    fields = [F.col(f.split()[0]).cast(f.split()[1]).alias(f.split()[0]) for f in MIX.split(", ")]
    return mixed.select("row.*", F.struct(*fields).alias("mix"))


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The mix as documents: each as often as it was taken, the one at the cut with only
    the words up to it."""
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    columns = [c for c in mixed.columns if c != "mix"]
    copies = F.col("mix.passes") + (F.col("mix.rest") > 0).cast("long")
    partly = F.col("copy") > F.col("mix.passes")
    return mixed.where(copies > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), copies))).withColumn(
        "text", F.when(partly, F.array_join(F.slice(words, 1, F.col("mix.rest").cast("int")), ""))
        .otherwise(F.col("text"))).select(*columns)
