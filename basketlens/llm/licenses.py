"""Find license notices in documents by diagonal voting.

All runs of three words of a text are joined, by a code, with those of the license
templates. The code is made of the numbers that the words have among the templates' words,
so equal codes mean equal runs; a run with any other word is in no template and has none. A match at word ``i`` of the text and word ``j`` of a template votes for the
diagonal ``i - j``, the place where the template would start. A diagonal with the votes of
all runs of a template is an exact copy. Diagonals next to each other hold copies with
words put in or left out; they are merged to spans. A span with votes for enough of its
template's runs is then verified: only runs that stand in the template's order, with few
words between, count, and if they are still enough, the document gets the template's label.

A word is a run of letters A-Z, digits and characters beyond ASCII; A-Z count as lower
case. Null and empty texts have no words. Repeated rows get equal results; rows that share
a doc_id but not the text are told apart. Extra columns are ignored. An empty table gives
no rows.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .staging import saved

RUN = 3
SHIFT = 3
ENOUGH = 0.7
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # in UTF-8, after lower-casing A-Z
# phrases that name a license, counted wherever they stand word for word
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# notices that may be worded a little differently
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "licensed under the apache license version 2.0 you may not use this file except in compliance "
    "with the license": "apache-2",
    "this work is licensed under the gnu general public license version": "gpl",
    # all longer GPL notices hold one of these; whole, they would also match the Lesser GPL's
    "gnu general public license": "gpl",
    "the gnu gpl": "gpl",
    "licensed under the gpl": "gpl",
    "spdx license identifier gpl": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
}


def word_numbers(templates) -> dict[bytes, int]:
    """The templates' distinct words, numbered from 1."""
    return {word: i for i, word in enumerate(sorted({w for t in templates for w in WORD.findall(t.encode().lower())}), 1)}


def coded_runs(text: str | None, numbers: dict[bytes, int]) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of words, and place and code of every run whose words all have numbers.
    Words are numbered as they are found, so a long text needs eight bytes for each."""
    found = map(re.Match.group, WORD.finditer((text or "").encode().lower()))
    words = np.fromiter(map(numbers.get, found, repeat(0)), dtype=np.int64)
    parts = [words[i:len(words) - RUN + 1 + i] for i in range(RUN)] if len(words) >= RUN else [words[:0]] * RUN
    places = np.flatnonzero(np.all(parts, axis=0))
    code = np.zeros(len(places), dtype=np.int64)
    for part in parts:
        code = code * (len(numbers) + 1) + part[places]
    return len(words), places, code


def template_runs(spark, phrases: dict[str, str], notices: dict[str, str], numbers: dict[bytes, int]) -> DataFrame:
    """The templates' runs with their places: as many rows as the templates have words."""
    rows = []
    for exact, texts in ((True, phrases), (False, notices)):
        for text, label in texts.items():
            _, places, codes = coded_runs(text, numbers)
            rows += [(text, label, exact, len(codes), j, code) for j, code in zip(places.tolist(), codes.tolist())]
    return spark.createDataFrame(rows, "template string, label string, exact boolean, runs int, j long, code long")


def known_runs(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: ``doc_id``, ``content`` (the text's hash), ``n_words`` and its coded ``runs``."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_words long, i array<long>, code array<long>")
    def coded(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([coded_runs(x, numbers) for x in texts], columns=["n_words", "i", "code"])

    return docs.select("doc_id", F.xxhash64("text").alias("content"), coded("text").alias("found")).select(
        "doc_id", "content", "found.n_words", F.arrays_zip("found.i", "found.code").alias("runs"))


def in_order(places: list[tuple[int, int]]) -> tuple[int, int]:
    """The most runs that stand one after the other both in the text and in the template, with at
    most ``SHIFT`` words put in, left out or changed between two; and where they begin."""
    recent: list[tuple[int, int, int, int]] = []
    best = 0, 0
    for i, j in sorted(places):
        recent = [x for x in recent if i - x[0] <= RUN + SHIFT]
        before = [(runs, first) for a, b, runs, first in recent if a < i and 0 < j - b <= RUN + SHIFT]
        runs, first = max(before, default=(0, i))
        recent.append((i, j, runs + 1, first))
        best = max(best, (runs + 1, first), key=lambda x: x[0])
    return best


def spans(known: DataFrame, templates: DataFrame) -> DataFrame:
    """One row per span: ``doc_id``, ``content``, ``label``, ``exact``, ``first`` word and the
    ``share`` of the template's runs that it holds. Phrases count only where they are
    ``exact``; templates have at least three words."""
    @F.pandas_udf("runs long, first long")
    def chain(text_places: pd.Series, template_places: pd.Series) -> pd.DataFrame:
        found = [in_order(list(zip(i.tolist(), j.tolist()))) for i, j in zip(text_places, template_places)]
        return pd.DataFrame(found, columns=["runs", "first"])

    own = ("doc_id", "content")
    runs = known.select(*own, F.explode("runs").alias("run")).select(*own, "run.i", "run.code")
    hits = runs.join(F.broadcast(templates), "code")  # the templates are a few hundred words
    diagonals = hits.groupBy(*own, "template", "label", "exact", "runs",
                             (F.col("i") - F.col("j")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.collect_list(F.struct("i", "j")).alias("places"))  # a place votes once
    copies = diagonals.where("exact and votes = runs").select(
        *own, "label", "exact", F.col("diagonal").alias("first"), F.lit(1.0).alias("share"))
    order = Window.partitionBy(*own, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT, F.lit(True))
    merged = diagonals.where("not exact").withColumn("starts", apart.cast("int")).withColumn(
        "span", F.sum("starts").over(order)).groupBy(*own, "template", "label", "exact", "runs", "span").agg(
        F.flatten(F.collect_list("places")).alias("places"))
    voted = merged.where(F.size(F.array_distinct("places.j")) >= ENOUGH * F.col("runs"))
    alike = voted.withColumn("chain", chain("places.i", "places.j")).withColumn(
        "share", F.col("chain.runs") / F.col("runs")).where(F.col("share") >= ENOUGH)
    return copies.unionByName(alike.select(*own, "label", "exact", F.col("chain.first").alias("first"), "share"))


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, the number of exact phrases (``n_base``)
    with the ``first_word`` and ``last_word`` where one starts, their labels, all ``labels``,
    and as ``score`` the largest share of a template found."""
    def joined(labels: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.coalesce(labels, F.array().cast("array<string>"))))

    numbers = word_numbers([*phrases, *notices])
    known = saved(known_runs(docs, numbers))
    exact = F.col("exact")
    found = spans(known, template_runs(docs.sparkSession, phrases, notices, numbers)).groupBy("doc_id", "content").agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("first"))).alias("first_word"),
        F.max(F.when(exact, F.col("first"))).alias("last_word"),
        F.collect_set(F.when(exact, F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"), F.max("share").alias("score")).select(
        F.col("doc_id").alias("id"), F.col("content").alias("its"), "n_base", "first_word", "last_word",
        "base_labels", "labels", "score")
    return known.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("content") == F.col("its")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        joined(F.col("base_labels")).alias("base_labels"), joined(F.col("labels")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
