"""Near-duplicate documents by SimHash, searched with the general pigeonhole principle.

A document's fingerprint has 64 bits, each set if it is set in over half of the hashes of
the document's word shingles. Documents are linked if their fingerprints differ in at most
``max_distance`` bits, and linked documents form components.

Only distinct fingerprints are compared. Their bits are dealt to parts, correlated bits to
the same part, and each part gets its own threshold so that two near fingerprints must
agree in some part within its threshold. Dynamic programming picks the thresholds with the
fewest expected probes and candidates, estimated from the bit counts of all fingerprints.
Candidates that share a probe are verified on all 64 bits.

Fingerprints that crowd together in one part are not paired up: each names the
fingerprints one step away from it, and those that name the same one hang together. That
links the same documents with work in proportion to their number.

Null, empty and blank texts have the fingerprint zero. Repeated rows are documents like
any other. Documents without a doc_id get the component of the others, or null. An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..session import ship_package
from .components import components
from .staging import saved

BITS = 64
BLOCK = 1 << 16
CROWD = 500


def fingerprint(text: str | None, width: int = 3, seed: int = 42) -> int:
    """SimHash of the text's ``width``-word shingles; A-Z count as lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < width else list(
        map(b" ".join, zip(*(words[i:] for i in range(width)))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(shingles))
    ones = sum(bits_of(hashes[i:i + BLOCK]).sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), BLOCK))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def bits_of(values: np.ndarray) -> np.ndarray:
    """One row of 64 bits for each value, lowest bit first."""
    return np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little")


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed number."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, width) for x in texts], dtype="uint64").astype("int64")

    return docs.select("doc_id", of("text").alias("bits"))


def together(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bits i and j set, for all i and j."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            rows = bits_of(batch.column(0).to_numpy()).astype(np.float32)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS)), pa.array(total.ravel().astype(np.int64))],
            ["cell", "n"])

    out = np.zeros(BITS * BITS)
    for cell, n in prints.select("bits").mapInArrow(count, "cell long, n long").groupBy(
            "cell").sum("n").collect():  # 64 x 64 rows
        out[cell] = n
    return out.reshape(BITS, BITS)


def correlated_parts(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Deal the bits to ``parts`` parts of nearly equal size, each bit to the part whose bits
    it is most correlated with. ``both`` is from :func:`together`."""
    p = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    alike = np.abs(both / max(total, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(alike, 0)
    free, out = set(range(BITS)), []
    for i in range(parts):
        size = BITS // parts + (i < BITS % parts)
        part = [max(sorted(free), key=lambda b: alike[b, sorted(free)].sum())]
        free.discard(part[0])
        while len(part) < size:
            part.append(max(sorted(free), key=lambda b: alike[b, part].sum()))
            free.discard(part[-1])
        out.append(sorted(part))
    return out


def expected_cost(agree: np.ndarray, total: int, threshold: int) -> float:
    """Probes, and candidates among ``total`` fingerprints, of a part whose bits agree with the
    given probabilities, at ``threshold``; nothing below zero, where the part isn't probed."""
    if threshold < 0:
        return 0.0
    differ = np.zeros(threshold + 1)
    differ[0] = 1.0
    for p in agree:
        differ[1:] = differ[1:] * p + differ[:-1] * (1 - p)
        differ[0] *= p
    probes = sum(len(list(combinations(range(len(agree)), k))) for k in range(threshold + 1))
    return total * probes + total * total / 2 * differ.sum()


def plan_parts(both: np.ndarray, total: int, max_distance: int) -> list[tuple[list[int], int]]:
    """The parts to probe, each with its threshold, at the least expected cost.

    If the thresholds plus one add up to ``max_distance`` plus one over all parts, no near
    pair can exceed all of them. For each number of parts, ``best[s]`` is the cheapest way
    to have the parts so far add up to ``s``.
    """
    p = np.diag(both) / max(total, 1)
    agree = p * p + (1 - p) * (1 - p)
    plans = []
    for parts in range(1, max_distance + 3):
        best = {0: (0.0, [])}
        for part in correlated_parts(both, total, parts):
            costs = [expected_cost(agree[part], total, t) for t in range(-1, max_distance + 1)]
            best = {s: min(((best[s - add][0] + costs[add], best[s - add][1] + [(part, add - 1)])
                            for add in range(s + 1) if s - add in best), key=lambda x: x[0])
                    for s in range(max_distance + 2)}
        plans.append(best[max_distance + 1])
    return [(part, t) for part, t in min(plans, key=lambda x: x[0])[1] if t >= 0]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(value: Column, bits: list[int], most: int) -> Column:
    """``value`` with each choice of up to ``most`` of the bits turned over."""
    masks = [_signed(sum(1 << b for b in chosen))
             for k in range(most + 1) for chosen in combinations(bits, k)]
    return F.transform(F.array(*map(F.lit, masks)), lambda mask: value.bitwiseXOR(mask))


def _tagged(tag: str, number: int, name: str, values: Column) -> Column:
    return F.transform(values, lambda x: F.struct(F.lit(number).alias(tag), x.alias(name)))


def near_links(prints: DataFrame, max_distance: int = 2, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` between the ids of near fingerprints: enough to connect all that are
    within ``max_distance`` (at most 3) bits. ``prints`` has an ``id`` for each distinct ``bits``.

    Where over ``crowd`` fingerprints share a part's bits, they are linked by their common
    neighbours instead of pair by pair.
    """
    if max_distance > 3:
        raise ValueError("max_distance is at most 3")
    found = prints.select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).limit(0)
    exact, probe = [], []
    for i, (part, threshold) in enumerate(plan_parts(together(prints), prints.count(), max_distance)):
        own = F.col("bits").bitwiseAND(_signed(sum(1 << b for b in part)))
        exact.append(F.struct(F.lit(i).alias("part"), own.alias("key")))
        probe.append(_tagged("part", i, "key", _flips(own, part, threshold)))
    stored = prints.select("id", "bits", F.explode(F.array(*exact)).alias("at")).select(
        "id", "bits", "at.*")
    crowded = saved(stored.groupBy("part", "key").count().where(F.col("count") > crowd).drop("count"))
    probes = prints.select(F.col("id").alias("other"), F.col("bits").alias("its"),
                           F.explode(F.concat(*probe)).alias("at")).select("other", "its", "at.*")
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("its"))) <= max_distance
    few = stored.join(crowded, ["part", "key"], "left_anti")
    pairs = few.alias("x").join(probes.alias("y"), (F.col("x.part") == F.col("y.part")) & (
        F.col("x.key") == F.col("y.key")) & (F.col("other") < F.col("id")) & near).select("id", "other")

    # fingerprints within 2k bits of each other have a common neighbour within k of both; for odd
    # distances, once one bit is left out
    crowd_ids = probes.join(crowded, ["part", "key"], "left_semi").select("other", "its").distinct()
    left_out = [-1] if max_distance % 2 == 0 else list(range(BITS))
    named = F.concat(*[_tagged("without", b, "bits", _flips(
        F.col("its").bitwiseAND(_signed((1 << BITS) - 1 - (1 << b if b >= 0 else 0))),
        [x for x in range(BITS) if x != b], max_distance // 2)) for b in left_out])
    groups = crowd_ids.select("other", F.explode(named).alias("at")).groupBy("at").agg(
        F.collect_set("other").alias("ids")).where(F.size("ids") > 1)  # few differ in so few bits
    common = groups.select(F.array_min("ids").alias("id"), F.explode("ids").alias("other"))
    return found.union(pairs).union(common.where("id <> other"))


def near_duplicates(docs: DataFrame, width: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, its ``fingerprint`` (16 hex digits) and its ``component_id``, the smallest
    doc_id that it is linked to."""
    prints = saved(fingerprints(docs, width))
    classes = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("id")).where("id is not null"))
    roots = components(near_links(classes, max_distance))
    joined = classes.join(roots, F.col("id") == F.col("node"), "left").select(
        F.col("bits").alias("of"), F.coalesce("component", "id").alias("component_id"))
    return prints.join(saved(joined), F.col("bits") == F.col("of"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest doc_id; of
    rows that share a doc_id, all stay or go together. Documents without one stay."""
    gone = near_duplicates(docs.select("doc_id", "text"), width, max_distance).where(
        F.col("component_id") != F.col("doc_id")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
