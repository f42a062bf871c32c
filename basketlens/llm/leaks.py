"""Find and remove benchmark passages in training documents.

Each benchmark item is cut into windows of consecutive words. The windows go to all tasks
as a hash set, and every text is scanned with a window that moves word by word: a rolling
hash says where one of the set may stand, and the words themselves are then compared. All
words inside such a place are leaked. A document that has leaked for the most part is
dropped; of the others, only the leaked passages are cut out.

At most ``SLICE_BYTES`` of benchmark text are held by a task at a time. A larger benchmark
is dealt into slices, and the documents are scanned with one after the other.

A word is a run of letters A-Z, digits and characters beyond ASCII; A-Z count as lower case.
An item with fewer words than a window is one window; one without words leaks nothing, nor
does a null. Of items without an id the words count, but nothing names them. Null and empty
texts have no words. Repeated rows get equal results. Empty tables give no leaks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import chain, cycle, repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .licenses import WORD
from .staging import saved

WINDOW = 10
SLICE_BYTES = 4 << 20
DROP_FROM = 0.5
LEAKS = "words long, hit long, bounds array<int>, items array<string>"
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # any large odd number


def rolling(numbers: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive numbers."""
    code = np.zeros(max(0, len(numbers) - length + 1), np.uint64)
    for i in range(length):
        code = code * FACTOR + numbers[i:i + len(code)].astype(np.uint64)
    return code


class Windows:
    """The windows of benchmark items, by the numbers of their words."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], size: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.names: dict[bytes, set[str]] = {}
        codes: dict[int, list[np.ndarray]] = {}
        for name, text in items:
            found = (self.numbers.setdefault(w, len(self.numbers) + 1)
                     for w in WORD.findall((text or "").encode().lower()))
            words = np.fromiter(found, np.int32)
            length = min(size, len(words))
            if length:
                codes.setdefault(length, []).append(rolling(words, length))
                for at in range(len(words) - length + 1):
                    self.names.setdefault(words[at:at + length].tobytes(), set()).update({name} - {None})
        self.codes = {length: np.unique(np.concatenate(parts)) for length, parts in codes.items()}

    def scan(self, text: str | None, bounds: Iterable[int] = ()) -> tuple[int, list[int], set[str]]:
        """The number of words, the bounds of the leaked runs of words (first, end, first, end
        and so on; those in ``bounds`` too), and the items that they come from."""
        found = map(re.Match.group, WORD.finditer((text or "").encode().lower()))
        words = np.fromiter(map(self.numbers.get, found, repeat(0)), np.int32)
        unknown = np.append(0, np.cumsum(words == 0))
        depth, names = np.zeros(len(words) + 1, np.int64), set()
        for length, codes in self.codes.items():
            if length > len(words):
                continue
            places = np.flatnonzero(unknown[length:] == unknown[:-length])
            if not len(places):
                continue
            code = rolling(words, length)[places]
            near = codes[np.minimum(np.searchsorted(codes, code), len(codes) - 1)]
            for at in places[near == code].tolist():
                items = self.names.get(words[at:at + length].tobytes())
                if items is not None:
                    names |= items
                    depth[at] += 1
                    depth[at + length] -= 1
        for at, step in zip(bounds, cycle((1, -1))):
            depth[at] += step
        inside = np.cumsum(depth) > 0
        return len(words), np.flatnonzero(np.diff(inside, prepend=False)).tolist(), names


def slices(benchmark: DataFrame, most: int = SLICE_BYTES) -> list[DataFrame]:
    """The benchmark, dealt by a hash into parts of about ``most`` bytes of text."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // most)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    return [benchmark.where(part == i) for i in range(count)]


def scanner(windows: Broadcast[Windows]) -> Callable[..., Column]:
    """A column function that scans texts, given the leaks that earlier slices have found."""
    @F.pandas_udf(LEAKS)
    def scanned(texts: pd.Series, bounds: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for text, earlier, known in zip(texts, bounds, items):
            words, runs, names = windows.value.scan(text, () if earlier is None else earlier)
            rows.append((words, sum(runs[1::2]) - sum(runs[::2]), runs,
                         sorted(names.union(() if known is None else known))))
        return pd.DataFrame(rows, columns=["words", "hit", "bounds", "items"])

    return scanned


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
               slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with a struct ``leaks``: the number of ``words`` and of leaked ones (``hit``), the
    ``bounds`` of the leaked runs of words, and the ``items`` they come from, sorted. The
    benchmark has ``item_id`` and ``text``. A column ``leaks`` is replaced."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("leaks").withColumn("leaks", F.lit(None).cast(f"struct<{LEAKS}>"))
    parts = slices(benchmark.select(F.col("item_id").cast("string"), "text"), slice_bytes)
    for number, part in enumerate(parts or [benchmark.limit(0).select("item_id", "text")]):
        held = spark.sparkContext.broadcast(Windows(part.collect(), window))  # about slice_bytes of text
        if number:
            docs = saved(docs)  # so that no task holds two slices
        docs = docs.withColumn("leaks", scanner(held)("text", "leaks.bounds", "leaks.items"))
    return docs


def cut(text: str, bounds: Iterable[int]) -> str:
    """The text without the runs of words between the bounds."""
    raw = text.encode()
    places = np.fromiter(chain.from_iterable(map(re.Match.span, WORD.finditer(raw.lower()))), np.int64)
    bounds, kept, at = list(bounds), [], 0
    for first, end in zip(bounds[::2], bounds[1::2]):
        kept.append(raw[at:places[2 * first]])
        at = places[2 * end - 1]
    return b"".join([*kept, raw[at:]]).decode()


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                 drop_from: float = DROP_FROM) -> DataFrame:
    """``docs`` without the documents of which at least the share ``drop_from`` has leaked, and
    without the leaked passages of the others."""
    @F.pandas_udf("string")
    def rest(texts: pd.Series, bounds: pd.Series) -> pd.Series:
        return pd.Series([cut(text, runs) for text, runs in zip(texts, bounds)], dtype=object)

    row = F.struct(*docs.columns).alias("row")
    found = find_leaks(docs.select(row, "text"), benchmark, window)
    leaked = F.col("leaks.hit") > 0
    kept = found.where(~leaked | (F.col("leaks.hit") < drop_from * F.col("leaks.words")))
    # texts without leaks are not sent to Python a second time
    clean = kept.where(~leaked).select("row.*")
    mended = kept.where(leaked).withColumn("text", rest("text", "leaks.bounds"))
    return clean.unionByName(mended.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c)
                                             for c in docs.columns]))
