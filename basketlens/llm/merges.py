"""Count the tokens of whole texts by byte-pair merging, without making identifiers.

A piece of text starts as its bytes. A heap holds its adjacent pairs by the rank of their
merge, and a linked list its symbols; the pair with the lowest rank is merged, first the
leftmost, until no pair can be. What is left is the number of bytes less the number of
merges. Each worker process remembers the counts of the pieces it met lately.

Null and empty texts have no tokens. Repeated rows are counted alike, other columns are
ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .tokens import LETTERS

MAX_REMEMBERED = 400_000
MAX_PIECE = 64
# a byte-level tokenizer's pieces: endings after an apostrophe, words, numbers and signs with
# the space before them, and white space
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                       r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


class MergeCounter(dict):
    """Token counts of pieces under the merges of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(rules["model"]["merges"])}
        special = [regex.escape(x["content"]) for x in rules["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.older: dict[str, int] = {}

    def __missing__(self, piece: str) -> int:
        count = self.older.get(piece) or self.merged(piece)
        if len(piece) <= MAX_PIECE:
            if len(self) >= MAX_REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[piece] = count
        return count

    def merged(self, piece: str) -> int:
        """Initial symbols less merges."""
        ranks = self.ranks
        symbols = list(piece.encode().decode("latin-1").translate(LETTERS))
        count = end = len(symbols)
        following, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (rank := ranks.get(pair)) is not None]
        heapify(heap)
        while heap:
            _, i, pair = heappop(heap)
            j = following[i]
            if j == end or symbols[i] != pair[0] or symbols[j] != pair[1]:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = pair[0] + pair[1], ""
            following[i] = after = following[j]
            count -= 1
            if after < end:
                before[after] = i
                new = symbols[i], symbols[after]
                if new in ranks:
                    heappush(heap, (ranks[new], i, new))
            if (first := before[i]) >= 0:
                new = symbols[first], symbols[i]
                if new in ranks:
                    heappush(heap, (ranks[new], first, new))
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's own string in it is one token."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, PIECES.findall(x))) for x in parts)


_COUNTERS: dict[str, MergeCounter] = {}


def counter(path: str) -> MergeCounter:
    """The worker process's counter for a tokenizer file, kept from task to task."""
    if path not in _COUNTERS:
        _COUNTERS[path] = MergeCounter(path)
    return _COUNTERS[path]


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and whether these are ``over_limit``.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        count = counter(tokenizer).count
        return pd.Series([count(x or "") for x in texts], dtype="int64")

    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       tokens("text").alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
