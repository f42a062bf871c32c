"""Repeatable pseudo-random draws derived from hashes of row values.

A draw depends only on a seed, a purpose tag and the row's key, never on row
order or partitioning, so a job gives the same result on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(*cols: Column) -> Column:
    """SHA-256 of the columns' values, each with its length, so that no text can pass for two
    fields and null differs from any text."""
    texts = [c.cast("string") for c in cols]
    parts = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def uniform(seed: int, tag: str, *key: Column) -> Column:
    """A uniform draw in [0, 1) from md5 of seed, tag and the key columns."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag),
                               *[F.coalesce(k.cast("string"), F.lit("∅")) for k in key]))
    # First 13 hex digits = 52 random bits, exactly representable in a double.
    bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")
    return bits.cast("double") / F.lit(float(1 << 52))


def sample_order(seed: int, key: Column) -> Column:
    """Sort key that ranks rows in a seeded random order, for exact-size samples."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
