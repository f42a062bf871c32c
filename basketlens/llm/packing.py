"""Pack documents into fixed-length token sequences by the sum-of-squares rule.

Each document becomes its token identifiers and an end mark. Only documents longer than
a sequence are cut, into full pieces and a shorter last one. The pieces are dealt at
random to shards of about ``shard_pieces``; within a shard, longest first, each piece goes
where the squared counts of open sequences per residual gap become smallest. That keeps
sequences of every gap at hand for the pieces to come, so few places stay empty, and a
shard's work and memory are bounded whatever the size of the corpus.

Null and empty texts are a lone end mark. Repeated rows are packed as often as they stand.
An empty table gives no sequences. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .staging import saved
from .tokens import encoder

SHARD_PIECES = 8192


def encoded(texts: Iterator[str], encode: Callable[[str], bytes]) -> Iterator[bytes]:
    """Each text's identifiers. A mix lists the copies of a document one after the other, so a
    text equal to the one before it is not encoded again."""
    last = ids = None
    for text in texts:
        if text != last:
            last, ids = text, encode(text)
        yield ids


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                 keep_ids: bool = False) -> DataFrame:
    """The documents' pieces of at most ``capacity`` tokens: ``doc_id``, ``piece`` (from 0),
    ``start`` (tokens before it), ``length``, ``ids_crc32`` and, if asked for, the ``ids``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()
    width = 4 * capacity
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            texts = (text.as_py() or "" for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded(texts, encode)):
                ids = ids + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t, _ in zip(columns, types, names)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, schema + ", ids binary" * keep_ids)


def place(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each length, placed in the order given.

    ``open_at[g]`` counts the open sequences with ``g`` places left. Moving one from gap
    ``h`` to gap ``g = h - length`` changes the sum of squares by ``2 (open_at[g] -
    open_at[h] + 1)``; full sequences don't count, and a new one comes from nowhere.
    """
    open_at = np.zeros(capacity + 1)
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    count = 0
    for i, length in enumerate(lengths):
        before, after = open_at[length:], open_at[:capacity + 1 - length]
        change = np.where(before > 0, after - before + 1, np.inf)
        change[0] -= 0.5
        change[-1] = open_at[capacity - length] + 0.5 if length < capacity else 0
        gap = int(np.argmin(change))
        if gap + length == capacity:
            sequence[i], count = count, count + 1
        else:
            sequence[i] = members[gap + length].pop()
            open_at[gap + length] -= 1
        offset[i] = capacity - gap - length
        if gap:
            members[gap].append(sequence[i])
            open_at[gap] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 4096,
                shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there."""
    ship_package(pieces.sparkSession)
    pieces = saved(pieces)
    shards = max(1, round(pieces.count() / shard_pieces))
    schema = ", ".join(f"{n} {t}" for n, t in pieces.dtypes)

    def pack(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("doc_id", "ascending"),
                               ("piece", "ascending")])
        sequence, offset = place(shard.column("length").to_pylist(), capacity)
        first = key[0].as_py() << 32
        return (shard.drop_columns("shard").append_column("sequence_id", pa.array(first + sequence))
                .append_column("offset", pa.array(offset)))

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                   keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its place in the packed sequences."""
    return pack_pieces(token_pieces(docs, tokenizer, capacity, end_id, keep_ids), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and ``ids``, the identifiers of its
    pieces in order, four little-endian bytes each. Needs pieces packed with their ids."""
    return packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces")).select(
        "sequence_id", F.aggregate("pieces", F.lit(b""),
                                   lambda whole, x: F.concat(whole, x["ids"])).alias("ids"))
