"""Repair the structure of conversations at the lowest cost.

A sound conversation has at most one opening system turn, and then pairs of a user's and an
assistant's turn; it may also be empty. Turns are kept (K), get another role (R), are deleted
(D), or new ones without text are inserted (I). Blank and repeated turns have to go.

The cheapest repair is a lightest derivation. An item says that the turns from some place on
can be repaired, after a turn of some role. Each edit is a deduction that leads from an item
to one further ahead. An agenda holds the deductions that are open, and its lightest is
final. For that, no deduction may weigh less than what it rests on. A kept turn costs nothing
and its letter may come before those that follow, so cost and letters alone would break this
rule; between them counts how many turns an item covers. Two deductions of one item differ
in their first letter, so that letter decides between equal costs.

Turns are ordered by ``turn`` (nulls first), then by role and text. A null role or text
counts as one space. Repeated rows are repeated turns. Other columns are ignored. A task reads
a conversation turn by turn and remembers some bytes of each, but no texts; the agenda only
holds ``BLOCK`` turns at a time, the last ones first, and goes on from the items final there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .staging import saved

ROLES = {"u": "user", "a": "assistant"}
KEPT_AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}   # by the role's first letter; "" is the start
GIVEN_AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}   # what a new or changed turn has to be
SOUND_ENDS = ("", "a")
SOUND_PAIRS = ("su", "ua", "au")
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK = 1024
BATCH = 1000
Turn = tuple[str, str]              # the role's first letter, and the fault: "blank", "duplicate", "truncated" or ""
Ends = dict[str, tuple[int, str]]   # by the role before: cost and edits of all that follows


def lightest(turns: list[Turn], ends: Ends, goals: Iterable[str]) -> Ends:
    """The cheapest repairs of ``turns`` after a turn of each role in ``goals``, going on with
    ``ends``; of equally cheap ones that whose letters come first."""
    final: dict[tuple[int, str], tuple] = {}
    agenda = [(cost, 0, "", role, None) for role, (cost, _) in ends.items()]
    heapify(agenda)
    open_goals = {(len(turns), role) for role in goals}
    while open_goals:
        cost, covered, letter, role, rest = heappop(agenda)
        item = covered, role
        if item in final:
            continue
        final[item] = cost, letter, rest
        open_goals.discard(item)
        before = [r for r, given in GIVEN_AFTER.items() if given == role]
        for r in before:
            heappush(agenda, (cost + INSERT, covered, "I", r, item))
        if covered == len(turns):
            continue
        initial, fault = turns[-1 - covered]
        heappush(agenda, (cost + DELETE, covered + 1, "D", role, item))
        if fault in ("blank", "duplicate"):
            continue
        kept = cost + TRUNCATED * (fault == "truncated")
        for r in before:
            heappush(agenda, (kept + REROLE, covered + 1, "R", r, item))
        if initial and initial == role:
            for r, allowed in KEPT_AFTER.items():
                if initial in allowed:
                    heappush(agenda, (kept, covered + 1, "K", r, item))

    def edits(item: tuple[int, str]) -> str:
        letters = []
        while final[item][2] is not None:
            letters.append(final[item][1])
            item = final[item][2]
        return "".join(letters) + ends[item[1]][1]

    return {role: (final[len(turns), role][0], edits((len(turns), role))) for role in goals}


def cheapest(turns: list[Turn]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a whole conversation."""
    ends = {role: (0, "") for role in SOUND_ENDS}
    for at in reversed(range(0, len(turns) or 1, BLOCK)):
        ends = lightest(turns[at:at + BLOCK], ends, KEPT_AFTER if at else [""])
    return ends[""]


def examined(turns: Iterable[tuple]) -> list[tuple]:
    """The report on a conversation from its turns in order: their number, the role's first
    letter, the fault and a hash of role and text."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    kinds, seen, illegal, distinct = [], set(), 0, 0
    before = first = last = None
    for turn, initial, fault, said in turns:
        if fault != "blank" and said in seen:
            fault = "duplicate"
        seen.add(said)
        faults[fault] += 1
        kinds.append((initial, fault))
        illegal += before is not None and before + initial not in SOUND_PAIRS
        before = initial
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
    gaps = last - first + 1 - distinct if distinct else 0
    return [(gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *cheapest(kinds))]


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batches_of(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows in batches; as few at a time as Python lists can hold at ease."""
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield batch()
            held = []
    if held:
        yield batch()


def in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in one task each, turn by turn."""
    return turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.asc_nulls_first("turn"), "role", "text")


def spoken(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))


def by_conversation(make: Callable[[Iterator[tuple]], Iterable[tuple]], schema: pa.Schema) -> Callable:
    """A function for ``mapInArrow`` that gives ``make`` the rows of one conversation after the
    other, without their id, and puts the id before the rows that it makes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[tuple]:
            for conv_id, rows in groupby(rows_of(batches), lambda row: row[0]):
                for new in make(row[1:] for row in rows):
                    yield conv_id, *new
        yield from batches_of(made(), schema)
    return run


def find_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the ``cost`` and the letters (``audit``) of
    its cheapest repair. ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``."""
    ship_package(turns.sparkSession)
    text = F.col("text")
    fault = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
             .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated").otherwise(""))
    said = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([(name, pa.int64()) for name in names] + [("audit", pa.string())])
    return in_order(spoken(turns)).select(
        "conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"),
        F.unhex(said).alias("said")).mapInArrow(
        by_conversation(examined, schema), " long, ".join(names) + " long, audit string")


def mended(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``place``, ``role`` and ``text`` of the repaired turns. The first row has the edits."""
    edits, before, place = iter(next(rows)[0]), "", 0
    for _, role, text in chain(rows, [(None, None, None)]):
        for edit in edits:
            if edit != "D":
                new = role if edit == "K" else ROLES[GIVEN_AFTER[before]]
                yield place, new, "" if edit == "I" else text
                before, place = new[0], place + 1
            if edit != "I":
                break


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (from 0), ``role`` and
    ``text``, those of a conversation together and in order. ``repairs`` has their ``audit``."""
    edits = repairs.select("conv_id", "audit")
    rows = edits.unionByName(spoken(turns), allowMissingColumns=True).withColumn("later", F.col("audit").isNull())
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return in_order(rows, "later").select("conv_id", "audit", "role", "text").mapInArrow(
        by_conversation(mended, schema), "conv_id long, place long, role string, text string")


def digest(rows: Iterator[tuple]) -> list[tuple]:
    """The SHA-256 of the conversation's turns as lines of ``role:text``."""
    whole = hashlib.sha256()
    for place, role, text in rows:
        whole.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
    return [(whole.hexdigest(),)]


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`find_repairs` with the ``repaired_sha256`` of what they lead to, for each distinct
    ``conv_id`` of ``conversations``. One without turns is sound and empty."""
    found = saved(find_repairs(turns))
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    digests = repaired_turns(turns, found).mapInArrow(
        by_conversation(digest, schema), "conv_id long, repaired_sha256 string")
    every = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    known = F.col("id").eqNullSafe(F.col("conv_id"))
    out = every.join(found, known, "left").drop("conv_id").join(digests, known, "left")
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return out.select(F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c)
                                                      for c in [*found.columns[1:], "repaired_sha256"]])
