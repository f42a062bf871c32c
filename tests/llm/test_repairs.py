"""Repairs of conversations against all possible ones, on turns made up for the tests."""

import hashlib
import random
import re

import pytest

from basketlens.llm import repairs

FORM = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, audit string, place string"


def every_repair(turns, budget):
    """All edits within a budget, as (cost, letters, roles)."""
    out = []

    def go(at, cost, letters, roles, inserted):
        if cost > budget or not re.fullmatch("s?(ua)*u?", roles):
            return
        if at == len(turns) and FORM.fullmatch(roles):
            out.append((cost, letters, roles))
        for role in "ua":
            go(at, cost + 3, letters + "I", roles + role, inserted)
        if at < len(turns):
            initial, fault = turns[at]
            go(at + 1, cost + 4, letters + "D", roles, inserted)
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                go(at + 1, cost + extra, letters + "K", roles + initial, inserted)
                for role in "ua":
                    go(at + 1, cost + extra + 3, letters + "R", roles + role, inserted)
    go(0, 0, "", "", 0)
    return out


@pytest.mark.parametrize("block", [1, 2, repairs.BLOCK])
def test_cheapest_repairs_equal_all_possible_ones(monkeypatch, block):
    monkeypatch.setattr(repairs, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(250):
        turns = [(rng.choice("uuaas x"), rng.choice(["", "", "", "truncated", "blank", "duplicate"]))
                 for _ in range(rng.randint(0, 6))]
        cost, letters = repairs.cheapest(turns)
        assert (cost, letters) == min(every_repair(turns, cost))[:2], turns


def plain_report(rows):
    """The report on turns in order, step by step."""
    seen, faults, kinds = [], {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}, []
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen else
                 "truncated" if bare[-1] not in ".!?" else "")
        seen.append((role, text))
        faults[fault] += 1
        kinds.append((role[:1], fault))
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(kinds, kinds[1:]))
    cost, letters = repairs.cheapest(kinds)
    repaired, at = [], 0
    for letter in letters:
        due = "assistant" if repaired and repaired[-1][0] == "u" else "user"
        if letter in "KR":
            repaired.append(f"{rows[at][1] if letter == 'K' else due}:{rows[at][2]}")
        elif letter == "I":
            repaired.append(f"{due}:")
        at += letter != "I"
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults["blank"], faults["duplicate"],
            faults["truncated"], illegal, cost, letters, hashlib.sha256("\n".join(repaired).encode()).hexdigest())


def test_reports_and_repaired_turns(spark):
    rng = random.Random(9)
    rows = [(rng.randint(0, 40), rng.choice([None, *range(9)]), rng.choice([None, "user", "assistant", "system", "", "User"]),
             rng.choice([None, "", " \t", "Hello.", "Why? \n", "cut of", "é!", "long " * 5000 + "."]), "x", "y") for _ in range(300)]
    rows += [(99, i, ("user", "assistant")[i % 2], f"{i}.", "x", "y") for i in range(3000)]
    rows += [(100, None, "user", None, "x", "y"), (None, 1, "user", "No id.", "x", "y")]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in [*range(45), 99, 100, 100, None]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repairs.repair_report(turns, ids).collect()}
    assert set(got) == {*range(45), 99, 100, None}
    for conv_id, report in got.items():
        own = sorted([(t, r if r is not None else " ", x if x is not None else " ") for i, t, r, x, _, _ in rows if i == conv_id],
                     key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
        assert report == plain_report(own), own
    assert repairs.repair_report(turns.limit(0), ids.limit(0)).count() == 0
