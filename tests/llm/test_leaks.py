"""Benchmark passages in documents against a plain search, on texts made up for the tests."""

import random
import re

import pytest

from basketlens.llm import leaks

from .test_corpus import frame

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(text, items, size):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        theirs = words(item)
        length = min(size, len(theirs))
        for i in range(len(theirs) - length + 1 if theirs else 0):
            for at in range(len(own) - length + 1):
                if own[at:at + length] == theirs[i:i + length]:
                    hit.update(range(at, at + length))
                    names |= {str(name)} - {"None"}
    return len(own), sorted(hit), sorted(names)


def made_up(rng, most):
    return "".join(rng.choice(["the ", "The, ", "cat ", "É ", "é-", "7 ", "sat\n", "🙂"]) for _ in range(rng.randint(0, most)))


@pytest.mark.parametrize("slice_bytes", [leaks.SLICE_BYTES, 300])
def test_leaks_equal_a_plain_search(spark, slice_bytes):
    rng = random.Random(1)
    items = [(i, made_up(rng, 30)) for i in range(40)] + [(7, "one more text for an id"), (None, "an item without an id"),
                                                          (50, None), (51, ""), (52, "sat sat")]
    texts = [made_up(rng, 80) for _ in range(60)] + ["AN item, without an ID!", "x " * 40000 + "one more text for an id"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = frame(spark, texts)
    got = {r.doc_id: r.leaks for r in leaks.find_leaks(docs, benchmark, 5, slice_bytes).collect()}
    for r in docs.collect():
        count, hit, names = brute(r.text, items, 5) if len(r.text or "") < 9999 else (40006, list(range(40000, 40006)), ["7"])
        found = got[r.doc_id]
        runs = zip(found.bounds[::2], found.bounds[1::2])
        assert (found.words, found.hit, found["items"]) == (count, len(hit), names)
        assert [i for first, end in runs for i in range(first, end)] == hit


def test_leaked_passages_and_documents_go(spark):
    item = "Which of the seven ships left the harbour before the storm came in"
    texts = [f"Say: ‘é’ {item}! The end, and a few more words that are clean and stay here for good.", item.upper(), "clean"]
    docs = frame(spark, texts)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = leaks.remove_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    got = {r.doc_id: r.text for r in kept.collect()}
    assert got == {1: None, 2: "", 3: " \n\t", 4: texts[0].replace(item, ""), 6: "clean"}
    assert leaks.remove_leaks(docs, benchmark.limit(0)).count() == 6
    assert leaks.find_leaks(docs.limit(0), benchmark).count() == 0
