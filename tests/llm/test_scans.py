"""Scans of texts and vectors against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.llm import identifiers, jobs, licenses, merges, neighbours, topk
from basketlens.llm.vectors import usable

from .test_corpus import frame, made_up

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(TOKENIZER)
    odd = ["don't  stop\n\n x y z \x1c\x1d \x85", "a<|endoftext|>b <|endoftext|>", "é漢字🙂 ١٢٣ ½",
           "x" * 3000, "ab" * 2000 + " ", "\t\t  \n", "'re 'LL it's", "hello, world!!!  12345"]
    for r in merges.token_counts(frame(spark, odd + made_up(30)), TOKENIZER).join(
            frame(spark, odd + made_up(30)).select("doc_id", "text"), "doc_id").collect():
        text = r.text or ""
        want = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (want, len(text.encode()), want > 512), text[:40]
    assert merges.token_counts(frame(spark, []).limit(0), TOKENIZER).count() == 0


def brute_spans(text):
    """Personal data by the plain forms, made for this test."""
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    out = []
    for kind, form in forms.items():
        for m in re.finditer(form, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else 0,
                    "card": 13 <= len(digits) <= 19 and total % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_known_identifiers_equal_the_plain_forms(spark, tmp_dir):
    rng = random.Random(2)
    bits = ["a.b@c.de", "x@y", "@", ".", "-", " ", "é🙂", "10.0.0.255", "1.2.3.256.4", "007.1.1.1", "4111 1111 1111 1111",
            "4111-1111-1111-1112", "+1 (222) 555-0100", "+1", "0" * 14, "a@b.c_d@e.f", "5", "\n"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 12))) for _ in range(300)]
    texts += ["a" * 50000, "1" * 50000, "1." * 20000, "a.b@c." * 9000, "+1" + " " * 30000]
    frame(spark, texts).write.parquet(f"{tmp_dir}/documents.parquet")
    got = {r.doc_id: r for r in jobs.personal_data(spark, tmp_dir).collect()}
    for i, text in enumerate(["", "", ""] + texts, 1):
        want = brute_spans(text)
        assert got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest(), (text[:80], got[i].spans[:80], want[:80])
        assert got[i].n_email == want.count("email") and got[i].n_ip == want.count("ip")


def test_context_finds_unseen_identifiers(spark):
    # made-up contacts: some of a known form, one that only its label gives away
    texts = [f"write to me. mail: user{i}@site{i}.example ok" for i in range(6)] + [
        "write to me. Mail: user77(at)site ok", "size: 12345678", "size: 87654321", "mail: nobody"]
    got = {r.doc_id: r for r in identifiers.find_identifiers(frame(spark, texts)).collect()}
    assert [(s.kind, texts[6][s.start:s.end]) for s in got[10].learned] == [(0, "user77(at)site")]
    assert all(not r.learned for i, r in got.items() if i != 10)
    assert identifiers.find_identifiers(frame(spark, []).limit(0)).count() == 0


def test_places_of_many_values_in_one_text(spark):
    """More values than fit one chunk, with known ones among them."""
    words = [f"u{i}@b.co" if i % 7 == 0 else str(1000 + i) for i in range(600)]
    text = "née " + " x ".join(words)
    row = spark.createDataFrame([(text,)], "text string")
    found = row.select(identifiers.located(F.col("text"), identifiers.VALUE).alias("x")).first().x
    assert [text[s.start:s.end] for s in found] == words
    known = row.select(identifiers.known_spans(F.col("text")).alias("k")).select(F.array(*[
        identifiers.overlapping(F.col("k"), F.lit(s.start), F.lit(s.end)) for s in found[:30]])).first()[0]
    assert known == [0 if i % 7 == 0 else None for i in range(30)]


def learned(spark, texts):
    found = {r.doc_id: r.learned for r in identifiers.find_identifiers(frame(spark, texts)).collect()}
    return {(identifiers.KINDS[s.kind], text[s.start:s.end]) for i, text in enumerate(texts, 4) for s in found[i]}


def test_words_around_known_identifiers_find_others(spark):
    # made-up contacts in running text
    names = ["Ann", "Bo", "Cy", "Di", "Ed"]
    texts = [f"{x} said: please call me at +1 (743) 555-382{i} tonight" for i, x in enumerate(names)]
    texts += [f"{x} has left, so write to {x}@site{i}.example instead" for i, x in enumerate(names)]
    texts += [f"{x}! 10.0.0.{i} is my address" for i, x in enumerate(names)]
    texts += ["Flo asks you to call me at 555 0142, or never", "Gus may write to gus77(at)site.", "fe80::1 is my address",
              "they ate 12 apples", "room 555 0199 is free"]
    assert learned(spark, texts) == {("phone", "555 0142"), ("email", "gus77(at)site"), ("ip", "fe80::1")}


def test_labels_of_spaced_numbers_find_others(spark):
    # made-up phone and card numbers
    cards = ["4111 1111 1111 1111", "5555 5555 5555 4444", "4012 8888 8888 1881", "3782 822463 10005"]
    texts = [f"phone: +1 (743) 555-382{i}" for i in range(4)] + [f"card: {x}" for x in cards]
    long = "x7" * 50
    texts += ["Phone: 555 0142.", "card: 4111 1111 1111 1112", f"card: {long}", "size: 555 0142"]
    assert learned(spark, texts) == {("phone", "555 0142"), ("card", "4111 1111 1111 1112"), ("card", long)}


def test_gpl_notices_in_other_words(spark):
    texts = ["Licensed under the GNU General Public License, version 3",
             "you can redistribute it under the terms of the GNU General Public License as published by the FSF",
             "SPDX-License-Identifier: GPL-3.0-or-later", "released under the GNU GPL v2",
             "under the terms of the GNU Lesser General Public License as published by the FSF", "the general public"]
    got = {r.doc_id: r for r in licenses.scan(frame(spark, texts)).collect()}
    assert [got[i].labels for i in range(4, 10)] == ["gpl"] * 4 + [""] * 2
    assert all(r.n_base == 0 for r in got.values())


def longest(places, at=None):
    """The most runs in order, by trying every next one."""
    after = [p for p in places if at is None or (0 < p[0] - at[0] <= 6 and 0 < p[1] - at[1] <= 6)]
    return max((1 + longest(places, p) for p in after), default=0)


def test_repeated_fragments_are_no_notice(spark):
    rng = random.Random(6)
    notice = "this work is licensed under the gnu general public license version"
    pieces = ["this work is licensed", "licensed under the gnu", "gnu general public", "public license version", "the", "and"]
    texts = ["gnu general public gnu general public", notice] + [" ".join(rng.choices(pieces, k=rng.randint(3, 7))) for _ in range(60)]
    got = {r.doc_id: r for r in licenses.scan(frame(spark, texts), {}, {notice: "gpl"}).collect()}
    theirs = notice.split()
    for i, text in enumerate(texts, 4):
        own = text.split()
        places = [(a, b) for a in range(len(own) - 2) for b in range(len(theirs) - 2) if own[a:a + 3] == theirs[b:b + 3]]
        share = longest(places) / (len(theirs) - 2)
        assert got[i].score == pytest.approx(share if share >= 0.7 else 0), text
        assert got[i].labels == ("gpl" if share >= 0.7 else "")
    assert got[4].labels == "" and got[5].score == 1


def test_license_phrases_and_notices(spark):
    rng = random.Random(4)
    pieces = ["Under the MIT License", "apache license, version 2.0", "CC BY-NC", "cc by", "nc", "license", "é", "\n"]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in range(60)]
    notice = ("Redistribution and use in source and binary forms, with or without any modification, are "
              "permitted provided that the following conditions are met")
    got = {r.doc_id: r for r in licenses.scan(frame(spark, texts + [notice])).collect()}
    for i, text in enumerate(texts, 4):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert r.base_labels == ",".join(sorted({x[1] for x in places}))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert got[64].labels == "bsd" and got[64].n_base == 0 and 0.7 <= got[64].score <= 1
    assert got[1].n_words == 0 and got[1].labels == ""
    assert licenses.scan(frame(spark, []).limit(0)).count() == 0


def vectors(spark, seed, scale, n=700):
    rng = np.random.default_rng(seed)
    x = np.floor(rng.normal(size=(n, 6)) * rng.lognormal(0, scale, (n, 1)) * 20)
    x[50:90] = x[50]  # copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(n, None, "x"), (n + 1, [], "x"), (n + 2, [1.0, None], "x"), (n + 3, [float("nan")] * 6, "x"),
           (n + 4, [float("inf")] * 6, "x"), (None, [1.0] * 6, "x"), (n + 5, [3.0, 4.0], "x"), (n + 6, [0.0] * 6, "x")]
    x = np.vstack([x, [3, 4, 0, 0, 0, 0], np.zeros(6)])
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, ids string"), x, [*range(n), n + 5, n + 6]


def brute_best(x, ids, asked, k):
    out = {}
    for i in asked:
        others = [(-float(v @ x[ids.index(i)]), j) for v, j in zip(x, ids) if j != i]
        out[i] = [(j, -s) for s, j in sorted(others)[:k]]
    return out


@pytest.mark.parametrize("scale", [0.0, 1.5])
def test_top_products_are_exact(spark, scale):
    table, x, ids = vectors(spark, 1, scale)
    rows = usable(table, "vec_id", "embedding")
    got = {}
    for r in topk.top_products(rows.where("id % 7 = 0"), rows, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == brute_best(x, ids, [i for i in ids if i % 7 == 0], 5)
    assert topk.top_products(rows, rows.limit(0)).count() == topk.top_products(rows.limit(0), rows).count() == 0


def test_near_vectors_are_exact_unless_relaxed(spark):
    table, x, ids = vectors(spark, 2, 0.5)
    rows = usable(table, "vec_id", "embedding")
    want = brute_best(x[:-1], ids[:-1], [i for i in ids[:-1] if i % 7 == 0], 10)
    for relax, least in ((1.0, 1.0), (neighbours.RELAX, 0.9)):
        got = {}
        for r in neighbours.near_vectors(rows.where("id % 7 = 0"), rows, 10, relax).collect():
            got.setdefault(r.query_id, []).append(r.score)
        hits = [sum(s >= want[i][-1][1] for s in got[i]) / 10 for i in want]
        assert np.mean(hits) >= least
    assert neighbours.near_vectors(rows, rows.limit(0)).count() == 0
