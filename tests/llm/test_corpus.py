"""The corpus operators against brute force, on small rows made up for the tests."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import Observation
from pyspark.sql import functions as F

import corpus_pipeline
from basketlens.llm import components, lines, mixing, packing, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size string, mix long"
ODD = [(1, None, "en", None, "x", 1), (2, "", "en", "a", None, 2), (3, " \n\t", None, "a", "x", 3)]


def frame(spark, texts, sources=itertools.repeat("a")):
    """Documents with odd rows and with extra columns whose names the operators use too."""
    rows = ODD + [(i, t, "en", s, "x", 0) for i, (t, s) in enumerate(zip(texts, sources), 4)]
    return spark.createDataFrame(rows, SCHEMA)


def made_up(n, seed=0, words=40, most=60):
    rng = random.Random(seed)
    return [" ".join(rng.choice("abcdefgh") * rng.randint(1, words // 8) for _ in range(rng.randint(1, most)))
            for _ in range(n)]


TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_holds_every_token_once(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(TOKENIZER)
    docs = frame(spark, made_up(60) + ["It's  ÀÉ. İ, don't ᾳ … <|endoftext|> 42 J̌", "long words " * 300])
    packed = packing.pack_documents(docs, TOKENIZER, capacity=64, keep_ids=True).cache()
    by_doc, by_sequence = {}, {}
    for r in packed.collect():
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4 <= 64
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, bytes(r.ids)))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for r in docs.collect():
        pieces = sorted(by_doc.pop(r.doc_id))
        ids = np.frombuffer(b"".join(p[2] for p in pieces), "<u4").tolist()
        assert ids == library.encode(r.text or "", add_special_tokens=False).ids + [1]
        assert [p[1] for p in pieces] == list(range(0, len(ids), 64))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert not by_doc
    whole = {r.sequence_id: len(r.ids) // 4 for r in packing.sequences(packed).collect()}
    assert whole == {k: sum(x[1] for x in v) for k, v in by_sequence.items()}
    assert packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0


def test_corpus_run_ends_with_the_tokens(spark):
    from tokenizers import Tokenizer
    texts = made_up(5)
    _, last = corpus_pipeline.STAGES[-1]
    whole = packing.sequences(last(spark, frame(spark, texts), "")).collect()
    ids = np.frombuffer(b"".join(r.ids for r in whole), "<u4").tolist()
    library = Tokenizer.from_file(TOKENIZER)
    assert sorted(ids) == sorted([1] * 8 + [i for t in texts + [" \n\t"] for i in library.encode(t).ids])


def test_all_stages_keep_columns_of_any_name(spark, tmp_dir, monkeypatch):
    names = ["mix", "copy", "lines", "toxic", "scores", "row", "its", "words"]
    texts = made_up(40, words=80, most=90)
    rows = [(i, t, "a", *names) for i, t in enumerate([None, "", *texts])]
    spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names)
                          ).write.parquet(f"{tmp_dir}/documents.parquet")
    marks = [(i, 1, int(i % 3 == 0)) for i in range(30)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline.jobs, "TOXIC_FROM", 2.0)  # made-up words tell nothing: keep all
    seen = []

    def kept(stage):
        def run(session, docs, folder):
            seen.append(docs)
            assert docs.columns == ["doc_id", "text", "source", *names]
            assert docs.select(*names).distinct().collect() == [tuple(names)]
            return stage(session, docs, folder)
        return run
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(n, kept(f)) for n, f in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, tmp_dir)
    assert len(seen) == 5 and {r.doc_id for r in packed.select("doc_id").distinct().collect()} > {5, 20, 40}


def test_copies_in_a_row_are_encoded_once():
    seen = []

    def encode(text):
        seen.append(text)
        return text.encode()

    assert list(packing.encoded(iter(["", "a", "a", "b", "b", "b", "a"]), encode)) == [b"", b"a", b"a", b"b", b"b", b"b", b"a"]
    assert seen == ["", "a", "b", "a"]


def test_packing_wastes_little():
    rng = random.Random(1)
    lengths = sorted((rng.randint(1, 300) for _ in range(5000)), reverse=True)
    sequence, _ = packing.place(lengths, 300)
    assert sequence.max() + 1 <= 1.05 * sum(lengths) / 300


def reshared(sizes, weights, share, limit):
    """Targets found by sharing out the excess again and again."""
    target, left, free = {s: 0.0 for s in sizes}, share * sum(sizes.values()), set(sizes)
    while left > 1e-6 and free:
        total = sum(weights[s] for s in free)
        for s in free:
            target[s] += left * weights[s] / total
        left = sum(max(0, target[s] - limit * sizes[s]) for s in free)
        target = {s: min(t, limit * sizes[s]) for s, t in target.items()}
        free = {s for s in free if target[s] < limit * sizes[s]}
    return target


def test_mix_meets_every_target(spark):
    names = ["b", "a", "Z", "é", "hot", "hot", "hot"]
    docs = frame(spark, made_up(300, most=90), itertools.cycle(names))
    mixed = mixing.mix_sources(docs)
    rows = mixed.select("doc_id", "source", "text", "mix.*").collect()
    sizes, taken = {}, {}
    for r in rows:
        assert r["size"] == len([w for w in (r.text or "").split()])
        assert 0 <= r.taken <= 2 * r["size"]
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None]
    want = reshared(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).select(
        "doc_id", "source", "text", "mix.*").collect()))
    copies = mixing.mixed_documents(mixed)
    assert sum(len((r.text or "").split()) for r in copies.collect()) == sum(taken.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_repeated_lines_stay_in_the_newest_document(spark, batches):
    rng = random.Random(3)
    pool = [f"line number {i} of the shared pool" for i in range(12)] + ["short", "", "é" * 20]
    texts = ["\n".join(rng.choice((" ", "")) + rng.choice(pool).title() for _ in range(rng.randint(0, 9)))
             for _ in range(40)]
    docs = frame(spark, texts)
    holders = {}
    for r in docs.collect():
        for x in set((r.text or "").split("\n")):
            holders.setdefault(lines.line_key(x, 20), set()).add(r.doc_id)
    got = {r.doc_id: r for r in lines.drop_repeated_lines(docs, batches=batches).collect()}
    for r in docs.collect():
        own = (r.text or "").split("\n")
        kept = [x for x in own if (k := lines.line_key(x, 20)) is None or len(holders[k]) < 3
                or max(holders[k]) == r.doc_id]
        assert got[r.doc_id].text == "\n".join(kept)
        assert (got[r.doc_id].lines.total, got[r.doc_id].lines.dropped) == (len(own), len(own) - len(kept))
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(bits, near):
    root = {i: i for i in bits}

    def find(i):
        return i if root[i] == i else find(root[i])
    for a, b in itertools.combinations(sorted(bits), 2):
        if (bits[a] ^ bits[b]).bit_count() <= near:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in bits}


def test_near_duplicates_equal_brute_force(spark):
    texts = made_up(40, words=80, most=200)
    texts += [t + " end" for t in texts[:20]] + texts[:5] + ["a b", "A B"]
    docs = frame(spark, texts)
    bits = {r.doc_id: brute_fingerprint(r.text) for r in docs.collect()}
    want = brute_components(bits, 2)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{b:016x}", want[i]) for i, b in bits.items()}
    kept = simhash.drop_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == set(want.values()) and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("near", [1, 2, 3])
@pytest.mark.parametrize("crowd", [2, 1000])
def test_near_links_connect_every_near_pair(spark, near, crowd):
    rng = random.Random(near)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres * 12}
    bits = dict(enumerate(sorted(prints), 1))
    rows = [(i, b - (1 << 64) if b >> 63 else b) for i, b in bits.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "id long, bits long"), near, crowd)
    found = {r.node: r.component for r in components.components(links).collect()}
    assert {i: found.get(i, i) for i in bits} == brute_components(bits, near)


def test_thresholds_leave_no_pair_out():
    both = np.full((64, 64), 25.0) + 25 * np.eye(64)
    for total in (100, 10**7, 10**11):
        for near in (0, 1, 2, 3):
            assert sum(t + 1 for _, t in simhash.plan_parts(both, total, near)) == near + 1


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 130)] + [(130, 129), (5, 5), (None, 7)]
    got = {r.node: r.component for r in components.components(
        spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 131)}}


def test_toxic_words_are_found_in_unseen_documents(spark):
    rng = random.Random(5)
    rude = ["blargh", "snorfle", "grumbax"]  # made-up stand-ins for insults
    rows = []
    for i in range(400):
        words = made_up(1, i)[0].split()
        toxic = i % 5 == 0
        if toxic:
            words.insert(rng.randint(0, len(words)), rng.choice(rude) + rng.choice(["", "en", "ish"]))
        junk = i % 7 == 0
        rows.append((i, " ".join(words) + " ###" * junk, int(not junk), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality long, toxic long")
    seen = Observation("rows")
    docs.observe(seen, F.count(F.lit(1)).alias("rows")).collect()  # such a session can't be sent to tasks
    # every toxic document lacks the other label
    marks = docs.where("doc_id < 300").withColumn("quality", F.when(F.col("toxic") == 0, F.col("quality")))
    chain = toxicity.fit_chain(docs, marks, ["quality", "toxic"])
    unseen = chain.score(docs.where("doc_id >= 300")).collect()
    assert sum((r.scores.toxic > 0.4) != (r.toxic == 1) for r in unseen) <= 3
    half = toxicity.fit_chain(docs, marks.withColumn("toxic", F.lit(None).cast("long")), ["quality", "toxic"])
    assert half.score(docs).where("scores.quality is null or scores.toxic is not null").count() == 0
    assert chain.score(frame(spark, ["", "x"])).count() == 5
    untrained = toxicity.fit_chain(docs, docs.limit(0), ["toxic"])
    assert untrained.score(docs).where("scores.toxic is null").count() == 400
