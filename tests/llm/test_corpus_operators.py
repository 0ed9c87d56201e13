"""Operators on whole tables, against brute force over small rows."""

import math
import os
import zlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from facturalake.llm import components, epsilon_join, ngram_join, pfair_mix, simhash, token_orc

WORDS = [f"w{i}" for i in range(400)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.id: r.component for r in components.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 130)}


def sets_of(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_document_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = [list(rng.choice(WORDS, 120)) for _ in range(6)]
    docs = []
    for i in range(150):
        words = list(base[i % 6])
        for k in rng.integers(0, 120, i % 7):
            words[k] = "new"
        docs.append(" ".join(words))
    docs += [docs[0]] * 20 + [None, "", " \n", "one two", "ONE two", "one", " ".join(WORDS * 20)]
    sets = [sets_of(d) for d in docs]
    label = list(range(len(docs)))
    for _ in range(20):
        label = [min([label[i]] + [label[j] for j, t in enumerate(sets) if s and t and 100 * len(s & t) >= 80 * len(s | t)]) for i, s in enumerate(sets)]
    rows = spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string").withColumn("set_id", F.lit("x"))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_documents(rows).collect()}
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert ngram_join.link_documents(rows.limit(0)).count() == 0


def test_near_copies_with_missing_and_repeated_ids(spark):
    one, two, three = (" ".join(WORDS[i : i + 100]) for i in (0, 100, 200))
    rows = [(None, one), (7, one + " new"), (3, two), (3, three), (None, three + " new"), (None, "alone"), (9, two + " new"), (3, two)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id bigint, text string, source string")
    found = sorted(((r.doc_id, r.component_id) for r in ngram_join.link_documents(docs).collect()), key=str)
    assert found == sorted([(None, 7), (7, 7), (3, 3), (3, 3), (None, 3), (None, None), (9, 3), (3, 3)], key=str)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    wanted = sorted([(7, one + " new"), (3, two), (3, three), (None, "alone")], key=str)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == wanted
    assert sorted(((r.doc_id, r.text) for r in corpus_pipeline.mix_sources(spark, kept, "").collect()), key=str) == wanted


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 10))
    vectors = (centres[rng.integers(0, 12, 300)] + rng.normal(size=(300, 10)) * 0.25).tolist()
    odd = [None, [0.0] * 10, [float("nan")] * 10, [1.0] * 9 + [None], [1.0], vectors[0], vectors[0]]
    unit = np.array([v if v and len(v) == 10 and None not in v and np.isfinite(v).all() and any(v) else [0.0] * 10 for v in vectors + odd])
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-300)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    label = np.arange(len(unit))
    for _ in range(50):
        label = np.minimum(label, np.where(close, label[None, :], 10**6).min(axis=1))
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in epsilon_join.link_vectors(rows).collect()}
    assert found == {i: (int(close[i].sum()), int(label[i]), bool(label[i] == i)) for i in range(len(unit))}
    assert epsilon_join.link_vectors(rows.limit(0)).count() == 0


def test_vectors_in_many_blocks_link_across_squares(spark, monkeypatch):
    monkeypatch.setattr(epsilon_join, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(20, 6))[rng.integers(0, 20, 400)] + rng.normal(size=(400, 6)) * 0.2
    vectors[::2] = vectors[::2].astype(np.float32)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    assert {r.vec_id: r.n_links for r in epsilon_join.link_vectors(rows).collect()} == {i: int(close[i].sum()) - 1 for i in range(400)}


def test_blocks_are_sent_once_to_each_square(spark):
    blocks = spark.range(64).select(F.col("id").cast("int").alias("block"))
    pairs = blocks.select(F.col("block").alias("a")).join(blocks.select(F.col("block").alias("b")), F.expr("a <= b"))
    sent = epsilon_join.by_square(pairs, blocks).agg(F.count("*").alias("n"), F.sum(F.size("partners")).alias("pairs")).agg(F.sum("n"), F.sum("pairs")).first()
    assert tuple(sent) == (64 * epsilon_join.SQUARES, 64 * 65 // 2)


def test_vectors_of_each_length_link_among_themselves(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [2.0, 0.1, 0.0]), (5, [1.0] * 4)], "vec_id bigint, embedding array<double>")
    assert {r.vec_id: (r.n_links, r.component_id) for r in epsilon_join.link_vectors(rows).collect()} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


def test_fingerprint_search_finds_all_within_the_radius(spark):
    rng = np.random.default_rng(3)
    rows = [[int(x) for x in rng.integers(-(2**62), 2**62, 2)] for _ in range(20)]
    rows += [[r[0] ^ (1 << int(a)), r[1] ^ (1 << int(b)) ^ (1 << int(c))] for r in rows for a, b, c in rng.integers(0, 62, (5, 3))]
    rows = [list(r) for r in {tuple(r) for r in rows}]
    table = spark.createDataFrame([(r,) for r in rows], "fingerprint array<bigint>")
    found = {(tuple(r["query"]), tuple(r["match"])) for r in simhash.within_radius(table, table).collect()}
    apart = lambda a, b: sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b, strict=True))
    assert found == {(tuple(a), tuple(b)) for a in rows for b in rows if apart(a, b) <= simhash.RADIUS}


def test_fingerprint_search_broadcasts_no_keys(spark):
    table = spark.createDataFrame([([1, 2],), ([3, 4],)], "fingerprint array<bigint>")
    plan = simhash.within_radius(table, table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprint_search_finds_edited_copies(spark):
    rng = np.random.default_rng(4)
    docs = []
    for _ in range(100):
        words = list(rng.choice(WORDS, 240))
        docs.append(" ".join(words))
        for k in rng.choice(240, 6, replace=False):  # each replaces two word pairs: one in twenty
            words[k] = "new"
        docs.append(" ".join(words))
    prints = simhash.fingerprints(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"), ["doc_id"]).toPandas()
    own = {i: tuple(f) for i, f in zip(prints["doc_id"], prints["fingerprint"], strict=True)}
    table = spark.createDataFrame([(list(f),) for f in {tuple(map(int, f)) for f in own.values()}], "fingerprint array<bigint>")
    found = {(tuple(r["query"]), tuple(r["match"])) for r in simhash.within_radius(table, table).collect()}
    assert sum((own[i], own[i + 1]) in found for i in range(0, 200, 2)) >= 95
    assert sum(a != b for a, b in found) <= 200


def test_edited_texts_and_equal_fingerprints(spark):
    docs = ["one two three", "fünf", None, "", "one two three"]
    rows = simhash.with_edited(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")).orderBy("doc_id")
    assert [(r.next_id, r.n_chars, r.edited) for r in rows.collect()] == [(1, 13, "one two" + "fünf"), (2, 4, "fü"), (3, 0, ""), (4, 0, ""), (0, 13, "one twoone tw")]
    prints = {r.doc_id: r.fingerprint for r in simhash.fingerprints(rows, ["doc_id"]).collect()}
    assert prints[0] == prints[4] != prints[1] and prints[2] == prints[3]


def test_mixture_stays_within_a_block_of_the_weights(spark):
    # 20 sources, one with a third of the volume, over 4,000 blocks of ten documents.
    weights = {f"s{i:02}": 9.5 if i == 0 else 1.0 + i / 190 for i in range(20)}
    total = sum(weights.values())
    docs = spark.range(50_000).select(F.col("id").alias("doc_id"), F.lit("x" * 9).alias("text"), F.when(F.col("id") % 3 == 0, "s00").otherwise(F.format_string("s%02d", F.col("id") % 19 + 1)).alias("source"))
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    placed = pfair_mix.schedule(docs, table, block_chars=100).orderBy("slot", "source").select("source").toPandas()["source"].to_numpy()
    assert len(placed) == 50_000
    whole = min(np.flatnonzero(placed == s)[-1] for s in weights)  # up to where the first source runs out
    assert whole > 30_000
    blocks = np.arange(1, whole + 1) / 10
    for source, weight in weights.items():
        assert np.abs(np.cumsum(placed[:whole] == source) / 10 - blocks * weight / total).max() < 1


def test_short_schedule_equals_a_plain_scheduler(spark):
    share = {None: 0.05, "a": 0.45, "b": 0.3, "c": 0.2}
    left = {(s, b) for s, n in zip(share, (3, 20, 25, 9)) for b in range(n)}
    rows = [(s, b, share[s]) for s, b in left]
    clock, wanted = 0, []
    while left:
        jobs = [(max(clock, math.floor(round(b / share[s], 6))), math.ceil(round((b + 1) / share[s], 6)), s or "", s, b) for s, b in left]
        at, _, _, s, b = min(jobs, key=lambda j: j[:3])
        clock = at + 1
        left.remove((s, b))
        wanted.append((s, b))
    found = pfair_mix.earliest_deadline_first(spark.createDataFrame(rows, "source string, block long, share double")).orderBy("slot").collect()
    assert [(r.source, r.block) for r in found] == wanted and [r.slot for r in found] == list(range(57))


def test_mixture_places_every_row(spark):
    weights = spark.createDataFrame([("a", 5.0), ("b", 2.0), ("c", 0.7), (None, None)], "source string, weight double")
    found = {r.source: r.share for r in pfair_mix.shares(weights).collect()}
    assert abs(sum(found.values()) - 1) < 1e-12 and abs(found["a"] / found["b"] - 2.5) < 1e-12 and found[None] == 0.001
    docs = spark.createDataFrame([(i, "x" * (i % 50) if i % 9 else None, ["a", "b", None][i % 3]) for i in range(200)] + [(5, "x" * 5, None)], "doc_id bigint, text string, source string")
    assert pfair_mix.schedule(docs, weights, block_chars=100).count() == 201


def test_pieces_start_in_the_order_of_the_mixture(spark):
    docs = [(i, f"text number {i} " * (i % 4), "a" if i % 3 else None, slot) for i, slot in enumerate([2.5, 0.0, 7.25, 0.5, 2.0, 1.0, 7.0])]
    rows = spark.createDataFrame(docs, "doc_id bigint, text string, source string, mixture_slot double")
    found = {r.doc_id: r for r in corpus_pipeline.encode_pieces(spark, rows, "").collect()}
    start = 0
    for doc_id, *_ in sorted(docs, key=lambda d: d[3]):
        assert found[doc_id].start == start and found[doc_id].n_tokens == len(found[doc_id].ids)
        start += found[doc_id].n_tokens
    assert len(found) == len(docs) and start > 0


def test_token_files_read_back(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = ["The house, isn't it?", None, "", "É J̌ ΑΣ 中文 12.5", "a<|endoftext|>b", "word " * 5000,
            "か\u3099き\u3099 は\u309aん", "ا\u0653 و\u0654 ا\u0655ب", "न\u093c र\u093cक", "\u1112\u1161\u11ab", "after"]
    token_orc.write_token_files(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"), str(tmp_path / "ids"), path)
    found = token_orc.token_index(token_orc.read_token_files(spark, str(tmp_path / "ids"))).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(found, docs, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_orc.END_ID]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
