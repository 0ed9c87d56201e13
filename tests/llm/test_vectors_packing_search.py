"""Whitening, sequence packing and ranked search, against plain versions over small rows."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from facturalake.llm import ranked_search, sequence_packing, whitening


@pytest.mark.parametrize("values", [
    np.arange(1, 21) ** 2.0,
    [5.0] * 4 + [5 + 1e-9] * 3 + [5 + 1e-5] * 2 + [1.0] * 5 + [1e-6] * 6,  # clusters
    [1e12, 3.0, 3.0, 1e-3] + [0.0] * 16,
])
def test_eigenvectors_to_double_precision(values):
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(20, 20)))[0]
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    found, x = whitening.eigenvectors(a)
    size = np.abs(a).max()
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-13 * size * 20)
    assert np.abs(x.T @ x - np.eye(20)).max() < 1e-14 * 20
    assert np.abs(a @ x - x * found).max() < 1e-14 * 20 * size


def test_whitened_vectors_equal_a_plain_fit(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(200, 6)) * [5, 3, 2, 1, 0.5, 0.1] + 7).round(3).tolist()
    rows = vectors + [vectors[0]] * 50 + [None, [1.0] * 5 + [None], [float("inf")] * 6, [1e300] * 6, [1.0, 2.0], []]
    out = whitening.whiten(spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")).toPandas()
    kept = {i: np.floor(256 * np.array(v + [0.0] * (6 - len(v)))).astype(int) for i, v in enumerate(rows) if v is not None and None not in v and np.abs(v).max(initial=0) < 1e9}
    fit = np.unique(np.array(list(kept.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, x = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(out) == 4 * len(kept) and set(out["n"]) == {n} and out["identity_error"].max() < 1e-10
    for c, own in out.groupby("component"):
        e, v = values[-c], x[:, -c]
        own = own.set_index("vec_id")
        wanted = np.array([(kept[i] - sums / n) @ v / math.sqrt(e) for i in own.index])
        found = own["whitened"].to_numpy()
        assert np.allclose(found * np.sign(found @ wanted), wanted, atol=1e-9)
        assert own["deviation"].tolist() == [int(((n * kept[i] - sums) ** 2).sum()) for i in own.index]
        assert np.allclose(own["explained"], e / values.sum(), rtol=1e-9)


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id bigint, embedding array<float>")
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0


def test_combinations_fill_sequences():
    rng = np.random.default_rng(3)
    for _ in range(20):
        counts = np.bincount(rng.integers(1, 12, 9), minlength=13)
        counts[0] = 0
        lengths = np.repeat(np.arange(13), counts)
        reachable = {sum(int(x) for i, x in enumerate(lengths) if m >> i & 1) for m in range(1 << len(lengths))}
        taken = sequence_packing.fullest(counts, 12)
        assert sum(length * number for length, number in taken) == max(s for s in reachable if s <= 12)
        assert all(number <= counts[length] for length, number in taken)


def best_fit(lengths, capacity):
    """The number of sequences when each piece, the longest first, goes where it leaves the least room."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        rooms.sort()
        fits = next((i for i, room in enumerate(rooms) if room >= length), None)
        if fits is None:
            rooms.append(capacity - length)
        else:
            rooms[fits] -= length
    return len(rooms)


def test_packed_sequences_hold_every_document_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = np.random.default_rng(4)
    texts = [" ".join(["word"] * int(n)) for n in rng.integers(0, 60, 300)] + [None, "", "Ünï\ncode 12", "long " * 700, "same", "same"]
    docs = spark.createDataFrame([(i if i % 50 else None, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, length int")
    found = sequence_packing.pack(docs, path, capacity=64).toPandas()
    wanted = Counter()
    for i, ids in enumerate(Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)):
        ids = np.array([*ids.ids, 0], "<u4")
        wanted.update((i if i % 50 else None, k // 64, k, len(ids[k : k + 64]), zlib.crc32(ids[k : k + 64].tobytes())) for k in range(0, len(ids), 64))
    rows = found[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False)
    assert Counter((None if r[0] != r[0] else int(r[0]), *map(int, r[1:])) for r in rows) == wanted
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 64
    assert found["sequence_id"].nunique() <= best_fit(found["length"], 64)
    assert sequence_packing.pack(docs.limit(0), path).count() == 0


def plain_ranks(docs, items, k):
    """The stated scores, worked out for every document and item."""
    cut = [[w for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))] for _, t in docs]
    n_docs, all_terms, df = sum(map(bool, cut)), sum(map(len, cut)), Counter(w for c in cut for w in set(c))
    out = []
    for item, text in items:
        scores = []
        for (doc, _), words in zip(docs, cut, strict=True):
            tf, m, score = Counter(words), 50 + 50 * len(words) * n_docs // max(all_terms, 1), 0
            for w in set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))):
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (1000000000 * tf[w] // (1000 * tf[w] + 20 * m))
            scores.append((-score, doc is None, doc or 0))
        out += [(item, r, None if none else doc, -s) for r, (s, none, doc) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(out, key=repr)


def test_ranked_search_equals_plain_scores(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", 64)
    rng = np.random.default_rng(5)
    words = np.array([f"W{i}é" if i % 3 else f"w{i}" for i in range(80)])
    chance = 1 / np.arange(1, 81) / (1 / np.arange(1, 81)).sum()
    docs = [(int(i), ", ".join(rng.choice(words, int(rng.integers(0, 60)), p=chance))) for i in rng.permutation(500)]
    docs += [(600 + i, docs[3][1]) for i in range(40)] + [(None, docs[5][1]), (700, None), (701, ""), (702, "w0 w3 w0\x7fW6 " * 3000), (3, "w0")]
    items = [(i, " ".join(rng.choice(words, 8, p=chance))) for i in range(12)] + [(20, None), (21, "absent"), (22, docs[3][1]), (None, "w0 w0 W9"), (23, "w0 w3 w79")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    asked = spark.createDataFrame(items + items[:1], "item_id bigint, text string")
    found = sorted(((r.item_id, r["rank"], r.doc_id, r.score) for r in ranked_search.rank_documents(table, asked, 10).collect()), key=repr)
    assert found == plain_ranks(docs, items, 10)
    assert ranked_search.rank_documents(table.limit(0), asked).count() == ranked_search.rank_documents(table, asked.limit(0)).count() == 0
