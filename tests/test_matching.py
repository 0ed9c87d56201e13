"""Exact party matching against a plain-Python brute force over every candidate of every lookup."""

import re

import pytest
from pyspark.sql import functions as F

from facturalake.operators import matching, name_search

RUNS = re.compile(r"[^\W_]+")


def grams(text):
    out = set()
    for run in RUNS.findall((text or "").lower()):
        padded = "  " + run + " "
        out.update(padded[i:i + 3] for i in range(len(padded) - 2))
    return out


def brute_force(lookups, parties, k=5):
    directory = {(p["tenant_id"], p["nit"], p["razon_social"], p["role"]) for p in parties
                 if p["razon_social"] is not None and p["razon_social"].strip() != ""}
    out = []
    for lk in lookups:
        a = grams(lk["name_text"])
        if not a:
            continue
        cands = []
        for tenant, nit, name, role in directory:
            if tenant != lk["tenant_id"] or (lk["role"] is not None and lk["role"] != role):
                continue
            b = grams(name)
            score = len(a & b) / len(a | b) if b else 0.0
            if score > 0:
                cands.append((-score, name, nit or "", role, nit))
        cands.sort()
        out += [(lk["lookup_id"], i + 1, c[4], c[1], c[3], round(-c[0], 9)) for i, c in enumerate(cands[:k])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("texts_at_once", [name_search.TEXTS_AT_ONCE, 7])
def test_match_parties_equals_brute_force(spark, data_dir, scale, texts_at_once, monkeypatch):
    monkeypatch.setattr(name_search, "TEXTS_AT_ONCE", texts_at_once)
    lookups = spark.read.parquet(f"{data_dir}/{scale}/party_lookups.parquet")
    parties = spark.read.parquet(f"{data_dir}/{scale}/inv_parties.parquet")
    got = matching.match_parties(lookups, parties).select(
        "lookup_id", "rank", "nit", "razon_social", "role", "score").collect()
    got = sorted(((r[0], r[1], r[2], r[3], r[4], round(r[5], 9)) for r in got), key=repr)
    assert got == brute_force(lookups.collect(), parties.select("tenant_id", "nit", "razon_social", "role").collect())


def test_approximate_matches_hold_every_similar_name(spark, data_dir):
    """Each row has its exact score, and none that scores 0.5 or more is missing, however names are spread."""
    lookups = spark.read.parquet(f"{data_dir}/sf0.01/party_lookups.parquet")
    parties = spark.read.parquet(f"{data_dir}/sf0.01/inv_parties.parquet").repartition(5)
    got = {(r.lookup_id, r.nit, r.razon_social, r.role): round(r.score, 9) for r in matching.match_parties_approx(lookups, parties).collect()}
    exact = {(e[0], *e[2:5]): e[5] for e in brute_force(lookups.collect(), parties.select("tenant_id", "nit", "razon_social", "role").collect(), k=10**6)}
    best = {(e[0], *e[2:5]) for e in brute_force(lookups.collect(), parties.select("tenant_id", "nit", "razon_social", "role").collect()) if e[5] >= 0.5}
    assert got.items() <= exact.items() and best <= got.keys() and best


def test_common_trigrams_come_last(spark):
    names = spark.createDataFrame([("t", ["a", "b"]), ("t", ["b"]), ("u", ["a"])], "tenant_id string, grams array<string>")
    texts = spark.createDataFrame([("t", None, "x", ["b", "a", "c"])], "tenant_id string, role string, name_text string, grams array<string>")
    assert [r.grams for r in matching._rarest_first(texts, names).collect()] == [["c", "a", "b"]]


def test_parties_that_share_a_name_are_not_all_joined(spark):
    """Forty parties share one name: each lookup meets the first five of each role alone, and the ranks stay exact."""
    parties = [("t", f"{i:03d}" if i else None, "Andina SAS", role) for i in range(20) for role in ("supplier", "customer")]
    parties = spark.createDataFrame(parties, "tenant_id string, nit string, razon_social string, role string")
    lookups = spark.createDataFrame([(n, "t", role, "andina") for n, role in enumerate((None, "supplier", "customer"))],
                                    "lookup_id bigint, tenant_id string, role string, name_text string")
    found = matching.match_parties(lookups, parties)
    got = sorted(((r[0], r[1], r[2], r[3], r[4], round(r[5], 9)) for r in found.collect()), key=repr)
    assert got == brute_force(lookups.collect(), parties.collect())
    directory = matching.party_index(parties)
    scores = lookups.select("tenant_id", "name_text", F.lit("Andina SAS").alias("razon_social"), F.lit(0.5).alias("score")).distinct()
    rows = matching._parties_of_matches(scores, lookups, directory, 5)
    assert rows.groupBy("lookup_id").count().agg(F.max("count")).first()[0] == 10


def test_tasks_hand_on_the_best_names_of_all(spark):
    names = spark.createDataFrame([("t", f"ab{i}", ["customer"], ["a", f"{i}"]) for i in range(12)],
                                  "tenant_id string, razon_social string, roles array<string>, grams array<string>").repartition(6)
    texts = spark.createDataFrame([("t", None, "a", ["a"])], "tenant_id string, role string, name_text string, grams array<string>")
    assert sorted(r.razon_social for r in name_search.similar_names(texts, names, 2).collect()) == ["ab0", "ab1"]
