"""The most similar names for many typed texts at once, by trigrams, without scoring every pair.

Names are spread over tasks. Each task keeps the best names it has seen for every text. A name that is to beat them must share
one of the text's rarer trigrams, so the lists of common ones are read only for names that are still in the running.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facturalake.session import write_and_read

# Ship this module's functions to Python workers by value, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Typed texts that tasks search for in one pass over the names.
TEXTS_AT_ONCE = 20_000
FOUND = "tenant_id string, name_text string, role string, razon_social string, score double"


class Names:
    """Names with their roles, and for each trigram of the texts the places of the names that have it."""

    def __init__(self, batch: pa.Table, vocabulary: pa.Array):
        self.names, lists = batch["razon_social"], batch["grams"].combine_chunks()
        self.sizes = np.asarray(pc.list_value_length(lists)).astype(np.int64)
        grams = pc.fill_null(pc.index_in(lists.flatten(), value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
        owners = np.repeat(np.arange(len(self.sizes)), self.sizes)
        order = np.argsort(grams, kind="stable")
        self.places = owners[order]
        self.starts = np.searchsorted(grams[order], np.arange(len(vocabulary) + 1))
        self.roles = [set(r) for r in batch["roles"].to_pylist()]

    def places_of(self, gram: int) -> np.ndarray:
        return self.places[self.starts[gram] : self.starts[gram + 1]]

    def best(self, grams: np.ndarray, role: str | None, k: int, least: float, sure: float = 0.0) -> list[tuple[float, str]]:
        """(-score, name) of the k most similar names of a role that score at least ``least``, and all that equal the last of them.

        Names that score less than ``sure`` are only found by the trigrams that come first in ``grams``.
        """
        if least >= sure:
            grams = grams[np.argsort(self.starts[grams + 1] - self.starts[grams], kind="stable")]
        # A name scoring ``least`` shares that part of the text's trigrams, so it cannot lack all of the first ones.
        first = min(len(grams), len(grams) - math.ceil(max(least, sure) * len(grams) - 1e-9) + 1)
        found, shared = np.unique(np.concatenate([self.places_of(g) for g in grams[:first]]), return_counts=True)
        if role is not None:
            fits = np.fromiter((role in self.roles[i] for i in found.tolist()), bool, len(found))
            found, shared = found[fits], shared[fits]
        for n, gram in enumerate(grams[first:], first):
            most = np.minimum(shared + len(grams) - n, self.sizes[found])
            able = most >= (least - 1e-9) * (len(grams) + self.sizes[found] - most)
            found, shared = found[able], shared[able]
            places = self.places_of(gram)
            if len(places) and len(found):
                shared = shared + (places[np.minimum(np.searchsorted(places, found), len(places) - 1)] == found)
        scores = shared / (len(grams) + self.sizes[found] - shared)
        if len(scores) > k:
            least = max(least, float(np.partition(scores, -k)[-k]))
        kept = np.flatnonzero(scores >= least)
        return list(zip((-scores[kept]).tolist(), self.names.take(pa.array(found[kept])).to_pylist(), strict=True))


def similar_names(texts: DataFrame, names: DataFrame, k: int, sure: float = 0.0) -> DataFrame:
    """(tenant_id, name_text, razon_social, score) with the ``k`` most similar names of each text and role.

    ``texts`` has tenant_id, role (null: any), name_text and grams, ``names`` has tenant_id, razon_social, roles and
    grams. Names are ordered by score, then alphabetically; those without a common trigram never appear.
    Names scoring less than ``sure`` may be missed: they must share one of the first trigrams of the text, as ordered in ``grams``.
    """
    # Both are written once, as every pass reads them again.
    texts = write_and_read(texts.where(F.size("grams") > 0).distinct(), "typed-texts")
    names = write_and_read(names, "party-names")
    found = texts.sparkSession.createDataFrame([], FOUND)
    passes = -(-texts.count() // TEXTS_AT_ONCE)
    for n in range(passes):
        part = texts.where(F.pmod(F.xxhash64("tenant_id", "name_text", "role"), F.lit(passes)) == n).collect()  # about TEXTS_AT_ONCE
        found = found.union(_search(part, names, k, sure))
    # Every task has its own best names of a text. Only the best of all are joined with the parties that bear them.
    order = Window.partitionBy("tenant_id", "name_text", "role").orderBy(F.desc("score"), "razon_social")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    return best.select("tenant_id", "name_text", "razon_social", "score").distinct()


def _search(part, names: DataFrame, k: int, sure: float) -> DataFrame:
    vocabulary = sorted({g for t in part for g in t.grams})
    number = {g: i for i, g in enumerate(vocabulary)}
    asked = defaultdict(list)
    for t in part:
        asked[t.tenant_id].append((t.name_text, t.role, np.array([number[g] for g in t.grams])))

    def searched(batches):
        best, values = defaultdict(list), pa.array(vocabulary, pa.string())
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for tenant in pc.unique(table["tenant_id"]).to_pylist():
                if tenant not in asked:
                    continue
                own = Names(table.filter(pc.equal(table["tenant_id"], tenant)), values)
                for text, role, grams in asked[tenant]:
                    before = best[tenant, text, role]
                    least = -before[-1][0] if len(before) == k else 0.0
                    best[tenant, text, role] = heapq.nsmallest(k, before + own.best(grams, role, k, least, sure))
        rows = [(tenant, text, role, name, -score) for (tenant, text, role), own in best.items() for score, name in own]
        types = (pa.string(), pa.string(), pa.string(), pa.string(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate(types)], names=[f.split()[0] for f in FOUND.split(", ")])

    return names.select("tenant_id", "razon_social", "roles", "grams").mapInArrow(searched, FOUND)
