"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Sets that are similar enough share a shingle among the first few of each, in whatever order
all shingles are put. The first order puts rare shingles first, so that passages found in many
documents bring few of them together. Its candidates must also share early shingles
in the other orders, and only the sets of pairs that pass all of them are fetched and compared.

Groups of near copies would give a pair for any two members. So each shingle's documents
are first compared with their most typical one. What that links is one component, and then only
pairs from different components are left to compare. No link between components is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from facturalake.llm.components import components
from facturalake.llm.shingles import mix, shingle_sets
from facturalake.llm.table_sums import summed_table
from facturalake.llm.text_batches import bounds, slices
from facturalake.session import write_and_read

SIMILARITY = 80  # per cent
ORDERS = 3
# Shingles with fewer occurrences than twice this are not told apart by frequency.
LEAST_FREQUENT = 32
# Size of the tables that tasks get: one byte for each hash value, whatever the size of the corpus.
CELLS = 1 << 21
SKETCH_WORDS = 16
# Sets of this size or more have a second sketch that grows with them, as the first has no bit to spare for each shingle.
LARGE_SET = 1024
# Bytes of text whose shingles a task works out at once; a longer text is handled alone.
CHARS_AT_ONCE = 1 << 19


def cell_table(rows: DataFrame, key: str, level: Column) -> np.ndarray:
    """The highest level (1 to 255) of the keys of each cell, 0 for cells without keys."""
    found = rows.groupBy(F.pmod(F.col(key), F.lit(CELLS)).cast("int").alias("cell")).agg(F.max(level).cast("int").alias("level")).toPandas()
    table = np.zeros(CELLS, np.uint8)
    table[found["cell"]] = found["level"]
    return table


def set_id(shingles: np.ndarray) -> int:
    """One number for a set of shingles, 0 for the empty set."""
    return int((mix(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))).view(np.int64)) if len(shingles) else 0


def cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(CELLS)).astype(np.int64)


def prefix(shingles: np.ndarray, levels: np.ndarray, order: int, similarity: int) -> np.ndarray:
    """The first shingles of a set in one of the orders: as many as a similar set cannot all lack."""
    size = len(shingles) - -(-similarity * len(shingles) // 100) + 1
    ranks = (levels[cells(shingles)].astype(np.uint64) << np.uint64(56)) | (mix(shingles + np.uint64(order)) >> np.uint64(8))
    return shingles[np.argpartition(ranks, size - 1)[:size]] if size < len(shingles) else shingles


def per_text(docs: DataFrame, make, schema: str, wanted: np.ndarray | None = None) -> DataFrame:
    """Rows that ``make(rows, sets)`` gives for slices of the documents, or of those whose row_key's cell is wanted."""

    def rows(batches):
        for batch in batches:
            if wanted is not None:
                batch = batch.filter(pa.array(wanted[np.asarray(batch.column("row_key")) % CELLS] > 0))
            start = 0
            for texts in slices(batch.column("text"), CHARS_AT_ONCE):
                yield pa.RecordBatch.from_arrays(make(batch.slice(start, len(texts)), shingle_sets(texts)), names=[f.split()[0] for f in schema.split(", ")])
                start += len(texts)

    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key")).mapInArrow(rows, schema)


def flat(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array(np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64))


def shingle_levels(docs: DataFrame) -> np.ndarray:
    """How frequent the shingles of each cell are in all documents, in powers of two above a usual cell.

    The levels only order the shingles, and any order gives the same links.
    """

    def add(table, batch):
        for texts in slices(batch.column("text"), CHARS_AT_ONCE):
            found, counts = np.unique(cells(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(texts)])), return_counts=True)
            table[found] += counts

    totals = summed_table(docs.select("text"), add, CELLS)
    return np.log2(np.maximum((totals - totals.mean()) / LEAST_FREQUENT, 1)).astype(np.uint8)


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of some cells whether an odd number of the set's shingles fall in it, as bits; larger sets have more cells.

    Shingles that two sets share cancel out where these differ, so each differing bit stands for one that a set lacks.
    """
    size = max(SKETCH_WORDS * 64, 1 << (2 * len(shingles) - 1).bit_length())
    return np.packbits(np.bincount(((shingles >> np.uint64(32)) % np.uint64(size)).astype(np.int64), minlength=size) % 2 == 1)


def fold(bits: np.ndarray, size: int) -> np.ndarray:
    """The bits of the same set for fewer cells, in ``size`` bytes."""
    while len(bits) > size:
        bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
    return bits


def describe(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """doc_id, row_key, set_id, n_shingles, the mean frequency level, and a few parity bits of each document's set.

    ``fine`` holds about as many parity bits as the set has shingles, for large sets only.
    """

    def described(rows, sets):
        full = [parities(s) for s in sets]
        sketches = np.concatenate([np.zeros(0, np.uint8), *[fold(f, SKETCH_WORDS * 8) for f in full]]).view(np.int64)
        fine = [fold(f, len(f) // 2).view(np.int64) if len(s) >= LARGE_SET else None for f, s in zip(full, sets, strict=True)]
        offsets = pa.array((np.arange(len(sets) + 1) * SKETCH_WORDS).astype(np.int32))
        return [rows.column("doc_id").cast(pa.int64()), rows.column("row_key"), pa.array([set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([float(levels[cells(s)].mean()) if len(s) else 0.0 for s in sets], pa.float64()), pa.ListArray.from_arrays(offsets, pa.array(sketches)), pa.array(fine, pa.list_(pa.int64()))]

    return per_text(docs, described, "doc_id bigint, row_key bigint, set_id bigint, n_shingles bigint, typical double, sketch array<bigint>, fine array<bigint>")


def shared_shingles(docs: DataFrame, levels: np.ndarray, similarity: int) -> DataFrame:
    """(shingle, set_id) of early shingles that several sets share.

    Of shingles that the same sets share one is enough, and is kept.
    """

    def early(_, sets):
        sets = list({set_id(s): s for s in sets if len(s)}.items())
        found = [prefix(s, levels, 0, similarity) for _, s in sets]
        owners = np.repeat(np.array([i for i, _ in sets], np.int64), [len(f) for f in found])
        shingles = np.concatenate([np.zeros(0, np.uint64), *found])
        # Frequent shingles are counted in several parts of about equal size.
        parts = owners.view(np.uint64) % (np.uint64(1) << np.minimum(levels[cells(shingles)], 40).astype(np.uint64))
        return [flat(found), pa.array(owners), pa.array(parts.astype(np.int64)), pa.array(levels[cells(shingles)] > 0)]

    rows = per_text(docs, early, "shingle bigint, set_id bigint, part bigint, frequent boolean")
    part = Window.partitionBy("shingle", "part")
    several = F.col("frequent") | (F.min("set_id").over(part) < F.max("set_id").over(part))
    rows = rows.withColumn("several", several).where("several").select("shingle", "set_id").distinct()
    rows = write_and_read(rows, "early-shingles")
    groups = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("members"))
    kept = groups.where("n > 1").groupBy("n", "members").agg(F.min("shingle").alias("shingle")).select("shingle")
    return write_and_read(rows.join(kept, "shingle"), "shared-shingles")


def fine_bits_apart() -> Column:
    """The number of differing bits of a pair's second sketches, the longer one folded to the length of the other."""
    a, b = F.col("a.fine"), F.col("b.fine")
    length = F.least(F.size(a), F.size(b))

    def word(x: Column, i: Column) -> Column:
        return F.when(F.size(x) > length, x[i].bitwiseXOR(x[i + length])).otherwise(x[i])

    return F.aggregate(F.sequence(F.lit(0), length - 1), F.lit(0), lambda n, i: n + F.bit_count(word(a, i).bitwiseXOR(word(b, i))))


def may_be_similar(similarity: int) -> Column:
    """Whether the sizes and sketches of a pair's sets allow for the similarity."""
    apart = sum((F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    sizes = F.col("a.n_shingles"), F.col("b.n_shingles")
    most = (100 - similarity) * (sizes[0] + sizes[1])
    alike = (100 * F.least(*sizes) >= similarity * F.greatest(*sizes)) & ((100 + similarity) * apart <= most)
    both_large = F.col("a.fine").isNotNull() & F.col("b.fine").isNotNull()
    return alike & F.when(both_large, (100 + similarity) * fine_bits_apart() <= most).otherwise(True)


def with_sets(pairs: DataFrame, docs: DataFrame, sets: DataFrame, make, schema: str) -> DataFrame:
    """Pairs (a, b) of set ids with a_<column> and b_<column> that ``make(sets)`` gives for each of their sets.

    Of the documents that have the same set, only one is read again.
    """
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets, "set_id")
    wanted = cell_table(needed, "row_key", F.lit(1))
    names = [f.split()[0] for f in schema.split(", ")]
    found = per_text(docs, lambda _, sets: [pa.array([set_id(s) for s in sets], pa.int64()), *make(sets)], "set_id bigint, " + schema, wanted)
    found = found.dropDuplicates(["set_id"])
    for side in "ab":
        pairs = pairs.join(found.select(F.col("set_id").alias(side), *[F.col(n).alias(f"{side}_{n}") for n in names]), side)
    return pairs


def compare(pairs: DataFrame, docs: DataFrame, sets: DataFrame, levels: np.ndarray, similarity: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough.

    A pair must share early shingles in every further order, and its sets' parity bits must allow
    for the similarity. The shingles themselves are fetched for the pairs that are left.
    """

    def early(found):
        orders = [[np.unique(prefix(s, levels, k, similarity).astype(np.uint32)).tobytes() for k in range(1, ORDERS)] for s in found]
        return [pa.array(orders, pa.list_(pa.binary())), pa.array([parities(s).tobytes() for s in found], pa.binary()), pa.array([len(s) for s in found], pa.int64())]

    @F.arrow_udf("boolean")
    def near(a_orders: pa.Array, b_orders: pa.Array, a_bits: pa.Array, b_bits: pa.Array, sizes: pa.Array) -> pa.Array:
        out = []
        for i, size in enumerate(sizes.to_pylist()):
            orders = zip(a_orders[i].values, b_orders[i].values, strict=True)
            a, b = (np.frombuffer(x[i].as_buffer(), np.uint8) for x in (a_bits, b_bits))
            least = min(len(a), len(b))
            apart = int(np.bitwise_count(fold(a, least) ^ fold(b, least)).sum())
            out.append((100 + similarity) * apart <= (100 - similarity) * size
                       and all(len(np.intersect1d(*(np.frombuffer(x.as_buffer(), np.uint32) for x in o), True)) for o in orders))
        return pa.array(out, pa.bool_())

    pairs = write_and_read(pairs.distinct(), "candidate-pairs")
    pairs = with_sets(pairs, docs, sets, early, "orders array<binary>, bits binary, size bigint")
    pairs = write_and_read(pairs.where(near("a_orders", "b_orders", "a_bits", "b_bits", F.col("a_size") + F.col("b_size"))).select("a", "b"), "candidate-pairs")

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for i in range(len(left)):
            a, b = (np.asarray(x[i].values).view(np.uint64) for x in (left, right))
            both = len(np.intersect1d(a, b, True))
            out.append(100 * both >= similarity * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    def listed(found):
        return [pa.ListArray.from_arrays(pa.array(bounds(np.array([len(f) for f in found], np.int64)).astype(np.int32)), flat(found))]

    pairs = with_sets(pairs, docs, sets, listed, "shingles array<bigint>")
    return write_and_read(pairs.where(similar("a_shingles", "b_shingles")).select("a", "b"), "similar-pairs")


def link_documents(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of ``docs`` (doc_id, text).

    Documents link when their sets of distinct five-word shingles have a Jaccard similarity of
    ``similarity`` per cent or more. component_id is the smallest doc_id reachable by links. Null texts and texts without words have no
    shingles and link with nothing. Rows that repeat a doc_id or have none are compared like others;
    component_id is null only where no document of the component has a doc_id.
    """
    docs = docs.select("doc_id", "text")
    levels = shingle_levels(docs)
    described = write_and_read(describe(docs, levels), "described-documents")
    sets = described.where("n_shingles > 0").groupBy("set_id").agg(*(F.min(c).alias(c) for c in ("doc_id", "row_key", "n_shingles", "typical", "sketch", "fine")))
    sets = write_and_read(sets, "document-sets")
    shared = shared_shingles(docs, levels, similarity)

    by_type = shared.join(sets.select("set_id", "typical"), "set_id")
    centres = by_type.groupBy("shingle").agg(F.max_by("set_id", F.struct("typical", "set_id")).alias("centre"))
    pairs = shared.join(centres, "shingle").where("set_id != centre").select(F.least("centre", "set_id").alias("a"), F.greatest("centre", "set_id").alias("b")).distinct()
    known = sets.select("set_id", "n_shingles", "sketch", "fine")
    pairs = pairs.alias("p").join(known.alias("a"), F.expr("p.a = a.set_id")).join(known.alias("b"), F.expr("p.b = b.set_id")).where(may_be_similar(similarity))
    links = compare(pairs.select("p.a", "p.b"), docs, sets, levels, similarity)

    # What is left: pairs that share a shingle and lie in different components, at most one of them the centre's.
    linked = components(links)
    members = shared.join(linked, F.col("set_id") == F.col("id"), "left").select("shingle", "set_id", F.coalesce("component", "set_id").alias("component"))
    main = centres.join(linked, F.col("centre") == F.col("id"), "left").select("shingle", F.coalesce("component", "centre").alias("main"))
    undecided = members.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    members = write_and_read(members.join(undecided, "shingle").join(main, "shingle").join(known, "set_id"), "undecided-documents")
    pairs = members.where("component != main").alias("a").join(members.alias("b"), F.expr("a.shingle = b.shingle and a.component != b.component") & may_be_similar(similarity))
    pairs = pairs.select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b"))
    linked = components(links.union(compare(pairs, docs, sets, levels, similarity)))

    linked = linked.join(sets.select(F.col("set_id").alias("id"), "doc_id"), "id")
    least = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = linked.join(least, "component").select(F.col("id").alias("set_id"), "component_id")
    of_set = sets.select("set_id", "doc_id").join(of_set, "set_id", "left").select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    with_words = described.where("n_shingles > 0").join(of_set, "set_id").select("doc_id", "n_shingles", "component_id")
    return with_words.union(described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
