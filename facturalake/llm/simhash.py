"""SimHash fingerprints of texts, and a search for all fingerprints within some bits of another.

Every pair of neighbouring words is hashed, and each occurrence votes on each bit of the
fingerprint. Texts that share most of their word pairs differ in few bits. All of it is DataFrame operations.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturalake.session import write_and_read

WORDS_OF_BITS = 2  # of 64 bits each
BITS = 64 * WORDS_OF_BITS
# Texts whose term counts have this cosine are found, such as copies with one word pair in twenty replaced.
COSINE = 0.95
BLOCKS = 7


def radius_of(cosine: float) -> int:
    """The bits within which 97 of 100 pairs of texts with this cosine lie: the mean distance and two standard deviations."""
    share = math.acos(cosine) / math.pi
    return math.ceil(BITS * share + 2 * math.sqrt(BITS * share * (1 - share)))


RADIUS = radius_of(COSINE)


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``fingerprint`` (array<bigint>) of each row of ``texts`` (keys, text).

    ``keys`` must tell the rows apart. A null text counts as empty. Each term weighs as much as it occurs.
    """
    words = texts.select(*keys, F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+").alias("words"))
    # Each word with the next; the last stands alone, and so does an empty text.
    following = F.slice("words", F.lit(2), F.size("words"))
    hashed = words.select(*keys, F.explode(F.arrays_zip("words", following.alias("next"))).alias("term"))
    hashed = hashed.select(*keys, *[F.xxhash64(F.lit(w), "term").alias(f"hash{w}") for w in range(WORDS_OF_BITS)])
    # One sum counts the votes on two bits, each in its half of the number.
    two = F.lit((1 << 32) | 1)
    votes = [F.sum(F.shiftrightunsigned(f"hash{w}", i).bitwiseAND(two)).alias(f"votes{w}_{i}") for w in range(WORDS_OF_BITS) for i in range(32)]
    counted = hashed.groupBy(*keys).agg(F.count("*").alias("n"), *votes)

    def bit(w: int, i: int) -> Column:
        low = F.col(f"votes{w}_{i}").bitwiseAND(F.lit((1 << 32) - 1))
        high = F.shiftrightunsigned(f"votes{w}_{i}", 32)
        return F.shiftleft((2 * low > F.col("n")).cast("long"), i) + F.shiftleft((2 * high > F.col("n")).cast("long"), i + 32)

    def joined(parts: list[Column]) -> Column:
        out = parts[0]
        for part in parts[1:]:
            out = out.bitwiseOR(part)
        return out

    return counted.select(*keys, F.array(*[joined([bit(w, i) for i in range(32)]) for w in range(WORDS_OF_BITS)]).alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return sum((F.bit_count(a[w].bitwiseXOR(b[w])) for w in range(WORDS_OF_BITS)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """An estimate, from 0 to 1, of the cosine of two texts' term counts: 1 for equal fingerprints, 0 from half the bits."""
    return F.greatest(F.cos(distance(a, b) * F.lit(3.141592653589793 / BITS)), F.lit(0.0))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint in hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(fingerprint[w]), 16, "0") for w in range(WORDS_OF_BITS)]))


def within_radius(queries: DataFrame, stored: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """(query, match): every fingerprint of ``stored`` within ``radius`` bits of each of ``queries``.

    Both have distinct fingerprints in the column ``fingerprint``. The bits are cut into ``blocks`` blocks. Two
    fingerprints within the radius differ by no more than their part of it in at least one block, so stored ones are
    keyed by each block, and queries by all that is so near to theirs. A pair is returned by the first block that finds it.
    """
    edges = [i * BITS // blocks for i in range(blocks + 1)]
    # If the first blocks all differ by more than the whole part and the others by at least that, the sum is above the radius.
    part, rest = divmod(radius, blocks)
    reach = [part - (i > rest) for i in range(blocks)]

    def block(fingerprint: Column, i: int) -> Column:
        out = F.lit(0).cast("long")
        for w in range(WORDS_OF_BITS):
            start, stop = max(edges[i], 64 * w), min(edges[i + 1], 64 * (w + 1))
            if start < stop:
                bits = F.shiftrightunsigned(fingerprint[w], start - 64 * w).bitwiseAND(F.lit((1 << (stop - start)) - 1))
                out = out.bitwiseOR(F.shiftleft(bits, start - edges[i]))
        return out

    def changes(i: int) -> Column:
        places = range(edges[i + 1] - edges[i])
        found = [sum(1 << p for p in chosen) for n in range(reach[i] + 1) for chosen in combinations(places, n)]
        return F.split(F.lit(",".join(map(str, found))), ",").cast("array<bigint>")

    def nearby(i: int) -> Column:
        return F.transform(changes(i), lambda change: F.struct(F.lit(i).alias("block"), block(F.col("fingerprint"), i).bitwiseXOR(change).alias("bits")))

    used = [i for i in range(blocks) if reach[i] >= 0]
    asked = queries.select(F.col("fingerprint").alias("query"), F.explode(F.concat(*[nearby(i) for i in used])).alias("q")).select("query", "q.*")
    keyed = F.array(*[F.struct(F.lit(i).alias("block"), block(F.col("fingerprint"), i).alias("bits")) for i in used])
    known = stored.select(F.col("fingerprint").alias("match"), F.explode(keyed).alias("s")).select("match", "s.*")
    first = F.lit(None).cast("int")
    for i in reversed(used):
        first = F.when(F.bit_count(block(F.col("query"), i).bitwiseXOR(block(F.col("match"), i))) <= reach[i], i).otherwise(first)
    found = (F.col("q.block") == F.col("s.block")) & (F.col("q.bits") == F.col("s.bits")) & (distance(F.col("query"), F.col("match")) <= radius) & (first == F.col("q.block"))
    # Each query has over a thousand keys, which the size estimated for broadcasting leaves out.
    return asked.alias("q").hint("merge").join(known.alias("s"), found).select("query", "match")


def next_ids(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id, previous_id, previous_chars): each distinct doc_id with its neighbours in ascending order, in a ring."""
    ids = docs.groupBy("doc_id").agg(F.min(F.length(F.coalesce("text", F.lit("")))).cast("long").alias("n_chars"))
    ids = write_and_read(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ordered-ids")
    # Of each part, the last id before it and the first after it; there is one row for each part.
    edges = ids.groupBy("part").agg(F.min("doc_id").alias("low"), F.max(F.struct("doc_id", "n_chars")).alias("high"))
    parts, every = Window.orderBy("part"), Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edges = edges.select("part", F.coalesce(F.lead("low").over(parts), F.first("low").over(every)).alias("after"),
                         F.coalesce(F.lag("high").over(parts), F.last("high").over(every)).alias("before"))
    within = Window.partitionBy("part").orderBy("doc_id")
    ids = ids.select("*", F.lead("doc_id").over(within).alias("next"), F.lag(F.struct("doc_id", "n_chars")).over(within).alias("previous")).join(edges, "part")
    previous = F.coalesce("previous", "before")
    return ids.select("doc_id", F.coalesce("next", "after").alias("next_id"), previous["doc_id"].alias("previous_id"), previous["n_chars"].alias("previous_chars"))


def with_edited(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id, n_chars, text, edited) for each distinct doc_id of ``docs`` (doc_id, text).

    ``edited`` is the text with its last half replaced by as much of the start of the next
    document in the order of doc_id, or all of it; the first follows the last. A null text counts as empty. Of
    rows that repeat a doc_id the one with the smallest text stands.
    """
    ids = write_and_read(next_ids(docs), "neighbours")
    texts = docs.groupBy("doc_id").agg(F.min(F.coalesce("text", F.lit(""))).alias("text")).join(ids, "doc_id")
    starts = texts.select(F.col("previous_id").alias("doc_id"), F.substring("text", F.lit(1), F.floor(F.col("previous_chars") / 2).cast("int")).alias("start"))
    n_chars = F.length("text").cast("long")
    own = F.substring("text", F.lit(1), (n_chars - F.floor(n_chars / 2)).cast("int"))
    return texts.join(starts, "doc_id").select("doc_id", "next_id", n_chars.alias("n_chars"), "text", F.concat(own, "start").alias("edited"))
