"""Trigram sets and similarity for party-name matching.

Follows the public definition of PostgreSQL's pg_trgm: lower-case the text, split it into
maximal runs of letters and digits, pad each run with two spaces before and one after,
and take the set of all 3-character substrings.  Similarity is the Jaccard index of two
sets.  Everything is built from native array functions, so it stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SEPARATOR = r"[^\p{L}\p{N}]+"


def trigrams(text: Column) -> Column:
    """Distinct trigrams of ``text`` as array<string>; empty array for text with no words."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_SEPARATOR), lambda w: F.length(w) > 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)),
    )
    return F.array_distinct(F.flatten(grams))


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard index of two trigram arrays (0 when both are empty)."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))
