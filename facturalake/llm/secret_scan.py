"""Secret scan: known shapes, and strings that compression finds out of place.

Assignments, access keys and long hexadecimal strings are found by pattern. Any other long
string near a sensitive word is measured: how many bytes does it add to its
surroundings when zstandard compresses both with a dictionary of common identifiers?
Words and identifiers add little. A random string adds nearly its own length and is reported.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from facturalake.llm.text_batches import slices

# Patterns, the group whose length counts, and its least length.
SHAPES = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
KINDS = [*SHAPES, "novel"]

# Words near which a long string is measured, and the strings within 60 characters of them on either side.
SENSITIVE = re.compile(r"(?ai:pass(?:word|wd|phrase)|secret|token|credential|api[ _-]?key|private[ _-]?key|access[ _-]?key|bearer|authorization)")
LEAST_LENGTH = 16
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~!@#$%^&*-]{16,}")
REACH = 60
# What lies between the lines of one string that is written over several.
LINE_BREAK = re.compile(r"""[\x20\t"'\\,+]*\r?\n[\x20\t"'+]*""")
CONTEXT = 300
# Bytes that a string must add for each of its characters. Long random strings add little more than
# the information of their characters, which is less in a small alphabet.
LEAST_NOVELTY = 0.76
ALPHABETS = [(10, re.compile(r"[0-9]+")), (16, re.compile(r"[0-9A-F]+|[0-9a-f]+")), (36, re.compile(r"[0-9A-Z]+|[0-9a-z]+"))]

# Identifiers and words usual around credentials in code and configuration.
IDENTIFIERS = """
authorization authentication application configuration credentials development production environment
username password passphrase secret_key access_key private_key public_key client_id client_secret
access_token refresh_token session_token api_key api_token bearer certificate connection_string database
localhost hostname endpoint address account administrator default example placeholder changeme required
function return import export public private static const class string boolean integer undefined null none
true false request response header content type value values name names self this config settings options
get_token set_password validate_password reset_password hash_password encrypt decrypt signature algorithm
https http www com org net json yaml xml html utf-8 base64 sha256 bucket region service resource message
"""


@lru_cache(maxsize=4)
def compressor(identifiers: str):
    """A zstandard compressor primed with the identifiers."""
    import zstandard

    primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=12, dict_data=primed, write_content_size=False)


def novelty(text: str, start: int, end: int, identifiers: str = IDENTIFIERS, lines: tuple[int, int] | None = None) -> float:
    """Bytes that text[start:end] adds to its compressed surroundings without other copies of it, for each of its characters.

    The surroundings lie outside of ``lines``, the start and end of all lines over which the string is written.
    """
    first, last = lines or (start, end)
    size, own = compressor(identifiers).compress, text[start:end]
    reach = CONTEXT + len(own)  # a copy across the edge of the surroundings is seen whole
    before = text[max(0, first - reach) : first].replace(own, "")[-CONTEXT:]
    after = text[last : last + reach].replace(own, "")[:CONTEXT]
    around = (after + "\n" + before).encode("utf-8", "replace")
    return (len(size(around + own.encode())) - len(size(around))) / len(own)


def needed_novelty(candidate: str, least: float = LEAST_NOVELTY) -> float:
    """The novelty from which a string counts as random, by its alphabet and length."""
    letters = next((n for n, alphabet in ALPHABETS if alphabet.fullmatch(candidate)), 64)
    return min(least, 0.95 * math.log2(letters) / 8 + 12 / len(candidate))


def shape_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the matches of the known shapes, in the order of start and kind."""
    found = [(m.start(), k, m.end()) for k, (shape, group, least) in enumerate(SHAPES.values())
             for m in shape.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


def novel_spans(text: str, known: list[tuple[int, int, int]], identifiers: str = IDENTIFIERS, least: float = LEAST_NOVELTY) -> list[tuple[int, int, int]]:
    """Spans of incompressible strings near sensitive words that overlap no known span; ``known`` is sorted by start."""
    words = [word.span() for word in SENSITIVE.finditer(text)]
    if not words:
        return []
    near = set()
    every = [m.span() for m in CANDIDATE.finditer(text)]
    starts, ends = [start for start, _ in words], [b for _, b in every]
    for (_, end), following in zip(words, [*starts[1:], len(text)], strict=True):  # after a word, up to the next
        limit = min(end + REACH, following)
        for a, b in every[bisect_right(ends, end) : bisect_right(every, (limit, len(text)))]:
            if min(b, following) - max(a, end) >= LEAST_LENGTH:
                near.add((max(a, end), min(b, following)))
    for a, b in every:  # before a word, or up to one within the string
        i = bisect_left(starts, min(b, a + LEAST_LENGTH))
        if i < len(starts) and starts[i] - b <= REACH:
            near.add((a, min(b, starts[i])))
    # Adjoining lines belong to the same string: if one of them is near, all are.
    groups: list[list[tuple[int, int]]] = []
    for span in every:
        if groups and LINE_BREAK.fullmatch(text, groups[-1][-1][1], span[0]):
            groups[-1].append(span)
        else:
            groups.append([span])
    lines, starts = {}, sorted(a for a, _ in near)
    for group in groups:
        hit = [bisect_left(starts, a) < bisect_left(starts, b) for a, b in group]
        if len(group) > 1 and any(hit):
            near.update(span for span, own in zip(group, hit, strict=True) if not own)
            lines |= dict.fromkeys((b for _, b in group), (group[0][0], group[-1][1]))
    found: list[tuple[int, int, int]] = []
    known_starts, furthest = [start for start, _, _ in known], [0, *accumulate((end for _, _, end in known), max)]
    for a, b in sorted(near):
        taken = furthest[bisect_left(known_starts, b)] > a or (found and a < found[-1][2])
        if not taken and novelty(text, a, b, identifiers, lines.get(b)) >= needed_novelty(text[a:b], least):
            found.append((a, KINDS.index("novel"), b))
    return found


def find_secrets(text: Column, identifiers: str = IDENTIFIERS, least_novelty: float = LEAST_NOVELTY) -> Column:
    """array<struct<kind string, start int, end int>> of each text, by start and then kind.

    Positions count code points and ``end`` is exclusive. Null and empty texts have no spans.
    Spans of one kind never overlap; those of different kinds may.
    """

    @F.arrow_udf("array<struct<kind string, start int, end int>>")
    def scan(column: pa.Array) -> pa.Array:
        rows = []
        for texts in slices(column):
            for text in texts:
                known = shape_spans(text)
                every = sorted(known + novel_spans(text, known, identifiers, least_novelty))
                rows.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in every])
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return scan(text)


def span_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
