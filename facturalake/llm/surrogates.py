"""Replacing personal data by keyed surrogates of the same kind and form.

A surrogate is the entity under a keyed permutation of all entities of its form: digits stay
digits, letters stay letters of their script and case, separators stay. So one entity has one surrogate in the
whole corpus, two entities never share one, and without the key nothing leads back.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturalake.llm.text_batches import slices

_TITLES = "Mrs?|Ms|Miss|Dr|Herrn?|Frau|Monsieur|Madame|Mme|Mlle|Señora?|Sra?|Don|Doña"
# A capitalised word of a name, after particles such as "van der" and initials.
_CAPITAL = "[A-ZÀ-ÖØ-ÞΑ-ΩА-Я]"
_NAME_WORD = rf"(?:{_CAPITAL}['’])?{_CAPITAL}[^\W\d_]+(?:-{_CAPITAL}[^\W\d_]+)*"
_PARTICLES = "van|von|der|den|de|del|la|las|los|du|di|da|le|zu"
_NAME_PART = rf"(?:(?:{_PARTICLES})\x20)*(?:{_CAPITAL}\.\x20?)*{_NAME_WORD}"
# Kinds of entities, in the order in which they claim a place.
ENTITIES = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@(?:[^\W_](?:[\w-]*[^\W_])?\.)+[^\W\d_]{2,})"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d\d(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<card>(?<![\w.-])\d{4}([\x20-]?)\d{4}\5\d{4}\5\d{4}(?![\w-]))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}(?:[\x20.-]?\(?\d{1,4}\)?){2,5}\d|\(\d{3}\)\x20?\d{3}[\x20.-]\d{4}|\d{3}([\x20.-])\d{3}\8\d{4})(?![\w-]))"
    rf"|(?P<name>(?<!\w)(?:(?:{_TITLES})\b\.?\x20)+{_NAME_PART}(?:\x20{_NAME_PART})*)")
_WORTH_A_LOOK = re.compile(rf"[@\d]|\b(?:{_TITLES})\b")
_TITLE = re.compile(rf"(?:(?:{_TITLES})\b\.?\x20)*")
# Names without a title begin with a usual first name.
_FULL_NAME = re.compile(rf"(?<!\w){_NAME_WORD}(?:\x20{_NAME_PART})+")
_WORD = re.compile(_NAME_WORD)
FIRST_NAMES = frozenset("""
Adam Alan Albert Alejandro Alexander Alexandra Alfred Alice Amanda Amy Ana Andrea Andreas Andrew Angela Anna Anne Anthony Antoine Antonio
Arthur Barbara Benjamin Bernard Bernd Brian Camille Carl Carlos Carmen Carol Caroline Catherine Céline Charles Charlotte Chloé Christian
Christina Christine Christopher Claire Claudia Claus Cristina Daniel Daniela David Deborah Dennis Diana Diego Dieter Donald Dorothy Edward
Elena Elisabeth Elizabeth Emily Emma Eric Erik Eva Fernando Florian François Françoise Frank Franz Frédéric Gabriel George Georges Gérard
Hans Heinrich Heinz Helen Helga Henri Henry Hélène Ingrid Isabel Isabelle Jacques James Jan Jane Janet Jason Javier Jean Jennifer Jessica
Joachim Johann Johannes John Jonathan Jorge José Joseph Joshua Juan Judith Julia Julie Julien Jürgen Karen Karin Karl Katharina Katherine
Kenneth Kevin Klaus Laura Laurent Léa Linda Lisa Louis Louise Lucas Lucía Luis Luisa Lukas Manuel Manuela Marco Margaret María Maria Marie
Mario Markus Marta Martin Martina Mary Matthew Matthias Maximilian Melissa Michael Michel Michelle Miguel Monika Nancy Nathalie Nicolas
Nicole Oliver Olivia Pablo Patricia Patrick Paul Paula Pedro Peter Petra Philip Philippe Pierre Rachel Rafael Raquel Rebecca Renate Richard
Robert Roberto Ronald Ruth Samuel Sandra Sara Sarah Sebastian Sergio Simon Sofía Sophia Sophie Stefan Stefanie Stephan Stephen Steven
Susan Susanne Sylvie Teresa Thomas Timothy Ursula Uwe Véronique Victoria Walter Werner William Wolfgang Xavier Yves
""".split())

_DIGITS, _LATIN = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_SPOKEN = ["aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "αεηιουω", "βγδζθκλμνξπρστφχψ", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ"]
_WRITTEN = [_DIGITS, _LATIN, "αβγδεζηθικλμνξοπρστυφχψω", "абвгдежзийклмнопрстуфхцчшщъыьэюя"]
ROUNDS = 8


def permute(values: list[int], sizes: list[int], key: bytes, kind: str, back: bool = False) -> list[int]:
    """A keyed permutation of the lists whose i-th value is below sizes[i], or its inverse.

    A Feistel network: in turn, the even and the odd places are shifted by a keyed hash of the others.
    """
    values, sign = list(values), -1 if back else 1
    for turn in range(ROUNDS)[::sign]:
        fixed = ",".join(map(str, values[1 - turn % 2 :: 2]))
        seed = f"{kind}|{turn}|{sizes}|{fixed}".encode()
        for n, i in enumerate(range(turn % 2, len(values), 2)):
            if n % 16 == 0:
                shifts = hashlib.blake2b(seed + b"|%d" % n, key=key, digest_size=64).digest()
            values[i] = (values[i] + sign * int.from_bytes(shifts[n % 16 * 4 : n % 16 * 4 + 4])) % sizes[i]
    return values


def permute_all(values: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """A keyed permutation that leaves no list as it is: one value is shifted between a permutation and its inverse."""
    place = next((i for i, size in enumerate(sizes) if size > 1), None)
    if place is None:
        return values
    values = permute(values, sizes, key, kind)
    shift = int.from_bytes(hashlib.blake2b(f"{kind}|shift|{sizes}".encode(), key=key, digest_size=8).digest())
    values[place] = (values[place] + 1 + shift % (sizes[place] - 1)) % sizes[place]
    return permute(values, sizes, key, kind, back=True)


def permute_text(text: str, alphabets: list[str], key: bytes, kind: str, holds: Callable[[str], object] | None = None) -> str:
    """``text`` with characters of an alphabet replaced by others of the same, and its case kept.

    The result differs from ``text`` if it has such characters. With ``holds``, the permutation is repeated until this
    gives what it gives for the original, such as a valid check digit.
    """
    where = {c: a for a in alphabets for c in a}
    lower = [c.lower() if len(c.lower()) == 1 else c for c in text]
    places = [i for i, c in enumerate(lower) if c in where]
    sizes, values, wanted = [len(where[lower[i]]) for i in places], [where[lower[i]].index(lower[i]) for i in places], holds and holds(text)
    out = list(text)
    while True:
        values = permute(values, sizes, key, kind) if holds else permute_all(values, sizes, key, kind)
        for i, v in zip(places, values, strict=True):
            new = where[lower[i]][v]
            out[i] = new.upper() if text[i] != lower[i] else new
        if not holds or holds("".join(out)) == wanted:
            return "".join(out)


def luhn(text: str) -> bool:
    """Whether the digits of a card number have a valid check digit."""
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def iban_valid(text: str) -> bool:
    """Whether an account number's check digits are valid."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def surrogate(kind: str, entity: str, key: bytes) -> str:
    """The surrogate of an entity: the same for every spelling of it that differs in case or separators alone."""
    if kind == "ip":
        return ".".join(map(str, permute([int(x) for x in entity.split(".")], [256] * 4, key, kind)))
    if kind == "email":  # the top-level domain stays
        name, _, top = entity.rpartition(".")
        return f"{permute_text(name, _WRITTEN, key, kind)}.{top}"
    if kind == "iban":  # the country stays
        return entity[:2] + permute_text(entity[2:], [_DIGITS, _LATIN], key, kind, lambda rest: iban_valid(entity[:2] + rest))
    if kind == "card":
        return permute_text(entity, [_DIGITS], key, kind, luhn)
    if kind == "phone" and entity[0] == "+":  # the country code stays where it stands apart
        code = re.match(r"\+\d{1,3}(?=[ .(-])|\+", entity)[0]
        return code + permute_text(entity[len(code) :], [_DIGITS], key, kind)
    if kind == "name":  # the title, particles and each word's last letter stay: a first name's tells the gender
        title = _TITLE.match(entity)[0]
        return title + re.sub(rf"{_NAME_WORD}|{_CAPITAL}(?=\.)", lambda m: permute_text(m[0][:-1], _SPOKEN, key, kind) + m[0][-1] if len(m[0]) > 1 else permute_text(m[0], _SPOKEN, key, kind), entity[len(title) :])
    return permute_text(entity, [_DIGITS], key, kind)


def named_people(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """(start, end, "name") of names without a title, and of every other mention of a person named in the text."""
    found = []
    for m in _FULL_NAME.finditer(text):
        words = list(_WORD.finditer(text, *m.span()))
        start = next((w.start() for w in words[:-1] if w[0].partition("-")[0] in FIRST_NAMES), None)
        if start is not None:
            found.append((start, m.end(), "name"))
    found = free(found, taken)
    people = {w for a, b, kind in taken + found if kind == "name" for w in _WORD.findall(text, _TITLE.match(text, a).end(), b)}
    if people:
        mentions = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(people, key=len, reverse=True)))})(?!\w)")
        found += free([(*m.span(), "name") for m in mentions.finditer(text)], taken + found)
    return found


def free(spans: list[tuple[int, int, str]], taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The spans that overlap none of those taken."""
    taken = sorted(taken)
    starts = [a for a, _, _ in taken]
    return [s for s in spans if not (i := bisect_left(starts, s[1])) or taken[i - 1][1] <= s[0]]


def replace_entities(text: str, key: bytes, known: dict) -> tuple[str, list[tuple[str, int, int, str]]]:
    """The text with surrogates, and (kind, start, end, surrogate) of each entity in the original."""
    spans = [(*m.span(), m.lastgroup) for m in ENTITIES.finditer(text)] if _WORTH_A_LOOK.search(text) else []
    spans = sorted(spans + named_people(text, spans))
    found, parts, end = [], [], 0
    for a, b, kind in spans:
        entity = text[a:b]
        if (kind, entity) not in known:
            if len(known) > 100_000:
                known.clear()
            known[kind, entity] = surrogate(kind, entity, key)
        found.append((kind, a, b, known[kind, entity]))
        parts += [text[end:a], found[-1][3]]
        end = b
    return "".join([*parts, text[end:]]), found


def pseudonymise(text: Column, key: bytes) -> Column:
    """struct<text string, entities array<struct<kind, start, end, surrogate>>> of each text.

    Positions are code points of the original, ``end`` exclusive. Texts without entities come
    back as they are, null as null. ``key`` (1 to 64 bytes) must stay secret and the same for all runs that belong together.
    """
    entity = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("surrogate", pa.string())])

    @F.arrow_udf("struct<text string, entities array<struct<kind string, start int, end int, surrogate string>>>")
    def replaced(column: pa.Array) -> pa.Array:
        known: dict = {}
        rows = [replace_entities(text, key, known) for texts in slices(column) for text in texts]
        texts = pa.array([t for t, _ in rows], pa.string())
        texts = pc.if_else(pc.is_valid(column), texts, pa.scalar(None, pa.string()))
        spans = pa.array([[dict(zip(("kind", "start", "end", "surrogate"), e, strict=True)) for e in found] for _, found in rows], pa.list_(entity))
        return pa.StructArray.from_arrays([texts, spans], ["text", "entities"])

    return replaced(text)


def collisions(original: DataFrame) -> DataFrame:
    """Check (kind, entity, surrogate) rows: surrogates of several entities and entities with several surrogates.

    Spellings that differ in case or separators count as one entity. The result is empty if all is well.
    """
    plain = [F.regexp_replace(F.lower(c), r"[ ()-]", "").alias(c) for c in ("entity", "surrogate")]
    rows = original.select("kind", *plain).distinct()
    shared = rows.groupBy("kind", "surrogate").agg(F.count("*").alias("n")).where("n > 1").select("kind", F.col("surrogate").alias("value"), "n")
    split = rows.groupBy("kind", "entity").agg(F.count("*").alias("n")).where("n > 1").select("kind", F.col("entity").alias("value"), "n")
    return shared.union(split)
