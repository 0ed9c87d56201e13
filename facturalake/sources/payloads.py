"""Payload repair and routing, all with JVM string functions.

Repairs, in order: decode UTF-8 dropping invalid sequences; drop C0 control characters
other than tab, LF and CR; drop a leading byte-order mark; crop from the first opening
tag of the document root to the end of its last closing tag (or to the end of text when
it was cut); escape ``&`` that does not start an entity or character reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturalake.functions.text import strip

# Document roots, in the order they are looked for: an envelope first, since it carries
# the wrapped document's tags as text.
ROOT_KINDS = ("AttachedDocument", "Invoice", "CreditNote", "DebitNote")
DOCUMENT_KINDS = ("Invoice", "CreditNote", "DebitNote")

_PREFIX = r"(?:[A-Za-z_][A-Za-z0-9._-]*:)?"
CONTROL_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"
BARE_AMPERSAND = r"&(?!(?:[A-Za-z_][A-Za-z0-9._-]*|#[0-9]+|#x[0-9A-Fa-f]+);)"
DOCTYPE = r"(?i)<!DOCTYPE"
XML_DECLARATION = r"(?s)<\?xml.*?\?>"


def _opening(name: str) -> str:
    return rf"<{_PREFIX}{name}[\s/>]"


def _crop_pattern(name: str) -> str:
    return rf"(?s)({_opening(name)}(?:.*</{_PREFIX}{name}\s*>|.*))"


def decode_payload(content: Column) -> Column:
    """Bytes decoded as UTF-8 with invalid sequences dropped.

    Decoding puts a replacement character for each of these, so such characters of the text itself are
    kept aside as a code point that no text has.
    """
    text, own, aside = content.cast("string"), F.lit("\ufffd"), F.lit("\ufdd0")
    decoded = F.make_valid_utf8(F.replace(text, own, aside))
    return F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.replace(decoded, own, F.lit("")), aside, own))


def root_kind_of(text: Column) -> Column:
    """Local name of the first document root tag found, in ``ROOT_KINDS`` order; else ``unsupported``."""
    out = None
    for name in ROOT_KINDS:
        # Plain searches settle most texts, without the regular expression.
        cond = text.contains(name) & (text.contains(f"<{name} ") | text.rlike(_opening(name)))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return F.when(text.isNull(), F.lit("unsupported")).otherwise(out.otherwise(F.lit("unsupported")))


def without_controls(text: Column) -> Column:
    return F.when(text.rlike(CONTROL_CHARS), F.regexp_replace(text, CONTROL_CHARS, "")).otherwise(text)


def _crop(text: Column, name: str) -> Column:
    """``text`` from the first opening tag of ``name`` to the end of its last closing tag, or of the text.

    Where the name first occurs in an opening tag without prefix and the text ends with the closing tag, only what
    stands before the tag is cut off, without a regular expression.
    """
    start = F.instr(text, f"<{name} ")
    ends_plainly = text.endswith(f"</{name}>") & (start > 0) & (F.instr(text, name) == start + 1)
    return F.when(ends_plainly, F.substring(text, start, F.length(text))).otherwise(F.regexp_extract(text, _crop_pattern(name), 1))


def declares_doctype(text: Column) -> Column:
    return text.contains("<!") & text.rlike(DOCTYPE)


def repair_text(cleaned: Column, kind: Column) -> Column:
    """Cropped and escaped text of a document with root ``kind``, from text without control characters; null when no root tag exists.

    Cropping also drops a leading byte-order mark.
    """
    cropped = None
    for name in ROOT_KINDS:
        piece = _crop(cleaned, name)
        cropped = F.when(kind == name, piece) if cropped is None else cropped.when(kind == name, piece)
    return F.when(cleaned.contains("&"), F.regexp_replace(cropped, BARE_AMPERSAND, "&amp;")).otherwise(cropped)


def sanitize_payloads(payloads: DataFrame) -> DataFrame:
    """Add the repaired text ``xml``, its ``root_kind``, whether repair ``changed`` it and ``has_doctype``.

    Expects ``content`` (bytes).  ``changed`` compares the repaired text with the decoded
    text stripped of its leading XML declaration and surrounding whitespace.
    """
    staged = payloads.withColumn("_decoded", decode_payload(F.col("content"))).withColumn("_cleaned", without_controls(F.col("_decoded")))
    staged = staged.withColumn("root_kind", root_kind_of(F.col("_cleaned")))
    staged = staged.withColumn("xml", repair_text(F.col("_cleaned"), F.col("root_kind")))
    plain = strip(F.regexp_replace(F.col("_decoded"), r"^\s*" + XML_DECLARATION, ""))
    return (staged.withColumn("changed", F.col("xml").isNull() | (F.col("xml") != plain))
            .withColumn("has_doctype", F.coalesce(declares_doctype(F.col("_decoded")), F.lit(False)))
            .drop("_decoded", "_cleaned"))


def route_payloads(sanitized: DataFrame) -> DataFrame:
    """Each payload's root kind: AttachedDocument, Invoice, CreditNote, DebitNote or unsupported."""
    return sanitized.select("tenant_id", "source_name", "root_kind")
