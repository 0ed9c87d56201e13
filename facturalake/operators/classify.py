"""Ledger document types from root element, type code, profile and the type catalogue.

The catalogue (``code``, ``description``, ``normalized``) is a small dimension table.  It
is size-checked, collected once and compiled into column expressions, so classifying a
document is a per-row expression with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturalake.functions.text import fold_accents, strip

# Document type codes looked for as whole words in the type and profile text.
TYPE_CODES = ("01", "03", "05", "20", "60", "91", "92")
MAX_CATALOGUE_ROWS = 10_000


def load_type_catalogue(type_map: DataFrame) -> list[tuple[str, str, str]]:
    """The catalogue rows as (code, folded lower-case description, normalized), size-checked."""
    rows = type_map.select("code", "description", "normalized").limit(MAX_CATALOGUE_ROWS + 1).collect()
    if len(rows) > MAX_CATALOGUE_ROWS:
        raise ValueError("document type catalogue is larger than expected")
    import unicodedata

    def fold(s: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)).lower()

    return [(r["code"], fold(r["description"] or ""), r["normalized"]) for r in rows]


def classify_expression(root_kind: Column, raw_type: Column, profile_id: Column,
                        catalogue: list[tuple[str, str, str]]) -> Column:
    """doc_type of a document: invoice, invoice_pos, credit_note or debit_note."""
    text = F.lower(fold_accents(strip(F.concat_ws(" ", F.coalesce(raw_type, F.lit("")),
                                                   F.coalesce(profile_id, F.lit(""))))))
    code = F.regexp_extract(text, r"\b(" + "|".join(TYPE_CODES) + r")\b", 1)
    by_code = None
    for c, _, normalized in catalogue:
        cond = code == c
        by_code = F.when(cond, F.lit(normalized)) if by_code is None else by_code.when(cond, F.lit(normalized))
    by_desc = None
    for _, desc, normalized in sorted(catalogue, key=lambda r: (-len(r[1]), r[1])):
        if not desc:
            continue
        cond = F.instr(text, desc) > 0
        by_desc = F.when(cond, F.lit(normalized)) if by_desc is None else by_desc.when(cond, F.lit(normalized))
    words = (F.when(text.contains("nota credito"), F.lit("credit_note"))
             .when(text.contains("nota debito"), F.lit("debit_note"))
             .when(text.rlike(r"\bpos\b"), F.lit("invoice_pos"))
             .when(text.contains("factura"), F.lit("invoice")))
    parts = [p for p in (by_code, by_desc) if p is not None]
    invoice_type = F.coalesce(*parts, words, F.lit("invoice"))
    return (F.when(root_kind == "CreditNote", F.lit("credit_note"))
            .when(root_kind == "DebitNote", F.lit("debit_note"))
            .otherwise(invoice_type))
