"""Tax scheme codes, rates and report labels; load batch states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from facturalake.functions.amounts import parse_number_or_null
from facturalake.functions.text import strip


def tax_code_digits(c: Column) -> Column:
    """Digits of a scheme code with leading zeros removed; null when nothing remains (``01`` -> ``1``)."""
    d = F.regexp_replace(c, r"^[^1-9]+|[^0-9]", "")
    return F.when(c.isNotNull() & (d != ""), d)


def number_to_rate(percent: Column) -> Column:
    """A percentage divided by 100 once, as decimal(12,6)."""
    return F.round(percent / F.lit(100), 6).try_cast("decimal(12,6)")


def percent_to_rate(percent_text: Column) -> Column:
    """A percentage text divided by 100 once, as decimal(12,6); null when absent or not a number."""
    return number_to_rate(parse_number_or_null(percent_text))


def rate_label(name: Column, rate: Column) -> Column:
    """``NAME (R%)`` with R = rate x 100 without trailing zeros (0.19 -> ``IVA (19%)``)."""
    pct = (rate * F.lit(100)).cast("decimal(20,6)").cast("string")
    pct = F.regexp_replace(F.regexp_replace(pct, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.concat(name, F.lit(" ("), pct, F.lit("%)"))


def tax_label_name(tax_name: Column) -> Column:
    """Tax names as report concepts: trimmed and upper-cased, so ``Iva`` and ``IVA`` merge."""
    return F.upper(strip(tax_name))


# Free-text load batch states and the ledger state each folds to; anything else is queued.
BATCH_STATUS_WORDS = {
    "queued": ["queued", "upload", "uploaded", "start"],
    "processing": ["processing", "running"],
    "done": ["done", "finished", "ok"],
    "error": ["error", "failed", "fail"],
}


def fold_batch_status(status: Column) -> Column:
    """Fold a free-text batch status into queued, processing, done or error."""
    s = F.lower(strip(status))
    out = None
    for state, words in BATCH_STATUS_WORDS.items():
        cond = s.isin(words)
        out = F.when(cond, F.lit(state)) if out is None else out.when(cond, F.lit(state))
    return out.otherwise(F.lit("queued"))
