"""Amounts written with Colombian or US separators, read as exact decimals.

Rule: with both ``,`` and ``.`` the later one is the decimal mark and the other marks
thousands.  With commas only, several commas, or a single comma followed by exactly
three characters, mark thousands; any other single comma is the decimal mark.  Text that
is then not a plain signed decimal, or empty, reads as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from facturalake.functions.text import let, strip

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WIDE = "decimal(38,10)"


def _last_index(s: Column, ch: str) -> Column:
    """1-based position of the last ``ch`` in ``s``; 0 when absent."""
    rev = F.instr(F.reverse(s), ch)
    return F.when(rev == 0, F.lit(0)).otherwise(F.length(s) - rev + 1)


def canonical_number_text(c: Column) -> Column:
    """Rewrite amount text into plain ``[-]digits.digits`` form (or leave it invalid)."""
    def rewrite(s):
        last_comma = _last_index(s, ",")
        last_dot = _last_index(s, ".")
        n_commas = F.length(s) - F.length(F.regexp_replace(s, ",", ""))
        both = (last_comma > 0) & (last_dot > 0)
        comma_decimal_both = F.regexp_replace(F.regexp_replace(s, r"\.", ""), ",", ".")
        dot_decimal_both = F.regexp_replace(s, ",", "")
        commas_are_thousands = (n_commas > 1) | (F.length(s) - last_comma == 3)
        return (
            F.when(both & (last_comma > last_dot), comma_decimal_both)
            .when(both, dot_decimal_both)
            .when((last_comma > 0) & commas_are_thousands, F.regexp_replace(s, ",", ""))
            .when(last_comma > 0, F.regexp_replace(s, ",", "."))
            .otherwise(s)
        )

    return let(strip(c), rewrite)


def stripped_number_or_null(text: Column) -> Column:
    """``parse_number_or_null`` for text without surrounding whitespace, which is read several times.

    The separator rule leaves plain decimals as they are, so only other texts are rewritten.
    """
    rewritten = let(canonical_number_text(text), lambda t: F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(WIDE)))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(WIDE)).when(text.isNotNull(), rewritten)


def parse_number_or_null(c: Column) -> Column:
    """Amount text as decimal(38,10) by the separator rule; null when invalid or empty."""
    return let(strip(c), stripped_number_or_null)


def stripped_amount(text: Column) -> Column:
    """``parse_amount`` for text without surrounding whitespace, which is read several times."""
    return F.coalesce(stripped_number_or_null(text), F.lit(0).cast(WIDE))


def parse_amount(c: Column) -> Column:
    """Amount text as decimal(38,10); null, empty or invalid text gives 0."""
    return F.coalesce(parse_number_or_null(c), F.lit(0).cast(WIDE))


def to_money(c: Column) -> Column:
    """Round half up to cents and store as decimal(18,2)."""
    return F.round(c, 2).try_cast("decimal(18,2)")


def to_quantity(c: Column) -> Column:
    """Round half up to four places and store as decimal(18,4)."""
    return F.round(c, 4).try_cast("decimal(18,4)")
