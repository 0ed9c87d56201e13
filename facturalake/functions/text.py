"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters folded to their base letter when matching document type descriptions.
ACCENTED = "áéíóúàèìòùäëïöüâêîôûãõñçÁÉÍÓÚÀÈÌÒÙÄËÏÖÜÂÊÎÔÛÃÕÑÇ"
UNACCENTED = "aeiouaeiouaeiouaeiouaoncAEIOUAEIOUAEIOUAEIOUAONC"
WHITESPACE = " \t\n\x0b\f\r"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Expressions that use a value several times would otherwise copy its whole expression
    tree into each use; binding it through a one-element ``transform`` keeps plans small
    and computes the value once per row.
    """
    return F.get(F.transform(F.array(value), body), 0)


def strip(c: Column) -> Column:
    """Remove leading and trailing whitespace, including tabs and line breaks."""
    return F.trim(c, F.lit(WHITESPACE))


def clean_text(c: Column) -> Column:
    """Stripped text, with empty text as null."""
    return let(strip(c), lambda s: F.when(s != "", s))


def fold_accents(c: Column) -> Column:
    """Replace accented Latin letters by their unaccented form."""
    return F.translate(c, ACCENTED, UNACCENTED)
