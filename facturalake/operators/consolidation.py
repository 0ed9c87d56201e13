"""Union line detail from several runs into one wide table, one column per tax and rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturalake.functions.tax import rate_label, tax_label_name

LINE_KEY = ["origin", "tenant_id", "document", "line_id"]


def _wide(lines: DataFrame, taxes: DataFrame) -> DataFrame:
    label = F.when(F.col("tax_rate").isNull(), tax_label_name(F.col("tax_name"))).otherwise(
        rate_label(tax_label_name(F.col("tax_name")), F.col("tax_rate")))
    long = taxes.select(*LINE_KEY, label.alias("label"), "tax_amount")
    labels = sorted(r[0] for r in long.select("label").distinct().collect())  # one for each tax and rate
    pivoted = long.groupBy(*LINE_KEY).pivot("label", labels).agg(F.sum("tax_amount"))
    return lines.join(pivoted, LINE_KEY, "left")


def consolidate(runs: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Wide line detail of every run, unioned by column name; missing tax columns are null.

    Each run is a (lines, taxes) pair keyed by origin, tenant, document and line id; line numbers may repeat.
    Tax columns are sorted by name after the fixed line columns.
    """
    out = None
    for lines, taxes in runs:
        w = _wide(lines, taxes)
        out = w if out is None else out.unionByName(w, allowMissingColumns=True)
    fixed = [c for c in out.columns if c in (*LINE_KEY, "line_no", "product", "quantity", "base", "total")]
    tax_cols = sorted(c for c in out.columns if c not in fixed)
    return out.select(*fixed, *[F.col(f"`{c}`") for c in tax_cols])
