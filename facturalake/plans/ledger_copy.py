"""Load documents into a copy of the ledger and verify what storage gives back, row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturalake.operators import ledger_rows
from facturalake.operators.ledger_model import Ledger

LOADED_TABLES = ("inv_documents", "inv_parties", "inv_lines", "inv_taxes")
LINE = "array<struct<line_no int, product string, sku string, quantity decimal(18,4), unit_price decimal(18,2), base decimal(18,2), discount decimal(18,2), total decimal(18,2)>>"
TAX = "array<struct<line_id bigint, tax_name string, tax_code string, tax_rate decimal(12,6), tax_amount decimal(18,2)>>"


def append_to_copy(stored: Ledger, records: DataFrame, batch_id: Column, folder: str) -> Ledger:
    """Write ``stored`` to the new location ``folder``, append the documents of ``records``, and read all of it back."""
    stored.write(folder)
    new = ledger_rows.ledger_from_records(records, stored.batches, batch_id)
    for name in LOADED_TABLES:
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in stored.table(name).schema]
        new.table(name).select(columns).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return Ledger.read(records.sparkSession, folder)


def changed_tables(stored: Ledger, copy: Ledger, records: DataFrame) -> list[str]:
    """The tables whose rows in ``copy``, without those of ``records``, are not the rows of ``stored``, repeats included.

    Rows are compared by their number and the sum of their hashes, so that neither side is sorted or joined with the other.
    """
    added = with_document_id(records).select("tenant_id", "document_id")

    def digest(rows: DataFrame, columns: list[str]) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first())

    changed = []
    for name in LOADED_TABLES:
        before, after = stored.table(name), copy.table(name)
        own = added.withColumnRenamed("document_id", "id") if name == "inv_documents" else added
        if digest(before, before.columns) != digest(after.join(own, own.columns, "left_anti"), before.columns):
            changed.append(name)
    return changed


def with_document_id(records: DataFrame) -> DataFrame:
    return records.withColumn("document_id", ledger_rows.stable_id(F.col("tenant_id"), F.col("source_name")))


def verify_documents(copy: Ledger, records: DataFrame) -> DataFrame:
    """One row for each document of ``records`` with what ``copy`` holds of it, and whether that is complete.

    Complete is a document stored once, with one supplier, one customer, and exactly the lines and taxes of its record,
    in any order: a changed, lost or doubled row shows, and so does a tax of a line that isn't there.
    """
    key = ["tenant_id", "document_id"]
    tax_line = F.when(F.col("t.line_no").isNotNull(), ledger_rows.stable_id(F.col("document_id"), F.col("t.line_no")))
    expected = with_document_id(records)
    taxes = expected.select(*key, F.inline_outer(F.transform("taxes", lambda t: F.struct(t.alias("t"))))).where("t is not null")
    taxes = taxes.groupBy(*key).agg(F.collect_list(F.struct(tax_line.alias("line_id"), *[f"t.{c}" for c in ("tax_name", "tax_code", "tax_rate", "tax_amount")])).cast(TAX).alias("own_taxes"))
    fields = ("line_no", "product", "sku", "quantity", "unit_price", "base", "discount", "total")
    lines = F.transform("lines", lambda line: F.struct(*[line[c].alias(c) for c in fields])).cast(LINE)
    expected = expected.select(*key, "source_name", lines.alias("own_lines")).join(taxes, key, "left")

    def stored(rows: DataFrame, *columns: Column) -> DataFrame:
        return rows.join(expected.select(*key), key, "left_semi").groupBy(*key).agg(F.count(F.lit(1)).alias("n"), *columns)

    documents = stored(copy.documents.withColumn("document_id", F.col("id"))).withColumnRenamed("n", "document_rows")
    parties = stored(copy.parties, F.sort_array(F.collect_list("role")).alias("roles")).withColumnRenamed("n", "party_rows")
    names = ("line_no", "producto", "sku", "cantidad", "precio_unitario", "base", "descuento", "total")
    lines = stored(copy.lines, F.collect_list(F.struct(*names)).cast(LINE).alias("lines"), F.collect_set("id").alias("line_ids"),
                   F.sum("base").alias("base")).withColumnRenamed("n", "line_rows")
    taxes = stored(copy.taxes, F.collect_list(F.struct("line_id", "tax_name", "tax_code", "tax_rate", "tax_amount")).cast(TAX).alias("taxes"),
                   F.collect_set("line_id").alias("taxed"), F.sum("tax_amount").alias("tax")).withColumnRenamed("n", "tax_rows")
    found = expected
    for part in (documents, parties, lines, taxes):
        found = found.join(part, key, "left")

    def same(a: str, b: str, kind: str) -> Column:
        none = F.array().cast(kind)
        return F.sort_array(F.coalesce(a, none)) == F.sort_array(F.coalesce(b, none))

    ids = "array<bigint>"
    placed = F.size(F.array_except(F.coalesce("taxed", F.array().cast(ids)), F.coalesce("line_ids", F.array().cast(ids)))) == 0
    complete = ((F.col("document_rows") == 1) & (F.col("roles") == F.array(F.lit("customer"), F.lit("supplier")))
                & same("own_lines", "lines", LINE) & same("own_taxes", "taxes", TAX) & placed)

    def number(name: str, kind: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return found.select("tenant_id", "source_name", number("party_rows", "bigint"), number("line_rows", "bigint"), number("base", "decimal(24,2)"),
                        number("tax_rows", "bigint"), number("tax", "decimal(24,2)"), F.coalesce(complete, F.lit(False)).alias("complete"))
