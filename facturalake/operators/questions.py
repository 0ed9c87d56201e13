"""Everyday billing questions over the stored ledger.

Each function answers one kind of question for every tenant at once; all groupings and
joins carry ``tenant_id``.  Lines and taxes are aggregated per document before they meet
the document table, so a document's lines never multiply its taxes and the shuffles
carry one row per document instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facturalake.operators.ledger_model import in_period, invoices, newest_first

MONEY24 = "decimal(24,2)"
DOC_KEY = ["tenant_id", "document_id"]


def _zero(c, t=MONEY24):
    return F.coalesce(c, F.lit(0).cast(t))


def _ranked(df: DataFrame, order, limit: int | None, partition=("tenant_id",)) -> DataFrame:
    """Number rows 1..n per partition in ``order`` and keep ranks up to ``limit``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    out = df.withColumn("rank", F.row_number().over(w))
    return out.filter(F.col("rank") <= limit) if limit is not None else out


def _party_column(role: str | None) -> list[str]:
    if role == "supplier":
        return ["sender_nit"]
    if role == "customer":
        return ["receiver_nit"]
    if role is None:
        return ["sender_nit", "receiver_nit"]
    raise ValueError(f"unknown role {role!r}")


def documents_by_nit(documents: DataFrame, nit: str, role: str | None = None, limit: int = 200) -> DataFrame:
    """A party's documents of every type, newest first per tenant, up to ``limit``."""
    cond = None
    for c in _party_column(role):
        term = F.col(c) == F.lit(nit)
        cond = term if cond is None else (cond | term)
    picked = documents.filter(cond).select(
        "tenant_id", "id", "document_id", "document_type", "issue_date", "issue_time",
        "sender_nit", "receiver_nit", "lm_total_a_pagar")
    return _ranked(picked, newest_first(), limit).select(
        "tenant_id", F.col("rank").cast("int").alias("rank"), "id", "document_id", "document_type",
        "issue_date", "issue_time", "sender_nit", "receiver_nit", "lm_total_a_pagar")


def documents_by_type(documents: DataFrame, types) -> DataFrame:
    """Documents whose type is one of ``types``."""
    return documents.filter(F.col("document_type").isin(list(types))).select(
        "tenant_id", "id", "document_id", "document_type", "issue_date")


def documents_in_period(documents: DataFrame, start: str, end: str, types=("invoice",)) -> DataFrame:
    """Documents of ``types`` issued in ``[start, end)``; undated documents never qualify."""
    return documents.filter(F.col("document_type").isin(list(types)) & in_period(F.col("issue_date"), start, end)).select(
        "tenant_id", "id", "document_id", "issue_date", "lm_total_a_pagar")


def products_above_price(lines: DataFrame, price) -> DataFrame:
    """Distinct products per tenant sold above a unit price, with their highest such price."""
    return (lines.filter(F.col("producto").isNotNull() & (F.col("precio_unitario") > F.lit(price).cast("decimal(18,2)")))
            .groupBy("tenant_id", "producto").agg(F.max("precio_unitario").alias("max_price")))


def documents_by_party_name(documents: DataFrame, parties: DataFrame, text: str, role: str | None = None,
                            limit: int = 200) -> DataFrame:
    """Documents with a party whose legal name contains ``text`` (case-insensitive), newest first."""
    p = parties.filter(F.lower(F.col("razon_social")).contains(text.lower()))
    if role is not None:
        p = p.filter(F.col("role") == role)
    p = p.select("tenant_id", F.col("document_id").alias("id")).distinct()
    picked = documents.join(p, ["tenant_id", "id"], "left_semi").select(
        "tenant_id", "id", "document_id", "issue_date", "issue_time", "sender_nit", "receiver_nit")
    return _ranked(picked, newest_first(), limit).select(
        "tenant_id", F.col("rank").cast("int").alias("rank"), "id", "document_id", "issue_date",
        "sender_nit", "receiver_nit")


def documents_with_tax(documents: DataFrame, taxes: DataFrame, code: str, rate=None) -> DataFrame:
    """Invoices with at least one tax row (line or header) of ``code``, at ``rate`` when given."""
    t = taxes.filter(F.col("tax_code") == code)
    if rate is not None:
        t = t.filter(F.col("tax_rate") == F.lit(rate).cast("decimal(12,6)"))
    t = t.select("tenant_id", F.col("document_id").alias("id"))
    return invoices(documents).join(t, ["tenant_id", "id"], "left_semi").select("tenant_id", "id", "document_id")


def documents_with_product(documents: DataFrame, lines: DataFrame, text: str) -> DataFrame:
    """Documents of any type with a line whose description contains ``text`` (case-insensitive)."""
    m = lines.filter(F.lower(F.col("producto")).contains(text.lower())).select(
        "tenant_id", F.col("document_id").alias("id"))
    return documents.join(m, ["tenant_id", "id"], "left_semi").select("tenant_id", "id", "document_id", "document_type")


def line_sums(lines: DataFrame) -> DataFrame:
    """Per document: summed line base (null as 0), summed line totals and line count."""
    return lines.groupBy("tenant_id", F.col("document_id").alias("id")).agg(
        F.sum(_zero(F.col("base"), "decimal(18,2)")).cast(MONEY24).alias("base"),
        F.sum(_zero(F.col("total"), "decimal(18,2)")).cast(MONEY24).alias("lines_total"),
        F.count(F.lit(1)).alias("line_count"))


def tax_sums(taxes: DataFrame, code: str | None = None) -> DataFrame:
    """Per document: summed tax amounts of every row (line and header), or only ``code``."""
    t = taxes if code is None else taxes.filter(F.col("tax_code") == code)
    return t.groupBy("tenant_id", F.col("document_id").alias("id")).agg(
        F.sum("tax_amount").cast(MONEY24).alias("tax"))


def base_plus_tax(documents: DataFrame, lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """Each document's summed line base and summed taxes, aggregated separately so neither multiplies the other."""
    out = (documents.select("tenant_id", "id")
           .join(line_sums(lines), ["tenant_id", "id"], "left")
           .join(tax_sums(taxes), ["tenant_id", "id"], "left"))
    return out.select("tenant_id", "id", _zero(F.col("base")).alias("base"), _zero(F.col("tax")).alias("tax"),
                      F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"))


def _one_party(parties: DataFrame, role: str) -> DataFrame:
    """One party row per document for ``role`` (the first stored, when a document has several)."""
    w = Window.partitionBy("tenant_id", "document_id").orderBy("id")
    return (parties.filter(F.col("role") == role)
            .withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n"))


def totals_by_city(documents: DataFrame, parties: DataFrame, role: str = "customer") -> DataFrame:
    """Invoice count and payable total per municipality of the party with ``role``."""
    p = _one_party(parties, role).select("tenant_id", F.col("document_id").alias("id"), "municipio")
    return (invoices(documents).select("tenant_id", "id", "lm_total_a_pagar")
            .join(p, ["tenant_id", "id"], "left")
            .groupBy("tenant_id", "municipio")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("lm_total_a_pagar").cast(MONEY24).alias("total")))


def latest_invoice(documents: DataFrame) -> DataFrame:
    """Each tenant's newest invoice (POS documents and notes excluded)."""
    return (_ranked(invoices(documents), newest_first(), 1)
            .select("tenant_id", "id", "document_id", "issue_date", "issue_time", "lm_total_a_pagar"))


def latest_invoice_totals(documents: DataFrame, lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """Base, tax and payable totals of each tenant's newest invoice.

    The newest invoice (one row per tenant, so a tiny side) drives semi joins that cut
    lines and taxes down to that document before they are summed.
    """
    latest = latest_invoice(documents).select("tenant_id", "id", F.col("lm_total_a_pagar").alias("payable"))
    keys = latest.select("tenant_id", F.col("id").alias("document_id"))
    ls = line_sums(lines.join(keys, ["tenant_id", "document_id"], "left_semi"))
    ts = tax_sums(taxes.join(keys, ["tenant_id", "document_id"], "left_semi"))
    out = latest.join(ls, ["tenant_id", "id"], "left").join(ts, ["tenant_id", "id"], "left")
    return out.select("tenant_id", "id", _zero(F.col("base")).alias("base"), _zero(F.col("tax")).alias("tax"), "payable")


def top_parties(documents: DataFrame, role: str = "supplier", k: int = 5, start: str | None = None,
                end: str | None = None) -> DataFrame:
    """Parties ranked by summed invoice payable amount per tenant; ties by NIT ascending."""
    nit = _party_column(role)[0]
    inv = invoices(documents).filter(F.col(nit).isNotNull() & in_period(F.col("issue_date"), start, end))
    totals = inv.groupBy("tenant_id", F.col(nit).alias("nit")).agg(
        _zero(F.sum("lm_total_a_pagar").cast(MONEY24)).alias("total"))
    return _ranked(totals, [F.col("total").desc(), F.col("nit").asc()], k).select(
        "tenant_id", F.col("rank").cast("int").alias("rank"), "nit", "total")


def peak_week(documents: DataFrame, start: str, end: str) -> DataFrame:
    """Each tenant's Monday-based week with the highest invoiced amount in ``[start, end)``; earliest wins ties."""
    inv = invoices(documents).filter(in_period(F.col("issue_date"), start, end))
    weeks = inv.groupBy("tenant_id", F.to_date(F.date_trunc("week", F.col("issue_date"))).alias("week_start")).agg(
        _zero(F.sum("lm_total_a_pagar").cast(MONEY24)).alias("total"))
    return _ranked(weeks, [F.col("total").desc(), F.col("week_start").asc()], 1).select("tenant_id", "week_start", "total")


def slowest_products(documents: DataFrame, lines: DataFrame, k: int = 1, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    """Products with the lowest summed quantity on invoices per tenant; ties by name (binary order)."""
    inv = invoices(documents).filter(in_period(F.col("issue_date"), start, end)).select(
        "tenant_id", F.col("id").alias("document_id"))
    sold = lines.filter(F.col("producto").isNotNull()).join(inv, ["tenant_id", "document_id"], "left_semi")
    q = sold.groupBy("tenant_id", "producto").agg(
        _zero(F.sum("cantidad").cast("decimal(28,4)"), "decimal(28,4)").alias("quantity"))
    return _ranked(q, [F.col("quantity").asc(), F.col("producto").asc()], k).select("tenant_id", "producto", "quantity")


def tax_totals(documents: DataFrame, taxes: DataFrame, tax_schemes: DataFrame, code: str | None = None,
               start: str | None = None, end: str | None = None) -> DataFrame:
    """Summed tax amounts per tax code over each tenant's invoices, with the catalogue name."""
    inv = invoices(documents).filter(in_period(F.col("issue_date"), start, end)).select(
        "tenant_id", F.col("id").alias("document_id"))
    t = taxes if code is None else taxes.filter(F.col("tax_code") == code)
    sums = (t.join(inv, ["tenant_id", "document_id"], "left_semi")
            .groupBy("tenant_id", "tax_code").agg(F.sum("tax_amount").cast(MONEY24).alias("total")))
    names = tax_schemes.select("tax_code", "tax_name")
    return sums.join(names, "tax_code", "left").select("tenant_id", "tax_code", "tax_name", "total")


def vat_by_direction(documents: DataFrame, taxes: DataFrame, tenants: DataFrame, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    """VAT collected on each tenant's sales (it is the sender) and deductible on its purchases (it is the receiver)."""
    own = tenants.select(F.col("id").alias("tenant_id"), F.col("nit").alias("own_nit"))
    vat = tax_sums(taxes, code="1")
    docs = (invoices(documents).filter(in_period(F.col("issue_date"), start, end))
            .select("tenant_id", "id", "sender_nit", "receiver_nit")
            .join(own, "tenant_id").join(vat, ["tenant_id", "id"]))
    sums = docs.groupBy("tenant_id").agg(
        F.sum(F.when(F.col("sender_nit") == F.col("own_nit"), F.col("tax"))).cast(MONEY24).alias("vat_collected"),
        F.sum(F.when(F.col("receiver_nit") == F.col("own_nit"), F.col("tax"))).cast(MONEY24).alias("vat_deductible"))
    return (own.select("tenant_id").join(sums, "tenant_id", "left")
            .select("tenant_id", _zero(F.col("vat_collected")).alias("vat_collected"),
                    _zero(F.col("vat_deductible")).alias("vat_deductible")))


def documents_tax_above(documents: DataFrame, taxes: DataFrame, code: str, threshold) -> DataFrame:
    """Invoices whose summed tax of ``code`` exceeds ``threshold``."""
    sums = tax_sums(taxes, code=code).filter(F.col("tax") > F.lit(threshold).cast(MONEY24))
    return (invoices(documents).select("tenant_id", "id", "document_id")
            .join(sums, ["tenant_id", "id"]).select("tenant_id", "id", "document_id", F.col("tax").alias("tax_sum")))


def _per_tenant(tenants: DataFrame, agg: DataFrame, zero_cols: dict) -> DataFrame:
    out = tenants.select(F.col("id").alias("tenant_id")).join(agg, "tenant_id", "left")
    for c, t in zero_cols.items():
        out = out.withColumn(c, _zero(F.col(c), t))
    return out


def invoice_count(documents: DataFrame, tenants: DataFrame, start: str, end: str, above) -> DataFrame:
    """Per tenant: invoices issued in ``[start, end)`` and invoices whose payable exceeds ``above``."""
    agg = invoices(documents).groupBy("tenant_id").agg(
        F.count_if(in_period(F.col("issue_date"), start, end)).alias("in_period"),
        F.count_if(F.col("lm_total_a_pagar") > F.lit(above).cast("decimal(18,2)")).alias("above"))
    return _per_tenant(tenants, agg, {"in_period": "bigint", "above": "bigint"}).select("tenant_id", "in_period", "above")


def billed_total(documents: DataFrame, tenants: DataFrame, start: str, end: str) -> DataFrame:
    """Per tenant: summed payable amount and count of invoices issued in ``[start, end)``."""
    agg = (invoices(documents).filter(in_period(F.col("issue_date"), start, end)).groupBy("tenant_id")
           .agg(F.sum("lm_total_a_pagar").cast(MONEY24).alias("total"), F.count(F.lit(1)).alias("invoices")))
    return _per_tenant(tenants, agg, {"total": MONEY24, "invoices": "bigint"}).select("tenant_id", "total", "invoices")


def average_invoice(documents: DataFrame, tenants: DataFrame, start: str, end: str) -> DataFrame:
    """Per tenant: mean payable amount of invoices issued in ``[start, end)``, rounded half up to cents."""
    agg = (invoices(documents).filter(in_period(F.col("issue_date"), start, end) & F.col("lm_total_a_pagar").isNotNull())
           .groupBy("tenant_id")
           .agg(F.round(F.avg("lm_total_a_pagar"), 2).cast("decimal(18,2)").alias("average"),
                F.count(F.lit(1)).alias("invoices")))
    out = tenants.select(F.col("id").alias("tenant_id")).join(agg, "tenant_id", "left")
    return out.select("tenant_id", "average", _zero(F.col("invoices"), "bigint").alias("invoices"))


def frequent_suppliers(documents: DataFrame, tenants: DataFrame, more_than: int = 3) -> DataFrame:
    """Suppliers with more than ``more_than`` invoices to the tenant (the tenant's NIT is the receiver)."""
    own = tenants.select(F.col("id").alias("tenant_id"), F.col("nit").alias("own_nit"))
    purchases = (invoices(documents).filter(F.col("sender_nit").isNotNull())
                 .join(own, "tenant_id").filter(F.col("receiver_nit") == F.col("own_nit")))
    return (purchases.groupBy("tenant_id", "sender_nit").agg(F.count(F.lit(1)).alias("invoice_count"))
            .filter(F.col("invoice_count") > more_than))
