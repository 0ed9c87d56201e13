"""Parse payloads once into nested document rows, and project every extraction from them.

A parsed row carries the payload identity, the envelope (when wrapped) and the document,
each as the struct ``from_xml`` produced.  Extraction is per-row array and struct access,
so none of it shuffles.  A document that fails to parse becomes a row with a status,
never a job failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturalake.functions.amounts import parse_amount, stripped_amount, stripped_number_or_null, to_money, to_quantity
from facturalake.functions.dates import parse_issue_date, parse_issue_time
from facturalake.functions.tax import number_to_rate, tax_code_digits
from facturalake.functions.text import clean_text, let, strip
from facturalake.operators.ubl_schema import CORRUPT, DOCUMENT, ENVELOPE, FROM_XML_OPTIONS
from facturalake.sources.payloads import DOCUMENT_KINDS, declares_doctype, repair_text, root_kind_of, without_controls

MONEY38 = "decimal(38,2)"


# ---------------------------------------------------------------- path helpers

def _field(name: str):
    return lambda x: x[name]


def values_at(root: Column, path: str) -> Column:
    """All values at ``path`` (``A/B/C``) under a struct, in document order, as one array."""
    parts = path.split("/")
    cur = root[parts[0]]
    for p in parts[1:]:
        cur = F.flatten(F.filter(F.transform(cur, _field(p)), lambda a: a.isNotNull()))
    return cur


def first_at(root: Column, path: str) -> Column:
    """The first value at ``path``, or null.

    Mostly that is the value under the first element of each step. Only where that one is missing and
    elements on the way repeat are all values gathered.
    """
    *steps, last = path.split("/")
    holder, repeated = root, F.lit(False)
    for step in steps:
        repeated = repeated | (F.size(holder[step]) > 1)
        holder = F.get(holder[step], 0)
    first = F.get(holder[last], 0)
    return F.coalesce(first, F.when(repeated, F.get(values_at(root, path), 0))) if steps else first


def text_at(root: Column, path: str) -> Column:
    """Text of the first element at ``path``, stripped when it was parsed; null when absent or empty."""
    return first_at(root, path)


# ---------------------------------------------------------------- parsing

def parse_payloads(sanitized: DataFrame) -> DataFrame:
    """Parse envelopes and documents; add ``doc_kind``, ``env``, ``doc`` and a ``parse_status``.

    ``parse_status`` is ``unsupported`` (root is no document and no envelope holding one),
    ``malformed`` (not well-formed after repair, or a DOCTYPE) or ``parsed``.  Input rows are
    sanitized payloads (``xml``, ``root_kind``, ``has_doctype``) with status ``ok``.
    """
    is_env = F.col("root_kind") == "AttachedDocument"
    env = F.when(is_env & F.col("xml").isNotNull(), F.from_xml(F.col("xml"), ENVELOPE, FROM_XML_OPTIONS))
    staged = sanitized.withColumn("env", env)
    env_ok = is_env & F.col("env").isNotNull() & F.col(f"env.{CORRUPT}").isNull()
    inner_raw = first_at(F.col("env"), "Attachment/ExternalReference/Description")
    # Columns of their own, so that each is worked out once however often it is used.
    staged = (staged.withColumn("_inner_raw", inner_raw).withColumn("_inner", without_controls(F.col("_inner_raw")))
              .withColumn("_inner_kind", root_kind_of(F.col("_inner"))))
    inner_kind = F.when(F.col("_inner_kind").isin(*DOCUMENT_KINDS), F.col("_inner_kind")).otherwise(F.lit("unsupported"))
    staged = (staged
              .withColumn("env_ok", F.coalesce(env_ok, F.lit(False)))
              .withColumn("doc_kind", F.when(is_env, F.when(F.col("env_ok"), inner_kind))
                          .otherwise(F.col("root_kind")))
              .withColumn("doc_xml", F.when(is_env, F.when(F.col("env_ok"), repair_text(F.col("_inner"), inner_kind)))
                          .otherwise(F.col("xml")))
              .withColumn("doc_doctype", F.col("has_doctype") | F.coalesce(
                  F.when(is_env, declares_doctype(F.col("_inner_raw"))), F.lit(False)))
              .withColumn("env", F.col("env").dropFields("Attachment"))  # its text is in doc_xml
              .drop("_inner_raw", "_inner", "_inner_kind"))
    doc_ok_kind = F.col("doc_kind").isin(*DOCUMENT_KINDS)
    staged = staged.withColumn(
        "doc", F.when(doc_ok_kind & ~F.col("doc_doctype") & F.col("doc_xml").isNotNull(),
                      F.from_xml(F.col("doc_xml"), DOCUMENT, FROM_XML_OPTIONS)))
    doc_ok = F.col("doc").isNotNull() & F.col(f"doc.{CORRUPT}").isNull()
    status = (F.when(F.col("root_kind") == "unsupported", F.lit("unsupported"))
              .when(is_env & F.col("has_doctype"), F.lit("malformed"))
              .when(is_env & ~F.col("env_ok"), F.lit("malformed"))
              .when(~doc_ok_kind, F.lit("unsupported"))
              .when(F.col("doc_doctype"), F.lit("malformed"))
              .when(~F.coalesce(doc_ok, F.lit(False)), F.lit("malformed"))
              .otherwise(F.lit("parsed")))
    return staged.withColumn("parse_status", status).withColumn("line_count", F.size(document_lines(F.col("doc"))))


def document_lines(doc: Column) -> Column:
    """InvoiceLine, CreditNoteLine and DebitNoteLine elements in one array."""
    invoiced, credited, debited = doc["InvoiceLine"], doc["CreditNoteLine"], doc["DebitNoteLine"]
    every = F.flatten(F.filter(F.array(invoiced, credited, debited), lambda a: a.isNotNull()))
    return F.when(invoiced.isNotNull() & credited.isNull() & debited.isNull(), invoiced).otherwise(every)


def kept_documents(parsed: DataFrame) -> DataFrame:
    """Parsed documents with at least one line: the documents extraction works on."""
    return parsed.filter((F.col("parse_status") == "parsed") & (F.col("line_count") > 0))


# ---------------------------------------------------------------- headers

def raw_type(doc: Column) -> Column:
    return F.coalesce(text_at(doc, "InvoiceTypeCode"), text_at(doc, "CreditNoteTypeCode"),
                      text_at(doc, "DebitNoteTypeCode"), text_at(doc, "DocumentType"), text_at(doc, "ProfileID"))


def cited_cufe() -> Column:
    """The CUFE of the first invoice that a note in column ``doc`` refers to."""
    return first_at(F.col("doc"), "BillingReference/InvoiceDocumentReference/UUID")["_VALUE"]


def header_columns() -> list[Column]:
    """Header fields of the parsed document in column ``doc``."""
    doc = F.col("doc")
    is_note = F.col("doc_kind").isin("CreditNote", "DebitNote")
    parent = F.when(is_note, text_at(doc, "BillingReference/InvoiceDocumentReference/ID")).otherwise(
        text_at(doc, "ParentDocumentID"))
    return [
        text_at(doc, "ID").alias("doc_number"),
        parse_issue_date(text_at(doc, "IssueDate")).alias("issue_date"),
        parse_issue_time(text_at(doc, "IssueTime")).alias("issue_time"),
        text_at(doc, "CustomizationID").alias("customization_id"),
        text_at(doc, "ProfileID").alias("profile_id"),
        text_at(doc, "OrderReference/ID").alias("order_number"),
        parse_issue_date(text_at(doc, "OrderReference/IssueDate")).alias("order_date"),
        text_at(doc, "PaymentMeans/PaymentMeansCode").alias("payment_means"),
        text_at(doc, "PaymentMeans/PaymentID").alias("payment_id"),
        raw_type(doc).alias("raw_type"),
        parent.alias("parent_number"),
    ]


def extract_headers(docs: DataFrame) -> DataFrame:
    return docs.select("tenant_id", "source_name", *header_columns())


# ---------------------------------------------------------------- parties

def _party_struct(holder: str, envelope_nit: Column) -> Column:
    def fields(party: Column, addr: Column) -> Column:
        address = F.concat_ws(" ", text_at(addr, "StreetName"), text_at(addr, "BuildingNumber"),
                              text_at(addr, "AddressLine/Line"))
        nit = F.coalesce(envelope_nit, text_at(party, "PartyTaxScheme/CompanyID"),
                         text_at(party, "PartyIdentification/ID"))
        return F.struct(
            nit.alias("nit"),
            F.coalesce(text_at(party, "PartyLegalEntity/RegistrationName"), text_at(party, "PartyName/Name")).alias(
                "legal_name"),
            text_at(party, "PartyName/Name").alias("trade_name"),
            text_at(party, "PartyTaxScheme/RegistrationName").alias("tax_registration_name"),
            text_at(party, "PartyTaxScheme/TaxLevelCode").alias("tax_level_code"),
            text_at(party, "PartyTaxScheme/TaxScheme/ID").alias("tax_scheme_id"),
            text_at(party, "PartyTaxScheme/TaxScheme/Name").alias("tax_scheme_name"),
            F.when(address != "", address).alias("address"),
            text_at(addr, "Country/IdentificationCode").alias("country"),
            text_at(addr, "CountrySubentity").alias("department"),
            text_at(addr, "CityName").alias("city"),
            text_at(party, "Contact/Telephone").alias("phone"),
            text_at(party, "Contact/ElectronicMail").alias("email"),
        )

    def with_address(party: Column) -> Column:
        addr = F.coalesce(F.get(party["PostalAddress"], 0), first_at(party, "PhysicalLocation/Address"))
        return let(addr, lambda a: fields(party, a))

    return let(first_at(F.col("doc"), f"{holder}/Party"), with_address)


def envelope_nits() -> tuple[Column, Column]:
    env = F.col("env")
    return (text_at(env, "SenderParty/PartyTaxScheme/CompanyID"), text_at(env, "ReceiverParty/PartyTaxScheme/CompanyID"))


def party_columns() -> list[Column]:
    sender, receiver = envelope_nits()
    return [_party_struct("AccountingSupplierParty", sender).alias("supplier"),
            _party_struct("AccountingCustomerParty", receiver).alias("customer")]


def extract_parties(docs: DataFrame) -> DataFrame:
    """Two rows per document: the supplier and the customer, envelope NITs applied."""
    both = docs.select("tenant_id", "source_name", *party_columns())
    rows = both.select("tenant_id", "source_name", F.inline(F.array(
        F.struct(F.lit("supplier").alias("role"), F.col("supplier").alias("p")),
        F.struct(F.lit("customer").alias("role"), F.col("customer").alias("p")))))
    return rows.select("tenant_id", "source_name", "role", "p.*")


# ---------------------------------------------------------------- fiscal ids

def _candidates(uuids: Column, pass_no: int) -> Column:
    return F.transform(F.coalesce(uuids, F.array().cast("array<struct<_VALUE:string,_schemeName:string>>")),
                       lambda u: F.struct(u["_VALUE"].alias("v"), F.upper(u["_schemeName"]).alias("s"),
                                          F.lit(pass_no).alias("p")))


def fiscal_id_column() -> Column:
    """struct(cufe, cude) from root UUIDs, then the envelope's referenced and embedded UUIDs."""
    is_env = F.col("root_kind") == "AttachedDocument"
    root_uuids = F.when(is_env, F.col("env.UUID")).otherwise(F.col("doc.UUID"))
    cands = F.concat(
        _candidates(root_uuids, 1),
        _candidates(F.when(is_env, values_at(F.col("env"), "ParentDocumentLineReference/DocumentReference/UUID")), 2),
        _candidates(F.when(is_env, F.col("doc.UUID")), 3))
    root_invoice = F.col("root_kind") == "Invoice"
    zero = F.struct(F.lit(None).cast("string").alias("cufe"), F.lit(None).cast("string").alias("cude"))

    def step(acc, c):
        v, s = c["v"], c["s"]
        usable = v.isNotNull() & s.isNotNull()
        cude = s.contains("CUDE")
        cufe = ~cude & s.contains("CUFE")
        sha = ~cude & ~cufe & s.contains("SHA384")
        first_pass = c["p"] == 1
        to_cufe = usable & (cufe | (sha & ((first_pass & root_invoice) | (~first_pass & acc["cufe"].isNull()))))
        to_cude = usable & (cude | (sha & ((first_pass & ~root_invoice) | (~first_pass & acc["cufe"].isNotNull()))))
        return F.struct(F.coalesce(acc["cufe"], F.when(to_cufe, v)).alias("cufe"),
                        F.coalesce(acc["cude"], F.when(to_cude, v)).alias("cude"))

    return F.aggregate(cands, zero, step)


def extract_fiscal_ids(docs: DataFrame) -> DataFrame:
    ids = fiscal_id_column()
    return docs.select("tenant_id", "source_name", ids["cufe"].alias("cufe"), ids["cude"].alias("cude"))


# ---------------------------------------------------------------- totals

TOTAL_FIELDS = (("subtotal", "LineExtensionAmount"), ("discounts", "AllowanceTotalAmount"),
                ("tax_exclusive", "TaxExclusiveAmount"), ("tax_inclusive", "TaxInclusiveAmount"),
                ("payable", "PayableAmount"), ("charges", "ChargeTotalAmount"), ("rounding", "PayableRoundingAmount"))


def _first_anywhere(xml: Column, element: str) -> Column:
    """Text of the first element named ``element`` at any depth of the document text."""
    pat = rf"<(?:[A-Za-z_][A-Za-z0-9._-]*:)?{element}(?:\s[^>]*)?>([^<]*)</"
    return F.when(xml.rlike(pat), F.regexp_extract(xml, pat, 1))


def _block_anywhere(xml: Column, block: str) -> Column:
    pat = rf"(?s)(<(?:[A-Za-z_][A-Za-z0-9._-]*:)?{block}[\s>].*?</(?:[A-Za-z_][A-Za-z0-9._-]*:)?{block}\s*>)"
    return F.when(xml.rlike(pat), F.regexp_extract(xml, pat, 1))


def _totals_block() -> Column:
    """The document's own monetary totals: requested ones for debit notes, else legal ones."""
    doc = F.col("doc")
    return F.when(F.col("doc_kind") == "DebitNote", F.get(doc["RequestedMonetaryTotal"], 0)).otherwise(
        F.get(doc["LegalMonetaryTotal"], 0))


def block_payable() -> Column:
    """PayableAmount of the document's own monetary totals; 0 when it is missing, empty or invalid."""
    return F.coalesce(to_money(stripped_amount(text_at(_totals_block(), "PayableAmount"))), to_money(F.lit(0)))


def totals_column() -> Column:
    """struct of the seven monetary totals, by the debit-note and zero-payable rules."""
    xml, expected = F.col("doc_xml"), _totals_block()
    deep_block = _block_anywhere(xml, "(?:Legal|Requested)MonetaryTotal")
    fields = []
    for name, element in TOTAL_FIELDS:
        from_struct = text_at(expected, element)
        from_deep = clean_text(_first_anywhere(deep_block, element))
        amount = F.when(expected.isNotNull(), stripped_amount(from_struct)).otherwise(parse_amount(from_deep))
        if name in ("payable", "tax_inclusive"):
            retry = parse_amount(strip(_first_anywhere(xml, element)))
            amount = let(amount, lambda a: F.when(a != 0, a))
            amount = F.coalesce(amount, retry)
        fields.append(to_money(amount).alias(name))
    return F.struct(*fields)


def extract_totals(docs: DataFrame) -> DataFrame:
    t = totals_column()
    return docs.select("tenant_id", "source_name", *[t[n].alias(n) for n, _ in TOTAL_FIELDS])


# ---------------------------------------------------------------- taxes and lines

def _tax_rows(tax_totals: Column, withholding: bool) -> Column:
    """array<struct> of the TaxSubtotal rows under ``tax_totals``."""
    subs = F.flatten(F.filter(F.transform(tax_totals, _field("TaxSubtotal")), lambda a: a.isNotNull()))

    def texts(s):
        return F.struct(text_at(s, "TaxCategory/TaxScheme/ID").alias("code"), text_at(s, "TaxCategory/TaxScheme/Name").alias("name"),
                        text_at(s, "TaxCategory/Percent").alias("percent"), text_at(s, "TaxAmount").alias("amount"))

    def one(t):
        return F.struct(
            t["code"].alias("raw_code"),
            t["percent"].alias("raw_percent"),
            F.coalesce(t["name"], F.concat(F.lit("Tax_"), t["code"]), F.lit("Unknown")).alias("tax_name"),
            tax_code_digits(t["code"]).alias("tax_code"),
            number_to_rate(stripped_number_or_null(t["percent"])).alias("tax_rate"),
            to_money(stripped_amount(t["amount"])).alias("tax_amount"),
            F.lit(withholding).alias("is_withholding"))

    return F.coalesce(F.transform(F.transform(subs, texts), one), F.array())


def tax_rows_of(holder: Column) -> Column:
    """TaxTotal rows then WithholdingTaxTotal rows of a document or a line."""
    return F.concat(_tax_rows(holder["TaxTotal"], False), _tax_rows(holder["WithholdingTaxTotal"], True))


def header_tax_column() -> Column:
    """Document-level taxes summed per (name, code, rate, withholding), as an array of structs."""
    def group(rows):
        keys = F.array_distinct(F.transform(rows, lambda r: F.struct(
            r["tax_name"].alias("tax_name"), r["tax_code"].alias("tax_code"), r["tax_rate"].alias("tax_rate"),
            r["is_withholding"].alias("is_withholding"))))

        def total(k):
            same = F.filter(rows, lambda r: r["tax_name"].eqNullSafe(k["tax_name"])
                            & r["tax_code"].eqNullSafe(k["tax_code"]) & r["tax_rate"].eqNullSafe(k["tax_rate"])
                            & (r["is_withholding"] == k["is_withholding"]))
            amount = F.aggregate(same, F.lit(0).cast(MONEY38), lambda acc, r: (acc + r["tax_amount"]).cast(MONEY38))
            return F.struct(k["tax_name"].alias("tax_name"), k["tax_code"].alias("tax_code"),
                            k["tax_rate"].alias("tax_rate"), k["is_withholding"].alias("is_withholding"),
                            amount.cast("decimal(18,2)").alias("tax_amount"))

        return F.transform(keys, total)

    return let(tax_rows_of(F.col("doc")), group)


def line_column() -> Column:
    """array of line structs: position, SKU, description, amounts, total and taxes.

    Built in three passes over the line array (texts, then amounts, then the total), so
    each value is computed once and referenced by name afterwards.
    """
    def texts(line, i):
        item = F.get(line["Item"], 0)
        sku = F.coalesce(text_at(item, "SellersItemIdentification/ID"), text_at(item, "StandardItemIdentification/ID"),
                         text_at(item, "BuyersItemIdentification/ID"))
        qty = F.coalesce(text_at(line, "InvoicedQuantity"), text_at(line, "CreditedQuantity"),
                         text_at(line, "DebitedQuantity"))
        own = values_at(line, "AllowanceCharge/Amount")  # an empty one counts as well
        discount = F.when(F.size(own) > 0, F.get(own, 0)).otherwise(text_at(line, "Price/AllowanceCharge/Amount"))
        return F.struct(
            (i + 1).cast("int").alias("line_no"), sku.alias("sku"), text_at(item, "Description").alias("product"),
            qty.alias("qty_text"), text_at(line, "Price/PriceAmount").alias("price_text"),
            text_at(line, "LineExtensionAmount").alias("base_text"), discount.alias("discount_text"),
            tax_rows_of(line).alias("taxes"))

    def amounts(t):
        own_tax = F.aggregate(F.filter(t["taxes"], lambda x: ~x["is_withholding"]), F.lit(0).cast(MONEY38),
                              lambda acc, x: (acc + x["tax_amount"]).cast(MONEY38))
        return F.struct(
            t["line_no"].alias("line_no"), t["sku"].alias("sku"), t["product"].alias("product"),
            to_quantity(stripped_amount(t["qty_text"])).alias("quantity"),
            to_money(stripped_amount(t["price_text"])).alias("unit_price"),
            to_money(stripped_amount(t["base_text"])).alias("base"),
            to_money(stripped_amount(t["discount_text"])).alias("discount"),
            own_tax.alias("own_tax"), t["taxes"].alias("taxes"))

    def finish(a):
        return F.struct(
            a["line_no"].alias("line_no"), a["sku"].alias("sku"), a["product"].alias("product"),
            a["quantity"].alias("quantity"), a["unit_price"].alias("unit_price"), a["base"].alias("base"),
            a["discount"].alias("discount"),
            (a["base"] + a["own_tax"] - a["discount"]).cast("decimal(18,2)").alias("total"),
            a["taxes"].alias("taxes"))

    return F.transform(F.transform(F.transform(document_lines(F.col("doc")), texts), amounts), finish)


def merged_tax_column(lines: Column, header_taxes: Column) -> Column:
    """One tax list per document in which each tax counts once.

    Every line TaxSubtotal (with its line number) is kept; a document-level tax is added
    only when neither its code nor its lower-cased name occurs among the line taxes.
    """
    line_taxes = F.flatten(F.transform(lines, lambda ln: F.transform(ln["taxes"], lambda t: F.struct(
        ln["line_no"].alias("line_no"), t["tax_name"].alias("tax_name"), t["tax_code"].alias("tax_code"),
        t["tax_rate"].alias("tax_rate"), t["tax_amount"].alias("tax_amount"),
        t["is_withholding"].alias("is_withholding")))))

    def merge(lt):
        extra = F.filter(header_taxes, lambda h: ~F.exists(
            lt, lambda t: (t["tax_code"] == h["tax_code"]) | (F.lower(t["tax_name"]) == F.lower(h["tax_name"]))
        ).eqNullSafe(True))
        extra = F.transform(extra, lambda h: F.struct(
            F.lit(None).cast("int").alias("line_no"), h["tax_name"].alias("tax_name"),
            h["tax_code"].alias("tax_code"), h["tax_rate"].alias("tax_rate"), h["tax_amount"].alias("tax_amount"),
            h["is_withholding"].alias("is_withholding")))
        return F.concat(lt, extra)

    return let(line_taxes, merge)
