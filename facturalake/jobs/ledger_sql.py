"""Reference SQL (DuckDB dialect) for the ledger jobs, used to check them.

Each statement reads the tables as views named after them and states the same result as
the job of the same name, written independently as plain SQL.
"""

NEWEST = "issue_date DESC NULLS LAST, coalesce(issue_time, '00:00:00') DESC, document_id DESC, id DESC"

ASSIGN_FISCAL_PERIODS = """
SELECT id, tenant_id,
       CASE WHEN issue_date IS NULL THEN NULL
            ELSE CAST(year(issue_date) AS VARCHAR) || '-C' || CAST((month(issue_date) - 1) // 4 + 1 AS VARCHAR) END AS period,
       CASE WHEN document_type = 'credit_note' THEN -1 ELSE 1 END AS sign
FROM inv_documents
"""

NORMALIZE_BATCH_STATUS = """
SELECT id, tenant_id,
       CASE WHEN lower(trim(status)) IN ('queued', 'upload', 'uploaded', 'start') THEN 'queued'
            WHEN lower(trim(status)) IN ('processing', 'running') THEN 'processing'
            WHEN lower(trim(status)) IN ('done', 'finished', 'ok') THEN 'done'
            WHEN lower(trim(status)) IN ('error', 'failed', 'fail') THEN 'error'
            ELSE 'queued' END AS status
FROM load_batches
"""

PARTY_INDEX = """
SELECT DISTINCT tenant_id, nit, razon_social, role FROM inv_parties
WHERE razon_social IS NOT NULL AND trim(razon_social) <> ''
"""

DOCUMENTS_BY_TYPE = """
SELECT tenant_id, id, document_id, document_type, issue_date FROM inv_documents
WHERE document_type IN ('credit_note', 'debit_note')
"""

DOCUMENTS_IN_PERIOD = """
SELECT tenant_id, id, document_id, issue_date, lm_total_a_pagar FROM inv_documents
WHERE document_type = 'invoice' AND issue_date >= DATE '2024-03-01' AND issue_date < DATE '2024-04-01'
"""

PRODUCTS_ABOVE_PRICE = """
SELECT tenant_id, producto, max(precio_unitario) AS max_price FROM inv_lines
WHERE producto IS NOT NULL AND precio_unitario > 200000.00
GROUP BY tenant_id, producto
"""

DOCUMENTS_WITH_TAX = """
SELECT d.tenant_id, d.id, d.document_id FROM inv_documents d
WHERE d.document_type = 'invoice'
  AND EXISTS (SELECT 1 FROM inv_taxes t WHERE t.document_id = d.id AND t.tenant_id = d.tenant_id
              AND t.tax_code = '4' AND t.tax_rate = 0.08)
"""

DOCUMENTS_WITH_PRODUCT = """
SELECT d.tenant_id, d.id, d.document_id, d.document_type FROM inv_documents d
WHERE EXISTS (SELECT 1 FROM inv_lines l WHERE l.document_id = d.id AND l.tenant_id = d.tenant_id
              AND contains(lower(l.producto), 'arroz'))
"""

BASE_PLUS_TAX = """
WITH l AS (SELECT tenant_id, document_id, sum(coalesce(base, 0)) AS base, count(*) AS line_count
           FROM inv_lines GROUP BY 1, 2),
     t AS (SELECT tenant_id, document_id, sum(tax_amount) AS tax FROM inv_taxes GROUP BY 1, 2)
SELECT d.tenant_id, d.id, coalesce(l.base, 0) AS base, coalesce(t.tax, 0) AS tax,
       coalesce(l.line_count, 0) AS line_count
FROM inv_documents d
LEFT JOIN l ON l.document_id = d.id AND l.tenant_id = d.tenant_id
LEFT JOIN t ON t.document_id = d.id AND t.tenant_id = d.tenant_id
"""

LATEST_INVOICE = f"""
SELECT tenant_id, id, document_id, issue_date, issue_time FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY {NEWEST}) AS rn
  FROM inv_documents WHERE document_type = 'invoice') WHERE rn = 1
"""

LATEST_INVOICE_TOTALS = f"""
WITH latest AS (
  SELECT tenant_id, id, lm_total_a_pagar AS payable FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY {NEWEST}) AS rn
    FROM inv_documents WHERE document_type = 'invoice') WHERE rn = 1)
SELECT x.tenant_id, x.id,
       coalesce((SELECT sum(base) FROM inv_lines l WHERE l.document_id = x.id AND l.tenant_id = x.tenant_id), 0) AS base,
       coalesce((SELECT sum(tax_amount) FROM inv_taxes t WHERE t.document_id = x.id AND t.tenant_id = x.tenant_id), 0)
         AS tax,
       x.payable
FROM latest x
"""

TOP_PARTIES = """
SELECT tenant_id, CAST(rn AS INTEGER) AS rank, nit, total FROM (
  SELECT tenant_id, sender_nit AS nit, coalesce(sum(lm_total_a_pagar), 0) AS total,
         row_number() OVER (PARTITION BY tenant_id ORDER BY coalesce(sum(lm_total_a_pagar), 0) DESC, sender_nit ASC) AS rn
  FROM inv_documents WHERE document_type = 'invoice' AND sender_nit IS NOT NULL
  GROUP BY tenant_id, sender_nit) WHERE rn <= 5
"""

DOCUMENTS_BY_NIT = f"""
SELECT tenant_id, CAST(rn AS INTEGER) AS rank, id, document_id, document_type, issue_date, issue_time, sender_nit,
       receiver_nit, lm_total_a_pagar FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY {NEWEST}) AS rn
  FROM inv_documents WHERE sender_nit = '860555017' OR receiver_nit = '860555017') WHERE rn <= 200
"""

BILLED_TOTAL = """
SELECT t.id AS tenant_id, coalesce(sum(d.lm_total_a_pagar), 0) AS total, count(d.id) AS invoices
FROM tenants t LEFT JOIN inv_documents d ON d.tenant_id = t.id AND d.document_type = 'invoice'
  AND d.issue_date >= DATE '2025-01-01' AND d.issue_date < DATE '2026-01-01'
GROUP BY t.id
"""

INVOICE_COUNT = """
SELECT t.id AS tenant_id,
       count(d.id) FILTER (WHERE d.issue_date >= DATE '2025-01-01' AND d.issue_date < DATE '2025-04-01') AS in_period,
       count(d.id) FILTER (WHERE d.lm_total_a_pagar > 1000000.00) AS above
FROM tenants t LEFT JOIN inv_documents d ON d.tenant_id = t.id AND d.document_type = 'invoice'
GROUP BY t.id
"""

AVERAGE_INVOICE = """
SELECT t.id AS tenant_id, CAST(round(avg(d.lm_total_a_pagar), 2) AS DECIMAL(18,2)) AS average,
       count(d.id) AS invoices
FROM tenants t LEFT JOIN inv_documents d ON d.tenant_id = t.id AND d.document_type = 'invoice'
  AND d.issue_date >= DATE '2026-05-01' AND d.issue_date < DATE '2026-06-01' AND d.lm_total_a_pagar IS NOT NULL
GROUP BY t.id
"""

FREQUENT_SUPPLIERS = """
SELECT d.tenant_id, d.sender_nit, count(*) AS invoice_count
FROM inv_documents d JOIN tenants t ON t.id = d.tenant_id AND d.receiver_nit = t.nit
WHERE d.document_type = 'invoice' AND d.sender_nit IS NOT NULL
GROUP BY d.tenant_id, d.sender_nit HAVING count(*) > 3
"""

TAX_TOTALS = """
SELECT x.tenant_id, x.tax_code, s.tax_name, x.total FROM (
  SELECT t.tenant_id, t.tax_code, sum(t.tax_amount) AS total
  FROM inv_taxes t JOIN inv_documents d ON d.id = t.document_id AND d.tenant_id = t.tenant_id
  WHERE d.document_type = 'invoice' GROUP BY t.tenant_id, t.tax_code) x
LEFT JOIN tax_schemes s ON s.tax_code = x.tax_code
"""

VAT_BY_DIRECTION = """
WITH vat AS (
  SELECT d.tenant_id, d.sender_nit, d.receiver_nit, t.tax_amount
  FROM inv_taxes t JOIN inv_documents d ON d.id = t.document_id AND d.tenant_id = t.tenant_id
  WHERE d.document_type = 'invoice' AND t.tax_code = '1')
SELECT te.id AS tenant_id,
       coalesce(sum(v.tax_amount) FILTER (WHERE v.sender_nit = te.nit), 0) AS vat_collected,
       coalesce(sum(v.tax_amount) FILTER (WHERE v.receiver_nit = te.nit), 0) AS vat_deductible
FROM tenants te LEFT JOIN vat v ON v.tenant_id = te.id
GROUP BY te.id
"""

DOCUMENTS_TAX_ABOVE = """
SELECT d.tenant_id, d.id, d.document_id, sum(t.tax_amount) AS tax_sum
FROM inv_documents d JOIN inv_taxes t ON t.document_id = d.id AND t.tenant_id = d.tenant_id AND t.tax_code = '1'
WHERE d.document_type = 'invoice'
GROUP BY d.tenant_id, d.id, d.document_id HAVING sum(t.tax_amount) > 500000.00
"""

TOTALS_BY_CITY = """
WITH p AS (SELECT tenant_id, document_id, municipio FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, document_id ORDER BY id) AS rn
  FROM inv_parties WHERE role = 'customer') WHERE rn = 1)
SELECT d.tenant_id, p.municipio, count(*) AS invoices, sum(d.lm_total_a_pagar) AS total
FROM inv_documents d LEFT JOIN p ON p.document_id = d.id AND p.tenant_id = d.tenant_id
WHERE d.document_type = 'invoice'
GROUP BY d.tenant_id, p.municipio
"""

PEAK_WEEK = """
SELECT tenant_id, week_start, total FROM (
  SELECT tenant_id, week_start, total,
         row_number() OVER (PARTITION BY tenant_id ORDER BY total DESC, week_start ASC) AS rn FROM (
    SELECT tenant_id, CAST(date_trunc('week', issue_date) AS DATE) AS week_start,
           coalesce(sum(lm_total_a_pagar), 0) AS total
    FROM inv_documents WHERE document_type = 'invoice'
      AND issue_date >= DATE '2025-01-01' AND issue_date < DATE '2026-01-01'
    GROUP BY 1, 2)) WHERE rn = 1
"""

SLOWEST_PRODUCTS = """
SELECT tenant_id, producto, quantity FROM (
  SELECT tenant_id, producto, quantity,
         row_number() OVER (PARTITION BY tenant_id ORDER BY quantity ASC, producto ASC) AS rn FROM (
    SELECT l.tenant_id, l.producto, coalesce(sum(l.cantidad), 0) AS quantity
    FROM inv_lines l JOIN inv_documents d ON d.id = l.document_id AND d.tenant_id = l.tenant_id
    WHERE d.document_type = 'invoice' AND l.producto IS NOT NULL
      AND d.issue_date >= DATE '2024-01-01' AND d.issue_date < DATE '2025-01-01'
    GROUP BY 1, 2)) WHERE rn = 1
"""

TENANT_LEDGER_VIEWS = """
SELECT t.id AS tenant_id, x.table_name, coalesce(c.n, 0) AS row_count
FROM tenants t
CROSS JOIN (VALUES ('inv_documents'), ('inv_parties'), ('inv_lines'), ('inv_taxes'), ('load_batches')) x(table_name)
LEFT JOIN (
  SELECT 'inv_documents' AS table_name, tenant_id, count(*) AS n FROM inv_documents GROUP BY 2
  UNION ALL SELECT 'inv_parties', tenant_id, count(*) FROM inv_parties GROUP BY 2
  UNION ALL SELECT 'inv_lines', tenant_id, count(*) FROM inv_lines GROUP BY 2
  UNION ALL SELECT 'inv_taxes', tenant_id, count(*) FROM inv_taxes GROUP BY 2
  UNION ALL SELECT 'load_batches', tenant_id, count(*) FROM load_batches GROUP BY 2
) c ON c.tenant_id = t.id AND c.table_name = x.table_name
"""

DOCUMENTS_BY_PARTY_NAME = f"""
SELECT tenant_id, CAST(rn AS INTEGER) AS rank, id, document_id, issue_date, sender_nit, receiver_nit FROM (
  SELECT d.*, row_number() OVER (PARTITION BY d.tenant_id ORDER BY {NEWEST}) AS rn
  FROM inv_documents d
  WHERE EXISTS (SELECT 1 FROM inv_parties p WHERE p.document_id = d.id AND p.tenant_id = d.tenant_id
                AND contains(lower(p.razon_social), 'mayorista el trebol'))) WHERE rn <= 200
"""

VAT_RETURN = """
WITH RECURSIVE docs AS (
  SELECT d.*, t.nit AS own, year(issue_date) * 3 + (month(issue_date) - 1) // 4 AS n
  FROM inv_documents d LEFT JOIN tenants t ON t.id = d.tenant_id WHERE issue_date IS NOT NULL
), sums AS (
  SELECT d.tenant_id, n,
         sum(CASE WHEN sender_nit = own THEN CASE WHEN document_type = 'credit_note' THEN -tax_amount ELSE tax_amount END ELSE 0 END) AS collected,
         sum(CASE WHEN receiver_nit = own THEN CASE WHEN document_type = 'credit_note' THEN -tax_amount ELSE tax_amount END ELSE 0 END) AS deductible
  FROM docs d JOIN inv_taxes x ON x.document_id = d.id AND x.tenant_id = d.tenant_id AND x.tax_code = '1' GROUP BY 1, 2
), periods AS (
  SELECT s.tenant_id, s.n, s.first_n, coalesce(collected, 0) AS collected, coalesce(deductible, 0) AS deductible
  FROM (SELECT tenant_id, min(n) AS first_n, unnest(range(min(n), max(n) + 1)) AS n FROM docs GROUP BY 1) s
  LEFT JOIN sums USING (tenant_id, n)
), returns AS (
  SELECT tenant_id, n, collected, deductible, 0::DECIMAL(24,2) AS credit_in,
         greatest(0, deductible - collected)::DECIMAL(24,2) AS credit_out FROM periods WHERE n = first_n
  UNION ALL
  SELECT p.tenant_id, p.n, p.collected, p.deductible, r.credit_out,
         greatest(0, r.credit_out + p.deductible - p.collected)::DECIMAL(24,2)
  FROM returns r JOIN periods p ON p.tenant_id = r.tenant_id AND p.n = r.n + 1
)
SELECT tenant_id, (n // 3) || '-C' || (n % 3 + 1) AS period, collected, deductible, credit_in,
       greatest(0, collected - deductible - credit_in) AS payable, credit_out FROM returns
"""

MISSING_INVOICE_NUMBERS = r"""
WITH numbered AS (
  SELECT DISTINCT d.tenant_id, document_type, regexp_extract(trim(document_id), '(?s)^(.*?)([0-9]*)$', 1) AS prefix,
         CAST(regexp_extract(trim(document_id), '([0-9]+)$', 1) AS BIGINT) AS number
  FROM inv_documents d JOIN tenants t ON t.id = d.tenant_id AND t.nit = d.sender_nit
  WHERE length(regexp_extract(trim(document_id), '([0-9]*)$', 1)) BETWEEN 1 AND 18
), followed AS (
  SELECT *, lead(number) OVER (PARTITION BY tenant_id, document_type, prefix ORDER BY number) AS following FROM numbered
)
SELECT tenant_id, document_type, prefix, number + 1 AS first_missing, following - 1 AS last_missing, following - number - 1 AS missing
FROM followed WHERE following > number + 1
"""

OWN_SIDES = """
SELECT d.*, 'sale' AS direction, d.receiver_nit AS other_nit FROM inv_documents d JOIN tenants t ON t.id = d.tenant_id AND t.nit = d.sender_nit
WHERE d.issue_date IS NOT NULL
UNION ALL
SELECT d.*, 'purchase', d.sender_nit FROM inv_documents d JOIN tenants t ON t.id = d.tenant_id AND t.nit = d.receiver_nit
WHERE d.issue_date IS NOT NULL
"""

THIRD_PARTY_ANNUAL_REPORT = f"""
WITH sides AS ({OWN_SIDES}),
amounts AS (
    SELECT document_id AS id, 'base' AS kind, base AS amount FROM inv_lines
    UNION ALL SELECT document_id, tax_code, tax_amount FROM inv_taxes
    UNION ALL SELECT id, 'document', 0 FROM inv_documents)
SELECT tenant_id, year(issue_date) AS year, direction, coalesce(nullif(other_nit, ''), 'Sin NIT') AS nit, count(DISTINCT s.id) AS documents,
       coalesce(sum(signed) FILTER (kind = 'base'), 0) AS base, coalesce(sum(signed) FILTER (kind = '1'), 0) AS vat,
       coalesce(sum(signed) FILTER (kind = '6'), 0) AS income_withheld, coalesce(sum(signed) FILTER (kind = '7'), 0) AS ica_withheld,
       coalesce(sum(signed) FILTER (kind = '8'), 0) AS vat_withheld
FROM (SELECT s.*, a.kind, CASE document_type WHEN 'credit_note' THEN -a.amount ELSE a.amount END AS signed FROM sides s JOIN amounts a ON a.id = s.id) s
GROUP BY ALL
"""

LATE_DOCUMENTS_VAT = f"""
WITH sides AS ({OWN_SIDES}),
vat AS (SELECT document_id, sum(tax_amount) AS vat FROM inv_taxes WHERE tax_code = '1' GROUP BY 1),
dated AS (
    SELECT s.tenant_id, s.id, direction, CASE document_type WHEN 'credit_note' THEN -vat ELSE vat END AS vat,
           year(issue_date) || '-C' || ((month(issue_date) - 1) // 4 + 1) AS period,
           coalesce(year(created_at) || '-C' || ((month(created_at) - 1) // 4 + 1), 'unknown') AS loaded_in
    FROM sides s LEFT JOIN vat v ON v.document_id = s.id LEFT JOIN load_batches b ON b.id = s.batch_id AND b.tenant_id = s.tenant_id)
SELECT tenant_id, period, loaded_in, count(DISTINCT id) AS documents, coalesce(sum(vat) FILTER (direction = 'sale'), 0) AS collected,
       coalesce(sum(vat) FILTER (direction = 'purchase'), 0) AS deductible, loaded_in <> 'unknown' AND loaded_in > period AS late
FROM dated GROUP BY tenant_id, period, loaded_in
"""

PARTY_MASTER = r"""
WITH p AS (
    SELECT tenant_id, nit, role, document_id, nullif(trim(razon_social, E' \t\r\n'), '') AS name,
           nullif(trim(correo, E' \t\r\n'), '') AS email, nullif(trim(municipio, E' \t\r\n'), '') AS city
    FROM inv_parties WHERE trim(nit, E' \t\r\n') <> ''),
best_name AS (SELECT tenant_id, nit, name FROM p WHERE name IS NOT NULL GROUP BY tenant_id, nit, name QUALIFY row_number() OVER (PARTITION BY tenant_id, nit ORDER BY count(*) DESC, name) = 1),
best_email AS (SELECT tenant_id, nit, email FROM p WHERE email IS NOT NULL GROUP BY tenant_id, nit, email QUALIFY row_number() OVER (PARTITION BY tenant_id, nit ORDER BY count(*) DESC, email) = 1),
best_city AS (SELECT tenant_id, nit, city FROM p WHERE city IS NOT NULL GROUP BY tenant_id, nit, city QUALIFY row_number() OVER (PARTITION BY tenant_id, nit ORDER BY count(*) DESC, city) = 1)
SELECT g.*, n.name AS legal_name, e.email, c.city
FROM (SELECT tenant_id, nit, count(DISTINCT name) AS spellings, count(DISTINCT document_id) FILTER (role = 'supplier') AS as_supplier,
             count(DISTINCT document_id) FILTER (role = 'customer') AS as_customer FROM p GROUP BY ALL) g
LEFT JOIN best_name n USING (tenant_id, nit) LEFT JOIN best_email e USING (tenant_id, nit) LEFT JOIN best_city c USING (tenant_id, nit)
"""

LEDGER_TOTALS_CHECK = """
SELECT * FROM (
    SELECT id, tenant_id, document_id, coalesce(lm_subtotal_sin_impuestos, 0) - base AS subtotal_diff,
           coalesce(lm_total_con_impuestos, 0) - base - tax AS taxed_diff, coalesce(lm_total_a_pagar, 0) - total AS payable_diff
    FROM (SELECT d.*, coalesce((SELECT sum(base) FROM inv_lines l WHERE l.document_id = d.id), 0) AS base,
                 coalesce((SELECT sum(total) FROM inv_lines l WHERE l.document_id = d.id), 0) AS total,
                 coalesce((SELECT sum(tax_amount) FROM inv_taxes x WHERE x.document_id = d.id AND line_id IS NOT NULL
                           AND (tax_code IS NULL OR tax_code NOT IN ('6', '7', '8'))), 0) AS tax FROM inv_documents d))
WHERE subtotal_diff <> 0 OR taxed_diff <> 0 OR payable_diff <> 0
"""

LEDGER_LOAD_PARTS = """
WITH batches AS (SELECT tenant_id, id AS batch_id FROM load_batches UNION SELECT tenant_id, batch_id FROM inv_documents),
rows AS (
    SELECT id, 'documents' AS part, 'x' AS kind FROM inv_documents UNION ALL SELECT document_id, 'parties', role FROM inv_parties
    UNION ALL SELECT document_id, 'lines', 'x' FROM inv_lines UNION ALL SELECT document_id, 'taxes', 'x' FROM inv_taxes),
per_document AS (
    SELECT d.tenant_id, d.batch_id, p.part, count(r.id) AS n,
           count(DISTINCT r.kind) FILTER (r.kind IN ('x', 'supplier', 'customer')) < CASE p.part WHEN 'parties' THEN 2 ELSE 1 END AS lacking
    FROM inv_documents d CROSS JOIN (SELECT DISTINCT part FROM rows) p LEFT JOIN rows r ON r.id = d.id AND r.part = p.part
    GROUP BY d.id, d.tenant_id, d.batch_id, p.part)
SELECT b.tenant_id, b.batch_id, p.part, coalesce(sum(n), 0) AS row_count, count(*) FILTER (lacking) AS incomplete,
       EXISTS (SELECT 1 FROM load_batches l WHERE l.id = b.batch_id AND l.tenant_id = b.tenant_id AND lower(trim(l.status)) IN ('done', 'finished', 'ok')) AS committed
FROM batches b CROSS JOIN (SELECT unnest(['documents', 'parties', 'lines', 'taxes']) AS part) p
LEFT JOIN per_document d ON d.tenant_id = b.tenant_id AND d.batch_id = b.batch_id AND d.part = p.part
GROUP BY b.tenant_id, b.batch_id, p.part
"""

UNDO_FAILED_LOADS = """
SELECT d.id, d.tenant_id, d.batch_id, d.document_id, d.file_name,
       (SELECT count(*) FROM inv_parties p WHERE p.document_id = d.id) AS party_rows,
       (SELECT count(*) FROM inv_lines l WHERE l.document_id = d.id) AS line_rows,
       (SELECT count(*) FROM inv_taxes x WHERE x.document_id = d.id) AS tax_rows
FROM inv_documents d JOIN load_batches b ON b.id = d.batch_id AND b.tenant_id = d.tenant_id
WHERE lower(trim(b.status)) IN ('error', 'failed', 'fail')
"""

REFERENCE_SQL = {
    "vat_return": VAT_RETURN,
    "missing_invoice_numbers": MISSING_INVOICE_NUMBERS,
    "assign_fiscal_periods": ASSIGN_FISCAL_PERIODS,
    "normalize_batch_status": NORMALIZE_BATCH_STATUS,
    "party_index": PARTY_INDEX,
    "documents_by_type": DOCUMENTS_BY_TYPE,
    "documents_in_period": DOCUMENTS_IN_PERIOD,
    "products_above_price": PRODUCTS_ABOVE_PRICE,
    "documents_with_tax": DOCUMENTS_WITH_TAX,
    "documents_with_product": DOCUMENTS_WITH_PRODUCT,
    "base_plus_tax": BASE_PLUS_TAX,
    "latest_invoice": LATEST_INVOICE,
    "latest_invoice_totals": LATEST_INVOICE_TOTALS,
    "top_parties": TOP_PARTIES,
    "documents_by_nit": DOCUMENTS_BY_NIT,
    "billed_total": BILLED_TOTAL,
    "invoice_count": INVOICE_COUNT,
    "average_invoice": AVERAGE_INVOICE,
    "frequent_suppliers": FREQUENT_SUPPLIERS,
    "tax_totals": TAX_TOTALS,
    "vat_by_direction": VAT_BY_DIRECTION,
    "documents_tax_above": DOCUMENTS_TAX_ABOVE,
    "totals_by_city": TOTALS_BY_CITY,
    "peak_week": PEAK_WEEK,
    "slowest_products": SLOWEST_PRODUCTS,
    "tenant_ledger_views": TENANT_LEDGER_VIEWS,
    "documents_by_party_name": DOCUMENTS_BY_PARTY_NAME,
    "third_party_annual_report": THIRD_PARTY_ANNUAL_REPORT,
    "late_documents_vat": LATE_DOCUMENTS_VAT,
    "party_master": PARTY_MASTER,
    "ledger_totals_check": LEDGER_TOTALS_CHECK,
    "ledger_load_parts": LEDGER_LOAD_PARTS,
    "undo_failed_loads": UNDO_FAILED_LOADS,
}
