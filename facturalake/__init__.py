"""facturalake: electronic-invoice ingestion, ledger and tax reporting on Apache Spark.

The library reads UBL 2.1 invoices, credit notes and debit notes (loose XML files and
nested ZIP archives), sets aside damaged and duplicate documents, keeps a multi-tenant
ledger of documents, parties, lines and taxes, and answers tax and billing questions
over it.  Every operator is a function from DataFrames to DataFrames; the ``jobs``
package wires operators to a folder of Parquet tables.
"""

__version__ = "0.1.0"
