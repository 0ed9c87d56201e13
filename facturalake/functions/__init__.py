"""Column expressions shared by the operators: all JVM-side, inside whole-stage codegen."""

from facturalake.functions.amounts import parse_amount, to_money, to_quantity, parse_number_or_null
from facturalake.functions.text import strip, clean_text, fold_accents
from facturalake.functions.dates import parse_issue_date, parse_issue_time, fiscal_period, report_sign
from facturalake.functions.tax import tax_code_digits, percent_to_rate, rate_label, fold_batch_status

__all__ = [
    "parse_amount", "to_money", "to_quantity", "parse_number_or_null",
    "strip", "clean_text", "fold_accents",
    "parse_issue_date", "parse_issue_time", "fiscal_period", "report_sign",
    "tax_code_digits", "percent_to_rate", "rate_label", "fold_batch_status",
]
