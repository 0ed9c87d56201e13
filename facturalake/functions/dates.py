"""Issue dates, clock times, four-month filing periods and report signs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from facturalake.functions.text import let, strip

DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
TIME_TEXT = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.([0-9]+))?$"


def parse_issue_date(c: Column) -> Column:
    """Year-month-day text (one or two digit month and day) as a date; null if not a real date."""
    return let(strip(c), lambda s: F.when(s.rlike(DATE_TEXT), F.try_to_date(s, "yyyy-M-d")))


def parse_issue_time(c: Column) -> Column:
    """Clock time without zone, written ``HH:mm:ss.SSSSSS``; null when not a valid time.

    The text is cut at the first ``-``, ``+`` or ``Z`` (a zone suffix), with no zone
    conversion.  Hours run 0-23, minutes and seconds 0-59; a fraction is kept to
    microseconds.
    """
    def build(core):
        h = F.regexp_extract(core, TIME_TEXT, 1)
        m = F.regexp_extract(core, TIME_TEXT, 2)
        s = F.regexp_extract(core, TIME_TEXT, 3)
        frac = F.regexp_extract(core, TIME_TEXT, 5)
        ok = core.rlike(TIME_TEXT) & (h.try_cast("int") < 24) & (m.try_cast("int") < 60) & (s.try_cast("int") < 60)
        text = F.concat_ws(
            ":",
            F.lpad(h.try_cast("int").cast("string"), 2, "0"),
            F.lpad(m.try_cast("int").cast("string"), 2, "0"),
            F.lpad(s.try_cast("int").cast("string"), 2, "0"),
        )
        micros = F.substring(F.rpad(frac, 6, "0"), 1, 6)
        return F.when(core.isNotNull() & ok, F.concat(text, F.lit("."), micros))

    return let(strip(F.regexp_extract(strip(c), r"^([^-+Z]*)", 1)), build)


def fiscal_period(issue_date: Column) -> Column:
    """Four-month filing period ``YYYY-Cn``: January-April C1, May-August C2, September-December C3."""
    n = F.floor((F.month(issue_date) - 1) / 4).cast("int") + 1
    return F.when(issue_date.isNotNull(), F.concat(F.year(issue_date).cast("string"), F.lit("-C"), n.cast("string")))


def report_sign(doc_type: Column) -> Column:
    """-1 for credit notes, 1 for every other document type (debit notes stay positive)."""
    return F.when(doc_type == "credit_note", F.lit(-1)).otherwise(F.lit(1))


def time_sort_key(issue_time: Column) -> Column:
    """Sortable clock time with null read as midnight."""
    return F.coalesce(issue_time, F.lit("00:00:00"))
