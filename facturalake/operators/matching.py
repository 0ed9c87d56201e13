"""Fuzzy party matching, tax term resolution and Spanish period phrases.

Trigram scores are computed once per distinct (tenant, typed text, stored name) pair and
only then spread back to lookups and to the parties carrying that name, so repeated
names and repeated lookups do not multiply the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturalake.functions.text import strip
from facturalake.functions.trigram import trigrams
from facturalake.operators.ledger_checks import party_index
from facturalake.operators.ledger_model import invoices, newest_first
from facturalake.operators.name_search import similar_names
from facturalake.session import write_and_read
from facturalake.tables import catalogue as bounded_catalogue

def _match_order() -> list[Column]:
    return [F.col("score").desc(), F.col("razon_social").asc(), F.col("nit").asc(), F.col("role").asc()]


def _texts_and_names(lookups: DataFrame, directory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct typed texts per tenant and role, and the directory's distinct names with their roles, both with their trigrams."""
    names = (directory.groupBy("tenant_id", "razon_social").agg(F.collect_set("role").alias("roles"))
             .withColumn("grams", trigrams(F.col("razon_social"))))
    return lookups.select("tenant_id", "role", "name_text").distinct().withColumn("grams", trigrams(F.col("name_text"))), names


def _parties_of_matches(pair_scores: DataFrame, lookups: DataFrame, directory: DataFrame, k: int) -> DataFrame:
    """The scores of each lookup with the parties that bear the names and have its role.

    Of the parties that share a name and a role only the first ``k`` can be among a lookup's best, so no others are joined.
    """
    first = Window.partitionBy("tenant_id", "razon_social", "role").orderBy("nit")
    directory = directory.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k).drop("place")
    lk = lookups.select("lookup_id", "tenant_id", F.col("role").alias("lookup_role"), "name_text")
    return (lk.join(pair_scores, ["tenant_id", "name_text"])
            .join(directory, ["tenant_id", "razon_social"])
            .filter(F.col("lookup_role").isNull() | (F.col("lookup_role") == F.col("role"))))


def _spread_and_rank(pair_scores: DataFrame, lookups: DataFrame, directory: DataFrame, k: int) -> DataFrame:
    """Attach scores to each lookup and the parties with the name, and keep the top ``k``."""
    w = Window.partitionBy("lookup_id").orderBy(*_match_order())
    ranked = _parties_of_matches(pair_scores, lookups, directory, k).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("lookup_id", F.col("rank").cast("int").alias("rank"), "nit", "razon_social", "role", "score")


def _rarest_first(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``texts`` with their trigrams ordered from those that the fewest of the tenant's names have to the most common."""
    asked = texts.select("tenant_id", F.explode("grams").alias("gram")).distinct()
    counts = names.select("tenant_id", F.explode("grams").alias("gram")).groupBy("tenant_id", "gram").agg(F.count(F.lit(1)).alias("n"))
    counts = asked.join(counts, ["tenant_id", "gram"], "left").select("tenant_id", "gram", F.coalesce("n", F.lit(0)).alias("n"))
    ordered = F.array_sort(F.collect_list(F.struct("n", "gram")))
    return (texts.select("tenant_id", "role", "name_text", F.explode("grams").alias("gram")).join(counts, ["tenant_id", "gram"])
            .groupBy("tenant_id", "role", "name_text").agg(F.transform(ordered, lambda g: g["gram"]).alias("grams")))


def match_parties(lookups: DataFrame, parties: DataFrame, k: int = 5) -> DataFrame:
    """Rank the tenant's parties by exact trigram similarity to each typed name; top ``k`` per lookup.

    Candidates with no trigram in common (score 0) never appear. The ``k`` most similar names of a lookup's
    role hold its ``k`` best parties, as every name has at least one.
    """
    directory = party_index(parties)
    texts, names = _texts_and_names(lookups, directory)
    return _spread_and_rank(similar_names(texts, names, k), lookups, directory, k)


def match_parties_approx(lookups: DataFrame, parties: DataFrame, k: int = 5, threshold: float = 0.5) -> DataFrame:
    """Top-``k`` trigram matches found through prefix filtering; exact for every pair scoring ``threshold`` or more.

    A name that scores ``threshold`` or more has one of the typed text's rarest trigrams, as many of them as it could not all lack.
    Only names with one of these are scored, so pairs below ``threshold`` may be missed.
    """
    directory = party_index(parties)
    texts, names = _texts_and_names(lookups, directory)
    return _spread_and_rank(similar_names(_rarest_first(texts, names), names, k, threshold), lookups, directory, k)


def recall_by_score(exact: DataFrame, approximate: DataFrame) -> DataFrame:
    """How many of the ``exact`` matches ``approximate`` also holds, per tenth of the exact score; the last tenth includes 1.

    Ranks may differ. It shows down to which score the approximate matcher's threshold can be trusted.
    """
    match = ["lookup_id", "nit", "razon_social", "role"]
    same = F.expr(" and ".join(f"e.{c} <=> a.{c}" for c in match))
    found = exact.alias("e").join(approximate.select(*match, F.lit(1).alias("hit")).distinct().alias("a"), same, "left")
    # Scores are fractions of small sets: a score just below an edge is farther from it than this allowance for rounding.
    tenth = F.least(F.lit(9), F.floor(F.col("score") * 10 + 1e-9))
    return found.groupBy((tenth / 10).cast("decimal(2,1)").alias("band")).agg(
        F.count("*").alias("expected"), F.count("hit").alias("found"), (F.count("hit") / F.count("*")).alias("recall"))


def documents_by_fuzzy_party(lookups: DataFrame, parties: DataFrame, documents: DataFrame, threshold: float = 0.30,
                             limit: int = 200) -> DataFrame:
    """For lookups whose best match scores at least ``threshold``, that party's documents newest first.

    The newest ``limit`` documents are ranked once per (tenant, NIT, role) target and then
    joined to the lookups, so a popular party costs ``limit`` rows per lookup, not all its
    documents.
    """
    best = (match_parties(lookups, parties, k=1).filter(F.col("score") >= threshold)
            .filter(F.col("nit").isNotNull())
            .join(lookups.select("lookup_id", "tenant_id", F.col("role").alias("lookup_role")), "lookup_id")
            .select("lookup_id", "tenant_id", "nit", "score", F.coalesce("lookup_role", F.lit("any")).alias("mode")))
    best = write_and_read(best, "best-matches")
    targets = best.select("tenant_id", "nit", "mode").distinct()
    docs = documents.select("tenant_id", "id", "document_id", "issue_date", "issue_time", "sender_nit", "receiver_nit")
    as_sender = docs.join(targets.filter(F.col("mode").isin("supplier", "any")),
                          (docs.tenant_id == targets.tenant_id) & (docs.sender_nit == targets.nit)).select(
        docs.tenant_id, "id", "document_id", "issue_date", "issue_time", "nit", "mode")
    t2 = targets.alias("t2")
    as_receiver = docs.join(t2.filter(F.col("mode").isin("customer", "any")),
                            (docs.tenant_id == F.col("t2.tenant_id")) & (docs.receiver_nit == F.col("t2.nit"))).select(
        docs.tenant_id, "id", "document_id", "issue_date", "issue_time", F.col("t2.nit").alias("nit"),
        F.col("t2.mode").alias("mode"))
    matched = as_sender.unionByName(as_receiver).dropDuplicates(["tenant_id", "nit", "mode", "id"])
    w = Window.partitionBy("tenant_id", "nit", "mode").orderBy(*newest_first())
    top = matched.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
    return best.join(top, ["tenant_id", "nit", "mode"]).select(
        "lookup_id", F.col("rank").cast("int").alias("rank"), "nit", "score", "id", "document_id")


# Short names users type for taxes, and the catalogue code each stands for.
TAX_ALIASES = {"iva": "1", "ic": "2", "ica": "3", "inpp": "33", "ibua": "34", "icui": "35"}


def resolve_tax_terms(terms: DataFrame, tax_schemes: DataFrame) -> DataFrame:
    """Resolve typed tax names or codes to a catalogue code and name.

    In order: an exact alias; the term's digits (leading zeros dropped) equal to a code;
    the first catalogue name, by numeric code, containing the term; else null.
    """
    catalogue = bounded_catalogue(tax_schemes.select("tax_code", "tax_name"))
    t = F.lower(strip(F.col("term")))
    alias = None
    for word, code in TAX_ALIASES.items():
        alias = F.when(t == word, F.lit(code)) if alias is None else alias.when(t == word, F.lit(code))
    digits = F.regexp_replace(F.regexp_replace(t, r"[^0-9]", ""), r"^0+", "")
    base = terms.select("term_id", t.alias("t"), alias.alias("alias_code"),
                        F.when(digits != "", digits).alias("digit_code"))
    by_digits = catalogue.select(F.col("tax_code").alias("digit_code"), F.lit(True).alias("digit_hit"))
    named = (base.filter(F.col("t") != "").select("term_id", "t")
             .join(catalogue, F.instr(F.lower(catalogue.tax_name), F.col("t")) > 0)
             .groupBy("term_id").agg(F.min_by("tax_code", F.col("tax_code").cast("int")).alias("name_code")))
    out = base.join(by_digits, "digit_code", "left").join(named, "term_id", "left")
    code = F.when(F.col("t") == "", F.lit(None)).otherwise(
        F.coalesce(F.col("alias_code"), F.when(F.col("digit_hit"), F.col("digit_code")), F.col("name_code")))
    resolved = out.select("term_id", code.alias("tax_code"))
    return resolved.join(catalogue, "tax_code", "left").select("term_id", "tax_code", "tax_name")


def _word(p: str) -> str:
    return rf"(?<![\p{{L}}\p{{N}}]){p}(?![\p{{L}}\p{{N}}])"


PHRASE_THIS_YEAR = _word(r"este\s+año")
PHRASE_LAST_YEAR = _word(r"año\s+pasado")
PHRASE_THIS_MONTH = _word(r"este\s+mes")
PHRASE_LAST_MONTH = _word(r"mes\s+pasado")
PHRASE_LAST_DAYS = _word(r"[uú]ltimos\s+([0-9]+)\s+días")
PHRASE_YESTERDAY = _word("ayer")
PHRASE_TODAY = _word("hoy")
PHRASE_YEAR = _word(r"(?:de|del|en|para)\s+(?:el\s+)?(20[0-9]{2})")


def phrase_range(phrase: Column, as_of: Column) -> tuple[Column, Column]:
    """Half-open ``[start, end)`` date range of a Spanish period phrase relative to ``as_of``.

    Phrases match case-insensitively as whole words; the first rule that applies wins.
    A phrase matching no rule gives null bounds (no limit).
    """
    p = F.lower(phrase)
    year_start = F.trunc(as_of, "year")
    month_start = F.trunc(as_of, "month")
    n_days = F.regexp_extract(p, PHRASE_LAST_DAYS, 1).try_cast("int")
    named_year = F.regexp_extract(p, PHRASE_YEAR, 1).try_cast("int")
    rules = [
        (p.rlike(PHRASE_THIS_YEAR), year_start, F.add_months(year_start, 12)),
        (p.rlike(PHRASE_LAST_YEAR), F.add_months(year_start, -12), year_start),
        (p.rlike(PHRASE_THIS_MONTH), month_start, F.add_months(month_start, 1)),
        (p.rlike(PHRASE_LAST_MONTH), F.add_months(month_start, -1), month_start),
        (p.rlike(PHRASE_LAST_DAYS), F.date_sub(as_of, n_days - 1), F.date_add(as_of, 1)),
        (p.rlike(PHRASE_YESTERDAY), F.date_sub(as_of, 1), as_of),
        (p.rlike(PHRASE_TODAY), as_of, F.date_add(as_of, 1)),
        (p.rlike(PHRASE_YEAR), F.make_date(named_year, F.lit(1), F.lit(1)),
         F.make_date(named_year + 1, F.lit(1), F.lit(1))),
    ]
    start = end = None
    for cond, s, e in rules:
        start = F.when(cond, s) if start is None else start.when(cond, s)
        end = F.when(cond, e) if end is None else end.when(cond, e)
    return start, end


def running_daily_totals(invoice_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per tenant: a dense calendar of running invoice counts and amounts, and the tenant's bounds.

    The calendar has one row per tenant and day from its first to its last dated invoice,
    so its size follows the span of dates, not the number of invoices; the running sums
    are a window over one tenant's days.  The bounds table (one row per tenant) also
    holds the count and amount of all its invoices, undated ones included.
    """
    dated = invoice_docs.filter(F.col("issue_date").isNotNull())
    daily = dated.groupBy("tenant_id", F.col("issue_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("lm_total_a_pagar").alias("amount"))
    span = daily.groupBy("tenant_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    overall = invoice_docs.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("all_n"), F.sum("lm_total_a_pagar").alias("all_amount"))
    bounds = overall.join(span, "tenant_id", "left")
    calendar = span.select("tenant_id", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    w = Window.partitionBy("tenant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = calendar.join(daily, ["tenant_id", "day"], "left").select(
        "tenant_id", "day", F.sum(F.coalesce("n", F.lit(0))).over(w).alias("cum_n"),
        F.sum(F.coalesce("amount", F.lit(0))).over(w).alias("cum_amount"))
    return running, bounds


def totals_by_period_phrase(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Resolve each request's phrase to a date range and total the tenant's invoices in it.

    A range total is the running total on the day before ``end`` minus the running total
    on the day before ``start``, each clamped to the tenant's first and last day; both
    are equi joins on (tenant, day) into the running-totals calendar, so no request is
    paired with the days of its tenant.  Requests with no bound take the tenant's totals.
    """
    start, end = phrase_range(F.col("phrase"), F.col("as_of"))
    req = requests.select("request_id", "tenant_id", start.alias("start"), end.alias("end"))
    running, bounds = running_daily_totals(invoices(documents))
    req = req.join(bounds, "tenant_id", "left")

    def day_before(d: Column) -> Column:
        key = F.least(F.date_sub(d, 1), F.col("last_day"))
        return F.when(key >= F.col("first_day"), key)

    req = req.withColumn("hi_day", day_before(F.col("end"))).withColumn("lo_day", day_before(F.col("start")))
    hi = running.select("tenant_id", F.col("day").alias("hi_day"), F.col("cum_n").alias("hi_n"),
                        F.col("cum_amount").alias("hi_amount"))
    lo = running.select("tenant_id", F.col("day").alias("lo_day"), F.col("cum_n").alias("lo_n"),
                        F.col("cum_amount").alias("lo_amount"))
    out = req.join(hi, ["tenant_id", "hi_day"], "left").join(lo, ["tenant_id", "lo_day"], "left")
    bounded = F.col("start").isNotNull() & F.col("end").isNotNull()
    nonempty = F.col("end") > F.col("start")
    count = (F.when(~bounded, F.coalesce("all_n", F.lit(0)))
             .when(nonempty, F.coalesce("hi_n", F.lit(0)) - F.coalesce("lo_n", F.lit(0))).otherwise(F.lit(0)))
    total = (F.when(~bounded, F.coalesce("all_amount", F.lit(0)))
             .when(nonempty, F.coalesce("hi_amount", F.lit(0)) - F.coalesce("lo_amount", F.lit(0)))
             .otherwise(F.lit(0)))
    return out.select("request_id", "start", "end", count.cast("bigint").alias("count"),
                      total.cast("decimal(24,2)").alias("total"))
