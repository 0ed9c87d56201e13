"""VAT returns: what each tenant owes per filing period, with credit balances carried forward."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturalake.functions.dates import fiscal_period, report_sign
from facturalake.operators.questions import tax_sums

VAT = "1"
MONEY = "decimal(24,2)"


def vat_return(documents: DataFrame, taxes: DataFrame, tenants: DataFrame) -> DataFrame:
    """VAT on sales less VAT on purchases per tenant and four-month period, credits carried into the next.

    In a sale the tenant is the sender, in a purchase the receiver. Credit notes count negative.
    Every period from a tenant's first to its last dated document has a row. The credit left after a period is
    how far the running total of VAT due lies below its highest point so far, or below zero if it
    was never above: a credit is used up by what is due, but never turns into a debt.
    """
    own = tenants.select(F.col("id").alias("tenant_id"), F.col("nit").alias("own_nit"))
    number = (F.year("issue_date") * 3 + F.floor((F.month("issue_date") - 1) / 4)).cast("int")
    docs = documents.where("issue_date is not null").select("tenant_id", "id", "sender_nit", "receiver_nit", "document_type", number.alias("number"))
    vat = (docs.join(tax_sums(taxes, code=VAT), ["tenant_id", "id"]).join(own, "tenant_id")
           .withColumn("tax", F.col("tax") * report_sign(F.col("document_type"))))

    def total(nit: str) -> Column:
        return F.sum(F.when(F.col(nit) == F.col("own_nit"), F.col("tax")).otherwise(0)).cast(MONEY)

    sums = vat.groupBy("tenant_id", "number").agg(total("sender_nit").alias("collected"), total("receiver_nit").alias("deductible"))
    span = docs.groupBy("tenant_id").agg(F.explode(F.sequence(F.min("number"), F.max("number"))).alias("number"))
    zero = F.lit(0).cast(MONEY)
    filled = span.join(sums, ["tenant_id", "number"], "left").select(
        "tenant_id", "number", F.coalesce("collected", zero).alias("collected"), F.coalesce("deductible", zero).alias("deductible"))

    in_order = Window.partitionBy("tenant_id").orderBy("number")  # a row for each period
    due = filled.withColumn("due", F.sum(F.col("collected") - F.col("deductible")).over(in_order))
    left = due.withColumn("credit_out", (F.greatest(zero, F.max("due").over(in_order)) - F.col("due")).cast(MONEY))
    carried = left.withColumn("credit_in", F.coalesce(F.lag("credit_out").over(in_order), zero))
    balance = F.col("collected") - F.col("deductible") - F.col("credit_in")
    period = F.concat(F.floor(F.col("number") / 3).cast("string"), F.lit("-C"), (F.col("number") % 3 + 1).cast("string"))
    return carried.select("tenant_id", period.alias("period"), "collected", "deductible", "credit_in",
                          F.greatest(balance, zero).cast(MONEY).alias("payable"), "credit_out")


def late_vat(documents: DataFrame, taxes: DataFrame, tenants: DataFrame, batches: DataFrame) -> DataFrame:
    """VAT of each tenant's filing periods by the period in which its documents were loaded.

    Documents loaded in a later period than their own came after the return was due, so the filed return lacks them.
    Sales, purchases and signs are those of ``vat_return``. Without a load time the period of loading is ``unknown``, which is never late.
    """
    own = tenants.select(F.col("id").alias("tenant_id"), F.col("nit").alias("own_nit"))
    loads = batches.select("tenant_id", F.col("id").alias("batch_id"), fiscal_period(F.col("created_at")).alias("load_period"))
    docs = (documents.where("issue_date is not null").join(own, "tenant_id").where("sender_nit = own_nit or receiver_nit = own_nit")
            .join(tax_sums(taxes, code=VAT), ["tenant_id", "id"], "left").join(loads, ["tenant_id", "batch_id"], "left")
            .withColumn("tax", F.col("tax") * report_sign(F.col("document_type"))))

    def total(nit: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(nit) == F.col("own_nit"), F.col("tax"))), F.lit(0)).cast(MONEY)

    sums = docs.groupBy("tenant_id", fiscal_period(F.col("issue_date")).alias("period"), F.coalesce("load_period", F.lit("unknown")).alias("loaded_in")).agg(
        F.count("*").alias("documents"), total("sender_nit").alias("collected"), total("receiver_nit").alias("deductible"))
    return sums.withColumn("late", (F.col("loaded_in") != "unknown") & (F.col("loaded_in") > F.col("period")))
