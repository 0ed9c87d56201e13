"""Gaps in the numbers of a tenant's own documents: documents that were issued but never loaded."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facturalake.session import write_and_read

# Ship this module's functions to Python workers by value, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES = ("tenant_id", "document_type", "prefix")
# What 64 bits can hold without a check.
MOST_DIGITS = 18


def numbered_documents(documents: DataFrame, tenants: DataFrame) -> DataFrame:
    """(tenant_id, document_type, prefix, number) of the documents that tenants issued themselves.

    The number is the run of digits that ends the printed number; documents without one, or with one of
    more than 18 digits, are left out.
    """
    own = tenants.select(F.col("id").alias("tenant_id"), F.col("nit").alias("sender_nit"))
    printed = F.trim("document_id")
    digits = F.regexp_extract(printed, r"([0-9]*)$", 1)
    return (documents.join(own, ["tenant_id", "sender_nit"]).where(F.length(digits).between(1, MOST_DIGITS))
            .select("tenant_id", "document_type", F.regexp_extract(printed, r"(?s)^(.*?)[0-9]*$", 1).alias("prefix"),
                    digits.cast("bigint").alias("number")))


def _steps(batches):
    """Gaps between neighbours of one sorted partition, and its first and last number (``edge``) to join it to its neighbours."""
    task, first, last = TaskContext.get().partitionId(), None, None
    names = [*SERIES, "number"]
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch.select(names)] if last is None else [last, batch.select(names)]).combine_chunks()
        first = first or batch.select(names).slice(0, 1).to_pylist()[0]
        last = batch.select(names).slice(batch.num_rows - 1)
        here, after = rows.slice(0, rows.num_rows - 1), rows.slice(1)
        number, following = np.asarray(here["number"]), np.asarray(after["number"])
        same = np.ones(here.num_rows, bool)
        for c in SERIES:
            same &= np.asarray(pc.equal(here[c], after[c]))
        gap = np.flatnonzero(same & (following > number + 1))
        found = here.take(pa.array(gap))
        yield from _rows(task, False, {c: found[c].to_pylist() for c in SERIES}, number[gap] + 1, following[gap] - 1)
    if first is not None:
        end = last.to_pylist()[0]
        yield from _rows(task, True, {c: [first[c], end[c]] for c in SERIES}, [first["number"], end["number"]], [0, 1])


def _rows(task, edge, series, low, high):
    n = len(low)
    yield pa.RecordBatch.from_pydict({"task": pa.array([task] * n, pa.int32()), "edge": pa.array([edge] * n, pa.bool_()),
                                      **{c: pa.array(series[c], pa.string()) for c in SERIES}, "low": pa.array(low, pa.int64()), "high": pa.array(high, pa.int64())})


def missing_numbers(documents: DataFrame, tenants: DataFrame) -> DataFrame:
    """(tenant_id, document_type, prefix, first_missing, last_missing, missing): each run of numbers that a series skips.

    A series is what one tenant issued of one type with one prefix. Numbers are dealt out in ranges, so
    that a long series spreads over tasks; each task compares neighbours, and what lies between two
    tasks shows from the edges of their ranges.
    """
    ordered = numbered_documents(documents, tenants).repartitionByRange(*SERIES, "number").sortWithinPartitions(*SERIES, "number")
    schema = "task int, edge boolean, tenant_id string, document_type string, prefix string, low bigint, high bigint"
    steps = write_and_read(ordered.mapInArrow(_steps, schema), "number-steps")
    between = Window.orderBy("task", "high")  # two rows for each task
    edges = steps.where("edge").select("task", *SERIES, "low", "high", *[F.lag(c).over(between).alias(f"before_{c}") for c in (*SERIES, "low")])
    same = F.col("before_low").isNotNull() & (F.col("high") == 0)
    for c in SERIES:
        same = same & (F.col(c) == F.col(f"before_{c}"))
    across = edges.where(same & (F.col("low") > F.col("before_low") + 1)).select(*SERIES, (F.col("before_low") + 1).alias("low"), (F.col("low") - 1).alias("high"))
    gaps = steps.where("not edge").select(*SERIES, "low", "high").union(across)
    return gaps.select(*SERIES, F.col("low").alias("first_missing"), F.col("high").alias("last_missing"), (F.col("high") - F.col("low") + 1).alias("missing"))
