"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a high cosine lie within a small distance epsilon. The vectors are sorted
by their grid cells of that width along the leading principal directions and cut into
blocks. Intervals of the order are then joined recursively: two intervals whose boxes
are further apart than epsilon are skipped with all they hold. Only the remaining
pairs of blocks are compared, exactly and in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from facturalake.llm.components import components
from facturalake.session import write_and_read

COSINE = 0.95
DIRECTIONS = 8
BLOCK_ROWS = 1024
FANOUT = 8
# Blocks are compared in squares, this many along each side of the grid order, or more when a side would have over SQUARE_BLOCKS blocks.
SQUARES = 8
SQUARE_BLOCKS = 128
# More than a cosine can lose in single precision.
ROUNDING = 1e-4

_LOW, _HIGH = [f"low{i}" for i in range(DIRECTIONS)], [f"high{i}" for i in range(DIRECTIONS)]


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def units(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; they are scaled first, so that no square runs over or vanishes."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def packed(vectors: np.ndarray) -> bytes:
    """The components one after another, in single precision where that loses nothing."""
    with np.errstate(over="ignore"):
        single = vectors.astype(np.float32)
    return (single if (single == vectors).all() else vectors).tobytes()


def unpacked(data: bytes, rows: int, size: int) -> np.ndarray:
    single = len(data) == 4 * rows * size
    return np.frombuffer(data, np.float32 if single else np.float64).reshape(rows, size).astype(np.float64)


def principal_directions(nodes: DataFrame, size: int) -> np.ndarray:
    """The leading eigenvectors of the unit vectors' second moments, as columns."""

    def moments(batches):
        total = np.zeros((size, size))
        for batch in batches:
            own = units(matrix(batch.column("embedding")))
            total += own.T @ own
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "value"])

    sums = nodes.select("embedding").mapInArrow(moments, "i bigint, j bigint, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((size, size))
    total[sums["i"], sums["j"]] = total[sums["j"], sums["i"]] = sums["value"]
    found = np.linalg.eigh(total)[1][:, ::-1][:, :DIRECTIONS]
    return np.pad(found, ((0, 0), (0, DIRECTIONS - found.shape[1])))


def ordered_blocks(nodes: DataFrame, directions: np.ndarray, epsilon: float) -> DataFrame:
    """Blocks of vectors in epsilon grid order: block, ids, copies, vectors, and their box along the directions."""

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        found = units(matrix(column)) @ directions
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * DIRECTIONS), pa.array(found.reshape(-1)))

    def block(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, places: np.ndarray) -> dict:
        box = dict(zip([*_LOW, *_HIGH], [*places.min(axis=0), *places.max(axis=0)], strict=True))
        return {"ids": ids.tobytes(), "copies": copies.tobytes(), "vectors": packed(vectors)} | box

    def cut(batches):
        held: list[tuple] = []
        place, task = count(), TaskContext.get().partitionId()
        for batch in batches:
            held.append(tuple(np.asarray(batch.column(c)) for c in ("node", "copies")) + tuple(matrix(batch.column(c)) for c in ("embedding", "places")))
            rows = [np.concatenate(x) for x in zip(*held, strict=True)]
            whole = len(rows[0]) // BLOCK_ROWS * BLOCK_ROWS
            for start in range(0, whole, BLOCK_ROWS):
                yield pa.RecordBatch.from_pylist([block(*(x[start : start + BLOCK_ROWS] for x in rows)) | {"task": task, "place": next(place)}])
            held = [tuple(x[whole:] for x in rows)]
        if held and len(held[0][0]):
            yield pa.RecordBatch.from_pylist([block(*held[0]) | {"task": task, "place": next(place)}])

    placed = nodes.select("node", "copies", "embedding", project("embedding").alias("places"))
    grid = [F.floor(F.col("places")[i] / epsilon).alias(f"cell{i}") for i in range(DIRECTIONS)]
    placed = write_and_read(placed.select("*", *grid), "grid-cells")
    order = [f"cell{i}" for i in range(DIRECTIONS)]
    parts = max(1, math.ceil(placed.count() / (16 * BLOCK_ROWS)))
    placed = placed.repartitionByRange(parts, *order, "node").sortWithinPartitions(*order, "node").select("node", "copies", "embedding", "places")
    boxes = ", ".join(f"{c} double" for c in [*_LOW, *_HIGH])
    blocks = write_and_read(placed.mapInArrow(cut, f"ids binary, copies binary, vectors binary, {boxes}, task bigint, place bigint"), "vector-blocks")
    # Numbers in grid order, so that intervals stay compact; there is one row for each thousand vectors.
    number = F.row_number().over(Window.orderBy("task", "place")) - 1
    numbered = blocks.select(F.xxhash64("ids").alias("key"), *_LOW, *_HIGH, number.alias("block"))
    return write_and_read(blocks.select(F.xxhash64("ids").alias("key"), "ids", "copies", "vectors").join(numbered, "key").drop("key"), "numbered-blocks")


def near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """(a, b) with a <= b: the pairs of blocks whose boxes are within epsilon, found from the whole order downwards."""
    boxes = blocks.select("block", *_LOW, *_HIGH)
    levels = max(1, math.ceil(math.log(max(2, boxes.count()), FANOUT)))
    squares = [F.pow(F.greatest(F.col(f"x.low{i}") - F.col(f"y.high{i}"), F.col(f"y.low{i}") - F.col(f"x.high{i}"), F.lit(0.0)), F.lit(2)) for i in range(DIRECTIONS)]
    near = sum(squares, F.lit(0.0)) <= epsilon**2 * (1 + 1e-9) + 1e-12
    pairs = boxes.sparkSession.range(1).select(F.lit(0).alias("a"), F.lit(0).alias("b"))
    for level in range(levels - 1, -1, -1):
        intervals = boxes.groupBy(F.floor(F.col("block") / FANOUT**level).cast("int").alias("own")).agg(*[F.min(c).alias(c) for c in _LOW], *[F.max(c).alias(c) for c in _HIGH])
        intervals = intervals.withColumn("parent", F.floor(F.col("own") / FANOUT).cast("int"))
        pairs = pairs.alias("p").join(intervals.alias("x"), F.expr("p.a = x.parent")).join(intervals.alias("y"), F.expr("p.b = y.parent and x.own <= y.own") & near)
        pairs = write_and_read(pairs.select(F.col("x.own").alias("a"), F.col("y.own").alias("b")), "near-intervals")
    return pairs


def linked_rows(close: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a matrix of links the smallest id that its links lead to within the matrix."""
    big = np.iinfo(np.int64).max
    while True:
        right_new = np.minimum(right, np.where(close, left[:, None], big).min(axis=0))
        left_new = np.minimum(left, np.where(close, right_new[None, :], big).min(axis=1))
        if (left_new == left).all() and (right_new == right).all():
            return left, right
        left, right = left_new, right_new


def by_square(pairs: DataFrame, blocks: DataFrame) -> GroupedData:
    """The blocks of each square of the grid order, with the ``partners`` that each is to be compared with.

    A block is sent once to each square that needs it, not once for each pair, so what is sent
    grows with the number of vectors, up to ``SQUARE_BLOCKS`` blocks a side.
    """
    n_blocks = blocks.count()
    side = max(1, min(SQUARE_BLOCKS, math.ceil(n_blocks / SQUARES)))
    square = [F.floor(F.col(c) / side).cast("int").alias(f"{c}_square") for c in "ab"]
    ends = F.array(F.struct(F.col("a").alias("block"), F.col("b").alias("partner")), F.struct(F.col("b").alias("block"), F.lit(None).cast("int").alias("partner")))
    needed = pairs.select(*square, F.explode(ends).alias("e")).groupBy("a_square", "b_square", "e.block").agg(F.collect_list("e.partner").alias("partners"))
    # More partitions than squares, so that few squares share a task.
    return needed.join(blocks, "block").repartition(2 * math.ceil(n_blocks / side) ** 2 + 1, "a_square", "b_square").groupBy("a_square", "b_square")


def compare_blocks(pairs: DataFrame, blocks: DataFrame, size: int, cosine: float) -> DataFrame:
    """(node, n_links, root) for the linked vectors of each pair of blocks; root is one that a vector's links lead to."""

    def linked(one: tuple, two: tuple, same: bool):
        # In single precision first: only rows and columns that may have links are compared in double precision.
        close = one[3] @ two[3].T >= cosine - ROUNDING
        rows, columns = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        close = one[2][rows] @ two[2][columns].T >= cosine
        if same:
            close &= rows[:, None] != columns[None, :]
        if close.any():
            roots = linked_rows(close, one[0][rows], two[0][columns])
            sides = [(one[0][rows], close @ two[1][columns], roots[0])]
            if not same:
                sides.append((two[0][columns], one[1][rows] @ close, roots[1]))
            for own in sides:
                some = own[1] > 0
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in own], names=["node", "n_links", "root"])

    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, partners = {}, {}
        for batch in batches:
            for row in batch.to_pylist():
                ids, copies = (np.frombuffer(row[c], np.int64) for c in ("ids", "copies"))
                vectors = units(unpacked(row["vectors"], len(ids), size))
                held[row["block"]], partners[row["block"]] = (ids, copies, vectors, vectors.astype(np.float32)), row["partners"]
        for a, others in partners.items():
            for b in others:
                yield from linked(held[a], held[b], a == b)

    return by_square(pairs, blocks).applyInArrow(compare, "node bigint, n_links bigint, root bigint")


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that is not 0."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(embedding.isNotNull() & ~bad & F.exists(embedding, lambda x: x != 0), F.lit(False))


def links_of_size(nodes: DataFrame, size: int, cosine: float) -> DataFrame:
    """(node, n_links, root) for the linked ones of ``nodes``, all of which have ``size`` components."""
    epsilon = math.sqrt(2 - 2 * cosine)
    blocks = ordered_blocks(nodes, principal_directions(nodes, size), epsilon)
    return write_and_read(compare_blocks(near_blocks(blocks, epsilon), blocks, size, cosine), "vector-links")


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each row of ``vectors`` (vec_id, embedding).

    Vectors link when their cosine is ``cosine`` or more; n_links counts the others linked directly,
    component_id is the smallest vec_id reachable, and kept marks the vector that it names. Null,
    zero and non-finite vectors link with nothing, and others only with vectors of their own length. Equal vectors are compared as one.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    fit = F.when(usable(F.col("embedding")), F.xxhash64("embedding"))
    nodes = rows.withColumn("node", fit).where("node is not null").groupBy("node").agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    nodes = write_and_read(nodes.withColumn("size", F.size("embedding")), "vector-nodes")
    # One row for each length that several different vectors have.
    sizes = [r["size"] for r in nodes.groupBy("size").count().where("count > 1").orderBy("size").collect()]
    none = vectors.sparkSession.createDataFrame([], "node bigint, n_links bigint, root bigint")
    links = reduce(DataFrame.unionByName, [links_of_size(nodes.where(F.col("size") == size), size, cosine) for size in sizes], none)

    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = components(links.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "node")
    least = linked.join(nodes.select("node", "least"), "node").groupBy("component").agg(F.min("least").alias("component_id"))
    known = nodes.select("node", "copies", "least").join(counts, "node", "left").join(linked.join(least, "component").select("node", "component_id"), "node", "left")
    known = known.select("node", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "least").alias("component_id"))
    out = rows.select("vec_id", fit.alias("node")).join(known, "node", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))
