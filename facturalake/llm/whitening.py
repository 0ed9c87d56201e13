"""Whitening of embeddings: projections on their principal components, scaled to unit variance.

The covariance is gathered from all tasks. Its eigenvectors are first found in single precision,
which is fast, and then corrected in double precision by steps of matrix multiplications alone
(Ogita and Aishima), each of which about squares the error. Eigenvalues too close to be told apart that way are solved
among themselves, in the space that their vectors span.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturalake.llm.table_sums import summed_table
from facturalake.session import write_and_read

# Entries are rounded down to this fraction, so that sums of them are exact.
SCALE = 256
# Scaled entries of this size or more are more than a double holds exactly; they count as not finite.
LARGEST = 2.0**53
COMPONENTS = 4
MOST_STEPS = 12


def fixed_point(vector: Column) -> Column:
    """array<bigint>: each entry times SCALE, rounded down; null if the vector or an entry is null or not finite."""

    @F.arrow_udf("array<bigint>")
    def scaled(column: pa.Array) -> pa.Array:
        values, offsets = column.values, np.asarray(column.offsets)
        entries = values.to_numpy(zero_copy_only=False).astype(np.float64)  # null entries become NaN
        usable = np.abs(entries) < LARGEST / SCALE
        wrong = np.concatenate([[0], np.cumsum(~usable)])
        kept = np.asarray(column.is_valid()) & (wrong[offsets[1:]] == wrong[offsets[:-1]])
        whole = np.floor(SCALE * np.where(usable, entries, 0.0)).astype(np.int64)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(whole), mask=pa.array(~kept))

    return scaled(vector)


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as the rows of a matrix; a shorter vector is zero in the dimensions that it lacks."""
    offsets, values = np.asarray(column.offsets), np.asarray(column.values)
    out = np.zeros((len(column), dimensions), np.int64)
    lengths = np.diff(offsets)
    out[np.arange(dimensions) < lengths[:, None]] = values[offsets[0] : offsets[-1]]
    return out


def correct(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, list[np.ndarray]]:
    """One correction of the approximate eigenvectors ``x`` of ``a``: vectors, eigenvalues, its size, and clusters.

    Clusters are the places of eigenvalues too close to each other, for the error of ``x``, to tell their vectors apart.
    """
    lack = np.eye(len(a)) - x.T @ x
    inner = x.T @ a @ x
    inner = (inner + inner.T) / 2
    values = np.diag(inner) / (1 - np.diag(lack))
    bound = 2 * (np.linalg.norm(inner - np.diag(values), 2) + np.linalg.norm(a, 2) * np.linalg.norm(lack, 2))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > bound
    change = np.where(apart, (inner + values * lack) / np.where(apart, gaps, 1), lack / 2)
    order = np.argsort(values)
    clusters = [c for c in np.split(order, np.flatnonzero(np.diff(values[order]) > bound) + 1) if len(c) > 1]
    return x + x @ change, values, float(np.abs(change).max()), clusters


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix from the largest down, and its unit eigenvectors as columns."""
    size = np.abs(a).max()
    if not size:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    for _ in range(MOST_STEPS):
        x, values, change, clusters = correct(a, x)
        for cluster in clusters:
            own = np.linalg.qr(x[:, cluster])[0]
            shifted = own.T @ (a @ own - values[cluster].mean() * own)
            x[:, cluster] = own @ np.linalg.eigh((shifted + shifted.T) / 2)[1]
        if change <= len(a) * np.finfo(np.float64).eps:
            break
    for _ in range(2):  # back to right angles, as rounding moves the vectors of close eigenvalues
        x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) * size
    order = np.argsort(-values)
    return values[order], x[:, order]


def covariance(vectors: DataFrame, dimensions: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance of whole-numbered ``vectors`` (x array<bigint>).

    Entries are centred by their rounded means before they are multiplied, which keeps sums exact up to 2**53.
    """

    def add_sums(table, batch):
        table[0] += batch.num_rows
        table[1:] += matrix(batch.column("x"), dimensions).sum(axis=0)

    n, *sums = summed_table(vectors, add_sums, 1 + dimensions).tolist()
    middle = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)

    def add_products(table, batch):
        centred = (matrix(batch.column("x"), dimensions) - middle).astype(np.float64)
        table += (centred.T @ centred).ravel()

    products = summed_table(vectors, add_products, dimensions**2, "<f8").reshape(dimensions, dimensions).astype(np.longdouble)
    rest = np.array([s - n * m for s, m in zip(sums, middle.tolist(), strict=True)], np.longdouble) / n
    return n, np.array(sums, np.int64), (products / n - np.outer(rest, rest)).astype(np.float64)


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of ``rows`` (vec_id, embedding).

    Vectors that are null or hold null or non-finite entries are left out. The others are fitted with each
    distinct vector counted once, and every row is projected on up to ``components`` components, numbered from 1.
    ``deviation`` is the sum over all dimensions of (n * x - sum of x)^2, null beyond 64 bits;
    ``explained`` is the component's share of the variance, and ``identity_error`` the largest entry by which the
    whitened covariance differs from the identity. A shorter vector counts as zero in the dimensions
    that it lacks. Components without variance are left out, so equal vectors, or no vectors, give no rows.
    """
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    scaled = rows.select("vec_id", fixed_point(F.col("embedding")).alias("x")).where("x is not null")
    fitted = write_and_read(scaled.select("x").distinct(), "distinct-vectors")
    dimensions = fitted.agg(F.max(F.size("x"))).first()[0]
    if not dimensions:
        return rows.sparkSession.createDataFrame([], schema)
    n, sums, spread = covariance(fitted, dimensions)
    values, vectors = eigenvectors(spread)
    kept = min(components, int((values > values[0] * dimensions * np.finfo(np.float64).eps).sum()))
    weights = vectors[:, :kept] / np.sqrt(values[:kept])
    error = float(np.abs(weights.T @ spread @ weights - np.eye(kept)).max()) if kept else 0.0
    explained, mean = values[:kept] / np.trace(spread) if kept else values[:0], sums / n

    def projected(batches):
        for batch in batches:
            x = matrix(batch.column("x"), dimensions)
            apart = n * x - sums
            fits = (n * x.astype(np.float64) - sums) ** 2
            fits = fits.sum(axis=1) < 2.0**63
            columns = [
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), kept))), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * kept, n)), pa.array(np.repeat((apart**2).sum(axis=1), kept), mask=np.repeat(~fits, kept)),
                pa.array(((x - mean) @ weights).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * kept, error))]
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in schema.split(", ")])

    return scaled.mapInArrow(projected, schema)
