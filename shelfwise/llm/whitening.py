"""Whitening of embeddings with the leading components of their covariance.

The covariance matrix is never formed.  A Jacobi-Davidson search needs only its
products with a few vectors, and each product is one distributed pass over the
centred rows.  Every step takes the best approximations within a small subspace,
solves a correction equation for each, projected away from what is already found,
with a few MINRES iterations, and adds the corrections to the subspace.  Converged
components are locked.  The driver holds matrices of one vector's length by the
size of the subspace; rows never reach it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfwise.session import cut, ship_library

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to ``basis``."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
        vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-300)
    u, s, _ = np.linalg.svd(vectors, full_matrices=False)
    u = u[:, s > 1e-8]
    return np.linalg.qr(u - basis @ (basis.T @ u))[0] if u.shape[1] else u


def minres(apply: Product, b: np.ndarray, steps: int, tolerance: float = 1e-2) -> np.ndarray:
    """Approximate solutions of symmetric, possibly indefinite systems, one per column, with a shared pass per step."""
    norm = np.linalg.norm(b, axis=0)
    x, v_old, v = np.zeros_like(b), np.zeros_like(b), b / np.maximum(norm, 1e-300)
    beta, eta = np.zeros_like(norm), norm.copy()
    c_old = c = np.ones_like(norm)
    s_old = s = np.zeros_like(norm)
    w_old, w = np.zeros_like(b), np.zeros_like(b)
    for _ in range(steps):
        if (np.abs(eta) <= tolerance * norm).all():
            break
        p = apply(v)
        alpha = (v * p).sum(0)
        p = p - alpha * v - beta * v_old
        beta_new = np.linalg.norm(p, axis=0)
        # Rotations turn the growing tridiagonal matrix into a triangular one.
        delta = c * alpha - c_old * s * beta
        rho = np.maximum(np.hypot(delta, beta_new), 1e-300)
        second = s * alpha + c_old * c * beta
        third = s_old * beta
        c_old, s_old, c, s = c, s, delta / rho, beta_new / rho
        w_old, w = w, (v - third * w_old - second * w) / rho
        x = x + c * eta * w
        eta = -s * eta
        v_old, v, beta = v, p / np.maximum(beta_new, 1e-300), beta_new
    return x


def leading_eigenpairs(product: Product, size: int, count: int, block: int = 32, inner: int = 6, tolerance: float = 1e-13,
                       passes: int = 1000, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and their unit vectors of a positive matrix known by its products.

    A pair is locked once its residual is below ``tolerance`` times the largest
    eigenvalue.  More than ``passes`` products are an error.
    """
    used = 0

    def counted(vectors: np.ndarray) -> np.ndarray:
        nonlocal used
        used += 1
        if used > passes:
            raise ArithmeticError(f"components haven't converged after {passes} passes")
        return product(vectors)

    values, locked = np.zeros(0), np.zeros((size, 0))
    space = _orthonormal(np.random.default_rng(seed).standard_normal((size, min(size, block))), locked)
    image = counted(space)
    largest = 0.0
    while len(values) < count:
        theta, y = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        theta, y = theta[::-1], y[:, ::-1]
        space, image = space @ y, image @ y
        largest = max(largest, theta[0])
        residual = image - space * theta
        residual -= locked @ (locked.T @ residual)
        small = np.linalg.norm(residual, axis=0) <= tolerance * largest
        done = int(np.argmin(small)) if not small.all() else len(small)
        whole = len(values) + space.shape[1] == size  # nothing is left outside the subspace
        done = len(theta) if whole else done
        if done:
            # A pair counts only when no larger one can still appear, so leading pairs are locked in order.
            values, locked = np.append(values, theta[:done]), np.hstack([locked, space[:, :done]])
            space, image, theta, residual = space[:, done:], image[:, done:], theta[done:], residual[:, done:]
            if whole:
                break
        limit = 4 * block
        if space.shape[1] > limit:
            space, image = space[:, :limit // 2], image[:, :limit // 2]
        targets = slice(0, min(block, space.shape[1]))
        known = np.hstack([locked, space[:, targets]])
        away = lambda m: m - known @ (known.T @ m)
        shift = theta[targets]
        correction = minres(lambda m: away(counted(away(m)) - shift * away(m)), -away(residual[:, targets]), inner)
        basis = np.hstack([locked, space])
        fresh = _orthonormal(correction, basis)
        if not fresh.shape[1]:
            fresh = _orthonormal(np.random.default_rng(used).standard_normal((size, min(block, size - basis.shape[1]))), basis)
        space, image = np.hstack([space, fresh]), np.hstack([image, counted(fresh)])
    order = np.argsort(-values, kind="stable")[:count]
    return values[order], locked[:, order]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, size)


def sum_over_rows(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum the matrices that ``part`` makes of the rows; tasks add up their own, and Spark adds those cell by cell."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(_matrix(batch.column(0), size))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("x").mapInArrow(partial, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sorted(cells.collect())]).reshape(size, -1)  # one vector's length by a few columns


def whiten(vectors: DataFrame, count: int = 32, id_col: str = "vec_id", vector_col: str = "x") -> DataFrame:
    """Project centred vectors of whole numbers on their ``count`` leading components, scaled to unit variance.

    Returns per row and component (from 1): the id, n (rows), deviation (n squared
    times the squared distance from the mean, exact), whitened, explained (the
    component's share of the variance) and identity_error (the largest entry of
    the whitened covariance minus the identity).  NULL and empty vectors and
    those holding NULL take no part, nor do vectors of another length than most
    (the longer one of a tie).  Components without variance are left out.
    Repeated rows count each.
    """
    ship_library(vectors.sparkSession)
    x = F.col(vector_col).cast("array<long>")
    rows = cut(vectors.where(x.isNotNull() & ~F.exists(x, lambda v: v.isNull())).select(F.col(id_col), x.alias("x")))
    common = rows.where("size(x) > 0").groupBy(F.size("x").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    result = [StructField(id_col, vectors.schema[id_col].dataType)]
    if common is None:
        fields = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], StructType([*result, *StructType.fromDDL(fields)]))
    size, n = common["size"], common["n"]
    rows = rows.where(F.size("x") == size)
    sums = sum_over_rows(rows, size, lambda v: v.sum(0)[:, None], "long")[:, 0]
    centred = lambda v: (n * v - sums) / n  # exact up to the division
    variance = sum_over_rows(rows, size, lambda v: (centred(v) ** 2).sum(0)[:, None]).sum() / n

    def product(columns: np.ndarray) -> np.ndarray:
        return sum_over_rows(rows, size, lambda v: centred(v).T @ (centred(v) @ columns)) / n

    _, components = leading_eigenpairs(product, size, min(count, size))
    components = components / np.linalg.norm(components, axis=0)
    image = product(components)
    values = (components * image).sum(0)  # more exact than those of the search
    real = np.argsort(-values, kind="stable")[:(values > 1e-12 * variance).sum()]
    values, scaled = values[real], components[:, real] / np.sqrt(values[real])
    error = float(np.abs(scaled.T @ (image[:, real] / np.sqrt(values)) - np.eye(len(values))).max()) if len(values) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(1), size)
            away = n * v - sums
            if float(np.abs(away).max(initial=0)) ** 2 * size < 2.0 ** 62:
                deviation = pa.array((away ** 2).sum(1)).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([Decimal(int(d)) for d in (away.astype(object) ** 2).sum(1)], pa.decimal128(38, 0))
            white = centred(v) @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(v) + 1) * len(values), pa.int32()), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, lists], [id_col, "deviation", "whitened"])

    schema = StructType([*result, *StructType.fromDDL("deviation decimal(38,0), whitened array<double>")])
    share = F.array(*map(F.lit, (values / variance).tolist())).cast("array<double>")
    return rows.select(id_col, "x").mapInArrow(project, schema).select(
        id_col, "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        id_col, (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings, each entry in steps of 1/64; vectors with a NULL, infinite or undefined entry take no part.

    A deviation too large for a long integer is NULL.
    """
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    value = F.col("embedding").cast("array<double>")
    finite = ~F.exists(value, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    x = F.transform(value, lambda c: F.floor(64 * c) + 1_000_000)
    white = whiten(table.where(value.isNotNull() & finite).select("vec_id", x.alias("x")))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
