"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Entries are put on a grid of 1/64, so that sums are exact, and every distinct
vector counts once.  The bidiagonalisation alternates products of the centred rows
X with a right vector (u = Xv) and of their transpose with the left one (Xᵀu); both
happen in one pass, block by block, where the rows are.  A left vector is as long as
the table, so it is never gathered: it is kept as the short vector w with u = Xw,
which is enough to orthogonalise it against all earlier ones.  The singular values
and vectors of the small bidiagonal matrix give the deviations and components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reachlens.llm.common import by_size, read, stored

#: Grid steps in a unit, and what is added to make typical entries positive.
STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 16
#: Bytes of vectors that are multiplied at once.
BLOCK_BYTES = 8_000_000
#: Lengths below this share of the whole deviation are rounding errors.
NOTHING = 1e-12


def on_grid(vectors: pa.ListArray) -> pa.Array:
    """Each vector's entries as 64-bit integers in one binary value; NULL where an entry is missing or not finite."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = np.floor(vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * STEPS)
    good = np.abs(entries) < 2.0**62  # false for NaN, too
    ends = np.concatenate([[0], np.cumsum(lengths)])
    missing = np.diff(np.concatenate([[0], np.cumsum(~good)])[ends]) > 0
    data = np.where(good, entries, 0).astype(np.int64) + SHIFT
    mask = missing | (lengths == 0) | vectors.is_null().to_numpy(zero_copy_only=False)
    offsets = pa.py_buffer((ends * 8).astype(np.int32))
    valid = pa.array(~mask).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(vectors), [valid, offsets, pa.py_buffer(data)])


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, dimensions)


def summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], dimensions: int, kind: str = "double") -> np.ndarray:
    """The sum of ``part(rows)`` over all blocks of rows; tasks add up their own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch["x"]:
                found = part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, dimensions))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], ["place", "value"])

    rows = blocks.mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([value for _, value in sorted(rows)])


@dataclass
class Whitening:
    """What whitening needs to know of the vectors: their number and sums, components and deviations."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.n) @ self.components / self.deviations


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], dimensions: int, size: float, steps: int):
    """Right vectors V (columns) and the bidiagonal matrix B with X V = U B, for orthonormal U and V.

    ``product(w)`` returns XᵀXw, from one pass over the rows.  ``size`` is the norm of
    X.  Where the vectors so far span all that the rows hold of a subspace, the
    search goes on from a new direction, so that components of equal deviation are
    all found.
    """
    fresh = np.random.default_rng(11)
    right, left, images = (np.zeros((dimensions, 0)) for _ in range(3))
    b = np.zeros((steps, steps))
    following = fresh.normal(size=dimensions)
    for k in range(steps):
        for _ in range(2):
            following = following - right @ (right.T @ following)
        beta = np.linalg.norm(following)
        if k and beta <= NOTHING * size:
            beta, following = 0.0, fresh.normal(size=dimensions)
            for _ in range(2):
                following = following - right @ (right.T @ following)
        v = following / np.linalg.norm(following)
        w = v.copy()
        if k:
            b[k - 1, k] = beta
            w -= beta * left[:, -1]
        image = product(w)
        # the part of u = Xw along earlier left vectors, known from Xᵀu alone
        along = left.T @ image
        w, image = w - left @ along, image - images @ along
        alpha = np.sqrt(max(w @ image, 0.0))
        if alpha <= NOTHING * size:
            alpha, w, image = 0.0, np.zeros(dimensions), np.zeros(dimensions)
        else:
            w, image = w / alpha, image / alpha
        b[k, k] = alpha
        right, left, images = (np.column_stack(pair) for pair in ((right, v), (left, w), (images, image)))
        following = image - alpha * v
    return right, b


def fit(vectors: DataFrame, dimensions: int, components: int = COMPONENTS, steps: int | None = None) -> tuple[Whitening, float]:
    """The whitening of distinct vectors (``x``, see ``on_grid``), and how far whitened ones are from unit covariance.

    One pass over the vectors makes one step.  As many steps as dimensions, the
    default, leave only rounding errors; fewer do where few directions hold most of
    the deviation.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "x", BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(batch["x"].to_pylist())], pa.binary())], ["x"])

    blocks = stored(vectors.select("x").distinct().mapInArrow(pack, "x binary"), "distinct-vectors")
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    first = summed(blocks, lambda rows: np.append(rows.sum(axis=0), len(rows)), dimensions, "long")
    n, sums = int(first[-1]), first[:-1]
    mean = sums / n
    total = summed(blocks, lambda rows: np.array([((rows - mean) ** 2).sum()]), dimensions)[0]

    def product(w: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return (centred @ w) @ centred

        return summed(blocks, part, dimensions)

    right, b = bidiagonalise(product, dimensions, np.sqrt(total), min(steps or dimensions, dimensions)) if total else (np.zeros((dimensions, 0)), np.zeros((0, 0)))
    _, singular, turned = np.linalg.svd(b)
    kept = int((singular[:components] > 1e-7 * np.sqrt(total)).sum())
    eigenvalues = singular[:kept] ** 2 / n
    whitening = Whitening(n, sums, right @ turned[:kept].T, np.sqrt(eigenvalues), eigenvalues * n / total if total else eigenvalues)

    def covariance(rows: np.ndarray) -> np.ndarray:
        white = whitening.apply(rows)
        return (white.T @ white).ravel()

    error = np.abs(summed(blocks, covariance, dimensions).reshape(kept, kept) / n - np.eye(kept)).max() if kept else 0.0
    blocks.unpersist()
    return whitening, float(error)


def squared_distances(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact squared length of ``n * row - sums`` for each row."""
    largest = int(np.abs(rows).max(initial=0)) * n + int(np.abs(sums).max())
    if largest**2 * rows.shape[1] < 2**63:
        return pa.array(((n * rows - sums) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    apart = n * rows.astype(object) - sums.astype(object)
    return pa.array([int(d) for d in (apart**2).sum(axis=1)], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = COMPONENTS, steps: int | None = None) -> DataFrame:
    """Every vector of ``vectors`` (vec_id, embedding) on the first components of the distinct ones.

    One row per vector and component: vec_id, component (from 1, by falling
    deviation), n (distinct vectors), deviation (exact squared distance from the
    mean, times n squared), whitened, explained (the component's share of the whole
    variance) and identity_error (how far the whitened vectors' covariance is from
    the identity).

    Vectors that are NULL, empty or hold a NULL or non-finite entry are left out, and
    so are those of another length than most have (of equally frequent lengths, the
    longest stays).  Directions without deviation are no components, so equal vectors
    alone give no rows.  Repeated rows are returned each; other columns are not read.
    """
    spark = vectors.sparkSession
    id_field = vectors.schema["vec_id"]
    id_type = to_arrow_type(id_field.dataType)
    columns = {"vec_id": id_field.dataType.simpleString(), "component": "int", "n": "long", "deviation": "decimal(38,0)"}
    columns |= dict.fromkeys(("whitened", "explained", "identity_error"), "double")
    schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["vec_id"].cast(id_type), on_grid(batch["embedding"])], ["vec_id", "x"])

    found = vectors.select("vec_id", "embedding").mapInArrow(quantise, f"vec_id {columns['vec_id']}, x binary")
    found = stored(found.filter("x is not null"), "vectors-on-grid")
    sizes = found.groupBy(F.length("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return spark.createDataFrame([], schema)
    dimensions = sizes["size"] // 8
    found = found.filter(F.length("x") == sizes["size"])
    whitening, error = fit(found, dimensions, components, steps)
    k = len(whitening.deviations)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "x", BLOCK_BYTES):
            rows = matrix(batch["x"], dimensions)
            each = pa.array(np.repeat(np.arange(len(rows)), k))
            constants = [np.full(len(rows) * k, value) for value in (whitening.n, error)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(each),
                    pa.array(np.tile(np.arange(1, k + 1), len(rows)), pa.int32()),
                    pa.array(constants[0], pa.int64()),
                    squared_distances(rows, whitening.n, whitening.sums).take(each),
                    pa.array(whitening.apply(rows).ravel()),
                    pa.array(np.tile(whitening.explained, len(rows))),
                    pa.array(constants[1], pa.float64()),
                ],
                list(columns),
            )

    return found.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``embeddings`` on its first components."""
    return whiten(read(spark, data_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
