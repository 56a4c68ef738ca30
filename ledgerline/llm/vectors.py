"""Vector columns as matrices inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored


def usable(vector: str) -> Column:
    """Whether a vector can be compared: not null, without null, NaN or infinite parts, and not all zero."""
    part_ok = lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, part_ok) & F.exists(vector, lambda x: x != 0), F.lit(False))


def one_per_id(rows: DataFrame, name: str) -> DataFrame:
    """Rows (id, vector) with every id once; of several vectors the least counts. Only repeated ids move their vectors."""
    repeated = stored(rows.groupBy("id").count().where("count > 1").select("id"), name)
    merged = rows.join(repeated, "id", "left_semi").groupBy("id").agg(F.min("vector").alias("vector"))
    return rows.join(repeated, "id", "left_anti").unionByName(merged)


def matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a list column as (row numbers, matrix), one pair per vector length."""
    lengths = np.asarray(vectors.value_lengths().fill_null(0))
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[(ends[rows] - length)[:, None] + np.arange(length)]


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    dot = lambda x, y: np.einsum("ij,ij->i", x, y)
    return dot(a, b) / (np.sqrt(dot(a, a)) * np.sqrt(dot(b, b)))


def units(matrix: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1 (first by their largest part, so that no square overflows)."""
    wide = matrix.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)
