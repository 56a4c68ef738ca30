"""Nearest neighbours of many queries by a block matrix join on 8-bit codes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, table
from ledgerline.llm.vectors import cosines, matrices, one_per_id, units, usable

BLOCK_ROWS = 1024
TASK_TILES = 4096  # products of two blocks that one cell of the grid holds at most, by and large
HELD_QUERIES = 200_000
BLOCKS = "dim int, block long, ids binary, vectors binary, codes binary, scales binary, slack binary"
FOUND = "query_id long, vec_id long, score double"


def quantise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of the unit vectors, the scale of each row, and the length of what rounding took away."""
    unit = units(matrix)
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    slack = np.linalg.norm(unit - codes * scale[:, None], axis=1)
    return codes, scale, slack


def vector_blocks(vectors: DataFrame) -> DataFrame:
    """Pack (id, vector) rows into blocks of at most ``BLOCK_ROWS`` vectors of one length, with their codes."""
    kind = "<f8" if "double" in vectors.schema["vector"].dataType.simpleString() else "<f4"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), []
            for where, matrix in matrices(batch.column(1)):
                for at in range(0, len(where), BLOCK_ROWS):
                    own, part = ids[where[at: at + BLOCK_ROWS]], matrix[at: at + BLOCK_ROWS].astype(kind)
                    codes, scale, slack = quantise(part)
                    rows.append((part.shape[1], int(own[0]), *(x.tobytes() for x in (own, part, codes, scale, slack))))
            names = [c.split()[0] for c in BLOCKS.split(", ")]
            types = [pa.int32(), pa.int64(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names
            )

    return vectors.where(F.col("id").isNotNull()).select("id", "vector").mapInArrow(pack, BLOCKS)


def grid(query_blocks: int, candidate_blocks: int, cores: int) -> tuple[int, int]:
    """Into how many parts to cut queries and candidates, so that each pair of parts is one piece of work.

    There are enough pieces for all cores, and none grows with the tables. Queries are
    copied once per part of the candidates and candidates once per part of the queries;
    the cut keeps the sum of both least.
    """
    pieces = max(2 * cores, math.ceil(query_blocks * candidate_blocks / TASK_TILES))
    across = round(math.sqrt(pieces * query_blocks / max(1, candidate_blocks)))
    across = min(max(1, across), max(1, query_blocks))
    return across, math.ceil(pieces / across)


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5, name: str = "nearest") -> DataFrame:
    """The ``k`` candidates of largest cosine for each query, ties to the smaller id.

    Both tables have id (long) and vector (an array of float or double). Candidates with
    the query's own id, and vectors of another length or that cannot be compared, take no
    part. Rows that repeat an id count once, with the least of their vectors. Blocks of queries and of candidates meet in the cells of a grid; each pair of blocks
    is one product of 8-bit codes. The rounding loss of either side bounds each product's
    error, so only pairs that can still reach the best ``k`` are computed in double
    precision. The result is exact. Returns query_id, rank (from 1), vec_id and score.
    """
    spark = queries.sparkSession
    kind = "<f8" if "double" in candidates.schema["vector"].dataType.simpleString() else "<f4"
    own_kind = "<f8" if "double" in queries.schema["vector"].dataType.simpleString() else "<f4"
    right, left = (
        stored(vector_blocks(one_per_id(x.where(usable("vector")).select("id", "vector"), name)), name) for x in (candidates, queries)
    )
    q_parts, parts = grid(left.count(), right.count(), spark.sparkContext.defaultParallelism)
    part_of = lambda count: F.pmod(F.xxhash64("block"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    right = right.withColumn("part", part_of(parts)).withColumn("q_part", every(q_parts))
    left = left.withColumn("q_part", part_of(q_parts)).withColumn("part", every(parts))
    left = left.withColumnsRenamed({n: f"q_{n}" for n in (c.split()[0] for c in BLOCKS.split(", "))})
    tiles = right.join(left.withColumnRenamed("q_dim", "dim"), ["dim", "part", "q_part"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}

        def flush() -> pa.RecordBatch:
            rows = [(q, -v, s) for q, heap in heaps.items() for s, v in heap]
            heaps.clear()
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))]
            return pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

        for batch in batches:
            for tile in batch.to_pylist():
                dim = tile["dim"]
                read = lambda name, t: np.frombuffer(tile[name], t)
                ids, q_ids = read("ids", np.int64), read("q_ids", np.int64)
                # Whole numbers below 2^24 are exact in single precision for up to 1,040 parts; double serves the rest.
                exact = np.float32 if dim <= 1040 else np.float64
                product = read("q_codes", np.int8).reshape(-1, dim).astype(exact) @ read("codes", np.int8).reshape(-1, dim).T.astype(exact)
                near = product * read("q_scales", float)[:, None] * read("scales", float)
                loose = 1.0001 * (read("q_slack", float)[:, None] + read("slack", float)) + 1e-6
                near[q_ids[:, None] == ids] = -9.0
                low, high = near - loose, near + loose
                floor = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q_ids), -2.0)
                known = [heaps[q][0][0] if len(heaps.get(q, ())) == k else -2.0 for q in q_ids.tolist()]
                rows, columns = np.nonzero(high >= np.maximum(np.maximum(floor, known), -2.0)[:, None])
                vectors, q_vectors = read("vectors", kind).reshape(-1, dim), read("q_vectors", own_kind).reshape(-1, dim)
                scores = cosines(q_vectors[rows], vectors[columns])
                for q, v, s in zip(q_ids[rows].tolist(), ids[columns].tolist(), scores.tolist(), strict=True):
                    heap = heaps.setdefault(q, [])
                    if len(heap) < k:
                        heappush(heap, (s, -v))
                    elif (s, -v) > heap[0]:
                        heapreplace(heap, (s, -v))
                if len(heaps) > HELD_QUERIES:
                    yield flush()
        yield flush()

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return tiles.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest stored vectors of each vector whose id is divisible by ``every``."""
    rows = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(rows.where(F.col("id") % every == 0), rows, k, "nearest_embeddings")
