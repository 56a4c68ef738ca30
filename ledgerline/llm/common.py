"""Shared pieces of the training-data operators: stored intermediates, running totals, text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate below the cluster's checkpoint folder and read it back.

    This cuts the lineage on shared storage, so later steps neither recompute it nor
    depend on the executor that made it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, by: list[str], order: list[str], sums: list[str], name: str) -> DataFrame:
    """Add ``<column>_before`` for each of ``sums``: the total of the rows ahead of this one in its group.

    Rows are range-partitioned by (by, order), summed within each partition, and
    shifted by the totals of the partitions ahead. A group of any size is thus spread
    over many tasks, and only one row per partition and group is gathered. Rows that
    tie in every order column are interchangeable.
    """
    keys = [*by, *order]
    parts = df.repartitionByRange(*keys) if keys else df
    parts = stored(parts.withColumn("_part", F.spark_partition_id()), name)
    totals = parts.groupBy("_part", *by).agg(*[F.sum(s).alias(f"_{s}") for s in sums])
    ahead = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = totals.select(
        F.col("_part").alias("_p"), *[F.col(b).alias(f"_by{i}") for i, b in enumerate(by)],
        *[F.coalesce(F.sum(f"_{s}").over(ahead), F.lit(0)).alias(f"_shift_{s}") for s in sums],
    )
    local = Window.partitionBy("_part", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("_part") == F.col("_p")
    for i, b in enumerate(by):
        same = same & F.col(b).eqNullSafe(F.col(f"_by{i}"))
    out = parts.select("*", *[F.coalesce(F.sum(s).over(local), F.lit(0)).alias(f"_local_{s}") for s in sums])
    return out.join(shift, same).select(
        *df.columns, *[(F.col(f"_local_{s}") + F.col(f"_shift_{s}")).alias(f"{s}_before") for s in sums]
    )


def uniform(*columns: Column | str, seed: int) -> Column:
    """A number in (0, 1) that depends only on the given columns and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def text_blocks(column: pa.Array, max_bytes: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``max_bytes``.

    Yields (first row, rows, UTF-8 bytes, offsets into them); null texts are empty. A
    longer text comes in a run of its own. Work on a run takes some hundred times its size
    in memory, which the worker process then keeps, so runs are short.
    """
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=wide, count=column.offset + len(column) + 1)[column.offset:].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + max_bytes, side="right")) - 1)
        last = min(last, len(column))
        yield first, last - first, raw[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first]
        first = last
