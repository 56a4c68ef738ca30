"""Numbering rows without a gap, in any number of tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.store import TableStore

ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in these bits


def numbered(df: DataFrame, order: list[str], store: TableStore, name: str, column: str = "place") -> DataFrame:
    """The rows with ``column``: 0, 1, 2 and so on in ``order``. Rows that tie are interchangeable.

    Rows are range-partitioned and written to ``store`` once. Each then counts from the number of
    rows in the partitions ahead, so only one small row per partition is gathered.
    """
    at = F.monotonically_increasing_id()
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"_part": F.shiftright(at, ROW_BITS), "_row": at.bitwiseAND(F.lit((1 << ROW_BITS) - 1))}
    )
    rows = store.write(rows, name)
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("n"))
    shift = counts.select("_part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("_shift"))
    return rows.join(F.broadcast(shift), "_part").select(*df.columns, (F.col("_row") + F.col("_shift")).alias(column))


def with_next_seq(df: DataFrame, after: int, order: list[str], store: TableStore, name: str) -> DataFrame:
    """The rows with ``seq``: the numbers that follow ``after``, one by one in ``order``."""
    return numbered(df, order, store, name, "seq").withColumn("seq", F.col("seq") + F.lit(after + 1))
