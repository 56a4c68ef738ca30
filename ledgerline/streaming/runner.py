"""Running a stream to the end of its available input."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.store import TableStore

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_batches(stream: DataFrame, store: TableStore, name: str,
                handle: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    """Process every micro-batch of ``stream`` with ``handle`` until the input available now is consumed.

    Keyed state is kept in RocksDB, so it may be larger than memory. Progress is checkpointed in ``<store>/_checkpoints/<name>``: running this again
    with the same store resumes after the last committed micro-batch.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    query = (
        stream.writeStream
        .outputMode(output_mode)
        .option("checkpointLocation", store.path(f"_checkpoints/{name}"))
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def earlier_batches(store: TableStore, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """What the micro-batches before ``batch_id`` wrote to ``name``; no rows when none has finished.

    The schema is declared, so a folder that a stopped first micro-batch left empty can be read.
    """
    if not store.exists(name):
        return store.spark.createDataFrame([], schema)
    partitioned = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return store.spark.read.schema(partitioned).parquet(store.path(name)).where(F.col("batch_id") < batch_id).drop("batch_id")


def batch_name(name: str, batch_id: int) -> str:
    return f"{name}/batch_id={batch_id}"


def last_seq(store: TableStore, stored: int, batch_id: int) -> int:
    """The last outbox seq before a micro-batch: that of the one before it, or the largest ``stored`` one."""
    ends = earlier_batches(store, "last_seq", T.StructType([T.StructField("seq", T.LongType())]), batch_id)
    return max(stored, ends.agg(F.max("seq")).first()[0] or 0)


def write_numbered(store: TableStore, rows: DataFrame, last: int, batch_id: int) -> None:
    """Write the outbox rows of a micro-batch, numbered from ``last`` on, and the last seq that they use."""
    written = Observation()
    rows.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(store.path(batch_name("outbox", batch_id)))
    end = store.spark.createDataFrame([(last + written.get.get("rows", 0),)], "seq long")
    end.write.mode("overwrite").parquet(store.path(batch_name("last_seq", batch_id)))
