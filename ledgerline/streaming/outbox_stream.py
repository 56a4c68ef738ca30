"""The outbox read as a stream: continuous drain and continuous payment upsert."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import upsert
from ledgerline.operators.normalize import normalize_outbox, payment_rows
from ledgerline.plans.common import DEFAULT_AS_OF, run_store, tables
from ledgerline.plans.outbox_jobs import settle
from ledgerline.plans.unified_tables import merge_accepted
from ledgerline.sources.tables import stream_table
from ledgerline.store import TableStore
from ledgerline.streaming.runner import batch_name, run_batches


def stream_drain(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                 files_per_batch: int | None = None) -> TableStore:
    """Drain the outbox as a stream: each micro-batch's pending rows are settled (consumed or dead-lettered).

    Inside a micro-batch the rows go through drain passes until none is pending
    (retries of a failing row happen pass after pass, so no retry is left
    outstanding); results, parsed rows and dead letters go to the
    micro-batch's own folders, so a replayed micro-batch rewrites the same rows.
    """
    store = store or run_store(spark, "drain_stream")

    def handle(batch: DataFrame, batch_id: int) -> None:
        pending = batch.where(F.col("status") == "pending")
        work = TableStore(spark, store.path(f"work/{batch_id}/{uuid.uuid4().hex}"))
        settled = settle(spark, pending, work)
        settled.write.mode("overwrite").parquet(store.path(batch_name("settled", batch_id)))
        work.read("parsed").write.mode("overwrite").parquet(store.path(batch_name("parsed", batch_id)))
        work.read("dlq").write.mode("overwrite").parquet(store.path(batch_name("dlq", batch_id)))

    run_batches(stream_table(spark, data_dir, "outbox", files_per_batch), store, "drain", handle)
    return store


def drain_outbox_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-drain the outbox and merge what it accepts into the unified tables; where each initially pending row ended."""
    store = stream_drain(spark, data_dir)
    merge_accepted(spark, data_dir, store.read("parsed"), store.path("unified"))
    return store.read("settled").select("seq", "final_status", "final_attempts", "passes")


def stream_upsert(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                  files_per_batch: int | None = None) -> TableStore:
    """Append each micro-batch's accepted pending payment rows to a change log, then merge into payments.

    The change log is keyed by micro-batch (overwrite per batch_id), so replays
    change nothing; the merged view takes, per key, the change with the largest
    seq, which makes the result independent of how rows were split into batches.
    """
    store = store or run_store(spark, "upsert_stream")

    def handle(batch: DataFrame, batch_id: int) -> None:
        pending = batch.where(F.col("status") == "pending")
        rows = payment_rows(normalize_outbox(pending, DEFAULT_AS_OF))
        rows.write.mode("overwrite").parquet(store.path(batch_name("payment_changes", batch_id)))

    run_batches(stream_table(spark, data_dir, "outbox", files_per_batch), store, "upsert", handle)
    changes = store.read("payment_changes")
    batch = upsert.latest_by(
        changes, ["source", "external_id"], "seq",
        ["seq", "idempotency_key", "amount_cents", "currency", "status", "raw_status", "raw", "occurred_at"],
    )
    batch = store.write(batch, "batch")
    store.write(upsert.merge_payments(tables(spark, data_dir)("payments"), batch), "payments")
    return store


def stream_upsert_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert payments from the outbox read as a stream; the merged payments table."""
    return stream_upsert(spark, data_dir).read("payments").select(
        "idempotency_key", "source", "external_id", "amount_cents", "currency", "status", "raw_status",
        "occurred_at", "ingested_at", "action",
    )
