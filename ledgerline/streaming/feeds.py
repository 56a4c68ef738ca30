"""Streaming sync of the CRM and calendar feeds: landed pages -> outbox, by landed position."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import sync
from ledgerline.operators.key_filter import key_bitmaps, pieces_for, with_known, without_held
from ledgerline.operators.numbering import with_next_seq
from ledgerline.plans.common import LANDING_ORDER, run_store, tables
from ledgerline.plans.sync_jobs import OUTBOX_OUT
from ledgerline.schemas import KEY_BITMAPS
from ledgerline.shared_tables import in_layout
from ledgerline.sources.tables import stream_table
from ledgerline.store import TableStore
from ledgerline.streaming.runner import batch_name, earlier_batches, last_seq, run_batches, write_numbered


def stream_feed_sync(spark: SparkSession, data_dir: str, table: str, store: TableStore | None = None,
                     files_per_batch: int | None = None) -> TableStore:
    """Sync one landed feed as a stream into an outbox segment, then write its run reports.

    Each micro-batch keeps one record per (id, run), skips keys the outbox or
    earlier micro-batches already hold, numbers the rest above every seq seen and
    overwrites its own ``batch_id`` folder (a replay rewrites the same rows). Bitmaps of the keys tell
    which records may be held already; only for those is the outbox read.
    """
    feed = sync.FEEDS_BY_TABLE[table]
    store = store or run_store(spark, f"sync_{table}")
    t, keys = tables(spark, data_dir), sync.OUTBOX_KEY
    outbox = t("outbox").select("seq", *keys)
    count, stored_max = outbox.agg(F.count(F.lit(1)), F.coalesce(F.max("seq"), F.lit(0))).first()
    if not store.exists("stored_keys"):
        pieces = pieces_for(count)
        held = sync.outbox_keys(outbox, feed)
        store.write(key_bitmaps(held, keys, pieces).withColumn("pieces", F.lit(pieces)), "stored_keys")
    stored = spark.read.schema(T.StructType([*KEY_BITMAPS, T.StructField("pieces", T.IntegerType())])).parquet(store.path("stored_keys"))
    pieces = stored.agg(F.max("pieces")).first()[0] or pieces_for(count)

    def handle(batch: DataFrame, batch_id: int) -> None:
        bitmaps = stored.drop("pieces").unionByName(earlier_batches(store, "keys", KEY_BITMAPS, batch_id))
        found = TableStore(spark, store.path(f"work/{batch_id}/{uuid.uuid4().hex}"))
        marked = found.write(with_known(sync.landed_records(feed, batch), keys, bitmaps, pieces), "marked")
        held = outbox.drop("seq").unionByName(earlier_batches(store, "outbox", outbox.drop("seq").schema, batch_id))
        last = last_seq(store, stored_max, batch_id)
        rows = with_next_seq(without_held(marked, keys, held), last, LANDING_ORDER, found, "numbered")
        write_numbered(store, rows.select("seq", *OUTBOX_OUT, "page"), last, batch_id)
        in_layout(key_bitmaps(marked, keys, pieces), KEY_BITMAPS).write.mode("overwrite").parquet(store.path(batch_name("keys", batch_id)))

    run_batches(stream_table(spark, data_dir, table, files_per_batch), store, table, handle)
    appended = store.read("outbox") if store.exists("outbox") else None
    if appended is not None:
        store.write(sync.run_report_rows(feed, t(table), appended), "run_reports")
    return store


def _synced(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    store = stream_feed_sync(spark, data_dir, table)
    return store.read("outbox").select(*OUTBOX_OUT)


def sync_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed CRM deal pages into the outbox as payments, deduplicated per run."""
    return _synced(spark, data_dir, "deal_feed")


def sync_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed CRM contact pages into the outbox, deduplicated per run."""
    return _synced(spark, data_dir, "contact_feed")


def sync_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed calendar event pages into the outbox, deduplicated per run."""
    return _synced(spark, data_dir, "calendar_feed")
