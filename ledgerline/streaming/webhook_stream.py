"""Webhook deliveries as a stream: routing into the outbox, and 24-hour event-id dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import upsert, webhooks
from ledgerline.operators.normalize import normalize_outbox
from ledgerline.operators.numbering import with_next_seq
from ledgerline.plans.common import DEFAULT_AS_OF, max_seq, run_store, tables
from ledgerline.sources.tables import stream_table
from ledgerline.store import TableStore
from ledgerline.streaming.event_dedup import counting_deliveries, decisions
from ledgerline.streaming.runner import batch_name, last_seq, run_batches, write_numbered


def stream_webhook_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                          files_per_batch: int | None = None) -> TableStore:
    """Route webhook deliveries into outbox rows, each delivery its own single-record run.

    Exact repeats are told by the state of the stream, so a micro-batch reads its own deliveries
    only. The seq of new rows follows that of the stored outbox and of earlier micro-batches.
    """
    stored_max = max_seq(tables(spark, data_dir)("outbox"))
    store = store or run_store(spark, "webhook_ingest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = webhooks.outbox_rows(webhooks.route(batch))
        last = last_seq(store, stored_max, batch_id)
        rows = with_next_seq(rows, last, ["received_at", "event_id", "delivery_attempt"], store, f"numbered/{batch_id}")
        write_numbered(store, rows, last, batch_id)

    deliveries = stream_table(spark, data_dir, "webhook_feed", files_per_batch).dropDuplicates(list(webhooks.DELIVERY_KEY))
    run_batches(deliveries, store, "ingest", handle)
    return store


def webhook_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox rows appended by the webhook stream (one per routed delivery)."""
    return stream_webhook_ingest(spark, data_dir).read("outbox").select(
        *webhooks.DELIVERY_KEY, "source", "entity", "external_id", "status", "attempts", "is_refund", "run_id"
    )


def stream_ttl_dedup(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                     files_per_batch: int | None = None) -> TableStore:
    """Judge webhook deliveries by the 24-hour rule as they arrive, in whatever order that is.

    What earlier deliveries of an event id mean for later ones is kept as state of the stream.
    A micro-batch reads its own deliveries and writes the ``decisions`` that they change.
    """
    tables(spark, data_dir)
    store = store or run_store(spark, "webhook_ttl_dedup")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(store.path(batch_name("decisions", batch_id)))

    run_batches(decisions(stream_table(spark, data_dir, "webhook_feed", files_per_batch)), store, "ttl_dedup", handle)
    return store


def webhook_ttl_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries accepted by the 24-hour event-id dedup; of those received at one time, the first attempt."""
    accepted = counting_deliveries(stream_ttl_dedup(spark, data_dir).read("decisions"))
    once = tables(spark, data_dir)("webhook_feed").groupBy("event_id", "received_at").agg(F.min(F.struct("delivery_attempt", "type")).alias("d"))
    return once.join(accepted, ["event_id", "received_at"], "left_semi").select("event_id", "received_at", "d.*")


def stream_webhook_payments(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                            files_per_batch: int | None = None) -> TableStore:
    """Merge the payments that webhook deliveries report, each event counted by the 24-hour rule.

    One stream judges deliveries (:func:`stream_ttl_dedup`), another parses them (``records``);
    neither reads what came before. Of each event the deliveries that count by now are merged, and
    of each payment the one received last, so neither the order nor the split of the files
    changes the result. Writes the merged ``payments``, the rows merged (``batch``) and the
    rejected deliveries with their reason (``dlq``).
    """
    payments = tables(spark, data_dir)("payments")
    store = stream_ttl_dedup(spark, data_dir, store or run_store(spark, "webhook_payments"), files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        payload = webhooks.webhook_payload(webhooks.webhook_kind(F.col("type"))).alias("raw_payload")
        arrived = batch.select(*webhooks.DELIVERY_KEY, "type", payload).distinct()
        records = normalize_outbox(webhooks.delivered_records(arrived), DEFAULT_AS_OF)
        records.write.mode("overwrite").parquet(store.path(batch_name("records", batch_id)))

    run_batches(stream_table(spark, data_dir, "webhook_feed", files_per_batch), store, "payments", handle)
    counts = counting_deliveries(store.read("decisions")).toDF("run_id", "created_at")
    records = store.read("records").join(counts, ["run_id", "created_at"], "left_semi")
    values = [c for c in records.columns if c not in ("run_id", "created_at", "seq", "batch_id")]
    records = store.write(records.groupBy("run_id", "created_at").agg(F.min_by(F.struct(*values), F.struct("seq", "raw_payload")).alias("r"))
                          .select("run_id", "created_at", "r.*"), "counted")
    store.write(records.where("error IS NOT NULL").select(
        F.col("run_id").alias("event_id"), F.col("created_at").alias("received_at"), F.col("raw_payload").alias("payload"), "error"
    ), "dlq")
    rows = records.where("error IS NULL AND external_id IS NOT NULL").select(
        "source", "external_id", "idempotency_key", F.col("run_id").alias("event_id"), F.col("created_at").alias("received_at"),
        "amount_cents", "currency", "status", "raw_status", F.col("raw_payload").alias("raw"), "occurred_at",
    )
    order = F.struct("received_at", "event_id")
    batch = store.write(upsert.latest_by(rows, ["source", "external_id"], order, rows.columns[2:]), "batch")
    store.write(upsert.merge_payments(payments, batch), "payments")
    return store


def webhook_payments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments as webhook deliveries last reported them, and whether each was new."""
    store = stream_webhook_payments(spark, data_dir)
    merged = store.read("payments").where("action <> 'unchanged'").select("source", "external_id", "action")
    return store.read("batch").join(merged, ["source", "external_id"]).select(
        "external_id", "event_id", "received_at", "amount_cents", "status", "raw_status", "occurred_at", "action"
    )
