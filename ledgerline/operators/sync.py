"""Feed syncs: landed feed pages -> outbox records, per-run dedup, run reports, cursors, sync mode.

A landed feed table holds one row per fetched record with its run and page. A
sync turns every record with an id into an outbox record (source, entity,
external_id, run_id, raw JSON payload), keeps one copy per (id, run) and skips
records whose (source, entity, external_id, run_id) the outbox already holds
(anti-join; both sides are keyed, so a hot customer or run does not fan out).
Id-less records are rejected row by row while the rest of their page continues.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import MAX_EPOCH_SECONDS, integer_text, iso_instant, iso_millis, truncate
from ledgerline.operators.reports import FAILED_RECORDS_KEPT, derived_run_status
from ledgerline.schemas import OUTBOX, RUN_REPORTS

JSON_KEEP_NULLS = {"ignoreNullFields": "false"}
# Slices a run's id-less records are ranked in before the final top-50 per run.
FAILED_RECORD_SLICES = 32
PREVIEW_CHARS = 200


def _charge_payload() -> Column:
    return F.struct("id", "object", "amount", "currency", "status", "created", "description", "customer", "metadata")


def _deal_payload() -> Column:
    return F.struct("id", "properties", F.col("updated_at").alias("updatedAt"), "archived")


def _contact_payload() -> Column:
    return F.struct("id", "properties", F.col("updated_at").alias("updatedAt"))


def _date_pair(c: str) -> Column:
    return F.struct(F.col(f"{c}.date_time").alias("dateTime"), F.col(f"{c}.date").alias("date"))


def _calendar_payload() -> Column:
    return F.struct(
        "id", "summary", "description", _date_pair("event_start").alias("start"), _date_pair("event_end").alias("end"),
        "status", "created", "updated", "organizer", F.col("recurring_event_id").alias("recurringEventId"),
    )


@dataclass(frozen=True)
class Feed:
    """One landed feed: its table name, the (source, entity) it syncs to and its payload layout.

    Of copies of a record fetched at the same time, the one largest in ``ties`` is the newest.
    """

    table: str
    source: str
    entity: str
    payload: Callable[[], Column]
    ties: tuple[str, ...] = ()


FEEDS = (
    Feed("charge_feed", "stripe", "payments", _charge_payload, ("status", "amount", "currency", "created")),
    Feed("deal_feed", "hubspot", "payments", _deal_payload),
    Feed("contact_feed", "hubspot", "contacts", _contact_payload),
    Feed("calendar_feed", "gcal", "events", _calendar_payload),
)
FEEDS_BY_TABLE = {f.table: f for f in FEEDS}


def feed_records(feed: Feed, landed: DataFrame) -> DataFrame:
    """Landed rows with the feed's source/entity and the record as JSON text (nulls kept)."""
    return landed.select(
        F.lit(feed.source).alias("source"), F.lit(feed.entity).alias("entity"), "run_id", "page", "fetched_at",
        F.col("id").alias("external_id"), F.to_json(feed.payload(), JSON_KEEP_NULLS).alias("raw_payload"),
        F.struct("fetched_at", *feed.ties).alias("newness"),
    )


def as_outbox(feed: Feed, landed: DataFrame) -> DataFrame:
    """Every landed row as an outbox row for the normaliser, created when it was fetched. Rows without an id stay."""
    none = {"seq": "long", "last_error": "string", "consumed_at": "timestamp"}
    rows = feed_records(feed, landed).withColumnRenamed("fetched_at", "created_at").withColumns(
        {"status": F.lit("pending"), "attempts": F.lit(0), **{c: F.lit(None).cast(t) for c, t in none.items()}}
    )
    return rows.select(*OUTBOX.names)


def outbox_keys(outbox: DataFrame, feed: Feed) -> DataFrame:
    return outbox.where((F.col("source") == feed.source) & (F.col("entity") == feed.entity)).select(
        "source", "entity", "external_id", "run_id"
    )


OUTBOX_KEY = ["source", "entity", "external_id", "run_id"]


def new_outbox_records(feed: Feed, landed: DataFrame, outbox: DataFrame) -> DataFrame:
    """Records a sync appends: one per (id, run) not yet in the outbox, as pending with 0 attempts.

    Of several landed copies of a record in one run, the one fetched last is kept.
    """
    return landed_records(feed, landed).join(outbox_keys(outbox, feed), OUTBOX_KEY, "left_anti")


def landed_records(feed: Feed, landed: DataFrame) -> DataFrame:
    """One outbox record per (id, run) that landed."""
    rec = feed_records(feed, landed).where(F.col("external_id").isNotNull())
    one_per_run = rec.groupBy("source", "entity", "external_id", "run_id").agg(
        F.max_by(F.struct("raw_payload", "fetched_at", "page"), F.struct("newness", "page", "raw_payload")).alias("r")
    )
    return one_per_run.select(
        "source", "entity", "external_id", "run_id", F.col("r.raw_payload").alias("raw_payload"),
        F.lit("pending").alias("status"), F.lit(0).alias("attempts"), F.col("r.fetched_at").alias("fetched_at"),
        F.col("r.page").alias("page"),
    )


def enqueue_stats(feed: Feed, landed: DataFrame, outbox: DataFrame) -> DataFrame:
    """Per (source, entity, run_id) with candidates: offered (repeats included), inserted, deduped."""
    offered = (
        landed.where(F.col("id").isNotNull())
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("offered"))
    )
    inserted = new_outbox_records(feed, landed, outbox).groupBy("run_id").agg(F.count(F.lit(1)).alias("inserted"))
    return offered.join(inserted, "run_id", "left").select(
        F.lit(feed.source).alias("source"), F.lit(feed.entity).alias("entity"), "run_id", "offered",
        F.coalesce("inserted", F.lit(0).cast("bigint")).alias("inserted"),
        (F.col("offered") - F.coalesce("inserted", F.lit(0).cast("bigint"))).alias("deduped"),
    )


def run_report_rows(feed: Feed, landed: DataFrame, new_records: DataFrame, mode: str = "incremental", cursor_before: str | None = None,
                    cursor_after: str | None = None, reason: str | None = None) -> DataFrame:
    """The report of every landed run of the feed, in the layout of run_reports.

    ``new_records`` are those that the sync appended. A report lists all pages of its run, and
    the first failed records by page. ``reason`` tells why a stale cursor set off a full backfill.
    """
    pages = landed.groupBy("run_id", "page").agg(
        F.count(F.lit(1)).alias("size"), F.count_if(F.col("id").isNull()).alias("bad"),
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"),
    )
    batch = F.struct(
        F.concat("run_id", F.lit(":p"), "page").alias("batch_id"), F.col("size").cast("int").alias("size"),
        F.lit("success").alias("status"), F.lit(None).cast("string").alias("error"),
    )
    stats = pages.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("pages_fetched"), F.sum("size").cast("int").alias("records_fetched"),
        F.sum("bad").cast("int").alias("records_failed"), F.min("first").alias("started_at"), F.max("last").alias("finished_at"),
        F.array_sort(F.collect_list(F.struct("page", batch.alias("batch")))).alias("pages"),
    )
    upserted = new_records.groupBy("run_id").agg(F.count(F.lit(1)).cast("int").alias("records_upserted"))
    # Failed records: the first 50 id-less rows of each run by page. Ranked in two
    # steps so a run holding most id-less rows is not sorted in one task: first
    # within (run, salt) slices, then over at most 50 survivors per slice.
    bad = feed_records(feed, landed).where(F.col("external_id").isNull()).withColumn(
        "salt", F.pmod(F.xxhash64("raw_payload", "page", "fetched_at"), F.lit(FAILED_RECORD_SLICES))
    )
    order = ["page", "fetched_at", "raw_payload"]
    pre = bad.withColumn("rn", F.row_number().over(Window.partitionBy("run_id", "salt").orderBy(*order))).where(
        F.col("rn") <= FAILED_RECORDS_KEPT
    )
    ranked = pre.withColumn("rn", F.row_number().over(Window.partitionBy("run_id").orderBy(*order))).where(
        F.col("rn") <= FAILED_RECORDS_KEPT
    )
    failed = ranked.groupBy("run_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rn", "page", "raw_payload"))),
            lambda x: F.struct(
                F.lit(None).cast("string").alias("external_id"), F.lit("fetch").alias("stage"),
                F.concat(F.lit("record_missing_id: page "), x["page"]).alias("error"), truncate(x["raw_payload"], PREVIEW_CHARS).alias("raw_preview"),
            ),
        ).alias("failed_records")
    )
    up = F.coalesce("records_upserted", F.lit(0))
    out = stats.join(upserted, "run_id", "left").join(failed, "run_id", "left")
    return in_report_layout(out.withColumns({
        "source": F.lit(feed.source), "entity": F.lit(feed.entity), "mode": F.lit(mode), "records_upserted": up,
        "records_deduped": F.col("records_fetched") - F.col("records_failed") - up,
        "status": derived_run_status(F.col("records_failed"), up), "batches": F.transform("pages", lambda p: p["batch"]),
        "cursor_before": F.lit(cursor_before), "cursor_after": F.lit(cursor_after), "full_backfill_reason": F.lit(reason),
        "stale_cursor_detected": F.lit(reason is not None), "full_backfill_triggered": F.lit(reason is not None),
    }))


def in_report_layout(rows: DataFrame) -> DataFrame:
    """Run-report rows with every column of run_reports; lists that are missing or null become empty."""
    none = F.lit(None)
    columns = {f.name: F.col(f.name) if f.name in rows.columns else none for f in RUN_REPORTS}
    lists = {f.name for f in RUN_REPORTS if isinstance(f.dataType, T.ArrayType)}
    return rows.select(*[
        (F.coalesce(columns[f.name].cast(f.dataType), F.array().cast(f.dataType)) if f.name in lists else columns[f.name].cast(f.dataType)).alias(f.name)
        for f in RUN_REPORTS
    ])


def failed_run_report(spark: SparkSession, feed: Feed, error: str, mode: str = "incremental", cursor: str | None = None,
                      stale: bool = False) -> DataFrame:
    """The report of a feed whose sync broke off or was refused: nothing enqueued, one failure with its reason."""
    now = dt.datetime.now(dt.timezone.utc)
    row = {
        "run_id": str(uuid.uuid4()), "source": feed.source, "entity": feed.entity, "mode": mode, "started_at": now, "finished_at": now,
        "cursor_before": cursor, "cursor_after": cursor, "stale_cursor_detected": stale, "full_backfill_triggered": mode == "full",
        "full_backfill_reason": error if stale else None, "pages_fetched": 0, "records_fetched": 0, "records_upserted": 0,
        "records_deduped": 0, "records_failed": 1, "failed_records": [(None, "sync", error[:PREVIEW_CHARS], None)], "batches": [],
        "unmapped_statuses_seen": [], "status": "failed", "notified_at": None,
    }
    return spark.createDataFrame([tuple(row[f.name] for f in RUN_REPORTS)], RUN_REPORTS)


def missing_id_pages(feed: Feed, landed: DataFrame) -> DataFrame:
    """Pages holding records without an id: missing count and all records on the page."""
    return (
        landed.groupBy("run_id", "page")
        .agg(F.count_if(F.col("id").isNull()).alias("missing"), F.count(F.lit(1)).alias("records"))
        .where(F.col("missing") > 0)
        .select(F.lit(feed.table).alias("feed"), "run_id", "page", "missing", "records")
    )


def quarantine(feed: Feed, landed: DataFrame) -> DataFrame:
    """Id-less records with a preview of at most 200 characters, for the rejects table."""
    return feed_records(feed, landed).where(F.col("external_id").isNull()).select(
        F.lit(feed.table).alias("feed"), "run_id", "page", "fetched_at",
        truncate(F.col("raw_payload"), PREVIEW_CHARS).alias("raw_preview"),
        F.lit("record_missing_id").alias("error"),
    )


# ---------------------------------------------------------------- charge cursor


def cursor_seconds(cursor: str | None) -> int | None:
    """Whole epoch seconds of an ISO cursor (None for no cursor); ValueError when it is not an instant."""
    if cursor is None:
        return None
    text = cursor.strip()
    if text.endswith("Z"):
        text = text[:-1] + "+00:00"
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"invalid_cursor_format: {cursor}") from exc
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() // 1)


def charges_since(charges: DataFrame, cursor: str | None) -> DataFrame:
    """Landed charge rows whose created (trimmed integer epoch seconds) is at or after the cursor."""
    created_s = integer_text(F.col("created"))
    df = charges.withColumn("created_s", created_s).where(F.col("created_s").isNotNull())
    bound = cursor_seconds(cursor)
    if bound is not None:
        df = df.where(F.col("created_s") >= F.lit(bound))
    return df


def next_cursor(seen: DataFrame, cursor: str | None) -> DataFrame:
    """max_created of the seen rows and the next cursor: max_created + 1 s as ISO text, else unchanged."""
    # Seconds beyond what a timestamp can hold are a broken record, not a cursor.
    held = F.when(F.col("created_s") < MAX_EPOCH_SECONDS, F.col("created_s"))
    return seen.agg(F.max(held).alias("max_created")).select(
        "max_created",
        F.when(F.col("max_created").isNull(), F.lit(cursor))
        .otherwise(iso_millis(F.timestamp_seconds(F.col("max_created") + 1))).alias("next_cursor"),
    )


def decide_sync_mode(cursors: DataFrame, as_of: dt.datetime, interval_minutes: int = 60) -> DataFrame:
    """Per feed: stale (a charge cursor that is not an ISO instant), mode and reason.

    mode is 'incremental' unless stale; a stale feed runs 'full' when no full
    backfill was attempted in the last ``interval_minutes``, else it is 'refused'.
    """
    stale = (F.col("source") == "stripe") & F.col("cursor").isNotNull() & iso_instant(F.col("cursor")).isNull()
    allowed = F.col("last_full_attempt_at").isNull() | (
        F.col("last_full_attempt_at") <= F.lit(as_of - dt.timedelta(minutes=interval_minutes))
    )
    reason = F.concat(F.lit("invalid_cursor_format: "), F.col("cursor"))
    return cursors.select(
        "source", "entity", stale.alias("stale"),
        F.when(~stale, "incremental").when(allowed, "full").otherwise("refused").alias("mode"),
        F.when(stale & allowed, reason)
        .when(stale, F.concat(F.lit("stale_cursor_but_rate_limited: "), reason)).alias("reason"),
        "cursor", "last_full_sync_at", "last_full_attempt_at", "updated_at",
    )
