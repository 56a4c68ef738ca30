"""Feed-sync jobs: charge cursor syncs, all-feed sync with isolation, dedup counts, cursor decisions."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import sync
from ledgerline.operators.numbering import with_next_seq
from ledgerline.plans.common import DEFAULT_AS_OF, LANDING_ORDER, max_seq, run_store, side_by_side, tables
from ledgerline.schemas import SYNC_CURSORS
from ledgerline.store import TableStore

log = logging.getLogger(__name__)

# Time cursor of the scheduled incremental charge sync.
DEFAULT_CHARGE_CURSOR = "2026-01-01T00:00:00.000Z"
OUTBOX_OUT = ["source", "entity", "external_id", "run_id", "raw_payload", "status", "attempts"]
COUNTERS = ["pages_fetched", "records_fetched", "records_upserted", "records_deduped", "records_failed"]
REPORT_COUNTS = ["source", "entity", "run_id", *COUNTERS, "status"]


def append_to_outbox(store: TableStore, new_records: DataFrame, last_seq: int) -> DataFrame:
    """Append records to the outbox of ``store``, numbered from ``last_seq`` (the largest stored seq) on in landing order."""
    rows = with_next_seq(new_records, last_seq, LANDING_ORDER, store, "numbered")
    return store.write(
        rows.select("seq", *OUTBOX_OUT, F.lit(None).cast("string").alias("last_error"),
                    F.current_timestamp().alias("created_at"), F.lit(None).cast("timestamp").alias("consumed_at")),
        "outbox",
    )


def advance_cursors(store: TableStore, cursors: DataFrame, synced: list[tuple[sync.Feed, str | None, bool]],
                    at: dt.datetime | None = None) -> DataFrame:
    """Write the cursor table after some feeds were synced: (feed, next cursor, whether in full).

    A null cursor keeps the stored one. A feed without a row gets one. ``at`` is the time of the sync, now by default.
    """
    rows = [(f.source, f.entity, cursor, full) for f, cursor, full in synced]
    done = cursors.sparkSession.createDataFrame(rows, "source string, entity string, new_cursor string, full boolean")
    now, hit = F.lit(at) if at else F.current_timestamp(), F.col("full").isNotNull()
    return store.write(cursors.join(F.broadcast(done), ["source", "entity"], "full_outer").select(
        "source", "entity", F.coalesce("new_cursor", "cursor").alias("cursor"),
        F.when(F.col("full"), now).otherwise(F.col("last_full_sync_at")).alias("last_full_sync_at"),
        F.when(F.col("full"), now).otherwise(F.col("last_full_attempt_at")).alias("last_full_attempt_at"),
        F.when(hit, now).otherwise(F.col("updated_at")).alias("updated_at"),
    ), "sync_cursors")


@dataclass(frozen=True)
class Synced:
    """What the sync of one feed found: its records that are new to the outbox, its run reports and its next cursor."""

    new: DataFrame
    reports: DataFrame
    cursor: str | None


def sync_feed(feed: sync.Feed, landed: DataFrame, outbox: DataFrame, store: TableStore, mode: str = "incremental",
              cursor: str | None = None, reason: str | None = None) -> Synced:
    """Write the new records of one feed, its run reports and its id-less records; nothing enters the outbox yet."""
    new = store.write(sync.new_outbox_records(feed, landed, outbox), f"new/{feed.table}")
    after = cursor
    if feed.table == "charge_feed":
        seen = sync.charges_since(landed.where(F.col("id").isNotNull()), None)
        after = sync.next_cursor(seen, None if mode == "full" else cursor).first()["next_cursor"]
    reports = store.write(sync.run_report_rows(feed, landed, new, mode, cursor, after, reason), f"run_reports/{feed.table}")
    store.write(sync.quarantine(feed, landed), f"rejects/{feed.table}")
    return Synced(new, reports, after)


def _charge_sync(spark: SparkSession, data_dir: str, cursor: str | None, mode: str) -> DataFrame:
    t, full = tables(spark, data_dir), mode == "full"
    feed, store = sync.FEEDS_BY_TABLE["charge_feed"], run_store(spark, f"sync_charges_{mode}")
    landed = t("charge_feed") if full else sync.charges_since(t("charge_feed"), cursor)
    done = sync_feed(feed, landed, t("outbox"), store, mode, cursor)
    appended = append_to_outbox(store, done.new, max_seq(t("outbox")))
    advance_cursors(store, t("sync_cursors"), [(feed, done.cursor, full)])
    return appended.select(*OUTBOX_OUT, F.lit(done.cursor).alias("next_cursor"))


def sync_charges_incremental(spark: SparkSession, data_dir: str, cursor: str = DEFAULT_CHARGE_CURSOR) -> DataFrame:
    """Enqueue landed charges created at or after the cursor, deduplicated per run; advance the cursor."""
    return _charge_sync(spark, data_dir, cursor, "incremental")


def sync_charges_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full backfill: enqueue every landed charge with an id and store a time cursor (never a record id)."""
    return _charge_sync(spark, data_dir, None, "full")


def sync_every_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append what all feeds landed to the outbox; the complete report of every landed run.

    The feeds are synced side by side. One that fails gets a report of its own and does not
    stop the others. Cursors move only after the records were appended.
    """
    t, store = tables(spark, data_dir), run_store(spark, "sync_all")
    outbox = t("outbox")
    done = side_by_side(spark, {f.table: lambda f=f: sync_feed(f, t(f.table), outbox, store) for f in sync.FEEDS})
    reports, synced, new = [], [], []
    for feed in sync.FEEDS:
        result = done[feed.table]
        if isinstance(result, Exception):
            log.error("sync of %s failed; the other feeds go on", feed.table, exc_info=result)
            reports.append(store.write(sync.failed_run_report(spark, feed, str(result)), f"run_reports_failed/{feed.table}"))
        else:
            reports.append(result.reports)
            new.append(result.new)
            synced.append((feed, result.cursor, False))
    if new:
        append_to_outbox(store, reduce(DataFrame.unionByName, new), max_seq(outbox))
        advance_cursors(store, t("sync_cursors"), synced)
    return reduce(DataFrame.unionByName, reports)


def sync_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all four feeds, each isolated from the others' failures; one run-report row per landed run."""
    return sync_every_feed(spark, data_dir).select(*REPORT_COUNTS)


def landed_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all feeds and list, for every landed run, all of its pages and its first failed records."""
    return sync_every_feed(spark, data_dir).select(*REPORT_COUNTS, "batches", "failed_records")


SCHEDULED_AS_OF = dt.datetime(2026, 7, 1, 1, tzinfo=dt.timezone.utc)
FEED_RESULT = (
    "source string, entity string, mode string, reason string, cursor_before string, cursor_after string, pages_fetched int, "
    "records_fetched long, records_upserted long, records_deduped long, records_failed long, status string"
)


def sync_from_stored_cursors(spark: SparkSession, data_dir: str, as_of: dt.datetime = SCHEDULED_AS_OF,
                             store: TableStore | None = None) -> DataFrame:
    """The scheduled sync: every feed from its stored cursor; one row per feed.

    A stale cursor leads to a full backfill, or to a refusal when one was tried too
    recently. The attempt is stored before a backfill starts, so one that fails counts too. New
    records are appended first, and only then are the cursors stored. A feed that fails or is
    refused is reported too and does not stop the others. Runs that share a ``store`` follow each
    other's cursors.
    """
    t, store = tables(spark, data_dir), store or run_store(spark, "sync_from_cursors")
    latest = lambda name: store.read_current(name, SYNC_CURSORS) if store.pointers(name) else t(name).distinct()
    cursors, outbox = latest("sync_cursors"), t("outbox")
    run = TableStore(spark, store.path(f"runs/{uuid.uuid4().hex}"))
    # One row per feed.
    modes = {(r.source, r.entity): r for r in sync.decide_sync_mode(cursors, as_of).collect()}
    plans = {f.table: modes.get((f.source, f.entity)) for f in sync.FEEDS}
    if any(p and p.mode == "full" for p in plans.values()):
        tried = F.concat_ws("/", "source", "entity").isin(*[f"{s}/{e}" for (s, e), p in modes.items() if p.mode == "full"])
        attempt = F.when(tried, F.lit(as_of)).otherwise(F.col("last_full_attempt_at"))
        cursors = store.publish(cursors.withColumn("last_full_attempt_at", attempt), "sync_cursors")

    def start(feed: sync.Feed) -> tuple[Synced, tuple]:
        plan, landed = plans[feed.table], t(feed.table)
        mode, reason, cursor = (plan.mode, plan.reason, plan.cursor) if plan else ("incremental", None, None)
        if feed.table == "charge_feed" and mode == "incremental" and cursor is not None:
            landed = sync.charges_since(landed, cursor)
        done = sync_feed(feed, landed, outbox, run, mode, cursor, reason)
        counted = done.reports.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in COUNTERS]).first()
        return done, tuple(counted)

    wanted = [f for f in sync.FEEDS if not (plans[f.table] and plans[f.table].mode == "refused")]
    done = side_by_side(spark, {f.table: lambda f=f: start(f) for f in wanted})
    out, synced, new = [], [], []
    for feed in sync.FEEDS:
        plan, result = plans[feed.table], done.get(feed.table)
        mode, reason, cursor = (plan.mode, plan.reason, plan.cursor) if plan else ("incremental", None, None)
        counts, after, status = (0, 0, 0, 0, 1), cursor, "failed"
        if isinstance(result, tuple):
            found, counts = result
            after, failed, upserted = found.cursor, counts[4], counts[2]
            status = "success" if not failed else "partial" if upserted else "failed"
            new.append(found.new)
            synced.append((feed, after, mode == "full"))
        else:
            if result is not None:
                log.error("sync of %s failed; the other feeds go on", feed.table, exc_info=result)
                reason = str(result)[:200]
            run.write(sync.failed_run_report(spark, feed, reason or "", mode, cursor, bool(plan and plan.stale)), f"run_reports_failed/{feed.table}")
        out.append((feed.source, feed.entity, mode, reason, cursor, after, *counts, status))
    if new:
        append_to_outbox(run, reduce(DataFrame.unionByName, new), max_seq(outbox))
        store.publish(advance_cursors(run, cursors, synced, as_of), "sync_cursors")
    return spark.createDataFrame(out, FEED_RESULT)


def missing_id_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages holding id-less records; the records are quarantined with a short preview."""
    t = tables(spark, data_dir)
    store = run_store(spark, "missing_ids")
    pages = None
    for feed in sync.FEEDS:
        landed = t(feed.table)
        store.write(sync.quarantine(feed, landed), f"rejects/{feed.table}")
        p = sync.missing_id_pages(feed, landed)
        pages = p if pages is None else pages.unionByName(p)
    return pages


def outbox_enqueue_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and feed: records offered to the outbox, inserted, and skipped as duplicates."""
    t = tables(spark, data_dir)
    outbox = t("outbox")
    out = None
    for feed in sync.FEEDS:
        s = sync.enqueue_stats(feed, t(feed.table), outbox)
        out = s if out is None else out.unionByName(s)
    return out


def next_charge_cursor(spark: SparkSession, data_dir: str, cursor: str = DEFAULT_CHARGE_CURSOR) -> DataFrame:
    """Next charge time cursor from the landed records seen since the current cursor."""
    return sync.next_cursor(sync.charges_since(tables(spark, data_dir)("charge_feed"), cursor), cursor)


def charges_since_cursor(spark: SparkSession, data_dir: str, cursor: str = DEFAULT_CHARGE_CURSOR) -> DataFrame:
    """Landed charge records an incremental sync takes for a cursor (repeats kept)."""
    return sync.charges_since(tables(spark, data_dir)("charge_feed"), cursor).select("run_id", "page", "id",
                                                                                     "created_s")


def decide_sync_mode(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     interval_minutes: int = 60) -> DataFrame:
    """Per feed: incremental, full backfill, or refused (a full backfill was attempted too recently).

    Records the attempt time on feeds that go full by writing the updated cursor table.
    """
    t = tables(spark, data_dir)
    decided = sync.decide_sync_mode(t("sync_cursors"), as_of, interval_minutes)
    store = run_store(spark, "decide_sync_mode")
    full = F.col("mode") == "full"
    store.write(decided.select(
        "source", "entity", "cursor", "last_full_sync_at",
        F.when(full, F.lit(as_of)).otherwise(F.col("last_full_attempt_at")).alias("last_full_attempt_at"),
        "updated_at",
    ), "sync_cursors")
    return decided.select("source", "entity", "stale", "mode", "reason")


# ---------------------------------------------------------------- expected results as SQL (DuckDB, UTC session)

_CREATED_T = "regexp_replace(created, '^\\s+|\\s+$', '', 'g')"
_CREATED_S = f"CASE WHEN regexp_full_match({_CREATED_T}, '-?[0-9]+') THEN TRY_CAST({_CREATED_T} AS BIGINT) END"

CHARGES_SINCE_CURSOR_SQL = f"""
SELECT run_id, page, id, created_s FROM (SELECT *, {_CREATED_S} AS created_s FROM charge_feed)
WHERE created_s >= 1767225600
"""

NEXT_CHARGE_CURSOR_SQL = f"""
SELECT MAX(created_s) AS max_created,
       COALESCE(strftime(to_timestamp(MAX(created_s) + 1), '%Y-%m-%dT%H:%M:%S.%gZ'), '2026-01-01T00:00:00.000Z')
         AS next_cursor
FROM (SELECT {_CREATED_S} AS created_s FROM charge_feed) WHERE created_s >= 1767225600
"""

DECIDE_SYNC_MODE_SQL = """
SELECT source, entity, stale,
  CASE WHEN NOT stale THEN 'incremental' WHEN allowed THEN 'full' ELSE 'refused' END AS mode,
  CASE WHEN stale AND allowed THEN 'invalid_cursor_format: ' || cursor
       WHEN stale THEN 'stale_cursor_but_rate_limited: invalid_cursor_format: ' || cursor END AS reason
FROM (
  SELECT *, (source = 'stripe' AND cursor IS NOT NULL AND TRY_CAST(cursor AS TIMESTAMPTZ) IS NULL) AS stale,
         (last_full_attempt_at IS NULL
          OR last_full_attempt_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 60 MINUTE) AS allowed
  FROM sync_cursors)
"""

_LANDED = """(
  SELECT 'charge_feed' AS feed, 'stripe' AS source, 'payments' AS entity, run_id, page, id FROM charge_feed
  UNION ALL SELECT 'deal_feed', 'hubspot', 'payments', run_id, page, id FROM deal_feed
  UNION ALL SELECT 'contact_feed', 'hubspot', 'contacts', run_id, page, id FROM contact_feed
  UNION ALL SELECT 'calendar_feed', 'gcal', 'events', run_id, page, id FROM calendar_feed)"""

_INSERTED = f"""(
  SELECT source, entity, run_id, COUNT(*) AS inserted FROM (
    SELECT DISTINCT source, entity, run_id, id FROM {_LANDED} l WHERE id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM outbox o WHERE o.source = l.source AND o.entity = l.entity
                      AND o.external_id = l.id AND o.run_id = l.run_id))
  GROUP BY ALL)"""

MISSING_ID_RECORDS_SQL = f"""
SELECT feed, run_id, page, COUNT(*) FILTER (WHERE id IS NULL) AS missing, COUNT(*) AS records
FROM {_LANDED} GROUP BY ALL HAVING COUNT(*) FILTER (WHERE id IS NULL) > 0
"""

OUTBOX_ENQUEUE_DEDUP_SQL = f"""
SELECT c.source, c.entity, c.run_id, c.offered, COALESCE(i.inserted, 0) AS inserted,
       c.offered - COALESCE(i.inserted, 0) AS deduped
FROM (SELECT source, entity, run_id, COUNT(*) AS offered FROM {_LANDED} WHERE id IS NOT NULL GROUP BY ALL) c
LEFT JOIN {_INSERTED} i USING (source, entity, run_id)
"""

SYNC_ALL_FEEDS_SQL = f"""
SELECT source, entity, run_id, pages_fetched, records_fetched, records_upserted,
       records_fetched - records_failed - records_upserted AS records_deduped, records_failed,
       CASE WHEN records_failed = 0 THEN 'success' WHEN records_upserted > 0 THEN 'partial' ELSE 'failed' END AS status
FROM (
  SELECT s.source, s.entity, s.run_id, CAST(s.pages AS INTEGER) AS pages_fetched,
         CAST(s.fetched AS INTEGER) AS records_fetched, CAST(s.failed AS INTEGER) AS records_failed,
         CAST(COALESCE(i.inserted, 0) AS INTEGER) AS records_upserted
  FROM (SELECT source, entity, run_id, COUNT(DISTINCT page) AS pages, COUNT(*) AS fetched,
               COUNT(*) FILTER (WHERE id IS NULL) AS failed
        FROM {_LANDED} GROUP BY ALL) s
  LEFT JOIN {_INSERTED} i USING (source, entity, run_id))
"""


def _sync_sql(table: str, source: str, entity: str, where: str = "") -> str:
    return f"""
SELECT DISTINCT '{source}' AS source, '{entity}' AS entity, id AS external_id, run_id, 'pending' AS status,
       0 AS attempts
FROM {table} l WHERE id IS NOT NULL {where}
  AND NOT EXISTS (SELECT 1 FROM outbox o WHERE o.source = '{source}' AND o.entity = '{entity}'
                  AND o.external_id = l.id AND o.run_id = l.run_id)
"""


SYNC_DEALS_SQL = _sync_sql("deal_feed", "hubspot", "payments")
SYNC_CONTACTS_SQL = _sync_sql("contact_feed", "hubspot", "contacts")
SYNC_CALENDAR_SQL = _sync_sql("calendar_feed", "gcal", "events")
SYNC_CHARGES_FULL_SQL = _sync_sql("charge_feed", "stripe", "payments")
SYNC_CHARGES_INCREMENTAL_SQL = _sync_sql("charge_feed", "stripe", "payments", f"AND {_CREATED_S} >= 1767225600")
