"""Jobs over the logs of past runs: current views, compaction, replay of dead letters, stuck records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.drain import CONSUMED
from ledgerline.operators.unified import current_outbox
from ledgerline.plans.common import run_store, tables
from ledgerline.plans.outbox_jobs import settle
from ledgerline.plans.unified_tables import merge_accepted, unified_tables, without_daily
from ledgerline.session import new_run_dir
from ledgerline.shared_tables import SharedTables, in_layout

KEYS = ["source", "external_id"]


def outbox_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outbox as it stands: every row with its latest state change, and how many changes it had."""
    t = tables(spark, data_dir)
    return current_outbox(t("outbox"), t("outbox_changes"), "change_id")


def payments_compaction(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Rebuild payments from the stored table and the log of merged changes; the new version with row counts before and after.

    The rebuilt table is written beside the old one, and a commit to the shared tables below
    ``state_dir`` switches all their readers to it at once. Folding in the same changes again changes nothing.
    """
    t, payments = tables(spark, data_dir), unified_tables(spark, data_dir)["payments"]
    shared = SharedTables(spark, state_dir or new_run_dir(spark, "payments_compaction"))
    seen = shared.head()
    changes = shared.write_keyed(seen, payments, in_layout(t("payment_changes"), payments.changes))
    after = shared.folded(replace(seen, parts=(*seen.parts, *changes)), payments, everything=True)
    after = shared.commit(seen, without_daily(after.parts), after.values)
    rows = sum(p.rows for p in after.of("payments"))
    return shared.keyed(after, payments).withColumns({"rows_before": F.lit(t("payments").count()), "rows_after": F.lit(rows).cast("long")})


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every dead-lettered outbox row a fresh start, and tell which recover and which fail again.

    Recovered rows reach the unified tables, rows that fail again the dead letters.
    """
    dead = outbox_current_view(spark, data_dir).where(F.col("status") == "failed").drop("changes")
    store = run_store(spark, "replay_dead_letters")
    settled = settle(spark, dead.withColumns({"status": F.lit("pending"), "attempts": F.lit(0)}), store)
    merge_accepted(spark, data_dir, store.read("parsed"), store.path("unified"))
    parsed = store.read("parsed")
    state = settled.join(parsed.select("seq", "error"), "seq")
    store.write(state.select("seq", F.col("final_status").alias("status"), F.col("final_attempts").alias("attempts"),
                             F.col("error").alias("last_error")), "outbox_changes")
    return parsed.select(
        "seq", "source", "entity", F.col("outbox_external_id").alias("external_id"), F.col("last_error").alias("previous_error"),
        F.when(F.col("outcome") == CONSUMED, "recovered").otherwise("failed").alias("outcome"), "error",
    )


def stuck_payment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed charges and deals without a payment, and the state of their latest outbox row."""
    t = tables(spark, data_dir)
    landed = t("charge_feed").select(F.lit("stripe").alias("source"), "id", "fetched_at", "run_id").unionByName(
        t("deal_feed").select(F.lit("hubspot").alias("source"), "id", "fetched_at", "run_id")
    )
    records = landed.where(F.col("id").isNotNull()).groupBy("source", F.col("id").alias("external_id")).agg(
        F.min("fetched_at").alias("first_fetched_at"), F.count_distinct("run_id").alias("runs")
    )
    missing = records.join(t("payments").select(*KEYS), KEYS, "left_anti")
    rows = t("outbox").where(F.col("entity") == "payments").groupBy(*KEYS).agg(
        F.max_by(F.struct("seq", "status", "last_error"), "seq").alias("last")
    )
    return missing.join(rows, KEYS, "left").select(
        *KEYS, "first_fetched_at", "runs", F.coalesce("last.status", F.lit("not_enqueued")).alias("stuck_at"),
        "last.seq", "last.last_error",
    )


OUTBOX_CURRENT_VIEW_SQL = """
SELECT o.seq, o.source, o.entity, o.external_id, o.raw_payload,
  CASE WHEN c.seq IS NULL THEN o.status ELSE c.status END AS status,
  CASE WHEN c.seq IS NULL THEN o.attempts ELSE c.attempts END AS attempts,
  CASE WHEN c.seq IS NULL THEN o.last_error ELSE c.last_error END AS last_error, o.run_id, o.created_at,
  CASE WHEN c.seq IS NULL THEN o.consumed_at ELSE c.consumed_at END AS consumed_at, COALESCE(c.n, 0) AS changes
FROM outbox o LEFT JOIN (
  SELECT *, COUNT(*) OVER (PARTITION BY seq) AS n FROM outbox_changes
  QUALIFY ROW_NUMBER() OVER (PARTITION BY seq ORDER BY change_id DESC) = 1) c ON o.seq = c.seq
"""

PAYMENTS_COMPACTION_SQL = """
WITH c AS (
  SELECT *, FIRST_VALUE(idempotency_key) OVER w AS first_key, FIRST_VALUE(merged_at) OVER w AS first_at
  FROM (SELECT DISTINCT * FROM payment_changes)
  WINDOW w AS (PARTITION BY source, external_id ORDER BY change_id)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY source, external_id ORDER BY change_id DESC) = 1),
r AS (
  SELECT COALESCE(p.idempotency_key, c.first_key) AS idempotency_key, COALESCE(p.source, c.source) AS source,
    COALESCE(p.external_id, c.external_id) AS external_id, COALESCE(c.amount_cents, p.amount_cents) AS amount_cents,
    COALESCE(c.currency, p.currency) AS currency, COALESCE(c.status, p.status) AS status,
    COALESCE(c.raw_status, p.raw_status) AS raw_status, COALESCE(c.raw, p.raw) AS raw,
    COALESCE(c.occurred_at, p.occurred_at) AS occurred_at, COALESCE(p.ingested_at, c.first_at) AS ingested_at,
    COALESCE(c.merged_at, p.updated_at) AS updated_at
  FROM payments p FULL OUTER JOIN c ON p.source = c.source AND p.external_id = c.external_id)
SELECT *, (SELECT COUNT(*) FROM payments) AS rows_before, (SELECT COUNT(*) FROM r) AS rows_after FROM r
"""

STUCK_PAYMENT_RECORDS_SQL = """
SELECT f.source, f.id AS external_id, MIN(f.fetched_at) AS first_fetched_at, COUNT(DISTINCT f.run_id) AS runs,
  COALESCE(ANY_VALUE(o.status), 'not_enqueued') AS stuck_at, ANY_VALUE(o.seq) AS seq, ANY_VALUE(o.last_error) AS last_error
FROM (SELECT 'stripe' AS source, id, fetched_at, run_id FROM charge_feed
      UNION ALL SELECT 'hubspot', id, fetched_at, run_id FROM deal_feed) f
LEFT JOIN (SELECT * FROM outbox WHERE entity = 'payments'
           QUALIFY ROW_NUMBER() OVER (PARTITION BY source, external_id ORDER BY seq DESC) = 1) o
  ON o.source = f.source AND o.external_id = f.id
WHERE f.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.source = f.source AND p.external_id = f.id)
GROUP BY f.source, f.id
"""
