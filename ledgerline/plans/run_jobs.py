"""Run-report jobs: listing, health, daily summary and notification, audits, flattened lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import reports
from ledgerline.plans.common import DEFAULT_AS_OF, run_store, tables


def list_runs(spark: SparkSession, data_dir: str, source: str = "stripe", limit: int = 20) -> DataFrame:
    """The most recent sync runs of one source with their counters, newest first."""
    return reports.list_runs(tables(spark, data_dir)("run_reports"), source, limit)


def run_by_id(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """One sync run by its id (the newest when none is given) with counters, failed records and batches."""
    return reports.run_by_id(tables(spark, data_dir)("run_reports"), run_id)


def sync_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each enabled source's latest run and whether all sources are healthy."""
    return reports.sync_health(spark, tables(spark, data_dir)("run_reports"))


def daily_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Runs, records fetched and failed, and sources involved over the 24 hours before as_of."""
    return reports.daily_summary(tables(spark, data_dir)("run_reports"), as_of)


def daily_summary_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily notification: summary and classified detail rows delivered, reported runs marked notified.

    Delivery writes the one-row summary and the detail rows to the run's
    ``notifications`` folder; the run reports are then rewritten with notified_at
    set on the reported runs. Returns the detail rows.
    """
    t = tables(spark, data_dir)
    store = run_store(spark, "daily_summary")
    runs = t("run_reports")
    details = store.write(reports.daily_summary_details(runs, as_of), "notifications/details")
    store.write(reports.daily_summary(runs, as_of), "notifications/summary")
    store.write(reports.mark_notified(runs, details, as_of), "run_reports")
    return details


def run_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sync run classified as failure, recovery or success."""
    return reports.run_classification(tables(spark, data_dir)("run_reports"))


def run_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs whose stored status disagrees with their counters."""
    return reports.run_status_audit(tables(spark, data_dir)("run_reports"))


def run_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-page batch lists of the run reports, flattened with defaults."""
    return reports.run_batches(tables(spark, data_dir)("run_reports"))


def run_failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed-record lists of the run reports (at most 50 per run), flattened with defaults."""
    return reports.run_failed_records(tables(spark, data_dir)("run_reports"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB, UTC session)

LIST_RUNS_SQL = """
SELECT run_id, entity, mode, status, started_at, finished_at,
       struct_pack(pages := pages_fetched, fetched := records_fetched, upserted := records_upserted,
                   deduped := records_deduped, failed := records_failed) AS counts
FROM run_reports WHERE source = 'stripe'
ORDER BY started_at DESC, run_id ASC LIMIT 20
"""

SYNC_HEALTH_SQL = """
WITH enabled(source) AS (VALUES ('stripe'), ('hubspot'), ('gcal')),
latest AS (
  SELECT source, run_id, status FROM (
    SELECT source, run_id, status,
           ROW_NUMBER() OVER (PARTITION BY source ORDER BY started_at DESC, run_id DESC) AS rn
    FROM run_reports) WHERE rn = 1),
j AS (
  SELECT e.source, l.run_id AS latest_run_id, l.status AS latest_status,
         (l.status IS NULL OR l.status <> 'failed') AS ok
  FROM enabled e LEFT JOIN latest l USING (source))
SELECT *, bool_and(ok) OVER () AS all_ok FROM j
"""

DAILY_SUMMARY_SQL = """
SELECT COUNT(*) AS runs, CAST(COALESCE(SUM(records_fetched), 0) AS BIGINT) AS total_fetched,
       CAST(COALESCE(SUM(records_failed), 0) AS BIGINT) AS total_failed,
       COALESCE(list_sort(list_distinct(list(source))), []) AS sources
FROM run_reports WHERE started_at >= TIMESTAMPTZ '2026-06-30 00:00:00+00'
"""

DAILY_SUMMARY_JOB_SQL = """
SELECT run_id, source, entity, status, started_at, records_fetched, records_failed,
       CASE WHEN records_failed > 0 THEN 'failure' WHEN full_backfill_triggered THEN 'recovery' ELSE 'success' END
         AS classification,
       list_transform(failed_records, lambda x: struct_pack(external_id := x.external_id,
                      stage := COALESCE(x.stage, 'fetch'), error := COALESCE(x.error, ''),
                      raw_preview := COALESCE(x.raw_preview, ''))) AS failed_records
FROM run_reports WHERE started_at >= TIMESTAMPTZ '2026-06-30 00:00:00+00'
"""

RUN_CLASSIFICATION_SQL = """
SELECT run_id, source, entity,
       CASE WHEN records_failed > 0 THEN 'failure' WHEN full_backfill_triggered THEN 'recovery' ELSE 'success' END
         AS classification
FROM run_reports
"""

RUN_STATUS_AUDIT_SQL = """
SELECT * FROM (
  SELECT run_id, source, entity, status AS stored_status,
         CASE WHEN records_failed = 0 THEN 'success' WHEN records_upserted > 0 THEN 'partial' ELSE 'failed' END
           AS derived_status,
         records_upserted, records_failed
  FROM run_reports WHERE finished_at IS NOT NULL)
WHERE stored_status IS DISTINCT FROM derived_status
"""

RUN_BATCHES_SQL = """
SELECT run_id, CAST(position AS INTEGER) AS position, COALESCE(b.batch_id, '') AS batch_id, COALESCE(b.size, 0) AS size,
       COALESCE(b.status, 'success') AS status, b.error AS error
FROM (SELECT run_id, unnest(batches) AS b, generate_subscripts(batches, 1) AS position FROM run_reports)
"""

RUN_FAILED_RECORDS_SQL = """
SELECT run_id, CAST(position AS INTEGER) AS position, f.external_id AS external_id,
       COALESCE(f.stage, 'fetch') AS stage, COALESCE(f.error, '') AS error,
       COALESCE(f.raw_preview, '') AS raw_preview, total
FROM (SELECT run_id, records_failed AS total, unnest(list_slice(failed_records, 1, 50)) AS f,
             generate_subscripts(list_slice(failed_records, 1, 50), 1) AS position
      FROM run_reports)
"""
