"""Every job that SQL can state is compared with the SQL of its expected result on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import outbox_jobs as O
from ledgerline.plans import recovery_jobs as Y
from ledgerline.plans import revenue_jobs as R
from ledgerline.plans import review_jobs as V
from ledgerline.plans import run_jobs as J
from ledgerline.plans import sync_jobs as S
from ledgerline.plans import webhook_jobs as W
from ledgerline.streaming import feeds, outbox_stream, revenue_stream, webhook_stream
from tests.sql_check import compare

OPEN_INGESTED = ("ingested_at",)

CASES = [
    (R.revenue_summary, R.REVENUE_SUMMARY_SQL, ()),
    (R.revenue_summary_source_range, R.REVENUE_SUMMARY_SOURCE_RANGE_SQL, ()),
    (R.revenue_daily, R.REVENUE_DAILY_SQL, ()),
    (R.revenue_weekly, R.REVENUE_WEEKLY_SQL, ()),
    (R.revenue_daily_range, R.REVENUE_DAILY_RANGE_SQL, ()),
    (R.revenue_between, R.REVENUE_BETWEEN_SQL, ()),
    (R.revenue_dense_day, R.REVENUE_DENSE_DAY_SQL, ()),
    (R.revenue_dense_week, R.REVENUE_DENSE_WEEK_SQL, ()),
    (R.revenue_dense_month, R.REVENUE_DENSE_MONTH_SQL, ()),
    (R.revenue_dense_month_by_source, R.REVENUE_DENSE_MONTH_BY_SOURCE_SQL, ()),
    (R.revenue_dense_totals, R.REVENUE_DENSE_TOTALS_SQL, ()),
    (R.revenue_drift_check, R.REVENUE_DRIFT_CHECK_SQL, ()),
    (R.revenue_reconcile_by_source, R.REVENUE_RECONCILE_BY_SOURCE_SQL, ()),
    (R.payment_status_totals, R.PAYMENT_STATUS_TOTALS_SQL, ()),
    (R.unmapped_statuses, R.UNMAPPED_STATUSES_SQL, ()),
    (R.latest_payments, R.LATEST_PAYMENTS_SQL, ()),
    (R.table_counts, R.TABLE_COUNTS_SQL, ()),
    (revenue_stream.revenue_daily_stream, R.REVENUE_DAILY_SQL, ()),
    (Y.outbox_current_view, Y.OUTBOX_CURRENT_VIEW_SQL, ()),
    (Y.payments_compaction, Y.PAYMENTS_COMPACTION_SQL, ()),
    (Y.stuck_payment_records, Y.STUCK_PAYMENT_RECORDS_SQL, ()),
    (J.list_runs, J.LIST_RUNS_SQL, ()),
    (J.sync_health, J.SYNC_HEALTH_SQL, ()),
    (J.daily_summary, J.DAILY_SUMMARY_SQL, ()),
    (J.daily_summary_job, J.DAILY_SUMMARY_JOB_SQL, ()),
    (J.run_classification, J.RUN_CLASSIFICATION_SQL, ()),
    (J.run_status_audit, J.RUN_STATUS_AUDIT_SQL, ()),
    (J.run_batches, J.RUN_BATCHES_SQL, ()),
    (J.run_failed_records, J.RUN_FAILED_RECORDS_SQL, ()),
    (O.normalize_charges, O.NORMALIZE_CHARGES_SQL, ()),
    (O.normalize_refunds, O.NORMALIZE_REFUNDS_SQL, ()),
    (O.normalize_deals, O.NORMALIZE_DEALS_SQL, ()),
    (O.normalize_contacts, O.NORMALIZE_CONTACTS_SQL, ()),
    (O.normalize_calendar_events, O.NORMALIZE_CALENDAR_EVENTS_SQL, ()),
    (O.rejected_outbox_rows, O.REJECTED_OUTBOX_ROWS_SQL, ()),
    (O.status_mapping_counts, O.STATUS_MAPPING_COUNTS_SQL, ()),
    (O.drain_outbox, O.DRAIN_OUTBOX_SQL, ()),
    (O.drain_counters, O.DRAIN_COUNTERS_SQL, ()),
    (O.dlq_records, O.DLQ_RECORDS_SQL, ()),
    (O.outbox_next_state, O.OUTBOX_NEXT_STATE_SQL, ()),
    (O.drain_until_settled, O.DRAIN_UNTIL_SETTLED_SQL, ()),
    (outbox_stream.drain_outbox_stream, O.DRAIN_UNTIL_SETTLED_SQL, ()),
    (O.upsert_payments, O.UPSERT_PAYMENTS_SQL, OPEN_INGESTED),
    (O.partial_update_payments, O.PARTIAL_UPDATE_PAYMENTS_SQL, OPEN_INGESTED),
    (outbox_stream.stream_upsert_payments, O.UPSERT_PAYMENTS_SQL, OPEN_INGESTED),
    (O.revenue_weekly_after_drain, O.REVENUE_WEEKLY_AFTER_DRAIN_SQL, ()),
    (O.idempotent_replay_check, O.IDEMPOTENT_REPLAY_CHECK_SQL, ()),
    (O.rebuild_payments_from_outbox, O.REBUILD_PAYMENTS_FROM_OUTBOX_SQL, ()),
    (O.upsert_contacts, O.UPSERT_CONTACTS_SQL, ()),
    (O.upsert_calendar_events, O.UPSERT_CALENDAR_EVENTS_SQL, ()),
    (O.failed_outbox_by_error, O.FAILED_OUTBOX_BY_ERROR_SQL, ()),
    (O.outbox_pending_count, O.OUTBOX_PENDING_COUNT_SQL, ()),
    (O.outbox_claim_batch, O.OUTBOX_CLAIM_BATCH_SQL, ()),
    (O.latest_outbox_per_key, O.LATEST_OUTBOX_PER_KEY_SQL, ()),
    (S.charges_since_cursor, S.CHARGES_SINCE_CURSOR_SQL, ()),
    (S.next_charge_cursor, S.NEXT_CHARGE_CURSOR_SQL, ()),
    (S.decide_sync_mode, S.DECIDE_SYNC_MODE_SQL, ()),
    (S.missing_id_records, S.MISSING_ID_RECORDS_SQL, ()),
    (S.outbox_enqueue_dedup, S.OUTBOX_ENQUEUE_DEDUP_SQL, ()),
    (S.sync_all_feeds, S.SYNC_ALL_FEEDS_SQL, ()),
    (W.route_webhook_events, W.ROUTE_WEBHOOK_EVENTS_SQL, ()),
    (W.webhook_redelivery_conflicts, W.WEBHOOK_REDELIVERY_CONFLICTS_SQL, ()),
    (V.refunds_against_charges, V.REFUNDS_AGAINST_CHARGES_SQL, ()),
    (V.revenue_as_known, V.REVENUE_AS_KNOWN_SQL, ()),
    (V.payments_behind_source, V.PAYMENTS_BEHIND_SOURCE_SQL, ()),
    (V.dead_letter_trend, V.DEAD_LETTER_TREND_SQL, ()),
    (revenue_stream.revenue_restatements, revenue_stream.REVENUE_RESTATEMENTS_SQL, ()),
    (O.contacts_sharing_email, O.CONTACTS_SHARING_EMAIL_SQL, ()),
]

SYNC_CASES = [
    (feeds.sync_deals, S.SYNC_DEALS_SQL),
    (feeds.sync_contacts, S.SYNC_CONTACTS_SQL),
    (feeds.sync_calendar, S.SYNC_CALENDAR_SQL),
    (S.sync_charges_full, S.SYNC_CHARGES_FULL_SQL),
    (S.sync_charges_incremental, S.SYNC_CHARGES_INCREMENTAL_SQL),
]


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    """The sf0.01 tables and the small copy with nulls, repeated rows and repeated keys."""
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, data_dir, job, sql, ignore):
    compare(job(spark, data_dir), sql, data_dir, ignore)


@pytest.mark.parametrize("job,sql", SYNC_CASES, ids=[c[0].__name__ for c in SYNC_CASES])
def test_sync_appends_match_expected_sql(spark, sf_dir, job, sql):
    """The appended outbox keys match; the payload copy kept among differing repeats is free."""
    df = job(spark, sf_dir).select("source", "entity", "external_id", "run_id", "status", "attempts")
    compare(df, sql, sf_dir)


def test_webhook_ingest_matches_expected_sql(spark, sf_dir):
    df = webhook_stream.webhook_ingest_stream(spark, sf_dir).drop("run_id")
    compare(df, W.WEBHOOK_INGEST_STREAM_SQL, sf_dir)
