"""Batch webhook job: routing of payment webhook deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import webhooks
from ledgerline.plans.common import tables


def route_webhook_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct webhook deliveries routed to charge or refund records; other types dropped."""
    return webhooks.routed_deliveries(tables(spark, data_dir)("webhook_feed"))


def webhook_redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids whose webhook deliveries disagree on type or object id (a reused key)."""
    return webhooks.redelivery_conflicts(tables(spark, data_dir)("webhook_feed"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB, UTC session)

ROUTE_WEBHOOK_EVENTS_SQL = """
SELECT DISTINCT event_id, received_at, delivery_attempt, type,
  CASE WHEN type IN ('charge.succeeded', 'charge.updated', 'charge.failed', 'charge.captured', 'charge.pending',
                     'charge.refunded') THEN 'charge' ELSE 'refund' END AS kind,
  data.object.id AS external_id
FROM webhook_feed
WHERE type IN ('charge.succeeded', 'charge.updated', 'charge.failed', 'charge.captured', 'charge.pending',
               'charge.refunded', 'refund.created', 'refund.updated')
"""

WEBHOOK_INGEST_STREAM_SQL = """
SELECT event_id, received_at, delivery_attempt, 'stripe' AS source, 'payments' AS entity, external_id,
       'pending' AS status, 0 AS attempts, kind = 'refund' AS is_refund
FROM (""" + ROUTE_WEBHOOK_EVENTS_SQL + ")"

WEBHOOK_REDELIVERY_CONFLICTS_SQL = """
SELECT event_id, COUNT(*) AS deliveries, COUNT(DISTINCT type) AS types, COUNT(DISTINCT object_id) AS object_ids,
       MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM (SELECT DISTINCT event_id, type, data.object.id AS object_id, received_at FROM webhook_feed)
GROUP BY event_id HAVING COUNT(DISTINCT type) > 1 OR COUNT(DISTINCT object_id) > 1
"""
