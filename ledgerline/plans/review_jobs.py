"""Jobs that review stored payments and dead letters against what the sources and logs say."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import review, sync, webhooks
from ledgerline.operators.normalize import PAYMENT_KINDS, normalize_outbox
from ledgerline.plans.common import DEFAULT_AS_OF, tables
from ledgerline.plans.outbox_jobs import NORMALIZED_OUTBOX_SQL


def refunds_against_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refund with its charge and what is left of it; revenue reports do not subtract refunds."""
    return review.refunds_against_charges(tables(spark, data_dir)("payments"))


def _accepted_payments(records: DataFrame) -> DataFrame:
    return normalize_outbox(records, DEFAULT_AS_OF).where(F.col("kind").isin(*PAYMENT_KINDS) & F.col("error").isNull())


def revenue_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the collected revenue of closed months still moved, month by month."""
    return review.revenue_as_known(_accepted_payments(tables(spark, data_dir)("outbox").where("entity = 'payments'")))


def payments_behind_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that an older record has overwritten: their source reported something else last."""
    t = tables(spark, data_dir)
    seen = [sync.as_outbox(sync.FEEDS_BY_TABLE[name], t(name)) for name in ("charge_feed", "deal_feed")]
    payload = webhooks.webhook_payload(webhooks.webhook_kind(F.col("type"))).alias("raw_payload")
    seen.append(webhooks.delivered_records(t("webhook_feed").select(*webhooks.DELIVERY_KEY, "type", payload)))
    return review.behind_source(t("payments"), _accepted_payments(reduce(DataFrame.unionByName, seen)))


def dead_letter_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters per day and error class, to see whether a fix worked."""
    t = tables(spark, data_dir)
    return review.dead_letter_trend(t("dead_letters"), t("outbox"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB, UTC session)

REFUNDS_AGAINST_CHARGES_SQL = """
WITH refunds AS (
  SELECT external_id, status, amount_cents,
    CASE WHEN json_type(raw, '$.charge') = 'VARCHAR' THEN json_extract_string(raw, '$.charge') END AS charge_id
  FROM payments WHERE source = 'stripe' AND json_valid(raw) AND json_extract_string(raw, '$.__object') = 'refund'),
paid AS (SELECT charge_id, SUM(amount_cents) FILTER (WHERE status = 'REFUNDED') AS cents FROM refunds GROUP BY 1)
SELECT r.external_id, r.status, r.amount_cents, r.charge_id, c.amount_cents AS charge_cents, c.status AS charge_status,
  CASE WHEN r.charge_id IS NOT NULL THEN CAST(COALESCE(paid.cents, 0) AS BIGINT) END AS refunded_cents,
  CASE WHEN r.charge_id IS NOT NULL THEN CAST(c.amount_cents - COALESCE(paid.cents, 0) AS BIGINT) END AS remaining_cents
FROM refunds r LEFT JOIN payments c ON c.source = 'stripe' AND c.external_id = r.charge_id LEFT JOIN paid ON paid.charge_id = r.charge_id
"""

# Compares every pair of neighbouring months over all records known by then.
REVENUE_AS_KNOWN_SQL = f"""
WITH records AS (
  SELECT n.source, n.external_id, n.seq, n.status, n.amount_cents, CAST(date_trunc('month', n.occurred_at) AS DATE) AS revenue_month,
    CAST(date_trunc('month', o.created_at) AS DATE) AS created_month
  FROM ({NORMALIZED_OUTBOX_SQL}) n JOIN outbox o USING (seq) WHERE n.kind IN ('charge', 'refund', 'deal') AND n.error IS NULL),
months AS (SELECT DISTINCT created_month AS known_month FROM records),
known AS (
  SELECT known_month, revenue_month, SUM(amount_cents) AS cents, COUNT(*) AS n FROM (
    SELECT m.known_month, r.* FROM months m JOIN records r ON r.created_month <= m.known_month
    QUALIFY ROW_NUMBER() OVER (PARTITION BY m.known_month, r.source, r.external_id ORDER BY r.seq DESC) = 1)
  WHERE status = 'COLLECTED' GROUP BY 1, 2),
grid AS (
  SELECT r.revenue_month, m.known_month, COALESCE(k.cents, 0) AS cents, COALESCE(k.n, 0) AS n
  FROM (SELECT DISTINCT revenue_month FROM records) r CROSS JOIN months m LEFT JOIN known k USING (revenue_month, known_month)),
steps AS (
  SELECT *, cents - COALESCE(LAG(cents) OVER w, 0) AS change_cents, n - COALESCE(LAG(n) OVER w, 0) AS change_count
  FROM grid WINDOW w AS (PARTITION BY revenue_month ORDER BY known_month))
SELECT revenue_month, known_month, CAST(cents AS BIGINT) AS total_cents, n AS total_count, CAST(change_cents AS BIGINT) AS change_cents, change_count
FROM steps WHERE change_cents <> 0 OR change_count <> 0
"""

DEAD_LETTER_TREND_SQL = """
SELECT CAST(d.created_at AS DATE) AS day,
  CASE WHEN starts_with(error, 'unsupported_currency') OR contains(error, 'CurrencyRejected') THEN 'currency_rejected'
       ELSE split_part(error, ':', 1) END AS error_class,
  COUNT(*) AS dead_letters,
  COUNT(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM dead_letters e WHERE e.source = d.source AND e.entity = d.entity AND e.external_id = d.external_id
      AND e.run_id = d.run_id AND e.dead_letter_id < d.dead_letter_id)) AS repeated,
  COUNT(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM outbox o WHERE o.source = d.source AND o.entity = d.entity AND o.external_id = d.external_id
      AND o.run_id = d.run_id AND o.status = 'consumed')) AS recovered
FROM dead_letters d GROUP BY ALL
"""

_CHARGE_TYPES = ", ".join(f"'{t}'" for t in webhooks.CHARGE_TYPES)
_REFUND_TYPES = ", ".join(f"'{t}'" for t in webhooks.REFUND_TYPES)
# The sightings stand in for the outbox that the normalisation reads.
PAYMENTS_BEHIND_SOURCE_SQL = f"""
WITH sightings AS (
  SELECT 'stripe' AS source, fetched_at AS seen_at, to_json({{'id': id, 'amount': amount, 'currency': currency, 'status': status, 'created': created}}) AS payload
  FROM charge_feed
  UNION ALL SELECT 'hubspot', fetched_at, to_json({{'id': id, 'properties': properties, 'updatedAt': updated_at}}) FROM deal_feed
  UNION ALL SELECT 'stripe', received_at, to_json({{'id': o.id, 'amount': o.amount, 'currency': o.currency, 'status': o.status, 'created': o.created,
    '__object': CASE WHEN type IN ({_REFUND_TYPES}) THEN 'refund' END}})
  FROM (SELECT *, data.object AS o FROM webhook_feed) WHERE type IN ({_CHARGE_TYPES}, {_REFUND_TYPES})),
outbox AS (
  SELECT ROW_NUMBER() OVER () AS seq, source, 'payments' AS entity, '' AS external_id, CAST(payload AS VARCHAR) AS raw_payload, 'pending' AS status,
    0 AS attempts, NULL AS last_error, '' AS run_id, seen_at AS created_at, NULL AS consumed_at FROM sightings),
newest AS (
  SELECT n.source, n.external_id, n.amount_cents, n.status, o.created_at FROM ({NORMALIZED_OUTBOX_SQL}) n JOIN outbox o USING (seq)
  WHERE n.error IS NULL AND n.external_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY n.source, n.external_id ORDER BY o.created_at DESC, n.amount_cents DESC, n.status DESC) = 1)
SELECT p.source, p.external_id, p.amount_cents AS stored_cents, p.status AS stored_status, n.amount_cents AS seen_cents, n.status AS seen_status,
  n.created_at AS seen_at
FROM payments p JOIN newest n USING (source, external_id) WHERE p.amount_cents <> n.amount_cents OR p.status <> n.status
"""
