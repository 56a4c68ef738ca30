"""Revenue and payments-table jobs (read-only over ``payments``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import quality, revenue
from ledgerline.plans.common import UTC, tables

# Range of the scheduled dense breakdowns: the twelve months before the end of the data span.
DENSE_FROM = dt.datetime(2025, 7, 1, tzinfo=UTC)
DENSE_TO = dt.datetime(2026, 6, 30, tzinfo=UTC)


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total collected revenue and transaction count over the whole payments table."""
    return revenue.revenue_summary(tables(spark, data_dir)("payments"))


def revenue_summary_source_range(spark: SparkSession, data_dir: str, source: str = "stripe",
                                 start: str = "2025-03-01", end: str = "2025-09-30") -> DataFrame:
    """Collected revenue of one source between two dates (midnights UTC, both bounds inclusive)."""
    return revenue.revenue_summary(
        tables(spark, data_dir)("payments"), revenue.parse_date_arg(start), revenue.parse_date_arg(end), source
    )


def revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected revenue per UTC day, days with collected payments only, ascending."""
    return revenue.revenue_breakdown(tables(spark, data_dir)("payments"), "day")


def revenue_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected revenue per Monday-based UTC week, weeks with collected payments only."""
    return revenue.revenue_breakdown(tables(spark, data_dir)("payments"), "week")


def revenue_daily_range(spark: SparkSession, data_dir: str, start: str = "2026-01-05", end: str = "2026-02-01",
                        source: str | None = None) -> DataFrame:
    """Collected revenue per UTC day within a closed date range (dates must be yyyy-mm-dd)."""
    return revenue.revenue_breakdown(
        tables(spark, data_dir)("payments"), "day", revenue.parse_date_arg(start), revenue.parse_date_arg(end), source
    )


def revenue_between(spark: SparkSession, data_dir: str, frm: dt.datetime = dt.datetime(2025, 4, 1, tzinfo=UTC),
                    to: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=UTC), source: str | None = None) -> DataFrame:
    """Collected revenue over the half-open range [frm, to), optionally for one source."""
    return revenue.revenue_between(tables(spark, data_dir)("payments"), frm, to, source)


def _dense(spark, data_dir, granularity, frm, to, source=None) -> DataFrame:
    return revenue.revenue_dense(spark, tables(spark, data_dir)("payments"), granularity, frm, to, source)


def revenue_dense_day(spark: SparkSession, data_dir: str, frm: dt.datetime = DENSE_FROM,
                      to: dt.datetime = DENSE_TO) -> DataFrame:
    """Collected revenue for every UTC day of [frm, to), zeros for empty days."""
    return _dense(spark, data_dir, "day", frm, to)


def revenue_dense_week(spark: SparkSession, data_dir: str, frm: dt.datetime = DENSE_FROM,
                       to: dt.datetime = DENSE_TO) -> DataFrame:
    """Collected revenue for every Monday-based week of [frm, to), zeros for empty weeks."""
    return _dense(spark, data_dir, "week", frm, to)


def revenue_dense_month(spark: SparkSession, data_dir: str, frm: dt.datetime = DENSE_FROM,
                        to: dt.datetime = DENSE_TO) -> DataFrame:
    """Collected revenue for every calendar month of [frm, to), zeros for empty months."""
    return _dense(spark, data_dir, "month", frm, to)


def revenue_dense_month_by_source(spark: SparkSession, data_dir: str, source: str = "hubspot",
                                  frm: dt.datetime = DENSE_FROM, to: dt.datetime = DENSE_TO) -> DataFrame:
    """Collected revenue of one source for every calendar month of [frm, to)."""
    return _dense(spark, data_dir, "month", frm, to, source)


def revenue_dense_totals(spark: SparkSession, data_dir: str, frm: dt.datetime = DENSE_FROM,
                         to: dt.datetime = DENSE_TO) -> DataFrame:
    """Totals of the dense daily breakdown: collected cents, transactions, number of day buckets."""
    return revenue.dense_totals(_dense(spark, data_dir, "day", frm, to))


def revenue_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary, daily and weekly collected totals side by side; the query fails if they drift."""
    return revenue.drift_check(tables(spark, data_dir)("payments"))


def revenue_reconcile_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: summary vs. Σ daily vs. Σ weekly collected cents with a drift flag."""
    return revenue.reconcile_by_source(tables(spark, data_dir)("payments"))


def payment_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amounts of unified payments per source and status."""
    return quality.payment_status_totals(tables(spark, data_dir)("payments"))


def unmapped_statuses(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Raw statuses that mapped to UNKNOWN per source, most frequent first, with a sample record."""
    return quality.unmapped_statuses(tables(spark, data_dir)("payments"), limit)


def latest_payments(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Inspection: the n most recently ingested payments (ties by source, then external id)."""
    return (
        tables(spark, data_dir)("payments")
        .orderBy(F.col("ingested_at").desc(), "source", "external_id")
        .limit(n)
        .select("source", "external_id", "amount_cents", "status", "ingested_at")
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection: row counts of payments, run_reports, sync_cursors and of the outbox per status."""
    t = tables(spark, data_dir)

    def count_of(name: str) -> DataFrame:
        return t(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")

    ob = t("outbox").agg(*[
        F.count_if(F.col("status") == s).alias(s) for s in ("pending", "consumed", "failed")
    ])
    per_status = ob.select(F.explode(F.array(*[
        F.struct(F.lit(f"outbox:{s}").alias("name"), F.col(s).alias("rows")) for s in ("pending", "consumed", "failed")
    ])).alias("r")).select("r.*")
    return count_of("payments").unionByName(count_of("run_reports")).unionByName(count_of("sync_cursors")).unionByName(
        per_status
    )


# ---------------------------------------------------------------- expected results as SQL (DuckDB, UTC session)
# Each statement restates what one job returns, over views named after the stored
# tables; the tests compare the jobs with them.

_COLLECTED = "status = 'COLLECTED'"

REVENUE_SUMMARY_SQL = f"""
SELECT CAST(COALESCE(SUM(amount_cents), 0) AS BIGINT) AS total_cents, COUNT(*) AS txn_count
FROM payments WHERE {_COLLECTED}
"""

REVENUE_SUMMARY_SOURCE_RANGE_SQL = f"""
SELECT CAST(COALESCE(SUM(amount_cents), 0) AS BIGINT) AS total_cents, COUNT(*) AS txn_count
FROM payments
WHERE {_COLLECTED} AND source = 'stripe'
  AND occurred_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND occurred_at <= TIMESTAMPTZ '2025-09-30 00:00:00+00'
"""

REVENUE_DAILY_SQL = f"""
SELECT CAST(occurred_at AS DATE) AS day, CAST(SUM(amount_cents) AS BIGINT) AS total_cents, COUNT(*) AS txn_count
FROM payments WHERE {_COLLECTED} GROUP BY 1 ORDER BY 1
"""

REVENUE_WEEKLY_SQL = f"""
SELECT CAST(date_trunc('week', occurred_at) AS DATE) AS week_start, CAST(SUM(amount_cents) AS BIGINT) AS total_cents,
       COUNT(*) AS txn_count
FROM payments WHERE {_COLLECTED} GROUP BY 1 ORDER BY 1
"""

REVENUE_DAILY_RANGE_SQL = f"""
SELECT CAST(occurred_at AS DATE) AS day, CAST(SUM(amount_cents) AS BIGINT) AS total_cents, COUNT(*) AS txn_count
FROM payments
WHERE {_COLLECTED} AND occurred_at >= TIMESTAMPTZ '2026-01-05 00:00:00+00'
  AND occurred_at <= TIMESTAMPTZ '2026-02-01 00:00:00+00'
GROUP BY 1 ORDER BY 1
"""

REVENUE_BETWEEN_SQL = f"""
SELECT CAST(COALESCE(SUM(amount_cents), 0) AS BIGINT) AS total_cents, COUNT(*) AS txn_count
FROM payments
WHERE {_COLLECTED} AND occurred_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00'
  AND occurred_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""


def _dense_sql(first: str, last: str, step: str, bucket: str, source: str | None = None) -> str:
    src = f"AND p.source = '{source}'" if source else ""
    return f"""
WITH b AS (
  SELECT CAST(generate_series AS DATE) AS bucket_start
  FROM generate_series(TIMESTAMP '{first}', TIMESTAMP '{last}', INTERVAL {step})
)
SELECT b.bucket_start, CAST(COALESCE(SUM(p.amount_cents), 0) AS BIGINT) AS total_cents,
       COUNT(p.amount_cents) AS txn_count
FROM b LEFT JOIN payments p
  ON {bucket} = b.bucket_start AND p.{_COLLECTED}
 AND p.occurred_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND p.occurred_at < TIMESTAMPTZ '2026-06-30 00:00:00+00'
 {src}
GROUP BY 1 ORDER BY 1
"""


REVENUE_DENSE_DAY_SQL = _dense_sql("2025-07-01", "2026-06-29", "1 DAY", "CAST(p.occurred_at AS DATE)")
REVENUE_DENSE_WEEK_SQL = _dense_sql("2025-06-30", "2026-06-29", "7 DAY",
                                    "CAST(date_trunc('week', p.occurred_at) AS DATE)")
REVENUE_DENSE_MONTH_SQL = _dense_sql("2025-07-01", "2026-06-01", "1 MONTH",
                                     "CAST(date_trunc('month', p.occurred_at) AS DATE)")
REVENUE_DENSE_MONTH_BY_SOURCE_SQL = _dense_sql("2025-07-01", "2026-06-01", "1 MONTH",
                                               "CAST(date_trunc('month', p.occurred_at) AS DATE)", "hubspot")
REVENUE_DENSE_TOTALS_SQL = f"""
SELECT CAST(SUM(total_cents) AS BIGINT) AS total_collected_cents, CAST(SUM(txn_count) AS BIGINT) AS total_txn_count,
       COUNT(*) AS buckets
FROM ({REVENUE_DENSE_DAY_SQL})
"""

REVENUE_DRIFT_CHECK_SQL = f"""
WITH s AS (SELECT CAST(COALESCE(SUM(amount_cents), 0) AS BIGINT) AS c, COUNT(*) AS n FROM payments WHERE {_COLLECTED}),
d AS (SELECT CAST(COALESCE(SUM(total_cents), 0) AS BIGINT) AS c, CAST(COALESCE(SUM(txn_count), 0) AS BIGINT) AS n
      FROM ({REVENUE_DAILY_SQL})),
w AS (SELECT CAST(COALESCE(SUM(total_cents), 0) AS BIGINT) AS c, CAST(COALESCE(SUM(txn_count), 0) AS BIGINT) AS n
      FROM ({REVENUE_WEEKLY_SQL}))
SELECT s.c AS summary_cents, s.n AS summary_count, d.c AS daily_cents, d.n AS daily_count,
       w.c AS weekly_cents, w.n AS weekly_count, (s.c <> d.c OR s.c <> w.c OR s.n <> d.n OR s.n <> w.n) AS drift
FROM s, d, w
"""

REVENUE_RECONCILE_BY_SOURCE_SQL = f"""
WITH src AS (SELECT DISTINCT source FROM payments),
s AS (SELECT source, CAST(SUM(amount_cents) AS BIGINT) AS c, COUNT(*) AS n FROM payments WHERE {_COLLECTED} GROUP BY 1),
d AS (SELECT source, CAST(SUM(t) AS BIGINT) AS c FROM (
        SELECT source, CAST(occurred_at AS DATE) AS k, SUM(amount_cents) AS t FROM payments WHERE {_COLLECTED} GROUP BY 1, 2)
      GROUP BY 1),
w AS (SELECT source, CAST(SUM(t) AS BIGINT) AS c FROM (
        SELECT source, date_trunc('week', occurred_at) AS k, SUM(amount_cents) AS t FROM payments WHERE {_COLLECTED}
        GROUP BY 1, 2)
      GROUP BY 1)
SELECT src.source, COALESCE(s.c, 0) AS summary_cents, COALESCE(d.c, 0) AS daily_cents, COALESCE(w.c, 0) AS weekly_cents,
       COALESCE(s.n, 0) AS txn_count,
       (COALESCE(s.c, 0) <> COALESCE(d.c, 0) OR COALESCE(s.c, 0) <> COALESCE(w.c, 0)) AS drift
FROM src LEFT JOIN s USING (source) LEFT JOIN d USING (source) LEFT JOIN w USING (source)
"""

PAYMENT_STATUS_TOTALS_SQL = """
SELECT source, status, COUNT(*) AS rows, CAST(SUM(amount_cents) AS BIGINT) AS amount_cents
FROM payments GROUP BY 1, 2
"""

UNMAPPED_STATUSES_SQL = """
SELECT source, raw_status, COUNT(*) AS occurrences, MIN(external_id) AS sample_external_id
FROM payments WHERE status = 'UNKNOWN'
GROUP BY 1, 2 ORDER BY occurrences DESC, source, raw_status LIMIT 50
"""

LATEST_PAYMENTS_SQL = """
SELECT source, external_id, amount_cents, status, ingested_at
FROM payments ORDER BY ingested_at DESC, source, external_id LIMIT 5
"""

TABLE_COUNTS_SQL = """
SELECT 'payments' AS name, COUNT(*) AS rows FROM payments
UNION ALL SELECT 'run_reports', COUNT(*) FROM run_reports
UNION ALL SELECT 'sync_cursors', COUNT(*) FROM sync_cursors
UNION ALL SELECT 'outbox:pending', COUNT(*) FILTER (WHERE status = 'pending') FROM outbox
UNION ALL SELECT 'outbox:consumed', COUNT(*) FILTER (WHERE status = 'consumed') FROM outbox
UNION ALL SELECT 'outbox:failed', COUNT(*) FILTER (WHERE status = 'failed') FROM outbox
"""
