"""Collected revenue per UTC day maintained over a stream of payment rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.daily_totals import KEYS, MOVES, moved_revenue
from ledgerline.operators.revenue import collected, revenue_breakdown, utc_day
from ledgerline.plans.common import run_store, tables
from ledgerline.plans.unified_tables import unified_tables
from ledgerline.schemas import RESTATED_REVENUE
from ledgerline.shared_tables import SharedTables, in_layout
from ledgerline.sources.tables import stream_table
from ledgerline.store import TableStore
from ledgerline.streaming.runner import batch_name, run_batches


def stream_daily_revenue(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> TableStore:
    """Running per-day collected totals over the payments stream (complete mode, no watermark).

    The state is one row per day, so it stays small without a watermark, and no
    row is ever dropped for arriving late. Each micro-batch writes the complete
    table to its own folder; the newest folder is the current answer.
    """
    tables(spark, data_dir)
    store = store or run_store(spark, "revenue_daily_stream")
    daily = (
        collected(stream_table(spark, data_dir, "payments"))
        .groupBy(utc_day(F.col("occurred_at")).alias("day"))
        .agg(F.sum("amount_cents").alias("total_cents"), F.count(F.lit(1)).alias("txn_count"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(store.path(batch_name("daily", batch_id)))

    run_batches(daily, store, "daily", handle, output_mode="complete")
    return store


def revenue_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected revenue per UTC day from the payments stream, after the whole table has been read."""
    store = stream_daily_revenue(spark, data_dir)
    results = store.read("daily")
    last = results.agg(F.max("batch_id")).first()[0]
    return results.where(F.col("batch_id") == last).select("day", "total_cents", "txn_count")


def stream_restatements(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                        files_per_batch: int | None = None) -> SharedTables:
    """Merge logged payment changes as they arrive, and keep what they moved between the reported days.

    A micro-batch reads only the buckets that its payments are in. Its changes, the new
    totals and its number become visible in one commit, so a micro-batch that is replayed after a stop
    is known and skipped. A payment is compared with its stored row, not with its last
    state: what is corrected twice counts once.
    """
    store = store or run_store(spark, "revenue_restatements")
    stored, payments = tables(spark, data_dir)("payments"), unified_tables(spark, data_dir)["payments"]
    shared = SharedTables(spark, store.path("tables"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = shared.head()
        if batch_id <= seen.values.get("last_batch", -1):
            return
        changes = shared.write_keyed(seen, payments, in_layout(batch, payments.changes))
        after = replace(seen, parts=(*seen.parts, *changes))
        keys, touched = shared.read(changes, payments.changes).select(*KEYS).distinct(), {p.bucket for p in changes}
        first, before, now = (
            rows.join(keys, KEYS, "left_semi")
            for rows in (stored, shared.keyed(seen, payments, touched), shared.keyed(after, payments, touched))
        )
        undone = moved_revenue(first, before).select("day", *[(-F.col(m)).alias(m) for m in MOVES])
        moved = shared.read(seen.of("restated"), RESTATED_REVENUE).unionByName(moved_revenue(first, now)).unionByName(undone)
        totals = moved.groupBy("day").agg(*[F.sum(m).alias(m) for m in MOVES])
        restated = shared.write("restated", in_layout(totals.coalesce(1), RESTATED_REVENUE))
        kept = [p for p in after.parts if p.table != "restated"]
        shared.commit(seen, (*kept, *restated), {**seen.values, "last_batch": batch_id})

    run_batches(stream_table(spark, data_dir, "payment_changes", files_per_batch), store, "restatements", handle)
    return shared


def restated_days(payments: DataFrame, shared: SharedTables) -> DataFrame:
    """Every reported day before and after the corrections that ``shared`` holds, and what they removed and added."""
    moved = shared.read(shared.head().of("restated"), RESTATED_REVENUE)
    days = revenue_breakdown(payments, "day").toDF("day", "before_cents", "before_count").join(moved, "day", "full_outer").na.fill(0)
    after = {f"after_{x}": F.expr(f"before_{x} - removed_{x} + added_{x}") for x in ("cents", "count")}
    return days.withColumns(after).where("before_count <> 0 OR after_count <> 0").select("day", "before_cents", "before_count", *MOVES, *after)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which reported days the logged payment changes corrected, after all of them were read as a stream."""
    return restated_days(tables(spark, data_dir)("payments"), stream_restatements(spark, data_dir))


REVENUE_RESTATEMENTS_SQL = """
WITH latest AS (
  SELECT source, external_id, status, amount_cents, occurred_at FROM payment_changes
  QUALIFY ROW_NUMBER() OVER (PARTITION BY source, external_id ORDER BY change_id DESC) = 1),
merged AS (
  SELECT source, external_id, status, amount_cents, occurred_at FROM payments p
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.source = p.source AND l.external_id = p.external_id)
  UNION ALL SELECT * FROM latest),
a AS (SELECT source, external_id, CAST(occurred_at AS DATE) AS day, amount_cents AS cents FROM payments WHERE status = 'COLLECTED'),
b AS (SELECT source, external_id, CAST(occurred_at AS DATE) AS day, amount_cents AS cents FROM merged WHERE status = 'COLLECTED'),
rows AS (
  SELECT day, cents, 1 AS before_n, 0 AS after_n, (source, external_id, day, cents) NOT IN (SELECT (source, external_id, day, cents) FROM b) AS moved FROM a
  UNION ALL
  SELECT day, cents, 0, 1, (source, external_id, day, cents) NOT IN (SELECT (source, external_id, day, cents) FROM a) FROM b)
SELECT day, CAST(SUM(cents * before_n) AS BIGINT) AS before_cents, CAST(SUM(before_n) AS BIGINT) AS before_count,
  CAST(COALESCE(SUM(cents * before_n) FILTER (WHERE moved), 0) AS BIGINT) AS removed_cents, CAST(COALESCE(SUM(before_n) FILTER (WHERE moved), 0) AS BIGINT) AS removed_count,
  CAST(COALESCE(SUM(cents * after_n) FILTER (WHERE moved), 0) AS BIGINT) AS added_cents, CAST(COALESCE(SUM(after_n) FILTER (WHERE moved), 0) AS BIGINT) AS added_count,
  CAST(SUM(cents * after_n) AS BIGINT) AS after_cents, CAST(SUM(after_n) AS BIGINT) AS after_count
FROM rows GROUP BY day
"""
