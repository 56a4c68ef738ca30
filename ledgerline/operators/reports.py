"""Run reports: listing, health roll-up, daily summary, classification, audits, nested-list flattening."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ENABLED_SOURCES = ("stripe", "hubspot", "gcal")
FAILED_RECORDS_KEPT = 50


def derived_run_status(records_failed: Column, records_upserted: Column) -> Column:
    """success when nothing failed, partial when something was enqueued anyway, else failed."""
    return F.when(records_failed == 0, "success").when(records_upserted > 0, "partial").otherwise("failed")


def classify_run(records_failed: Column, full_backfill: Column) -> Column:
    """Notification class of a run: failure, recovery (full backfill) or success."""
    return F.when(records_failed > 0, "failure").when(full_backfill, "recovery").otherwise("success")


def list_runs(reports: DataFrame, source: str | None = None, limit: int = 20) -> DataFrame:
    """The ``limit`` newest runs (optionally of one source) with their counters nested in ``counts``."""
    if not 1 <= int(limit) <= 100:
        raise ValueError("limit must be between 1 and 100")
    df = reports if source is None else reports.where(F.col("source") == source)
    return (
        df.orderBy(F.col("started_at").desc(), F.col("run_id").asc())
        .limit(int(limit))
        .select(
            "run_id", "entity", "mode", "status", "started_at", "finished_at",
            F.struct(
                F.col("pages_fetched").alias("pages"), F.col("records_fetched").alias("fetched"),
                F.col("records_upserted").alias("upserted"), F.col("records_deduped").alias("deduped"),
                F.col("records_failed").alias("failed"),
            ).alias("counts"),
        )
    )


def run_by_id(reports: DataFrame, run_id: str | None = None) -> DataFrame:
    """One run with its nested lists as stored and its counters in ``counts``; the newest run when no id is given."""
    if run_id is None:
        found = reports.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1)
    else:
        found = reports.where(F.col("run_id") == run_id)
    counts = F.struct("pages_fetched", "records_fetched", "records_upserted", "records_deduped", "records_failed")
    return found.select(
        "run_id", "source", "entity", "mode", "started_at", "finished_at", "cursor_before", "cursor_after",
        "stale_cursor_detected", "full_backfill_triggered", counts.alias("counts"), "failed_records", "batches",
        "unmapped_statuses_seen", "status",
    )


def sync_health(spark: SparkSession, reports: DataFrame, sources: tuple[str, ...] = ENABLED_SOURCES) -> DataFrame:
    """Per enabled source: the latest run's id and status, ok (not failed), and all_ok over sources."""
    latest = reports.where(F.col("source").isin(*sources)).groupBy("source").agg(
        F.max_by(F.struct("run_id", "status"), F.struct("started_at", "run_id")).alias("l")
    )
    enabled = spark.createDataFrame([(s,) for s in sources], "source string")
    rows = enabled.join(F.broadcast(latest), "source", "left").select(
        "source", F.col("l.run_id").alias("latest_run_id"), F.col("l.status").alias("latest_status"),
        (F.col("l.status").isNull() | (F.col("l.status") != "failed")).alias("ok"),
    )
    return rows.withColumn("all_ok", F.bool_and("ok").over(Window.partitionBy(F.lit(1))))


def recent_runs(reports: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    return reports.where(F.col("started_at") >= F.lit(as_of - dt.timedelta(hours=hours)))


def daily_summary(reports: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row over the runs of the 24 hours before ``as_of``: count, fetched, failed, sorted distinct sources."""
    return recent_runs(reports, as_of).agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("records_fetched"), F.lit(0)).cast("bigint").alias("total_fetched"),
        F.coalesce(F.sum("records_failed"), F.lit(0)).cast("bigint").alias("total_failed"),
        F.array_sort(F.collect_set("source")).alias("sources"),
    )


def failed_records_with_defaults(failed: Column) -> Column:
    """The stored failed-record list with null stage as 'fetch' and null error / preview as ''."""
    return F.transform(
        failed,
        lambda x: F.struct(
            x["external_id"].alias("external_id"),
            F.coalesce(x["stage"], F.lit("fetch")).alias("stage"),
            F.coalesce(x["error"], F.lit("")).alias("error"),
            F.coalesce(x["raw_preview"], F.lit("")).alias("raw_preview"),
        ),
    )


def daily_summary_details(reports: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Detail rows of the daily summary: each recent run, classified, with defaulted failed records."""
    return recent_runs(reports, as_of).select(
        "run_id", "source", "entity", "status", "started_at", "records_fetched", "records_failed",
        classify_run(F.col("records_failed"), F.col("full_backfill_triggered")).alias("classification"),
        failed_records_with_defaults(F.col("failed_records")).alias("failed_records"),
    )


def mark_notified(reports: DataFrame, notified: DataFrame, when: dt.datetime) -> DataFrame:
    """run_reports with notified_at set on the runs that were reported."""
    ids = notified.select("run_id").distinct().withColumn("_hit", F.lit(True))
    return (
        reports.join(ids, "run_id", "left")
        .withColumn("notified_at", F.when(F.col("_hit"), F.lit(when)).otherwise(F.col("notified_at")))
        .drop("_hit")
        .select(*reports.columns)
    )


def run_classification(reports: DataFrame) -> DataFrame:
    return reports.select(
        "run_id", "source", "entity",
        classify_run(F.col("records_failed"), F.col("full_backfill_triggered")).alias("classification"),
    )


def run_status_audit(reports: DataFrame) -> DataFrame:
    """Finished runs whose stored status differs from the status their counters imply."""
    derived = derived_run_status(F.col("records_failed"), F.col("records_upserted"))
    return (
        reports.where(F.col("finished_at").isNotNull())
        .select("run_id", "source", "entity", F.col("status").alias("stored_status"),
                derived.alias("derived_status"), "records_upserted", "records_failed")
        .where(~F.col("stored_status").eqNullSafe(F.col("derived_status")))
    )


def run_batches(reports: DataFrame) -> DataFrame:
    """One row per element of the per-page batch lists, 1-based position, defaults for missing members."""
    return reports.select("run_id", F.posexplode("batches").alias("pos", "b")).select(
        "run_id", (F.col("pos") + 1).alias("position"),
        F.coalesce(F.col("b.batch_id"), F.lit("")).alias("batch_id"),
        F.coalesce(F.col("b.size"), F.lit(0)).alias("size"),
        F.coalesce(F.col("b.status"), F.lit("success")).alias("status"),
        F.col("b.error").alias("error"),
    )


def run_failed_records(reports: DataFrame) -> DataFrame:
    """One row per kept failed record (at most 50 per run) with defaults and the run's failure total."""
    kept = F.slice(failed_records_with_defaults(F.col("failed_records")), 1, FAILED_RECORDS_KEPT)
    return reports.select("run_id", "records_failed", F.posexplode(kept).alias("pos", "f")).select(
        "run_id", (F.col("pos") + 1).alias("position"), "f.external_id", "f.stage", "f.error", "f.raw_preview",
        F.col("records_failed").alias("total"),
    )
