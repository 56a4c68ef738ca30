"""Collected-revenue metrics: summary, sparse daily/weekly, dense day/week/month, drift checks.

This module is the only place that knows which payments count as revenue: rows
whose status is exactly 'COLLECTED' (an allow-list; REFUNDED rows are not netted).
Every metric goes through :func:`collected`, so the views cannot disagree by
construction, and :func:`drift_check` / :func:`reconcile_by_source` verify that on
the data anyway.

Plans are aggregate-first: filters on raw ``status`` / ``occurred_at`` / ``source``
reach the Parquet scan, map-side partial aggregation shrinks the data before the
only shuffle, and the dense views join the per-bucket aggregate to a calendar spine
of at most 367 rows (the range guard bounds it), so nothing large is broadcast.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COLLECTED_STATUSES = ("COLLECTED",)
GRANULARITIES = ("day", "week", "month")
MAX_RANGE_DAYS = 366
DATE_ARG = re.compile(r"^\d{4}-\d{2}-\d{2}$")


class RangeError(ValueError):
    """An invalid metric argument (bad date, empty or too large range, unknown granularity)."""


def is_collected(status: Column) -> Column:
    return status.isin(*COLLECTED_STATUSES)


def collected(payments: DataFrame) -> DataFrame:
    """The payments that count as revenue."""
    return payments.where(is_collected(F.col("status")))


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def week_start(ts: Column) -> Column:
    """Monday on or before the UTC date (a Sunday belongs to the Monday six days earlier)."""
    return F.to_date(F.date_trunc("week", ts))


def month_start(ts: Column) -> Column:
    return F.to_date(F.date_trunc("month", ts))


BUCKETS = {"day": utc_day, "week": week_start, "month": month_start}


def _as_utc(t: dt.datetime) -> dt.datetime:
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def parse_date_arg(value: str) -> dt.datetime:
    """Midnight UTC of a 'yyyy-mm-dd' argument; rejects any other form."""
    if not isinstance(value, str) or not DATE_ARG.match(value):
        raise RangeError("invalid_date_format")
    try:
        return dt.datetime.strptime(value, "%Y-%m-%d").replace(tzinfo=dt.timezone.utc)
    except ValueError as exc:
        raise RangeError("invalid_date_format") from exc


def validate_range(frm: dt.datetime, to: dt.datetime, max_days: int | None = MAX_RANGE_DAYS) -> None:
    """from must be before to, and (for bucketed views) the span under ``max_days`` days."""
    if frm is None or to is None:
        raise RangeError("invalid_date_format")
    frm, to = _as_utc(frm), _as_utc(to)
    if frm >= to:
        raise RangeError("from_must_be_before_to")
    if max_days is not None and (to - frm) / dt.timedelta(days=1) >= max_days:
        raise RangeError(f"date_range_too_large: max {max_days} days")


def validate_granularity(granularity: str) -> None:
    if granularity not in GRANULARITIES:
        raise RangeError(f"invalid_granularity: {granularity}")


def _filtered(payments: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None,
              source: str | None = None, end_inclusive: bool = False) -> DataFrame:
    df = collected(payments)
    if start is not None:
        df = df.where(F.col("occurred_at") >= F.lit(_as_utc(start)))
    if end is not None:
        bound = F.lit(_as_utc(end))
        df = df.where(F.col("occurred_at") <= bound if end_inclusive else F.col("occurred_at") < bound)
    if source is not None:
        df = df.where(F.col("source") == F.lit(source))
    return df


def _totals() -> list[Column]:
    return [
        F.coalesce(F.sum("amount_cents"), F.lit(0).cast("bigint")).alias("total_cents"),
        F.count(F.lit(1)).alias("txn_count"),
    ]


def revenue_summary(payments: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None,
                    source: str | None = None) -> DataFrame:
    """Total collected cents and count; optional closed range [start, end] (dates as midnights) and source."""
    return _filtered(payments, start, end, source, end_inclusive=True).agg(*_totals())


def revenue_between(payments: DataFrame, frm: dt.datetime, to: dt.datetime, source: str | None = None) -> DataFrame:
    """Total collected cents and count over the half-open range [frm, to)."""
    validate_range(frm, to, max_days=None)
    return _filtered(payments, frm, to, source).agg(*_totals())


def revenue_breakdown(payments: DataFrame, granularity: str, start: dt.datetime | None = None,
                      end: dt.datetime | None = None, source: str | None = None) -> DataFrame:
    """Sparse per-bucket totals (only buckets with collected rows), ascending; closed optional range."""
    validate_granularity(granularity)
    name = {"day": "day", "week": "week_start", "month": "month_start"}[granularity]
    return (
        _filtered(payments, start, end, source, end_inclusive=True)
        .groupBy(BUCKETS[granularity](F.col("occurred_at")).alias(name))
        .agg(*_totals())
        .orderBy(name)
    )


def revenue_dense(spark: SparkSession, payments: DataFrame, granularity: str, frm: dt.datetime, to: dt.datetime,
                  source: str | None = None) -> DataFrame:
    """Dense per-bucket totals over [frm, to): one row per bucket of the range, zeros where empty.

    Buckets run from the bucket of ``frm`` through the bucket of ``to`` minus one
    millisecond. Payments are filtered and aggregated per bucket first; the
    aggregate (at most one row per bucket, so bounded by the range guard) is then
    joined to the calendar spine.
    """
    validate_granularity(granularity)
    validate_range(frm, to)
    frm, to = _as_utc(frm), _as_utc(to)
    bucket = BUCKETS[granularity]
    step = {"day": "1 day", "week": "7 days", "month": "1 month"}[granularity]
    last = to - dt.timedelta(milliseconds=1)
    spine = spark.range(1).select(
        F.explode(
            F.sequence(bucket(F.lit(frm)), bucket(F.lit(last)), F.expr(f"INTERVAL {step}"))
        ).alias("bucket_start")
    )
    agg = (
        _filtered(payments, frm, to, source)
        .groupBy(bucket(F.col("occurred_at")).alias("bucket_start"))
        .agg(F.sum("amount_cents").alias("s"), F.count(F.lit(1)).alias("c"))
    )
    return (
        spine.join(F.broadcast(agg), "bucket_start", "left")
        .select(
            "bucket_start",
            F.coalesce("s", F.lit(0).cast("bigint")).alias("total_cents"),
            F.coalesce("c", F.lit(0).cast("bigint")).alias("txn_count"),
        )
        .orderBy("bucket_start")
    )


def dense_totals(dense: DataFrame) -> DataFrame:
    """Totals of a dense breakdown: collected cents, transactions and number of buckets."""
    return dense.agg(
        F.coalesce(F.sum("total_cents"), F.lit(0).cast("bigint")).alias("total_collected_cents"),
        F.coalesce(F.sum("txn_count"), F.lit(0).cast("bigint")).alias("total_txn_count"),
        F.count(F.lit(1)).alias("buckets"),
    )


def _three_views(payments: DataFrame, keys: list[str]) -> DataFrame:
    """One aggregate pass computing the summary, per-day and per-week partial totals.

    GROUPING SETS ((keys), (keys, day), (keys, week)) over collected rows only; the
    result is tiny (one row per key and bucket) and is summed per view afterwards.
    """
    base = collected(payments).select(
        *keys, "amount_cents", utc_day(F.col("occurred_at")).alias("day"),
        week_start(F.col("occurred_at")).alias("week"),
    )
    sets = [[F.col(k) for k in keys], [F.col(k) for k in keys] + [F.col("day")],
            [F.col(k) for k in keys] + [F.col("week")]]
    grouped = base.groupingSets(sets, *keys, "day", "week").agg(
        F.sum("amount_cents").alias("cents"), F.count(F.lit(1)).alias("n"),
        (F.grouping("day") * 2 + F.grouping("week")).alias("gid"),
    )
    zero = F.lit(0).cast("bigint")

    def view(gid: int, col: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("gid") == gid, F.col(col))), zero)

    return grouped, view


def drift_check(payments: DataFrame) -> DataFrame:
    """Summary vs. daily vs. weekly collected totals in one row; raises on drift.

    The row is computed on the cluster; when any total or count differs the query
    fails with 'Critical Metric Drift Detected! Summary: <x>, Breakdown: <y>'.
    """
    grouped, view = _three_views(payments, [])
    row = grouped.agg(
        view(3, "cents").alias("summary_cents"), view(3, "n").alias("summary_count"),
        view(1, "cents").alias("daily_cents"), view(1, "n").alias("daily_count"),
        view(2, "cents").alias("weekly_cents"), view(2, "n").alias("weekly_count"),
    )
    drift = (
        (F.col("summary_cents") != F.col("daily_cents")) | (F.col("summary_cents") != F.col("weekly_cents"))
        | (F.col("summary_count") != F.col("daily_count")) | (F.col("summary_count") != F.col("weekly_count"))
    )
    breakdown = F.when(F.col("summary_cents") != F.col("daily_cents"), F.col("daily_cents")).otherwise(
        F.col("weekly_cents")
    )
    message = F.concat(
        F.lit("Critical Metric Drift Detected! Summary: "), F.col("summary_cents").cast("string"),
        F.lit(", Breakdown: "), breakdown.cast("string"),
    )
    return row.select(
        "summary_cents", "summary_count", "daily_cents", "daily_count", "weekly_cents", "weekly_count",
        F.when(drift, F.raise_error(message).cast("boolean")).otherwise(F.lit(False)).alias("drift"),
    )


def reconcile_by_source(payments: DataFrame) -> DataFrame:
    """Per source: summary, Σ daily and Σ weekly collected cents, count, and a drift flag.

    Every source present in payments gets a row, zeros when it has no collected rows.
    """
    grouped, view = _three_views(payments, ["source"])
    per_source = grouped.groupBy("source").agg(
        view(3, "cents").alias("summary_cents"), view(1, "cents").alias("daily_cents"),
        view(2, "cents").alias("weekly_cents"), view(3, "n").alias("txn_count"),
    )
    sources = payments.select("source").distinct()
    zero = F.lit(0).cast("bigint")
    out = sources.join(per_source, "source", "left").select(
        "source",
        *[F.coalesce(c, zero).alias(c) for c in ("summary_cents", "daily_cents", "weekly_cents", "txn_count")],
    )
    return out.withColumn(
        "drift",
        (F.col("summary_cents") != F.col("daily_cents")) | (F.col("summary_cents") != F.col("weekly_cents")),
    )


class RevenueDriftError(RuntimeError):
    """Two views of collected revenue disagree."""


def check_no_drift(breakdown: DataFrame, payments: DataFrame, value_col: str = "total_cents") -> None:
    """Verify that a breakdown's total equals the summary total over the same payments.

    Both sides are one-row aggregates computed on the cluster; only those two
    numbers reach the driver. Raises :class:`RevenueDriftError` on a difference.
    """
    summary = collected(payments).agg(F.coalesce(F.sum("amount_cents"), F.lit(0).cast("bigint"))).first()[0]
    total = breakdown.agg(F.coalesce(F.sum(value_col), F.lit(0).cast("bigint"))).first()[0]
    if summary != total:
        raise RevenueDriftError(f"Critical Metric Drift Detected! Summary: {summary}, Breakdown: {total}")
