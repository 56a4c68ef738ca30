"""Revenue goldens: allow-list, UTC day / Monday week buckets, dense ranges, range guards, drift checks."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import revenue
from tests.helpers import UTC, payments_df


def d(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


@pytest.fixture
def payments(spark):
    return payments_df(spark, [
        ("stripe", "a", 10000, "COLLECTED", d("2026-06-15T10:00:00")),
        ("stripe", "b", 5000, "COLLECTED", d("2026-06-17T23:59:59")),
        ("hubspot", "c", 20000, "PENDING", d("2026-06-17T12:00:00")),
        ("stripe", "d", 3000, "FAILED", d("2026-06-17T12:00:00")),
        ("stripe", "e", 900, "REFUNDED", d("2026-06-17T12:00:00")),
        ("hubspot", "f", 7000, "COLLECTED", d("2026-06-21T23:00:00")),
        ("hubspot", "g", 1000, "COLLECTED", d("2026-06-22T00:00:00")),
        ("hubspot", "h", 400, "COLLECTED", d("2026-06-18T00:00:00")),
    ])


def test_summary_counts_only_collected(spark, payments):
    assert revenue.revenue_summary(payments).first() == (23400, 5)


def test_daily_and_weekly_buckets(spark, payments):
    daily = {str(r[0]): (r[1], r[2]) for r in revenue.revenue_breakdown(payments, "day").collect()}
    assert daily == {"2026-06-15": (10000, 1), "2026-06-17": (5000, 1), "2026-06-18": (400, 1),
                     "2026-06-21": (7000, 1), "2026-06-22": (1000, 1)}
    weekly = {str(r[0]): (r[1], r[2]) for r in revenue.revenue_breakdown(payments, "week").collect()}
    # Sunday 2026-06-21 belongs to the week starting Monday 2026-06-15.
    assert weekly == {"2026-06-15": (22400, 4), "2026-06-22": (1000, 1)}


def test_closed_range_counts_end_midnight_only(spark, payments):
    out = revenue.revenue_summary(payments, revenue.parse_date_arg("2026-06-15"), revenue.parse_date_arg("2026-06-18"))
    assert out.first() == (15400, 3)
    days = revenue.revenue_breakdown(payments, "day", d("2026-06-15"), d("2026-06-18"))
    assert [str(r[0]) for r in days.collect()] == ["2026-06-15", "2026-06-17", "2026-06-18"]


def test_half_open_between_and_source(spark, payments):
    assert revenue.revenue_between(payments, d("2026-06-15"), d("2026-06-18")).first() == (15000, 2)
    assert revenue.revenue_between(payments, d("2026-06-15"), d("2026-06-30"), "hubspot").first() == (8400, 3)


def test_dense_views_fill_zero_buckets(spark, payments):
    day = revenue.revenue_dense(spark, payments, "day", d("2026-06-14"), d("2026-06-19")).collect()
    assert [(str(r[0]), r[1], r[2]) for r in day] == [
        ("2026-06-14", 0, 0), ("2026-06-15", 10000, 1), ("2026-06-16", 0, 0), ("2026-06-17", 5000, 1),
        ("2026-06-18", 400, 1)]
    week = revenue.revenue_dense(spark, payments, "week", d("2026-06-16"), d("2026-07-01")).collect()
    # Rows before 'from' do not count even inside the first bucket.
    assert [(str(r[0]), r[1]) for r in week] == [("2026-06-15", 12400), ("2026-06-22", 1000), ("2026-06-29", 0)]
    month = revenue.revenue_dense(spark, payments, "month", d("2026-05-01"), d("2026-07-01"), "hubspot").collect()
    assert [(str(r[0]), r[1], r[2]) for r in month] == [("2026-05-01", 0, 0), ("2026-06-01", 8400, 3)]
    totals = revenue.dense_totals(revenue.revenue_dense(spark, payments, "day", d("2026-06-01"), d("2026-07-01")))
    assert totals.first() == (23400, 5, 30)


def test_range_guards(spark, payments):
    with pytest.raises(revenue.RangeError, match="date_range_too_large: max 366 days"):
        revenue.revenue_dense(spark, payments, "day", d("2025-01-01"), d("2026-01-02"))
    revenue.validate_range(d("2025-01-01"), d("2026-01-01"))
    with pytest.raises(revenue.RangeError, match="from_must_be_before_to"):
        revenue.revenue_between(payments, d("2026-01-01"), d("2026-01-01"))
    with pytest.raises(revenue.RangeError, match="invalid_granularity: hour"):
        revenue.revenue_dense(spark, payments, "hour", d("2026-01-01"), d("2026-01-02"))
    with pytest.raises(revenue.RangeError, match="invalid_granularity"):
        revenue.revenue_dense(spark, payments, "day'; DROP TABLE payments; --", d("2026-01-01"), d("2026-01-02"))
    for bad in ("2026-1-05", "2026/01/05", "2026-02-30", "yesterday"):
        with pytest.raises(revenue.RangeError, match="invalid_date_format"):
            revenue.parse_date_arg(bad)


def test_drift_check_and_reconcile(spark, payments):
    row = revenue.drift_check(payments).first()
    assert tuple(row) == (23400, 5, 23400, 5, 23400, 5, False)
    rec = {r["source"]: tuple(r)[1:] for r in revenue.reconcile_by_source(payments).collect()}
    assert rec == {"stripe": (15000, 15000, 15000, 2, False), "hubspot": (8400, 8400, 8400, 3, False)}


def test_check_no_drift_fails_loudly(spark, payments):
    weekly = revenue.revenue_breakdown(payments, "week")
    revenue.check_no_drift(weekly, payments)
    with pytest.raises(revenue.RevenueDriftError, match="Critical Metric Drift Detected! Summary: 23400, Breakdown: 22400"):
        revenue.check_no_drift(weekly.where("week_start < '2026-06-22'"), payments)


def test_only_one_module_defines_the_revenue_allow_list():
    import pathlib

    root = pathlib.Path(revenue.__file__).resolve().parents[1]
    hits = [p for p in root.rglob("*.py") if "COLLECTED_STATUSES" in p.read_text() and p.name != "revenue.py"]
    assert hits == []
