"""Small hand-built inputs for unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from ledgerline.schemas import OUTBOX, PAYMENTS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 6, 1, tzinfo=UTC)


def outbox_df(spark: SparkSession, rows: list[dict]):
    """Outbox rows from dicts with keys seq, source, entity, payload (dict or raw text), and optional fields."""
    out = []
    for r in rows:
        payload = r["payload"] if isinstance(r["payload"], str) else json.dumps(r["payload"])
        out.append((
            r["seq"], r.get("source", "stripe"), r.get("entity", "payments"), r.get("external_id", f"x{r['seq']}"),
            payload, r.get("status", "pending"), r.get("attempts", 0), r.get("last_error"), r.get("run_id", "run-1"),
            r.get("created_at", T0), None,
        ))
    return spark.createDataFrame(out, OUTBOX)


def payments_df(spark: SparkSession, rows: list[tuple]):
    """Payments from (source, external_id, amount_cents, status, occurred_at) tuples."""
    out = [(f"k-{s}-{e}", s, e, a, "USD", st, st.lower(), "{}", t, T0, T0) for s, e, a, st, t in rows]
    return spark.createDataFrame(out, PAYMENTS)


def ts(s: str) -> dt.datetime:
    """Naive UTC datetime of an ISO text (Spark returns naive datetimes in the UTC test session)."""
    return dt.datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(UTC).replace(tzinfo=None)
