"""The unified tables as keyed shared tables, and the merge of processed outbox rows into them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import upsert
from ledgerline.operators.migrate import upgrade_contacts, upgrade_events
from ledgerline.operators.normalize import normalize_outbox
from ledgerline.plans.common import DEFAULT_AS_OF, tables
from ledgerline.shared_tables import KEYS, KeyedTable, Part, SharedTables, Snapshot, in_layout


CONTACT_VALUES = ["first_name", "last_name", "email", "phone", "raw", "occurred_at"]
EVENT_VALUES = ["title", "description", "start_at", "end_at", "status", "raw", "occurred_at"]


def stored_unified(outbox: DataFrame, kind: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The contacts or events that consumed outbox rows have left behind: per key the accepted row of largest seq."""
    source, entity = ("hubspot", "contacts") if kind == "contact" else ("gcal", "events")
    consumed = outbox.where((F.col("source") == source) & (F.col("entity") == entity) & (F.col("status") == "consumed"))
    rows = unified_rows(normalize_outbox(consumed, as_of), kind)
    columns = [c for c in rows.columns if c not in ("source", "external_id", "consumed_at")]
    return rows.groupBy("source", "external_id").agg(
        F.max_by(F.struct(*columns), "seq").alias("l"), F.min("consumed_at").alias("ingested_at"),
        F.max("consumed_at").alias("updated_at"),
    ).select("source", "external_id", "l.*", "ingested_at", "updated_at")


def unified_rows(normalized: DataFrame, kind: str) -> DataFrame:
    """Accepted rows of a kind ('contact' or 'event') in the layout of its unified table, with their seq."""
    rows = normalized.where((F.col("kind") == kind) & F.col("error").isNull()).withColumns(
        {"raw": F.col("raw_payload"), "status": F.col("event_status")}
    )
    values = CONTACT_VALUES if kind == "contact" else EVENT_VALUES
    return rows.select("seq", "source", "external_id", "idempotency_key", *values, "consumed_at")


def unified_tables(spark: SparkSession, data_dir: str) -> dict[str, KeyedTable]:
    """Payments, contacts and events, which begin with what the data folder holds.

    There are no stored contacts and events in a data folder: they begin with what its consumed
    outbox rows left behind, worked out when somebody first reads them.
    """
    t = tables(spark, data_dir)
    return {
        "payments": KeyedTable("payments", schemas.PAYMENTS, upsert.PAYMENT_VALUE_COLUMNS, lambda: t("payments")),
        "contacts": KeyedTable("contacts", schemas.CONTACTS, tuple(CONTACT_VALUES), lambda: stored_unified(t("outbox"), "contact"),
                               {1: (schemas.CONTACTS_BEFORE_PHONE, upgrade_contacts)}),
        "events": KeyedTable("events", schemas.EVENTS, tuple(EVENT_VALUES), lambda: stored_unified(t("outbox"), "event"),
                             {1: (schemas.EVENTS_BEFORE_STATUS, upgrade_events)}),
    }


def merge_parts(shared: SharedTables, seen: Snapshot, unified: dict[str, KeyedTable], processed: DataFrame) -> dict[str, list[Part]]:
    """Write the accepted rows of ``processed`` as changes to the unified tables: per key the row of largest seq.

    Stored rows are neither read nor rewritten.
    """
    stamp = {"merged_at": F.current_timestamp(), "change_id": F.lit(seen.number + 1)}
    out = {}
    for name, table in unified.items():
        if name == "payments":
            batch = upsert.payment_batch(processed)
        else:
            rows = unified_rows(processed, "contact" if name == "contacts" else "event")
            batch = upsert.latest_by(rows, KEYS, "seq", ["idempotency_key", *table.values])
        out[name] = shared.write_keyed(seen, table, in_layout(batch.withColumns(stamp), table.changes))
    return out


def without_daily(parts: Iterable[Part]) -> list[Part]:
    """The parts of a commit that changes payments without following up their daily totals: the next ingest counts those anew."""
    return [p for p in parts if p.table != "daily_revenue"]


def merge_accepted(spark: SparkSession, data_dir: str, processed: DataFrame, root: str) -> None:
    """Merge the accepted rows of ``processed`` into the unified tables below ``root``, in one commit."""
    shared = SharedTables(spark, root)
    seen = shared.head()
    merged = merge_parts(shared, seen, unified_tables(spark, data_dir), processed)
    shared.commit(seen, without_daily([*seen.parts, *[p for parts in merged.values() for p in parts]]), seen.values)


def upgrade_tables(spark: SparkSession, data_dir: str, root: str) -> dict[str, DataFrame]:
    """Rewrite stored contacts and events that are still in an earlier layout; both tables as they then are.

    Until then readers upgrade old rows as they read them, so old and new rows appear as one table at
    any time. Where nothing is left to upgrade or fold in, nothing is written.
    """
    shared, unified = SharedTables(spark, root), unified_tables(spark, data_dir)
    seen = shared.head()
    after = seen
    for name in ("contacts", "events"):
        if name in seen.values.get("bucketed", ()):
            after = shared.folded(after, unified[name], everything=True)
    if after != seen:
        after = shared.commit(seen, after.parts, after.values)
    return {name: shared.keyed(after, unified[name]) for name in ("contacts", "events")}
