"""Explicit schemas of the landed feeds, the staging log and the unified tables.

Raw payload fields are declared STRING on purpose: a STRING field accepts both
JSON numbers and quoted numbers verbatim, and the normalisers parse them later
with ``try_*`` expressions so that one bad value rejects one row, never a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STR_MAP = T.MapType(S, S, True)
DATE_PAIR = _struct(("date_time", S), ("date", S))

CHARGE_FEED = _struct(
    ("run_id", S), ("page", I), ("fetched_at", TS), ("id", S), ("object", S), ("amount", S),
    ("currency", S), ("status", S), ("created", S), ("description", S), ("customer", S),
    ("metadata", STR_MAP),
)
DEAL_FEED = _struct(
    ("run_id", S), ("page", I), ("fetched_at", TS), ("id", S), ("properties", STR_MAP),
    ("updated_at", S), ("archived", B),
)
CONTACT_FEED = _struct(
    ("run_id", S), ("page", I), ("fetched_at", TS), ("id", S), ("properties", STR_MAP), ("updated_at", S),
)
CALENDAR_FEED = _struct(
    ("run_id", S), ("page", I), ("fetched_at", TS), ("id", S), ("summary", S), ("description", S),
    ("event_start", DATE_PAIR), ("event_end", DATE_PAIR), ("status", S), ("created", S), ("updated", S),
    ("organizer", _struct(("email", S))), ("recurring_event_id", S),
)
WEBHOOK_OBJECT = _struct(
    ("id", S), ("object", S), ("amount", S), ("currency", S), ("status", S), ("created", S),
    ("customer", S), ("charge", S),
)
WEBHOOK_FEED = _struct(
    ("event_id", S), ("type", S), ("received_at", TS), ("delivery_attempt", I), ("api_version", S),
    ("data", _struct(("object", WEBHOOK_OBJECT))),
)
OUTBOX = _struct(
    ("seq", L), ("source", S), ("entity", S), ("external_id", S), ("raw_payload", S), ("status", S),
    ("attempts", I), ("last_error", S), ("run_id", S), ("created_at", TS), ("consumed_at", TS),
)
PAYMENTS = _struct(
    ("idempotency_key", S), ("source", S), ("external_id", S), ("amount_cents", L), ("currency", S),
    ("status", S), ("raw_status", S), ("raw", S), ("occurred_at", TS), ("ingested_at", TS), ("updated_at", TS),
)
CONTACTS = _struct(
    ("source", S), ("external_id", S), ("idempotency_key", S), ("email", S), ("phone", S),
    ("first_name", S), ("last_name", S), ("raw", S), ("occurred_at", TS), ("ingested_at", TS), ("updated_at", TS),
)
EVENTS = _struct(
    ("source", S), ("external_id", S), ("idempotency_key", S), ("title", S), ("description", S),
    ("start_at", TS), ("end_at", TS), ("status", S), ("raw", S), ("occurred_at", TS), ("ingested_at", TS),
    ("updated_at", TS),
)
# Earlier layouts: contacts without a phone, events without description, status and occurred_at.
CONTACTS_BEFORE_PHONE = T.StructType([f for f in CONTACTS if f.name != "phone"])
EVENTS_BEFORE_STATUS = _struct(
    ("source", S), ("external_id", S), ("idempotency_key", S), ("title", S), ("starts_at", TS), ("ends_at", TS), ("raw", S),
    ("ingested_at", TS), ("updated_at", TS),
)
FAILED_RECORD = _struct(("external_id", S), ("stage", S), ("error", S), ("raw_preview", S))
BATCH = _struct(("batch_id", S), ("size", I), ("status", S), ("error", S))
RUN_REPORTS = _struct(
    ("run_id", S), ("source", S), ("entity", S), ("mode", S), ("started_at", TS), ("finished_at", TS),
    ("cursor_before", S), ("cursor_after", S), ("stale_cursor_detected", B), ("full_backfill_triggered", B),
    ("full_backfill_reason", S), ("pages_fetched", I), ("records_fetched", I), ("records_upserted", I),
    ("records_deduped", I), ("records_failed", I), ("failed_records", T.ArrayType(FAILED_RECORD, True)),
    ("batches", T.ArrayType(BATCH, True)), ("unmapped_statuses_seen", T.ArrayType(S, True)), ("status", S),
    ("notified_at", TS),
)
SYNC_CURSORS = _struct(
    ("source", S), ("entity", S), ("cursor", S), ("last_full_sync_at", TS), ("last_full_attempt_at", TS),
    ("updated_at", TS),
)
OUTBOX_CHANGES = _struct(
    ("change_id", L), ("seq", L), ("status", S), ("attempts", I), ("last_error", S), ("consumed_at", TS),
    ("changed_at", TS),
)
PAYMENT_CHANGES = _struct(
    ("change_id", L), ("idempotency_key", S), ("source", S), ("external_id", S), ("amount_cents", L),
    ("currency", S), ("status", S), ("raw_status", S), ("raw", S), ("occurred_at", TS), ("merged_at", TS),
)
DLQ = _struct(
    ("outbox_seq", L), ("source", S), ("entity", S), ("external_id", S), ("run_id", S), ("payload", S),
    ("retry_count", I), ("error", S), ("created_at", TS),
)
REJECTS = _struct(
    ("feed", S), ("run_id", S), ("page", I), ("fetched_at", TS), ("raw_preview", S), ("error", S),
)
DEAD_LETTERS = _struct(
    ("dead_letter_id", L), ("source", S), ("entity", S), ("external_id", S), ("run_id", S), ("payload", S),
    ("error", S), ("retry_count", I), ("created_at", TS),
)
DAILY_REVENUE = _struct(("day", T.DateType()), ("total_cents", L), ("txn_count", L))
RESTATED_REVENUE = _struct(
    ("day", T.DateType()), ("removed_cents", L), ("removed_count", L), ("added_cents", L), ("added_count", L),
)
KEY_BITMAPS = _struct(("piece", L), ("bits", T.BinaryType()))

TABLES = {
    "charge_feed": CHARGE_FEED,
    "deal_feed": DEAL_FEED,
    "contact_feed": CONTACT_FEED,
    "calendar_feed": CALENDAR_FEED,
    "webhook_feed": WEBHOOK_FEED,
    "outbox": OUTBOX,
    "outbox_changes": OUTBOX_CHANGES,
    "dead_letters": DEAD_LETTERS,
    "payment_changes": PAYMENT_CHANGES,
    "payments": PAYMENTS,
    "run_reports": RUN_REPORTS,
    "sync_cursors": SYNC_CURSORS,
}

# Narrow payload schemas used with from_json. Every field is STRING (or a map /
# struct of STRING); "_corrupt_record" receives the text of a payload that is not
# valid JSON, which is how invalid payloads are detected in the same single parse.
CORRUPT = "_corrupt_record"
STRIPE_PAYLOAD = _struct(
    ("id", S), ("object", S), ("__object", S), ("amount", S), ("currency", S), ("status", S),
    ("created", S), (CORRUPT, S),
)
CRM_PAYLOAD = _struct(("id", S), ("properties", STR_MAP), ("updatedAt", S), (CORRUPT, S))
PAYLOAD_DATE_PAIR = _struct(("dateTime", S), ("date", S))
CALENDAR_PAYLOAD = _struct(
    ("id", S), ("summary", S), ("description", S), ("start", PAYLOAD_DATE_PAIR), ("end", PAYLOAD_DATE_PAIR),
    ("status", S), ("created", S), (CORRUPT, S),
)
