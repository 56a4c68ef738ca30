"""Outbox jobs: normalisation views, drain passes, upserts into the unified tables, inspection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import drain, quality, revenue, upsert
from ledgerline.operators.normalize import normalize_outbox, normalized_kind
from ledgerline.operators.unified import current_outbox, merge_unified, state_changes
from ledgerline.plans.common import DEFAULT_AS_OF, run_store, tables
from ledgerline.plans.unified_tables import CONTACT_VALUES, EVENT_VALUES, merge_accepted, stored_unified, unified_rows
from ledgerline.schemas import DLQ
from ledgerline.store import TableStore

PAYMENT_COLUMNS = ["external_id", "idempotency_key", "amount_cents", "currency", "status", "raw_status", "occurred_at"]
CONTACT_COLUMNS = ["external_id", "idempotency_key", "first_name", "last_name", "email", "phone", "occurred_at"]
EVENT_COLUMNS = ["external_id", "idempotency_key", "title", "description", "start_at", "end_at",
                 "event_status", "occurred_at"]


def _normalized(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                source: str | None = None, entity: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """Normalised outbox rows; a source and entity are filtered before the parse, in the scan. ``columns`` are those wanted."""
    outbox = tables(spark, data_dir)("outbox")
    if source:
        outbox = outbox.where((F.col("source") == source) & (F.col("entity") == entity))
    return normalize_outbox(outbox, as_of, columns)


# ---------------------------------------------------------------- normalisation views


def normalize_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge payloads of the outbox as unified payment rows, or rejected with a reason."""
    return normalized_kind(_normalized(spark, data_dir, source="stripe", entity="payments", columns=PAYMENT_COLUMNS), ("charge",), PAYMENT_COLUMNS)


def normalize_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund payloads as separate unified payment rows with positive amounts, or rejected."""
    return normalized_kind(_normalized(spark, data_dir, source="stripe", entity="payments", columns=PAYMENT_COLUMNS), ("refund",), PAYMENT_COLUMNS)


def normalize_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM deal payloads as unified payment rows, or rejected."""
    return normalized_kind(_normalized(spark, data_dir, source="hubspot", entity="payments", columns=PAYMENT_COLUMNS), ("deal",), PAYMENT_COLUMNS)


def normalize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM contact payloads as unified contact rows, or rejected."""
    return normalized_kind(_normalized(spark, data_dir, source="hubspot", entity="contacts", columns=CONTACT_COLUMNS), ("contact",), CONTACT_COLUMNS)


def normalize_calendar_events(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Calendar event payloads as unified event rows, or rejected."""
    df = normalized_kind(_normalized(spark, data_dir, as_of, "gcal", "events", EVENT_COLUMNS), ("event",), EVENT_COLUMNS)
    return df.withColumnRenamed("event_status", "status").select(
        "seq", "external_id", "idempotency_key", "title", "description", "start_at", "end_at", "status",
        "occurred_at", "error",
    )


def rejected_outbox_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outbox row (any status) whose payload cannot be normalised, with the reason."""
    return drain.rejected_rows(_normalized(spark, data_dir))


def status_mapping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How raw statuses map to unified statuses per source and record kind."""
    return quality.status_mapping_counts(_normalized(spark, data_dir))


def redact_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox payloads with personal data redacted by member name at any nesting."""
    return quality.redact_payloads(tables(spark, data_dir)("outbox"))


def failed_outbox_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-lettered outbox rows per source, entity and error class."""
    return drain.failed_by_error(tables(spark, data_dir)("outbox"))


def outbox_pending_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog: pending outbox rows per source and entity with the oldest waiting row."""
    return drain.pending_backlog(tables(spark, data_dir)("outbox"))


def outbox_claim_batch(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The next n pending outbox rows in insertion order."""
    return drain.claim_batch(tables(spark, data_dir)("outbox"), n)


def latest_outbox_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest outbox row and number of versions per (source, entity, external_id)."""
    return upsert.latest_outbox_per_key(tables(spark, data_dir)("outbox"))


# ---------------------------------------------------------------- one drain pass


def run_drain_pass(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> TableStore:
    """Process every pending outbox row once and write all outputs of the pass.

    Writes, below the run's folder: ``pass`` (pending rows with outcome and
    normalised values), ``unified`` (payments, contacts and events with the accepted rows
    merged in), ``dlq``, ``outbox_changes`` (state-change log) and ``counters``, which are
    counted while the pass is written. Only pending rows are parsed, and neither the stored
    tables nor consumed rows are read; every other output is derived from the written pass.
    """
    store = store or run_store(spark, "drain")
    t = tables(spark, data_dir)
    outbox = t("outbox")
    pending = outbox.where(F.col("status") == "pending")
    counted = Observation()
    outcomes = drain.with_outcome(normalize_outbox(pending, as_of))
    processed = store.write(outcomes.observe(counted, *drain.counter_columns()), "pass")
    now = F.current_timestamp()

    merge_accepted(spark, data_dir, processed, store.path("unified"))
    store.write(drain.dead_letters(processed, now), "dlq", mode="append")
    store.write(state_changes(drain.next_outbox_state(processed, now), 1), "outbox_changes")
    counts = [counted.get.get(name, 0) for name in drain.COUNTERS]
    store.write(spark.createDataFrame([tuple(counts)], ", ".join(f"{n} long" for n in drain.COUNTERS)), "counters")
    return store


def _pending_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    pending = tables(spark, data_dir)("outbox").where(F.col("status") == "pending")
    return drain.with_outcome(normalize_outbox(pending, DEFAULT_AS_OF))


def drain_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain pending outbox rows once; per pending row its outcome (consumed, retry, dlq) and error."""
    return drain.drain_outcomes(run_drain_pass(spark, data_dir).read("pass"))


def outbox_next_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outbox after one drain pass: status, attempts and last error of every row.

    Only the changes are written. The state is the stored outbox with them applied, so
    rows that were appended meanwhile are in it as they are.
    """
    store = run_store(spark, "outbox_next_state")
    changes = store.write(state_changes(drain.next_outbox_state(_pending_outcomes(spark, data_dir)), 1), "outbox_changes")
    return current_outbox(tables(spark, data_dir)("outbox"), changes).select("seq", "status", "attempts", "last_error")


def dlq_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter rows written by one drain pass."""
    store = run_store(spark, "dlq_records")
    store.write(drain.dead_letters(_pending_outcomes(spark, data_dir)), "dlq", mode="append")
    return store.read("dlq", DLQ).drop("created_at")


def drain_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumed, retried and dead-lettered counts of one drain pass."""
    return drain.drain_counters(_pending_outcomes(spark, data_dir))


# ---------------------------------------------------------------- drain until settled


def settle(spark: SparkSession, pending: DataFrame, store: TableStore, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Drain passes over ``pending`` rows until none is left; returns where each row ended.

    What a payload normalises to never changes, so every row is parsed once; later passes
    only count the attempts of rows that failed. Writes, below the store's folder, the
    parsed rows (``parsed``), dead letters (``dlq``) and the log of passes. Attempts grow
    by one per retry, so the loop ends.
    """
    current = store.write(drain.with_outcome(normalize_outbox(pending, as_of)), "parsed")
    initial, pass_no, o = current.select("seq"), 1, F.col("outcome")
    while True:
        store.write(
            current.select("seq", F.lit(pass_no).alias("pass_no"), "outcome",
                           F.when(o == drain.RETRY, F.col("attempts") + 1).otherwise(F.col("attempts"))
                           .alias("attempts_after")),
            "pass_log", mode="append",
        )
        store.write(drain.dead_letters(current), "dlq", mode="append")
        retry = current.where(o == drain.RETRY).withColumn("attempts", F.col("attempts") + 1)
        current = store.write(drain.with_outcome(retry.drop("outcome")), f"retry_{pass_no}")
        if current.isEmpty():
            return drain.settled_from_pass_log(store.read("pass_log"), initial)
        pass_no += 1


def merge_contacts_and_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending contact and calendar records into the stored tables; both tables, with what happened to each row.

    Per key the pending row of largest seq overwrites the stored values. Existing rows
    keep their idempotency_key and ingested_at.
    """
    pending = tables(spark, data_dir)("outbox").where((F.col("status") == "pending") & F.col("entity").isin("contacts", "events"))
    store = run_store(spark, "merge_contacts_and_events")
    parsed, outbox, keys = store.write(normalize_outbox(pending, DEFAULT_AS_OF), "parsed"), tables(spark, data_dir)("outbox"), ["source", "external_id"]
    for name, kind, values in (("contacts", "contact", CONTACT_VALUES), ("events", "event", EVENT_VALUES)):
        batch = store.write(upsert.latest_by(unified_rows(parsed, kind), keys, "seq", ["idempotency_key", *values, "seq"]), f"{name}_batch")
        # Written first: the merge reads it twice, and it takes a parse of all consumed records.
        stored = store.write(stored_unified(outbox, kind), f"{name}_stored")
        store.write(merge_unified(stored, batch, [*values, "seq"]), name)
    out = None
    for name in ("contacts", "events"):
        hit = store.read(f"{name}_batch").select("source", "external_id", F.lit(True).alias("hit"))
        rows = store.read(name).join(hit, ["source", "external_id"], "left").select(
            F.lit(name).alias("entity"), "*",
            F.when(F.col("hit").isNull(), "unchanged").when(F.col("ingested_at") == F.col("updated_at"), "inserted")
            .otherwise("updated").alias("action"),
        ).drop("raw", "idempotency_key", "ingested_at", "updated_at", "hit")
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select("entity", "source", "external_id", "first_name", "last_name", "email", "phone", "title", "description",
                      "start_at", "end_at", "status", "occurred_at", "seq", "action")


def drain_until_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat drain passes until nothing is pending; where each initially pending row ended."""
    outbox = tables(spark, data_dir)("outbox")
    store = run_store(spark, "settle")
    settled = settle(spark, outbox.where(F.col("status") == "pending"), store)
    merge_accepted(spark, data_dir, store.read("parsed"), store.path("unified"))
    return settled


# ---------------------------------------------------------------- upserts


def _pending_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    outbox = tables(spark, data_dir)("outbox")
    return upsert.payment_batch(normalize_outbox(outbox.where(F.col("status") == "pending"), DEFAULT_AS_OF))


def _merged(spark: SparkSession, data_dir: str, job: str, update_columns) -> DataFrame:
    """Write the pending batch (one row per key), then the payments table merged with it."""
    store = run_store(spark, job)
    batch = store.write(_pending_batch(spark, data_dir), "batch")
    merged = upsert.merge_payments(tables(spark, data_dir)("payments"), batch, update_columns=update_columns)
    return store.write(merged, "payments")


def upsert_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge normalised pending outbox payments into payments (last processed wins); the merged table."""
    merged = _merged(spark, data_dir, "upsert_payments", upsert.PAYMENT_VALUE_COLUMNS)
    return merged.select(
        "idempotency_key", "source", "external_id", "amount_cents", "currency", "status", "raw_status",
        "occurred_at", "ingested_at", "action",
    )


def partial_update_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending outbox payments changing only amount, status and raw status of existing rows."""
    merged = _merged(spark, data_dir, "partial_update_payments", upsert.PARTIAL_UPDATE_COLUMNS)
    return merged.select(
        "idempotency_key", "source", "external_id", "amount_cents", "currency", "status", "raw_status",
        "occurred_at", "ingested_at", "action",
    )


def idempotent_replay_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending batch twice; rows after each merge and keys whose values changed (law: 0)."""
    store = run_store(spark, "replay_check")
    batch = store.write(_pending_batch(spark, data_dir), "batch")
    once = store.write(upsert.merge_payments(tables(spark, data_dir)("payments"), batch), "once")
    twice = store.write(upsert.merge_payments(once.drop("action"), batch), "twice")
    return upsert.replay_difference(once, twice)


def rebuild_payments_from_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild unified payments from every payment record of the outbox; published by pointer switch."""
    n = _normalized(spark, data_dir)
    rebuilt = upsert.latest_accepted(
        n, ("charge", "refund", "deal"),
        ["idempotency_key", "amount_cents", "currency", "status", "raw_status", "occurred_at"],
    ).drop("first_seq")
    store = run_store(spark, "rebuild_payments")
    return store.publish(rebuilt, "payments")


def _rebuild_unified(spark, data_dir, kinds, columns, job, event_status=False) -> DataFrame:
    n = _normalized(spark, data_dir)
    if event_status:
        n = n.drop("status").withColumnRenamed("event_status", "status")
    built = upsert.latest_accepted(n, kinds, columns).drop("versions")
    return run_store(spark, job).write(built, "table")


def upsert_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified contacts from the outbox log: latest accepted record per contact, first_seq of its insert."""
    return _rebuild_unified(spark, data_dir, ("contact",),
                            ["idempotency_key", "first_name", "last_name", "email", "phone", "occurred_at"],
                            "contacts")


def upsert_calendar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified calendar events from the outbox log: latest accepted record per event instance."""
    return _rebuild_unified(
        spark, data_dir, ("event",),
        ["idempotency_key", "title", "description", "start_at", "end_at", "status", "occurred_at"],
        "events", event_status=True,
    )


def contacts_sharing_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review list: e-mail addresses held by several unified contacts (contacts are not merged by e-mail)."""
    return quality.contacts_sharing_email(upsert_contacts(spark, data_dir))


def revenue_weekly_after_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: merge pending outbox payments into payments, then weekly collected revenue, drift-checked."""
    merged = _merged(spark, data_dir, "weekly_after_drain", upsert.PAYMENT_VALUE_COLUMNS)
    weekly = revenue.revenue_breakdown(merged, "week")
    revenue.check_no_drift(weekly, merged)
    return weekly


# ---------------------------------------------------------------- expected results as SQL (DuckDB, UTC session)
# NORMALIZED_OUTBOX_SQL restates the normalisation of every outbox row (kind, error,
# unified values) in plain SQL; the statements after it build on it.


def _js_trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _status_case(raw: str, mapping: dict[str, str]) -> str:
    arms = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {_js_trim(raw)} {arms} ELSE 'UNKNOWN' END)"


def _normalized_sql() -> str:
    from ledgerline.functions.status import CHARGE_STATUS_MAP, DEAL_STATUS_MAP, REFUND_STATUS_MAP

    j = "json_extract_string(pj, '{}')".format
    amount_t = _js_trim(j("$.amount"))
    created_t = _js_trim(j("$.created"))
    deal_num = ("regexp_extract(regexp_replace(" + j("$.properties.amount") + ", '^\\s+', ''), "
                "'^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1)")
    return f"""
WITH o AS (
  SELECT *, CASE WHEN json_valid(raw_payload) THEN raw_payload END AS pj,
    CASE
      WHEN entity = 'payments' AND source = 'stripe' THEN 'stripe'
      WHEN entity = 'payments' AND source = 'hubspot' THEN 'deal'
      WHEN entity = 'contacts' AND source = 'hubspot' THEN 'contact'
      WHEN entity = 'events' AND source = 'gcal' THEN 'event'
      WHEN entity IN ('payments', 'contacts', 'events') THEN 'unsupported'
      ELSE 'other' END AS sk
  FROM outbox),
f AS (
  SELECT *,
    CASE WHEN sk = 'stripe' THEN CASE
      WHEN pj IS NULL AND regexp_matches(raw_payload, '"__object"\\s*:\\s*"refund"') THEN 'refund'
      WHEN {j('$.__object')} = 'refund' THEN 'refund' ELSE 'charge' END ELSE sk END
      AS kind,
    {j('$.id')} AS pid,
    upper(COALESCE({j('$.currency')}, '')) AS cur,
    CASE WHEN regexp_full_match({amount_t}, '-?[0-9]+') THEN TRY_CAST({amount_t} AS BIGINT) END AS s_amount,
    CASE WHEN regexp_full_match({created_t}, '-?[0-9]+') THEN to_timestamp(TRY_CAST({created_t} AS BIGINT)) END
      AS s_occurred,
    {j('$.status')} AS s_status_raw,
    {j('$.amount')} AS s_amount_text,
    {j('$.created')} AS s_created_text,
    COALESCE(NULLIF({j('$.properties.closedate')}, ''), {j('$.properties.createdate')}, {j('$.updatedAt')}) AS d_when,
    COALESCE({j('$.properties.createdate')}, {j('$.updatedAt')}) AS c_when,
    {j('$.properties.amount')} AS d_amount_text,
    {deal_num} AS d_num,
    TRY_CAST(COALESCE(NULLIF({j('$.properties.closedate')}, ''), {j('$.properties.createdate')}, {j('$.updatedAt')})
             AS TIMESTAMPTZ) AS d_occurred,
    lower(COALESCE({j('$.properties.dealstage')}, 'unknown')) AS d_raw_status,
    TRY_CAST(COALESCE({j('$.properties.createdate')}, {j('$.updatedAt')}) AS TIMESTAMPTZ) AS c_occurred,
    COALESCE(NULLIF({j('$.start.dateTime')}, ''), NULLIF({j('$.start.date')}, ''), {j('$.created')}) AS e_start_text,
    COALESCE(NULLIF({j('$.end.dateTime')}, ''), NULLIF({j('$.end.date')}, '')) AS e_end_text,
    {j('$.created')} AS e_created_text
  FROM o),
g AS (
  SELECT *,
    CASE WHEN d_amount_text IS NULL THEN 0
         WHEN d_num <> '' THEN CAST(floor(TRY_CAST(d_num AS DOUBLE) * 100 + 0.5) AS BIGINT) END AS d_amount,
    CASE WHEN e_start_text IS NULL THEN TIMESTAMPTZ '2026-07-01 00:00:00+00'
         ELSE TRY_CAST(e_start_text AS TIMESTAMPTZ) END AS e_start,
    TRY_CAST(e_end_text AS TIMESTAMPTZ) AS e_end,
    TRY_CAST(e_created_text AS TIMESTAMPTZ) AS e_created,
    CASE WHEN kind = 'refund' THEN COALESCE(s_status_raw, 'unknown') ELSE s_status_raw END AS s_raw_status
  FROM f),
h AS (
  SELECT *,
    CASE
      WHEN kind IN ('charge', 'refund') THEN CASE
        WHEN pj IS NULL THEN 'invalid_json'
        WHEN cur <> 'USD' THEN 'unsupported_currency: ' || CASE WHEN cur = '' THEN 'EMPTY' ELSE cur END
        WHEN kind = 'charge' AND s_status_raw IS NULL THEN 'missing_status'
        WHEN s_amount IS NULL THEN 'invalid_amount: ' || COALESCE(s_amount_text, 'null')
        WHEN s_occurred IS NULL THEN 'invalid_created: ' || COALESCE(s_created_text, 'null') END
      WHEN kind = 'deal' THEN CASE
        WHEN pj IS NULL THEN 'invalid_json' WHEN d_amount IS NULL THEN 'invalid_amount: ' || COALESCE(d_amount_text, 'null')
        WHEN d_occurred IS NULL THEN 'invalid_date: ' || COALESCE(d_when, 'null') END
      WHEN kind = 'contact' THEN CASE
        WHEN pj IS NULL THEN 'invalid_json' WHEN c_occurred IS NULL THEN 'invalid_date: ' || COALESCE(c_when, 'null') END
      WHEN kind = 'event' THEN CASE
        WHEN pj IS NULL THEN 'invalid_json' WHEN e_start IS NULL THEN 'invalid_start: ' || COALESCE(e_start_text, 'null')
        WHEN e_end_text IS NOT NULL AND e_end IS NULL THEN 'invalid_end: ' || e_end_text
        WHEN e_created_text IS NOT NULL AND e_created IS NULL THEN 'invalid_created: ' || e_created_text END
      WHEN kind = 'unsupported' THEN 'unsupported_source_for_'
        || CASE entity WHEN 'payments' THEN 'payment' WHEN 'contacts' THEN 'contact' ELSE 'event' END
        || '_normalization: ' || source
    END AS error
  FROM g)
SELECT seq, source, entity, external_id AS outbox_external_id, raw_payload, status AS outbox_status, attempts,
  last_error, run_id, created_at, kind, error,
  CASE WHEN ok THEN pid END AS external_id,
  CASE WHEN ok THEN sha256(CASE WHEN kind IN ('charge', 'refund') THEN 'stripe' WHEN kind = 'event' THEN 'gcal'
                                ELSE 'hubspot' END || '|' || pid) END AS idempotency_key,
  CASE WHEN ok AND kind IN ('charge', 'refund') THEN s_amount WHEN ok AND kind = 'deal' THEN d_amount END
    AS amount_cents,
  CASE WHEN ok AND kind IN ('charge', 'refund', 'deal') THEN 'USD' END AS currency,
  CASE WHEN ok AND kind = 'charge' THEN {_status_case('s_raw_status', CHARGE_STATUS_MAP)}
       WHEN ok AND kind = 'refund' THEN {_status_case('s_raw_status', REFUND_STATUS_MAP)}
       WHEN ok AND kind = 'deal' THEN {_status_case('d_raw_status', DEAL_STATUS_MAP)} END AS status,
  CASE WHEN ok AND kind IN ('charge', 'refund') THEN s_raw_status WHEN ok AND kind = 'deal' THEN d_raw_status END
    AS raw_status,
  CASE WHEN NOT ok THEN NULL WHEN kind IN ('charge', 'refund') THEN s_occurred WHEN kind = 'deal' THEN d_occurred
       WHEN kind = 'contact' THEN c_occurred WHEN kind = 'event' THEN COALESCE(e_created, e_start) END AS occurred_at,
  CASE WHEN ok AND kind = 'contact' THEN COALESCE({j('$.properties.firstname')}, '') END AS first_name,
  CASE WHEN ok AND kind = 'contact' THEN COALESCE({j('$.properties.lastname')}, '') END AS last_name,
  CASE WHEN ok AND kind = 'contact' THEN {j('$.properties.email')} END AS email,
  CASE WHEN ok AND kind = 'contact' THEN {j('$.properties.phone')} END AS phone,
  CASE WHEN ok AND kind = 'event' THEN COALESCE({j('$.summary')}, '(no title)') END AS title,
  CASE WHEN ok AND kind = 'event' THEN {j('$.description')} END AS description,
  CASE WHEN ok AND kind = 'event' THEN e_start END AS start_at,
  CASE WHEN ok AND kind = 'event' THEN e_end END AS end_at,
  CASE WHEN ok AND kind = 'event' THEN COALESCE({j('$.status')}, 'confirmed') END AS event_status
FROM (SELECT *, (error IS NULL AND kind <> 'other') AS ok FROM h)
"""


NORMALIZED_OUTBOX_SQL = _normalized_sql()
_N = f"({NORMALIZED_OUTBOX_SQL})"
_PAYMENT_COLS = "seq, external_id, idempotency_key, amount_cents, currency, status, raw_status, occurred_at, error"

NORMALIZE_CHARGES_SQL = f"SELECT {_PAYMENT_COLS} FROM {_N} WHERE kind = 'charge'"
NORMALIZE_REFUNDS_SQL = f"SELECT {_PAYMENT_COLS} FROM {_N} WHERE kind = 'refund'"
NORMALIZE_DEALS_SQL = f"SELECT {_PAYMENT_COLS} FROM {_N} WHERE kind = 'deal'"
NORMALIZE_CONTACTS_SQL = f"""
SELECT seq, external_id, idempotency_key, first_name, last_name, email, phone, occurred_at, error
FROM {_N} WHERE kind = 'contact'
"""
NORMALIZE_CALENDAR_EVENTS_SQL = f"""
SELECT seq, external_id, idempotency_key, title, description, start_at, end_at, event_status AS status, occurred_at,
       error
FROM {_N} WHERE kind = 'event'
"""
REJECTED_OUTBOX_ROWS_SQL = f"""
SELECT seq, source, entity, outbox_external_id AS external_id, error FROM {_N} WHERE error IS NOT NULL
"""
STATUS_MAPPING_COUNTS_SQL = f"""
SELECT source, kind, raw_status, status, COUNT(*) AS rows
FROM {_N} WHERE kind IN ('charge', 'refund', 'deal') AND error IS NULL GROUP BY ALL
"""

_PASS = f"""(SELECT *, CASE WHEN error IS NULL THEN 'consumed' WHEN attempts + 1 >= 5 THEN 'dlq' ELSE 'retry' END
   AS outcome FROM {_N} WHERE outbox_status = 'pending')"""
DRAIN_OUTBOX_SQL = f"SELECT seq, outcome, error FROM {_PASS}"
DRAIN_COUNTERS_SQL = f"""
SELECT COUNT(*) FILTER (WHERE outcome = 'consumed') AS consumed, COUNT(*) FILTER (WHERE outcome = 'retry') AS failed,
       COUNT(*) FILTER (WHERE outcome = 'dlq') AS dlq
FROM {_PASS}
"""
DLQ_RECORDS_SQL = f"""
SELECT seq AS outbox_seq, source, entity, outbox_external_id AS external_id, run_id, raw_payload AS payload,
       attempts + 1 AS retry_count, substr(error, 1, 2000) AS error
FROM {_PASS} WHERE outcome = 'dlq'
"""
OUTBOX_NEXT_STATE_SQL = f"""
SELECT o.seq,
  CASE p.outcome WHEN 'consumed' THEN 'consumed' WHEN 'dlq' THEN 'failed' ELSE o.status END AS status,
  CASE WHEN p.outcome = 'retry' THEN o.attempts + 1 ELSE o.attempts END AS attempts,
  CASE WHEN p.outcome IN ('retry', 'dlq') THEN substr(p.error, 1, 1000) ELSE o.last_error END AS last_error
FROM outbox o LEFT JOIN {_PASS} p ON o.seq = p.seq
"""
DRAIN_UNTIL_SETTLED_SQL = f"""
SELECT seq, CASE WHEN error IS NULL THEN 'consumed' ELSE 'failed' END AS final_status,
       CAST(CASE WHEN error IS NULL THEN attempts ELSE greatest(attempts, 4) END AS INTEGER) AS final_attempts,
       CAST(CASE WHEN error IS NULL THEN 1 ELSE greatest(5 - attempts, 1) END AS INTEGER) AS passes
FROM {_N} WHERE outbox_status = 'pending'
"""

_BATCH = f"""(SELECT * FROM (
   SELECT *, ROW_NUMBER() OVER (PARTITION BY source, external_id ORDER BY seq DESC) AS rn
   FROM {_N} WHERE outbox_status = 'pending' AND kind IN ('charge', 'refund', 'deal') AND error IS NULL) WHERE rn = 1)"""


def _merge_sql(update: tuple[str, ...]) -> str:
    def pick(c: str) -> str:
        if c in update:
            return f"CASE WHEN b.source IS NOT NULL THEN b.{c} ELSE p.{c} END AS {c}"
        return f"CASE WHEN p.source IS NOT NULL THEN p.{c} ELSE b.{c} END AS {c}"

    return f"""
SELECT CASE WHEN p.source IS NOT NULL THEN p.idempotency_key ELSE b.idempotency_key END AS idempotency_key,
  COALESCE(p.source, b.source) AS source, COALESCE(p.external_id, b.external_id) AS external_id,
  {pick('amount_cents')}, {pick('currency')}, {pick('status')}, {pick('raw_status')}, {pick('occurred_at')},
  p.ingested_at AS ingested_at,
  CASE WHEN p.source IS NOT NULL AND b.source IS NOT NULL THEN 'updated'
       WHEN b.source IS NOT NULL THEN 'inserted' ELSE 'unchanged' END AS action
FROM payments p FULL OUTER JOIN {_BATCH} b ON p.source = b.source AND p.external_id = b.external_id
"""


UPSERT_PAYMENTS_SQL = _merge_sql(("amount_cents", "currency", "status", "raw_status", "occurred_at"))
PARTIAL_UPDATE_PAYMENTS_SQL = _merge_sql(("amount_cents", "status", "raw_status"))
REVENUE_WEEKLY_AFTER_DRAIN_SQL = f"""
SELECT CAST(date_trunc('week', occurred_at) AS DATE) AS week_start, CAST(SUM(amount_cents) AS BIGINT) AS total_cents,
       COUNT(*) AS txn_count
FROM ({UPSERT_PAYMENTS_SQL}) WHERE status = 'COLLECTED' GROUP BY 1
"""
IDEMPOTENT_REPLAY_CHECK_SQL = f"""
SELECT COUNT(*) AS rows_once, COUNT(*) AS rows_twice, CAST(0 AS BIGINT) AS changed FROM ({UPSERT_PAYMENTS_SQL})
"""


def _latest_accepted_sql(kinds: str, cols: str, extra: str) -> str:
    return f"""
SELECT source, external_id, {cols}, {extra} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source, external_id ORDER BY seq DESC) AS rn,
         MIN(seq) OVER (PARTITION BY source, external_id) AS first_seq,
         COUNT(*) OVER (PARTITION BY source, external_id) AS versions
  FROM {_N} WHERE kind IN ({kinds}) AND error IS NULL) WHERE rn = 1
"""


REBUILD_PAYMENTS_FROM_OUTBOX_SQL = _latest_accepted_sql(
    "'charge', 'refund', 'deal'", "idempotency_key, amount_cents, currency, status, raw_status, occurred_at", "versions"
)
UPSERT_CONTACTS_SQL = _latest_accepted_sql(
    "'contact'", "idempotency_key, first_name, last_name, email, phone, occurred_at", "first_seq"
)
UPSERT_CALENDAR_EVENTS_SQL = _latest_accepted_sql(
    "'event'", "idempotency_key, title, description, start_at, end_at, event_status AS status, occurred_at",
    "first_seq",
)

CONTACTS_SHARING_EMAIL_SQL = f"""
SELECT lower(trim(email)) AS email_key, COUNT(*) AS contacts, MIN(external_id) AS sample_external_id
FROM ({UPSERT_CONTACTS_SQL}) WHERE email IS NOT NULL AND trim(email) <> ''
GROUP BY 1 HAVING COUNT(*) > 1
"""

FAILED_OUTBOX_BY_ERROR_SQL = """
SELECT source, entity,
  CASE WHEN last_error IS NULL THEN 'unknown'
       WHEN starts_with(last_error, 'unsupported_currency') OR contains(last_error, 'CurrencyRejected')
         THEN 'currency_rejected'
       ELSE split_part(last_error, ':', 1) END AS error_class,
  COUNT(*) AS rows, MAX(created_at) AS newest
FROM outbox WHERE status = 'failed' GROUP BY ALL
"""

OUTBOX_PENDING_COUNT_SQL = """
SELECT source, entity, COUNT(*) AS pending, MIN(created_at) AS oldest_created_at,
       COUNT(*) FILTER (WHERE attempts > 0) AS retried
FROM outbox WHERE status = 'pending' GROUP BY ALL
"""

OUTBOX_CLAIM_BATCH_SQL = """
SELECT seq, source, entity, external_id, raw_payload, attempts, run_id
FROM outbox WHERE status = 'pending' ORDER BY seq LIMIT 50
"""

LATEST_OUTBOX_PER_KEY_SQL = """
SELECT source, entity, external_id, MAX(seq) AS seq, arg_max(run_id, seq) AS run_id, arg_max(status, seq) AS status,
       COUNT(*) AS versions
FROM outbox GROUP BY source, entity, external_id
"""
