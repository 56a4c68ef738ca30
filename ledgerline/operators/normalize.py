"""Normalisation of raw outbox payloads into unified payment, contact and event rows.

One narrow projection over the outbox: each row is classified by (entity, source),
its payload is parsed once with the schema of its kind (the other kinds' parsers
are gated off by CASE), and every unified column is a native expression. Rows that
cannot be normalised carry an ``error`` text instead of raising, so one poison
record never fails a job. No shuffle, no Python.

Kinds: 'charge' and 'refund' (payments from the payment processor; refunds are
tagged ``"__object":"refund"``), 'deal' (CRM deals standing in for payments),
'contact', 'event', 'unsupported' (a known entity from a source that cannot
produce it) and 'other' (an entity the jobs do not handle: consumed, nothing written).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.status import map_status
from ledgerline.functions.text import (
    decimal_text_to_cents,
    epoch_seconds_to_ts,
    integer_text,
    iso_instant,
    record_key,
)
from ledgerline.schemas import CALENDAR_PAYLOAD, CORRUPT, CRM_PAYLOAD, STRIPE_PAYLOAD

JSON_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
REFUND_TAG = r'"__object"\s*:\s*"refund"'

PAYMENT_KINDS = ("charge", "refund", "deal")

# Unified columns produced for every outbox row (NULL where they do not apply or the row is rejected).
UNIFIED_COLUMNS = (
    "external_id", "idempotency_key", "amount_cents", "currency", "status", "raw_status", "occurred_at",
    "first_name", "last_name", "email", "phone", "title", "description", "start_at", "end_at", "event_status",
)


def _source_kind(entity: Column, source: Column) -> Column:
    return (
        F.when((entity == "payments") & (source == "stripe"), "stripe")
        .when((entity == "payments") & (source == "hubspot"), "deal")
        .when(entity == "payments", "unsupported")
        .when((entity == "contacts") & (source == "hubspot"), "contact")
        .when(entity == "contacts", "unsupported")
        .when((entity == "events") & (source == "gcal"), "event")
        .when(entity == "events", "unsupported")
        .otherwise("other")
    )


def _unsupported_error(entity: Column, source: Column) -> Column:
    noun = F.when(entity == "payments", "payment").when(entity == "contacts", "contact").otherwise("event")
    return F.concat(F.lit("unsupported_source_for_"), noun, F.lit("_normalization: "), source)


def _parse(raw: Column, schema: T.StructType) -> Column:
    """The payload as a struct; NULL or flagged as corrupt unless it is exactly one JSON object.

    Read as the only element of an array, text before or after the object is an error too.
    """
    one = F.from_json(F.concat(F.lit("["), raw, F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)
    return F.when(F.size(one) == 1, one[0])


def _is_bad(parsed: Column) -> Column:
    return parsed.isNull() | parsed[CORRUPT].isNotNull()


def _show(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def normalize_outbox(outbox: DataFrame, as_of: dt.datetime, columns: Collection[str] | None = None) -> DataFrame:
    """Normalise every outbox row.

    Returns the outbox columns (``external_id`` renamed ``outbox_external_id`` and
    ``status`` renamed ``outbox_status``), ``kind``, ``error`` and the unified
    columns of :data:`UNIFIED_COLUMNS`. ``as_of`` is the instant used as the start
    of a calendar event that has neither a start nor a creation time. With ``columns`` only
    these, seq, kind and error are worked out.
    """
    raw = F.col("raw_payload")
    base = outbox.withColumnsRenamed({"external_id": "outbox_external_id", "status": "outbox_status"}).withColumn(
        "source_kind", _source_kind(F.col("entity"), F.col("source"))
    )
    sk = F.col("source_kind")
    parsed = base.withColumns(
        {
            "js": F.when(sk == "stripe", _parse(raw, STRIPE_PAYLOAD)),
            "jc": F.when(sk.isin("deal", "contact"), _parse(raw, CRM_PAYLOAD)),
            "je": F.when(sk == "event", _parse(raw, CALENDAR_PAYLOAD)),
        }
    )
    js, jc, je = F.col("js"), F.col("jc"), F.col("je")
    # A payload that cannot be read is told by its text.
    tagged = F.when(_is_bad(js), raw.rlike(REFUND_TAG)).otherwise(F.coalesce(js["__object"] == "refund", F.lit(False)))
    kind = F.when(sk != "stripe", sk).when(tagged, "refund").otherwise("charge")
    parsed = parsed.withColumn("kind", kind)
    k = F.col("kind")

    # Stage 1: the values every kind derives from its payload, each computed once.
    p = jc["properties"]

    def prop(name: str) -> Column:
        return F.try_element_at(p, F.lit(name))

    start_text = F.coalesce(F.nullif(je["start"]["dateTime"], F.lit("")), F.nullif(je["start"]["date"], F.lit("")),
                            je["created"])
    d_amount_text = prop("amount")
    values = parsed.withColumns({
        "cur": F.upper(F.coalesce(js["currency"], F.lit(""))),
        "s_amount": integer_text(js["amount"]),
        "s_occurred": epoch_seconds_to_ts(integer_text(js["created"])),
        "s_raw_status": F.when(k == "refund", F.coalesce(js["status"], F.lit("unknown"))).otherwise(js["status"]),
        "d_amount_text": d_amount_text,
        "d_amount": F.when(d_amount_text.isNull(), F.lit(0).cast("bigint")).otherwise(
            decimal_text_to_cents(d_amount_text)),
        "d_when": F.coalesce(F.nullif(prop("closedate"), F.lit("")), prop("createdate"), jc["updatedAt"]),
        "d_raw_status": F.lower(F.coalesce(prop("dealstage"), F.lit("unknown"))),
        "c_when": F.coalesce(prop("createdate"), jc["updatedAt"]),
        "start_text": start_text,
        "e_start": F.when(start_text.isNull(), F.lit(as_of).cast("timestamp")).otherwise(iso_instant(start_text)),
        "end_text": F.coalesce(F.nullif(je["end"]["dateTime"], F.lit("")), F.nullif(je["end"]["date"], F.lit(""))),
        "e_created": iso_instant(je["created"]),
    }).withColumns({
        "d_occurred": iso_instant(F.col("d_when")),
        "c_occurred": iso_instant(F.col("c_when")),
        "e_end": iso_instant(F.col("end_text")),
    })
    cur, s_amount, s_occurred = F.col("cur"), F.col("s_amount"), F.col("s_occurred")
    s_raw_status, d_amount, d_occurred = F.col("s_raw_status"), F.col("d_amount"), F.col("d_occurred")
    d_raw_status, c_occurred = F.col("d_raw_status"), F.col("c_occurred")
    e_start, e_end, e_created = F.col("e_start"), F.col("e_end"), F.col("e_created")

    # Stage 2: the first failing check of the row's kind.
    s_error = (
        F.when(_is_bad(js), F.lit("invalid_json"))
        .when(cur != "USD", F.concat(F.lit("unsupported_currency: "), F.when(cur == "", "EMPTY").otherwise(cur)))
        .when((k == "charge") & js["status"].isNull(), F.lit("missing_status"))
        .when(s_amount.isNull(), F.concat(F.lit("invalid_amount: "), _show(js["amount"])))
        .when(s_occurred.isNull(), F.concat(F.lit("invalid_created: "), _show(js["created"])))
    )
    d_error = (
        F.when(_is_bad(jc), F.lit("invalid_json"))
        .when(d_amount.isNull(), F.concat(F.lit("invalid_amount: "), _show(F.col("d_amount_text"))))
        .when(d_occurred.isNull(), F.concat(F.lit("invalid_date: "), _show(F.col("d_when"))))
    )
    c_error = F.when(_is_bad(jc), F.lit("invalid_json")).when(
        c_occurred.isNull(), F.concat(F.lit("invalid_date: "), _show(F.col("c_when")))
    )
    e_error = (
        F.when(_is_bad(je), F.lit("invalid_json"))
        .when(e_start.isNull(), F.concat(F.lit("invalid_start: "), _show(F.col("start_text"))))
        .when(F.col("end_text").isNotNull() & e_end.isNull(), F.concat(F.lit("invalid_end: "), F.col("end_text")))
        .when(je["created"].isNotNull() & e_created.isNull(), F.concat(F.lit("invalid_created: "), je["created"]))
    )
    error = (
        F.when(k.isin("charge", "refund"), s_error)
        .when(k == "deal", d_error)
        .when(k == "contact", c_error)
        .when(k == "event", e_error)
        .when(k == "unsupported", _unsupported_error(F.col("entity"), F.col("source")))
    )
    stripe_k = k.isin("charge", "refund")
    crm_k = k.isin("deal", "contact")
    payload_id = F.when(stripe_k, js["id"]).when(crm_k, jc["id"]).when(k == "event", je["id"])
    key_source = F.when(stripe_k, "stripe").when(crm_k, "hubspot").when(k == "event", "gcal")

    out = values.withColumn("error", error)
    ok = F.col("error").isNull() & ~k.isin("other")

    def accepted(c: Column) -> Column:
        return F.when(ok, c)

    # Stage 3: the unified columns of accepted rows. They leave through a generator, which
    # filters do not pass: a filter on them would otherwise repeat the whole parse.
    made = out.select(
        "seq", "source", "entity", "outbox_external_id", "raw_payload", "outbox_status", "attempts",
        "last_error", "run_id", "created_at", "consumed_at", "kind", "error",
        accepted(payload_id).alias("external_id"),
        accepted(record_key(key_source, payload_id)).alias("idempotency_key"),
        accepted(F.when(stripe_k, s_amount).when(k == "deal", d_amount)).alias("amount_cents"),
        accepted(F.when(stripe_k | (k == "deal"), F.lit("USD"))).alias("currency"),
        accepted(
            F.when(k == "refund", map_status(s_raw_status, "refund"))
            .when(k == "charge", map_status(s_raw_status, "charge"))
            .when(k == "deal", map_status(d_raw_status, "deal"))
        ).alias("status"),
        accepted(F.when(stripe_k, s_raw_status).when(k == "deal", d_raw_status)).alias("raw_status"),
        accepted(
            F.when(stripe_k, s_occurred).when(k == "deal", d_occurred).when(k == "contact", c_occurred)
            .when(k == "event", F.coalesce(e_created, e_start))
        ).alias("occurred_at"),
        accepted(F.when(k == "contact", F.coalesce(prop("firstname"), F.lit("")))).alias("first_name"),
        accepted(F.when(k == "contact", F.coalesce(prop("lastname"), F.lit("")))).alias("last_name"),
        accepted(F.when(k == "contact", prop("email"))).alias("email"),
        accepted(F.when(k == "contact", prop("phone"))).alias("phone"),
        accepted(F.when(k == "event", F.coalesce(je["summary"], F.lit("(no title)")))).alias("title"),
        accepted(F.when(k == "event", je["description"])).alias("description"),
        accepted(F.when(k == "event", e_start)).alias("start_at"),
        accepted(F.when(k == "event", e_end)).alias("end_at"),
        accepted(F.when(k == "event", F.coalesce(je["status"], F.lit("confirmed")))).alias("event_status"),
    )
    wanted = made.columns if columns is None else [c for c in made.columns if c in {"seq", "kind", "error", *columns}]
    return made.select(F.inline(F.array(F.struct(*wanted))))


def payment_rows(normalized: DataFrame) -> DataFrame:
    """Accepted payment rows (charges, refunds, deals) in unified payment layout, with their outbox seq."""
    return normalized.where(F.col("kind").isin(*PAYMENT_KINDS) & F.col("error").isNull()).select(
        "seq", "kind", "idempotency_key", "source", "external_id", "amount_cents", "currency", "status",
        "raw_status", F.col("raw_payload").alias("raw"), "occurred_at",
    )


def normalized_kind(normalized: DataFrame, kinds: tuple[str, ...], columns: list[str]) -> DataFrame:
    """Rows of some kinds with the given unified columns and the error (columns NULL when rejected)."""
    return normalized.where(F.col("kind").isin(*kinds)).select("seq", *columns, "error")
