"""Normalisation goldens: charges, refunds, deals, contacts, calendar events, dispatch and status maps."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.status import CHARGE_STATUS_MAP, DEAL_STATUS_MAP, REFUND_STATUS_MAP, map_status
from ledgerline.operators.normalize import normalize_outbox
from tests.helpers import T0, outbox_df, ts

AS_OF = T0


def norm(spark, rows):
    return {r["seq"]: r for r in normalize_outbox(outbox_df(spark, rows), AS_OF).collect()}


def charge(**kw):
    base = {"id": "ch_1", "object": "charge", "amount": 4200, "currency": "usd", "status": "succeeded",
            "created": 1700000000}
    base.update(kw)
    return base


def test_charge_golden(spark):
    r = norm(spark, [{"seq": 1, "payload": charge()}])[1]
    assert r["error"] is None and r["kind"] == "charge"
    assert (r["amount_cents"], r["currency"], r["status"], r["raw_status"]) == (4200, "USD", "COLLECTED", "succeeded")
    assert r["occurred_at"] == ts("2023-11-14T22:13:20Z")
    assert r["idempotency_key"] == hashlib.sha256(b"stripe|ch_1").hexdigest()


@pytest.mark.parametrize("payload,error", [
    (charge(amount="forty-two-dollars"), "invalid_amount: forty-two-dollars"),
    (charge(amount="12.50"), "invalid_amount: 12.50"),
    (charge(amount="4,200"), "invalid_amount: 4,200"),
    (charge(amount=""), "invalid_amount: "),
    (charge(created="invalid-timestamp-string"), "invalid_created: invalid-timestamp-string"),
    (charge(currency="eur"), "unsupported_currency: EUR"),
    (charge(currency=""), "unsupported_currency: EMPTY"),
    (charge(currency=None), "unsupported_currency: EMPTY"),
    (charge(status=None), "missing_status"),
    ('{"id":"ch_1","amount":42', "invalid_json"),
])
def test_charge_rejects(spark, payload, error):
    r = norm(spark, [{"seq": 1, "payload": payload}])[1]
    assert r["error"] == error
    assert r["amount_cents"] is None and r["status"] is None and r["external_id"] is None


def test_charge_text_amounts_and_blanks(spark):
    rows = norm(spark, [
        {"seq": 1, "payload": charge(amount=" 4200", created=" 1700000000\t")},
        {"seq": 2, "payload": charge(amount="-5", status="  succeeded  ")},
        {"seq": 3, "payload": charge(status="Succeeded")},
        {"seq": 4, "payload": charge(status="constructor")},
    ])
    assert rows[1]["amount_cents"] == 4200 and rows[1]["error"] is None
    assert rows[2]["amount_cents"] == -5 and rows[2]["status"] == "COLLECTED"
    assert rows[2]["raw_status"] == "  succeeded  "
    assert rows[3]["status"] == "UNKNOWN" and rows[4]["status"] == "UNKNOWN"


def test_refunds(spark):
    ref = {"id": "re_1", "object": "refund", "amount": 300, "currency": "usd", "created": 1700000000,
           "__object": "refund"}
    rows = norm(spark, [
        {"seq": 1, "payload": {**ref, "status": "succeeded"}},
        {"seq": 2, "payload": {**ref, "status": "failed"}},
        {"seq": 3, "payload": {**ref, "status": None}},
        {"seq": 4, "payload": {**ref, "status": "succeeded", "currency": "gbp"}},
    ])
    assert rows[1]["kind"] == "refund" and rows[1]["status"] == "REFUNDED" and rows[1]["amount_cents"] == 300
    assert rows[2]["status"] == "FAILED"
    assert rows[3]["raw_status"] == "unknown" and rows[3]["status"] == "UNKNOWN" and rows[3]["error"] is None
    assert rows[4]["error"] == "unsupported_currency: GBP"


def deal(amount="500.50", **props):
    p = {"dealname": "d", "amount": amount, "dealstage": "closedwon", "closedate": "2026-06-17T09:00Z",
         "createdate": "2026-01-02T03:04:05.000Z"}
    p.update(props)
    return {"id": "20000000001", "properties": p, "updatedAt": "2026-02-01T00:00:00.000Z", "archived": False}


def test_deal_goldens(spark):
    rows = norm(spark, [
        {"seq": 1, "source": "hubspot", "payload": deal()},
        {"seq": 2, "source": "hubspot", "payload": deal(amount=None, dealstage=None, closedate=None)},
        {"seq": 3, "source": "hubspot", "payload": deal(amount="")},
        {"seq": 4, "source": "hubspot", "payload": deal(amount="n/a")},
        {"seq": 5, "source": "hubspot", "payload": deal(amount="1.005")},
        {"seq": 6, "source": "hubspot", "payload": deal(amount="12abc", dealstage="ClosedWon")},
        {"seq": 7, "source": "hubspot", "payload": deal(amount=" 250.75", closedate="")},
        {"seq": 8, "source": "hubspot", "payload": deal(amount="1e3", dealstage="newstage")},
    ])
    assert (rows[1]["amount_cents"], rows[1]["status"], rows[1]["currency"]) == (50050, "COLLECTED", "USD")
    assert rows[1]["occurred_at"] == ts("2026-06-17T09:00:00Z")
    assert rows[1]["idempotency_key"] == hashlib.sha256(b"hubspot|20000000001").hexdigest()
    assert (rows[2]["amount_cents"], rows[2]["status"], rows[2]["raw_status"]) == (0, "UNKNOWN", "unknown")
    assert rows[2]["occurred_at"] == ts("2026-01-02T03:04:05Z")
    assert rows[3]["error"].startswith("invalid_amount") and rows[4]["error"].startswith("invalid_amount")
    assert rows[5]["amount_cents"] == 100
    assert rows[6]["amount_cents"] == 1200 and rows[6]["raw_status"] == "closedwon" and rows[6]["status"] == "COLLECTED"
    assert rows[7]["amount_cents"] == 25075 and rows[7]["occurred_at"] == ts("2026-01-02T03:04:05Z")
    assert rows[8]["amount_cents"] == 100000 and rows[8]["status"] == "UNKNOWN"


def test_contacts_keep_empty_strings(spark):
    def contact(**p):
        return {"id": "300", "properties": p, "updatedAt": "2026-03-01T00:00:00.000Z"}

    rows = norm(spark, [
        {"seq": 1, "source": "hubspot", "entity": "contacts",
         "payload": contact(firstname=None, lastname=None, email=None, phone=None)},
        {"seq": 2, "source": "hubspot", "entity": "contacts",
         "payload": contact(firstname="", lastname="", email="", phone="", createdate="2025-12-01T00:00:00Z")},
        {"seq": 3, "source": "hubspot", "entity": "contacts", "payload": contact(email=" A@B.example")},
    ])
    assert (rows[1]["first_name"], rows[1]["last_name"], rows[1]["email"], rows[1]["phone"]) == ("", "", None, None)
    assert rows[1]["occurred_at"] == ts("2026-03-01T00:00:00Z")
    assert (rows[2]["email"], rows[2]["phone"]) == ("", "")
    assert rows[2]["occurred_at"] == ts("2025-12-01T00:00:00Z")
    assert rows[3]["email"] == " A@B.example"


def test_calendar_events(spark):
    def event(**kw):
        e = {"id": "ev1", "summary": "standup", "start": {"dateTime": "2026-06-17T09:00:00-07:00"},
             "end": {"dateTime": "2026-06-17T10:00:00Z"}, "status": "confirmed",
             "created": "2026-06-01T00:00:00.000Z"}
        e.update(kw)
        return e

    rows = norm(spark, [
        {"seq": 1, "source": "gcal", "entity": "events", "payload": event()},
        {"seq": 2, "source": "gcal", "entity": "events",
         "payload": event(start={"date": "2026-06-17"}, end={"date": "2026-06-18"})},
        {"seq": 3, "source": "gcal", "entity": "events",
         "payload": event(summary="", end={"dateTime": ""}, status="")},
        {"seq": 4, "source": "gcal", "entity": "events", "payload": event(summary=None, status=None, start=None,
                                                                           created=None, end=None)},
    ])
    assert rows[1]["start_at"] == ts("2026-06-17T16:00:00Z") and rows[1]["title"] == "standup"
    assert rows[1]["occurred_at"] == ts("2026-06-01T00:00:00Z")
    assert rows[2]["start_at"] == ts("2026-06-17T00:00:00Z") and rows[2]["end_at"] == ts("2026-06-18T00:00:00Z")
    assert (rows[3]["title"], rows[3]["end_at"], rows[3]["event_status"]) == ("", None, "")
    assert rows[4]["title"] == "(no title)" and rows[4]["event_status"] == "confirmed"
    assert rows[4]["start_at"] == AS_OF.replace(tzinfo=None) and rows[4]["occurred_at"] == rows[4]["start_at"]


def test_dispatch_by_entity_and_source(spark):
    rows = norm(spark, [
        {"seq": 1, "source": "gcal", "entity": "payments", "payload": {"id": "a"}},
        {"seq": 2, "source": "stripe", "entity": "contacts", "payload": {"id": "a"}},
        {"seq": 3, "source": "hubspot", "entity": "events", "payload": {"id": "a"}},
        {"seq": 4, "source": "stripe", "entity": "invoices", "payload": "not json at all"},
    ])
    assert rows[1]["error"] == "unsupported_source_for_payment_normalization: gcal"
    assert rows[2]["error"] == "unsupported_source_for_contact_normalization: stripe"
    assert rows[3]["error"] == "unsupported_source_for_event_normalization: hubspot"
    assert rows[4]["kind"] == "other" and rows[4]["error"] is None and rows[4]["external_id"] is None


@pytest.mark.parametrize("kind,mapping", [("charge", CHARGE_STATUS_MAP), ("refund", REFUND_STATUS_MAP),
                                          ("deal", DEAL_STATUS_MAP)])
def test_status_maps_are_allow_lists(spark, kind, mapping):
    raws = list(mapping) + ["  " + next(iter(mapping)) + "\t", "SUCCEEDED", "bogus", None]
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    got = [r[0] for r in df.select(map_status(F.col("raw"), kind)).collect()]
    assert got[: len(mapping)] == list(mapping.values())
    assert got[len(mapping)] == next(iter(mapping.values()))
    assert got[len(mapping) + 1:] == ["UNKNOWN"] * 3
