"""Drain passes, retries and dead letters; keyed upserts, last-processed-wins and idempotent replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import drain, upsert
from ledgerline.operators.normalize import normalize_outbox
from ledgerline.plans.outbox_jobs import settle
from ledgerline.plans.common import run_store
from tests.helpers import T0, outbox_df, payments_df


def charge(i, amount=100, currency="usd", status="succeeded"):
    return {"id": f"ch_{i}", "amount": amount, "currency": currency, "status": status, "created": 1780000000}


def test_one_pass_outcomes_next_state_and_dlq(spark):
    ob = outbox_df(spark, [
        {"seq": 1, "payload": charge(1)},
        {"seq": 2, "payload": charge(2, currency="eur"), "attempts": 4},
        {"seq": 3, "payload": charge(3, currency="eur"), "attempts": 1},
        {"seq": 4, "payload": charge(4), "status": "consumed", "attempts": 2, "last_error": "socket hang up"},
        {"seq": 5, "payload": charge(5, currency="eur"), "status": "failed", "attempts": 4},
        {"seq": 6, "entity": "invoices", "payload": "{broken"},
    ])
    processed = drain.with_outcome(normalize_outbox(ob, T0))
    outcomes = {r["seq"]: (r["outcome"], r["error"]) for r in drain.drain_outcomes(processed).collect()}
    assert outcomes == {1: ("consumed", None), 2: ("dlq", "unsupported_currency: EUR"),
                        3: ("retry", "unsupported_currency: EUR"), 6: ("consumed", None)}
    nxt = {r["seq"]: (r["status"], r["attempts"], r["last_error"]) for r in drain.next_outbox_state(processed).collect()}
    assert nxt[1] == ("consumed", 0, None) and nxt[2] == ("failed", 4, "unsupported_currency: EUR")
    assert nxt[3] == ("pending", 2, "unsupported_currency: EUR") and nxt[4] == ("consumed", 2, "socket hang up")
    assert nxt[5] == ("failed", 4, None)
    dlq = drain.dead_letters(processed).collect()
    assert [(r["outbox_seq"], r["retry_count"], r["error"]) for r in dlq] == [(2, 5, "unsupported_currency: EUR")]
    assert tuple(drain.drain_counters(drain.drain_outcomes(processed)).first()) == (2, 1, 1)


def test_settle_retries_until_dead_letter(spark):
    ob = outbox_df(spark, [
        {"seq": 1, "payload": charge(1)},
        {"seq": 2, "payload": charge(2, currency=""), "attempts": 0},
        {"seq": 3, "payload": charge(3, currency=""), "attempts": 3},
    ])
    out = settle(spark, ob, run_store(spark, "test_settle"))
    got = {r["seq"]: tuple(r)[1:] for r in out.collect()}
    assert got == {1: ("consumed", 0, 1), 2: ("failed", 4, 5), 3: ("failed", 4, 2)}


def test_merge_last_processed_wins_and_keeps_ingested_at(spark):
    t_old = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    payments = payments_df(spark, [("stripe", "ch_1", 100, "PENDING", t_old), ("stripe", "ch_9", 900, "COLLECTED", t_old)])
    ob = outbox_df(spark, [
        {"seq": 10, "payload": charge(1, amount=150), "run_id": "r1"},
        {"seq": 11, "payload": charge(1, amount=175), "run_id": "r2"},
        {"seq": 12, "payload": charge(2, amount=200), "run_id": "r2"},
        {"seq": 13, "payload": charge(2, amount=999), "run_id": "r3", "status": "consumed"},
    ])
    batch = upsert.payment_batch(normalize_outbox(ob.where("status = 'pending'"), T0))
    merged = {r["external_id"]: r for r in upsert.merge_payments(payments, batch).collect()}
    assert merged["ch_1"]["amount_cents"] == 175 and merged["ch_1"]["action"] == "updated"
    assert merged["ch_1"]["ingested_at"] == T0.replace(tzinfo=None)
    assert merged["ch_1"]["idempotency_key"] == "k-stripe-ch_1"
    assert merged["ch_2"]["amount_cents"] == 200 and merged["ch_2"]["action"] == "inserted"
    assert merged["ch_9"]["action"] == "unchanged"
    counts = upsert.upsert_counts(upsert.merge_payments(payments, batch)).first()
    assert tuple(counts) == (1, 1)


def test_partial_update_touches_only_amount_and_status(spark):
    t_old = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    payments = payments_df(spark, [("stripe", "ch_1", 100, "PENDING", t_old)])
    ob = outbox_df(spark, [{"seq": 10, "payload": charge(1, amount=150)}])
    batch = upsert.payment_batch(normalize_outbox(ob, T0))
    r = upsert.merge_payments(payments, batch, update_columns=upsert.PARTIAL_UPDATE_COLUMNS).first()
    assert (r["amount_cents"], r["status"], r["raw_status"]) == (150, "COLLECTED", "succeeded")
    assert r["occurred_at"] == t_old.replace(tzinfo=None) and r["raw"] == "{}"


def test_replaying_a_batch_changes_nothing(spark):
    payments = payments_df(spark, [("stripe", "ch_1", 100, "PENDING", T0)])
    ob = outbox_df(spark, [{"seq": 10, "payload": charge(1, amount=150)}, {"seq": 11, "payload": charge(2)}])
    batch = upsert.payment_batch(normalize_outbox(ob, T0))
    store = run_store(spark, "test_replay")
    once = store.write(upsert.merge_payments(payments, batch), "once")
    twice = store.write(upsert.merge_payments(once.drop("action"), batch), "twice")
    assert tuple(upsert.replay_difference(once, twice).first()) == (2, 2, 0)


def test_latest_accepted_skips_rejected_versions(spark):
    ob = outbox_df(spark, [
        {"seq": 1, "payload": charge(1, amount=1)},
        {"seq": 2, "payload": charge(1, amount=2)},
        {"seq": 3, "payload": charge(1, currency="eur")},
    ])
    r = upsert.latest_accepted(normalize_outbox(ob, T0), ("charge",), ["amount_cents"]).first()
    assert (r["amount_cents"], r["first_seq"], r["versions"]) == (2, 1, 2)
    lat = upsert.latest_outbox_per_key(ob.withColumn("external_id", F.lit("ch_1"))).first()
    assert (lat["seq"], lat["versions"]) == (3, 3)


def test_current_outbox_keeps_rows_appended_during_a_drain(spark):
    from ledgerline.operators.unified import current_outbox, state_changes

    ob = outbox_df(spark, [{"seq": 1, "payload": charge(1)}, {"seq": 2, "payload": charge(2, currency="eur")}])
    processed = drain.with_outcome(normalize_outbox(ob, T0))
    changes = state_changes(drain.next_outbox_state(processed), 1).where("seq IN (1, 2)")
    later = outbox_df(spark, [{"seq": 3, "payload": charge(3)}])
    now = {r["seq"]: (r["status"], r["attempts"]) for r in current_outbox(ob.unionByName(later), changes).collect()}
    assert now == {1: ("consumed", 0), 2: ("pending", 1), 3: ("pending", 0)}


def test_merge_unified_keeps_ingested_at(spark):
    from ledgerline.operators.unified import merge_unified

    cols = ["title"]
    cur = spark.createDataFrame([("k1", "gcal", "e1", "old", T0, T0)],
                                "idempotency_key string, source string, external_id string, title string, "
                                "ingested_at timestamp, updated_at timestamp")
    batch = spark.createDataFrame([("gcal", "e1", "k1", "new"), ("gcal", "e2", "k2", "other")],
                                  "source string, external_id string, idempotency_key string, title string")
    got = {r["external_id"]: r for r in merge_unified(cur, batch, cols).collect()}
    assert got["e1"]["title"] == "new" and got["e1"]["ingested_at"] == T0.replace(tzinfo=None)
    assert got["e2"]["title"] == "other" and got["e2"]["ingested_at"] != T0.replace(tzinfo=None)
