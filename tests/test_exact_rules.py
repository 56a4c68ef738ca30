"""Rules with hand-written expected rows: strict payloads, late deliveries, seq, redaction, merges. All values are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import iso_instant
from ledgerline.operators import quality, sync, webhooks
from ledgerline.operators.normalize import normalize_outbox
from ledgerline.operators.quality import redact_json_text
from ledgerline.operators.unified import current_outbox, state_changes
from ledgerline.plans import outbox_jobs, recovery_jobs, revenue_jobs, run_jobs, sync_jobs, webhook_jobs
from ledgerline.plans.common import run_store
from ledgerline.schemas import OUTBOX, OUTBOX_CHANGES, PAYMENT_CHANGES, TABLES, WEBHOOK_FEED
from ledgerline.shared_tables import SharedTables
from ledgerline.streaming import event_dedup, feeds, webhook_stream
from tests.helpers import T0, outbox_df, payments_df

CHARGE = '{"id":"ch_1","amount":5,"currency":"usd","status":"paid","created":1700000000}'


def data_dir(**frames) -> str:
    folder = tempfile.mkdtemp(prefix="ledgerline-rows-")
    for name, frame in frames.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("payload", [
    CHARGE + " x", CHARGE + CHARGE, CHARGE + "," + CHARGE, CHARGE.replace('"', "'"), CHARGE.replace("5", "NaN"), "[]", "null", "", CHARGE[:-1],
])
def test_only_one_json_object_is_a_payload(spark, payload):
    row = normalize_outbox(outbox_df(spark, [{"seq": 1, "payload": payload}]), T0).first()
    assert (row["kind"], row["error"]) == ("charge", "invalid_json")


def test_a_cut_off_refund_is_a_refund(spark):
    row = normalize_outbox(outbox_df(spark, [{"seq": 1, "payload": '{"__object": "refund", "id": "re_1", "am'}]), T0).first()
    assert (row["kind"], row["error"]) == ("refund", "invalid_json")


def test_times_need_a_full_date(spark):
    texts = ["12:30", "123456", "2026", "2026-06", "2026-06-17", "2026-06-17T09:00Z", "2026-06-17T09:00:01.5+02:00", "today"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select("t", iso_instant(F.col("t")).isNotNull().alias("ok"))
    assert [r.t for r in frame.collect() if r.ok] == texts[4:7]


def test_filters_do_not_repeat_the_parse(spark, small_dir):
    plan = outbox_jobs.rejected_outbox_rows(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]


def delivery(event: str, hour: float, attempt: int = 1, kind: str = "charge.succeeded"):
    return (event, kind, T0 + dt.timedelta(hours=hour), attempt, "v1", ((f"ch_{event}", "charge", "5", "usd", "paid", "1700000000", None, None),))


def test_ttl_rule_does_not_depend_on_arrival(spark):
    rows = [delivery("a", 0), delivery("a", 23), delivery("a", 25), delivery("a", 26), delivery("a", 49), delivery("b", 100), delivery("a", 0)]
    due = {("a", 0.0), ("a", 25.0), ("a", 49.0), ("b", 100.0)}
    for order in itertools.islice(itertools.permutations(rows), 0, 5040, 1700):
        folder, store = tempfile.mkdtemp(prefix="ledgerline-ttl-"), run_store(spark, "test_ttl")
        os.makedirs(f"{folder}/webhook_feed.parquet")
        for part in (order[:2], order[2:]):
            spark.createDataFrame(part, WEBHOOK_FEED).coalesce(1).write.mode("append").parquet(f"{folder}/webhook_feed.parquet")
            webhook_stream.stream_ttl_dedup(spark, folder, store)
        got = event_dedup.counting_deliveries(store.read("decisions")).collect()
        start = T0.replace(tzinfo=None)
        assert sorted((r.event_id, (r.received_at - start).total_seconds() / 3600) for r in got) == sorted(due)


@pytest.mark.parametrize("seed", range(40))
def test_decisions_made_again_equal_those_made_in_order(seed):
    """Deliveries of one event id in any order and split, against the rule applied from the start."""
    draw, hour = random.Random(seed), event_dedup.HOUR
    times = [draw.randrange(draw.choice((30, 400)) * hour) for _ in range(draw.randrange(1, 60))]
    known, counting = [], []
    while times:
        new, times = times[: (n := draw.randrange(1, 9))], times[n:]
        known = sorted({*known, *new})
        counting = event_dedup.decide_again(counting, min(new), max(new), lambda at: next((t for t in known if t >= at), None))
        due = []
        for t in known:
            if not due or t - due[-1] >= event_dedup.TTL:
                due.append(t)
        assert counting == due


def test_an_event_id_with_most_of_the_deliveries(spark):
    minutes = range(0, 60 * 24 * 9, 7)
    folder = data_dir(webhook_feed=spark.createDataFrame([delivery("a", m / 60) for m in minutes] + [delivery("b", 0)], WEBHOOK_FEED))
    due, last = [], None
    for m in minutes:
        if last is None or m - last >= 24 * 60:
            due.append(m)
            last = m
    start, found = T0.replace(tzinfo=None), webhook_stream.webhook_ttl_dedup(spark, folder).collect()
    assert sorted(round((x.received_at - start).total_seconds() / 60) for x in found if x.event_id == "a") == due
    assert len(found) == len(due) + 1


def test_stream_starts_again_after_its_first_write_was_cut_off(spark, small_dir):
    store = run_store(spark, "test_cut_off")
    os.makedirs(store.path("outbox/batch_id=0/_temporary").removeprefix("file:"))
    feeds.stream_feed_sync(spark, small_dir, "deal_feed", store)
    assert store.read("outbox").count() == feeds.sync_deals(spark, small_dir).count()


def test_seq_grows_by_one_per_row(spark, small_dir):
    largest = spark.read.parquet(f"{small_dir}/outbox.parquet").agg(F.max("seq")).first()[0]
    feed = [feeds.stream_feed_sync(spark, small_dir, name) for name in ("deal_feed", "calendar_feed")]
    for store in (*feed, webhook_stream.stream_webhook_ingest(spark, small_dir)):
        seqs = sorted(r.seq for r in store.read("outbox").select("seq").collect())
        assert seqs == list(range(largest + 1, largest + 1 + len(seqs)))


def test_redaction_changes_nothing_else():
    deep = "[" * 5000 + "1" + "]" * 5000
    for text in ('{"a": "\\ud83d", "n": 1e400, "d": 0.12345678901234567890123}', deep, '{"a":' + "9" * 6000 + "}", " [1 , {}] "):
        assert redact_json_text(text) == text
    hidden = '{"em\\u0061il": {"x": [1, {"zip": 2}]}, "b": [ {"zip": 7} ], "zip":null}'
    assert json.loads(redact_json_text(hidden)) == {"email": "[REDACTED]", "b": [{"zip": "[REDACTED]"}], "zip": "[REDACTED]"}
    for bad in ("{", '{"a":1,}', "[1 2]", '{"a" 1}', "01", "", "{}}", "[1,]", "{1:2}", '"\t"', "nul"):
        assert redact_json_text(bad) is None, bad


def test_one_broken_created_does_not_move_the_cursor(spark):
    charges = spark.createDataFrame([("99999999999999",), ("1700000000",), ("x",)], "created string")
    row = sync.next_cursor(sync.charges_since(charges, None), None).first()
    assert (row["max_created"], row["next_cursor"]) == (1700000000, "2023-11-14T22:13:21.000Z")


def test_failed_feed_leaves_a_report(spark, small_dir):
    names = ("outbox", "sync_cursors", "deal_feed", "contact_feed", "calendar_feed")
    folder = data_dir(**{n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in names})
    rows = sync_jobs.sync_all_feeds(spark, folder).collect()
    assert [(r.records_failed, r.status) for r in rows if r.source == "stripe"] == [(1, "failed")]
    assert {r.source for r in rows} == {"stripe", "hubspot", "gcal"}


def test_rows_appended_during_a_drain_stay(spark):
    before = outbox_df(spark, [{"seq": 1, "payload": CHARGE}])
    changes = state_changes(before.withColumn("status", F.lit("consumed")), 1)
    after = current_outbox(before.union(outbox_df(spark, [{"seq": 2, "payload": CHARGE}])), changes)
    assert sorted((r.seq, r.status, r.changes) for r in after.collect()) == [(1, "consumed", 1), (2, "pending", 0)]


def person(name: str) -> dict:
    return {"id": "7", "properties": {"firstname": name, "createdate": "2026-01-01"}, "updatedAt": "2026-01-02"}


def test_pending_contact_overwrites_the_stored_one(spark):
    rows = [
        {"seq": 5, "source": "hubspot", "entity": "contacts", "external_id": "7", "payload": person("Old"), "status": "consumed"},
        {"seq": 3, "source": "hubspot", "entity": "contacts", "external_id": "7", "payload": person("New")},
        {"seq": 4, "source": "hubspot", "entity": "contacts", "external_id": "8", "payload": "{"},
        {"seq": 6, "source": "gcal", "entity": "events", "external_id": "e", "payload": {"id": "e", "created": "2026-01-01"}},
    ]
    got = outbox_jobs.merge_contacts_and_events(spark, data_dir(outbox=outbox_df(spark, rows))).collect()
    assert sorted((r.entity, r.external_id, r.first_name, r.seq, r.action) for r in got) == [
        ("contacts", "7", "New", 3, "updated"), ("events", "e", None, 6, "inserted"),
    ]


def test_dead_letters_recover_or_fail_again(spark):
    rows = [
        {"seq": 1, "payload": CHARGE, "status": "failed", "attempts": 4, "last_error": "outage"},
        {"seq": 2, "payload": "{", "status": "pending", "attempts": 0},
        {"seq": 3, "payload": CHARGE, "status": "pending"},
    ]
    change = [(1, 2, "failed", 4, "poison", None, T0)]
    folder = data_dir(outbox=outbox_df(spark, rows), outbox_changes=spark.createDataFrame(change, OUTBOX_CHANGES), payments=payments_df(spark, []))
    got = recovery_jobs.replay_dead_letters(spark, folder).collect()
    assert sorted((r.seq, r.previous_error, r.outcome, r.error) for r in got) == [(1, "outage", "recovered", None), (2, "poison", "failed", "invalid_json")]


def test_compaction_folds_changes_in_their_order(spark):
    day = lambda n: T0 + dt.timedelta(days=n)
    change = lambda n, key, cents: (n, f"k{n}", "stripe", key, cents, "USD", "COLLECTED", "paid", "{}", T0, day(n))
    changes = spark.createDataFrame([change(2, "a", 2), change(1, "a", 1), change(4, "new", 4), change(3, "new", 3), change(3, "new", 3)], PAYMENT_CHANGES)
    stored = payments_df(spark, [("stripe", "a", 9, "COLLECTED", T0), ("stripe", "b", 8, "PENDING", T0)])
    folder, state = data_dir(payments=stored, payment_changes=changes), tempfile.mkdtemp(prefix="ledgerline-state-")
    once = recovery_jobs.payments_compaction(spark, folder, state)
    rows = {r.external_id: (r.idempotency_key, r.amount_cents, r.ingested_at.day, r.updated_at.day) for r in once.collect()}
    assert rows == {"a": ("k-stripe-a", 2, 1, 3), "b": ("k-stripe-b", 8, 1, 1), "new": ("k3", 4, 4, 5)}
    again = recovery_jobs.payments_compaction(spark, folder, state)
    assert sorted(again.collect()) == sorted(once.collect()) and {(r.rows_before, r.rows_after) for r in once.collect()} == {(2, 3)}
    # Ingests over the same folder read the rebuilt table.
    assert SharedTables(spark, state).head().number == 2


def test_status_reports(spark):
    paid = payments_df(spark, [("stripe", "a", 5, "UNKNOWN", T0), ("stripe", "b", 7, "UNKNOWN", T0), ("hubspot", "c", 1, "COLLECTED", T0)])
    assert [tuple(r) for r in quality.unmapped_statuses(paid).collect()] == [("stripe", "unknown", 2, "a")]
    assert sorted(map(tuple, quality.payment_status_totals(paid).collect())) == [("hubspot", "COLLECTED", 1, 1), ("stripe", "UNKNOWN", 2, 12)]


def test_outbox_reports(spark):
    rows = [
        {"seq": 1, "payload": CHARGE}, {"seq": 2, "payload": CHARGE, "attempts": 2},
        {"seq": 3, "payload": CHARGE, "status": "failed", "last_error": "unsupported_currency: EUR"},
        {"seq": 4, "payload": CHARGE, "status": "failed", "last_error": "bad: x"}, {"seq": 5, "payload": CHARGE, "status": "failed"},
    ]
    folder = data_dir(outbox=outbox_df(spark, rows))
    assert [r.seq for r in outbox_jobs.outbox_claim_batch(spark, folder, 1).collect()] == [1]
    assert [(r.pending, r.retried) for r in outbox_jobs.outbox_pending_count(spark, folder).collect()] == [(2, 1)]
    assert sorted(r.error_class for r in outbox_jobs.failed_outbox_by_error(spark, folder).collect()) == ["bad", "currency_rejected", "unknown"]


def test_webhook_reports(spark):
    rows = [delivery("a", 0), delivery("a", 0), delivery("a", 1, 2, "refund.created"), delivery("b", 0, 1, "customer.created")]
    folder = data_dir(webhook_feed=spark.createDataFrame(rows, WEBHOOK_FEED), outbox=spark.createDataFrame([], OUTBOX))
    routed = webhook_jobs.route_webhook_events(spark, folder).collect()
    assert sorted((r.event_id, r.kind) for r in routed) == [("a", "charge"), ("a", "refund")]
    assert [(r.event_id, r.types) for r in webhooks.redelivery_conflicts(spark.createDataFrame(rows, WEBHOOK_FEED)).collect()] == [("a", 2)]
    assert webhook_stream.webhook_ingest_stream(spark, folder).count() == 2


def test_inspection_reports(spark):
    paid = payments_df(spark, [("stripe", x, 5, "COLLECTED", T0) for x in "gfedcba"])
    contact = lambda key, email: {"id": key, "properties": {"email": email, "createdate": "2026-01-01T00:00:00Z"}}
    people = [("p1", " Made.Up@example.org"), ("p2", "made.up@example.org "), ("p3", "other@example.org"), ("p4", None)]
    outbox = outbox_df(spark, [
        {"seq": i, "source": "hubspot", "entity": "contacts", "payload": contact(*p), "status": "consumed"} for i, p in enumerate(people)
    ])
    run = dict.fromkeys(TABLES["run_reports"].names) | {"source": "stripe", "records_fetched": 3}
    runs = [
        run | {"run_id": "bad", "started_at": T0, "records_failed": 1, "full_backfill_triggered": True, "failed_records": [(None, None, None, "x")]},
        run | {"run_id": "full", "started_at": T0 - dt.timedelta(hours=24), "records_failed": 0, "full_backfill_triggered": True},
        run | {"run_id": "old", "started_at": T0 - dt.timedelta(hours=25), "records_failed": 0, "full_backfill_triggered": False},
    ]
    reports = spark.createDataFrame([tuple(r[c] for c in TABLES["run_reports"].names) for r in runs], TABLES["run_reports"])
    cursors = spark.createDataFrame([], TABLES["sync_cursors"])
    folder = data_dir(payments=paid, outbox=outbox, run_reports=reports, sync_cursors=cursors)
    assert [r.external_id for r in revenue_jobs.latest_payments(spark, folder).collect()] == list("abcde")
    assert dict(map(tuple, revenue_jobs.table_counts(spark, folder).collect())) == {
        "payments": 7, "run_reports": 3, "sync_cursors": 0, "outbox:pending": 0, "outbox:consumed": 4, "outbox:failed": 0,
    }
    shared = outbox_jobs.contacts_sharing_email(spark, folder).collect()
    assert list(map(tuple, shared)) == [("made.up@example.org", 2, "p1")]
    told = {r.run_id: (r.classification, r.failed_records) for r in run_jobs.daily_summary_job(spark, folder, T0).collect()}
    assert told == {"bad": ("failure", [(None, "fetch", "", "x")]), "full": ("recovery", None)}


def test_each_feed_starts_from_its_stored_cursor(spark):
    """A stale charge cursor leads to a backfill; tried an hour ago at most, it is refused."""
    charge = lambda run, page, key, created: (run, page, T0, key, "charge", "5", "usd", "paid", created, None, None, None)
    charges = [charge("r1", 1, "a", "100"), charge("r1", 1, "a", "100"), charge("r1", 2, None, "900"), charge("r2", 1, "b", "300")]
    empty = {n: spark.createDataFrame([], TABLES[n]) for n in ("deal_feed", "contact_feed", "calendar_feed")}
    stored = outbox_df(spark, [{"seq": 9, "external_id": "b", "run_id": "r2", "payload": CHARGE}])
    as_of = T0 + dt.timedelta(hours=3)
    results = {
        ("1970-01-01T00:03:20.000Z", None): ("incremental", "1970-01-01T00:05:01.000Z", 2, 2, 0, 1, 1, "failed"),
        ("ch_9", T0): ("full", "1970-01-01T00:05:01.000Z", 3, 4, 1, 2, 1, "partial"),
        ("ch_9", as_of): ("refused", "ch_9", 0, 0, 0, 0, 1, "failed"),
    }
    for (cursor, tried), expected in results.items():
        cursors = spark.createDataFrame([("stripe", "payments", cursor, None, tried, T0)], TABLES["sync_cursors"])
        folder = data_dir(charge_feed=spark.createDataFrame(charges, TABLES["charge_feed"]), outbox=stored, sync_cursors=cursors, **empty)
        rows = {(r.source, r.entity): r for r in sync_jobs.sync_from_stored_cursors(spark, folder, as_of).collect()}
        r = rows["stripe", "payments"]
        assert len(rows) == 4 and r.cursor_before == cursor
        assert (r.mode, r.cursor_after, r.pages_fetched, r.records_fetched, r.records_upserted, r.records_deduped, r.records_failed, r.status) == expected
