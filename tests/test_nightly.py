"""The nightly job over shared tables, and payments kept by webhook deliveries (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import revenue
from ledgerline.operators.unified import beside_changes, folded_in_place, with_changes
from ledgerline.plans import recovery_jobs
from ledgerline.plans.common import run_store
from ledgerline.plans.nightly_jobs import Warehouse, nightly_ingest, successive_ingests
from ledgerline.shared_tables import Overtaken, SharedTables, Snapshot
from ledgerline.streaming.webhook_stream import stream_webhook_payments
from tests.helpers import T0, outbox_df, payments_df

MONDAY = dt.date(2026, 6, 1)
CREATED = str(int(T0.timestamp()))


def charge(run: str, hour: int, record: str | None, amount: str, status: str = "succeeded"):
    return (run, 1, T0 + dt.timedelta(hours=hour), record, "charge", amount, "usd", status, CREATED, None, None, None)


@pytest.fixture
def data_dir(spark, tmp_path):
    """Two stored payments, one pending outbox row, and feeds that hold newer records."""
    pending = {"id": "c1", "amount": 150, "currency": "usd", "status": "succeeded", "created": int(CREATED)}
    rows = {
        "outbox": outbox_df(spark, [
            {"seq": 1, "external_id": "c1", "payload": pending}, {"seq": 2, "payload": "{broken", "attempts": 3},
        ]),
        "payments": payments_df(spark, [("stripe", "c1", 100, "COLLECTED", T0), ("stripe", "c0", 7, "COLLECTED", T0 - dt.timedelta(days=7))]),
        "charge_feed": spark.createDataFrame([
            # Run b was fetched after run a, so its amount stands; its two copies differ in status.
            charge("b", 5, "c1", "300"), charge("b", 5, "c1", "999", "failed"), charge("a", 2, "c1", "200"),
            charge("a", 2, "c2", "40"), charge("a", 2, None, "1"),
        ], schemas.CHARGE_FEED),
        "deal_feed": spark.createDataFrame([], schemas.DEAL_FEED),
        "contact_feed": spark.createDataFrame(
            [("k", 1, T0, "p1", {"firstname": "Made", "lastname": "Up", "createdate": "2026-06-01T00:00:00Z"}, "2026-06-01T00:00:00Z")],
            schemas.CONTACT_FEED),
        "calendar_feed": spark.createDataFrame([], schemas.CALENDAR_FEED),
        "sync_cursors": spark.createDataFrame([], schemas.SYNC_CURSORS),
    }
    for name, df in rows.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def contents(house: Warehouse) -> list[list[str]]:
    return [sorted(map(str, house.rows(name).collect())) for name in ("outbox", "payments", "contacts", "events")]


def recounted(house: Warehouse) -> bool:
    """Whether the stored daily revenue is what a full count of the payments gives."""
    full = revenue.revenue_breakdown(house.rows("payments"), "day")
    return sorted(map(tuple, house.rows("daily_revenue").collect())) == sorted(map(tuple, full.collect()))


def test_nightly_run_reaches_revenue_and_a_second_one_changes_nothing(spark, data_dir, tmp_path):
    root = f"{tmp_path}/state"
    weeks = [tuple(r) for r in nightly_ingest(spark, data_dir, root).collect()]
    assert weeks == [(MONDAY - dt.timedelta(days=7), 7, 1, 7, 1), (MONDAY, 100, 1, 340, 2)]
    state = Warehouse(spark, data_dir, root)
    first = contents(state)
    assert [len(x) for x in first] == [6, 3, 1, 0]
    ends = {(r.external_id, r.run_id): (r.status, r.attempts) for r in state.rows("outbox").collect()}
    assert ends[("x2", "run-1")] == ("failed", 4)
    assert {v for k, v in ends.items() if k[0] != "x2"} == {("consumed", 0)}
    stored = state.rows("payments").where("external_id = 'c1'").first()
    assert stored.idempotency_key == "k-stripe-c1" and stored.ingested_at == T0.replace(tzinfo=None)
    again = [tuple(r) for r in nightly_ingest(spark, data_dir, root).collect()]
    assert [r[1:3] for r in again] == [r[3:] for r in again] == [r[3:] for r in weeks]
    assert contents(state) == first and recounted(state)
    state.compact()
    assert contents(state) == first and recounted(state)


def test_a_run_that_breaks_off_leaves_no_trace(spark, data_dir, tmp_path, monkeypatch):
    state = Warehouse(spark, data_dir, f"{tmp_path}/state")
    before = contents(state)
    with monkeypatch.context() as patch:
        patch.setattr(SharedTables, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            state.ingest()
    assert contents(state) == before
    state.ingest()
    assert len(contents(state)[1]) == 3


def test_of_two_overlapping_runs_one_starts_again(spark, data_dir, tmp_path, monkeypatch):
    """The second run commits while the first one is at work."""
    first, second = (Warehouse(spark, data_dir, f"{tmp_path}/state") for _ in range(2))
    commit, tries = first.shared.commit, []

    def late(*args):
        tries.append(args[0].number)
        if len(tries) == 1:
            assert second.ingest().appended == 4
        return commit(*args)

    monkeypatch.setattr(first.shared, "commit", late)
    assert first.ingest().records_read == 0 and tries == [0]
    seqs = sorted(r.seq for r in first.rows("outbox").collect())
    assert seqs == list(range(1, 7)) and first.shared.head().number == 1
    with pytest.raises(Overtaken):
        commit(first.shared.head().__class__(), [], {})


def test_ingests_read_payments_that_were_compacted(spark, data_dir, tmp_path):
    row = (1, "k", "stripe", "c0", 70, "USD", "COLLECTED", "paid", "{}", T0, T0)
    spark.createDataFrame([row], schemas.PAYMENT_CHANGES).write.parquet(f"{data_dir}/payment_changes.parquet")
    house = Warehouse(spark, data_dir, f"{tmp_path}/state")
    assert recovery_jobs.payments_compaction(spark, data_dir, house.shared.root).count() == 2
    assert house.ingest().appended == 4 and recounted(house)
    assert {r.external_id: r.amount_cents for r in house.rows("payments").collect()} == {"c0": 70, "c1": 300, "c2": 40}
    recovery_jobs.payments_compaction(spark, data_dir, house.shared.root)
    assert recounted(house) and house.ingest().records_read == 0


def test_later_runs_take_only_what_landed_since(spark, data_dir, tmp_path):
    root, hour = f"{tmp_path}/state", lambda h: T0 + dt.timedelta(hours=h)
    runs = [tuple(r) for r in successive_ingests(spark, data_dir, (hour(1), hour(3), None, None), root).collect()]
    # The contact landed first, then run a, then run b; the first run also drains what was pending.
    assert runs == [(1, 1, 1, 2, 1, 157, 2), (2, 3, 2, 2, 0, 247, 3), (3, 2, 1, 1, 0, 347, 3), (4, 0, 0, 0, 0, 347, 3)]
    house = Warehouse(spark, data_dir, root)
    one = Warehouse(spark, data_dir, f"{tmp_path}/other")
    one.ingest()
    values = lambda h, name, *drop: sorted(map(str, h.rows(name).drop("ingested_at", "updated_at", *drop).collect()))
    for name in ("payments", "contacts", "events", "daily_revenue"):
        assert values(house, name) == values(one, name)
    reports = {r.run_id: (r.records_fetched, r.records_failed, len(r.batches)) for r in house.rows("run_reports").collect()}
    assert reports == {"a": (3, 1, 1), "b": (2, 0, 1), "k": (1, 0, 1)}
    assert house.rows("rejects").count() == 1 and house.rows("dead_letters").count() == 1


def delivery(event: str, hour: float, record: str | None, amount: str, kind: str = "charge.succeeded"):
    body = (record, "charge", amount, "usd", "succeeded", CREATED, None, None)
    return (event, kind, T0 + dt.timedelta(hours=hour), 1, "v", ((body),))


DELIVERIES = [
    # e1 counts at hours 0 and 30; the repeat at hour 10 comes too early to count.
    [delivery("e1", 0, "c1", "10"), delivery("e3", 5, "c3", "5", "refund.created")],
    [delivery("e1", 30, "c1", "30"), delivery("e2", 20, "c1", "20"), delivery("e4", 1, None, "1")],
    [delivery("e1", 10, "c1", "11"), delivery("e5", 40, "c1", "bad"), delivery("e6", 1, "c6", "6", "payout.paid"), delivery("e2", 20, "c1", "20")],
]


@pytest.mark.parametrize("order", [*itertools.permutations(range(3))][::2])
def test_webhook_payments_do_not_depend_on_arrival(spark, tmp_path, order):
    payments_df(spark, [("stripe", "c1", 1, "PENDING", T0)]).write.parquet(f"{tmp_path}/payments.parquet")
    os.makedirs(f"{tmp_path}/webhook_feed.parquet")
    store = run_store(spark, "test_webhook_payments")
    for part in order:
        rows = spark.createDataFrame(DELIVERIES[part], schemas.WEBHOOK_FEED)
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/webhook_feed.parquet")
        stream_webhook_payments(spark, str(tmp_path), store)
    got = {r.external_id: (r.event_id, r.amount_cents, r.status) for r in store.read("batch").collect()}
    assert got == {"c1": ("e1", 30, "COLLECTED"), "c3": ("e3", 5, "REFUNDED")}
    merged = {r.external_id: r for r in store.read("payments").collect()}
    assert merged["c1"].action == "updated" and merged["c1"].ingested_at == T0.replace(tzinfo=None)
    assert merged["c3"].action == "inserted"
    assert [(r.event_id, r.error) for r in store.read("dlq").collect()] == [("e5", "invalid_amount: bad")]


def test_rewriting_a_table_moves_it_once_and_keeps_every_row(spark):
    """Rows dealt out by key take their changes as a join would, repeated and nameless rows included."""
    stored = spark.createDataFrame(
        [("k1", "s", "a", 1), ("k1", "s", "a", 1), ("k2", "s", "b", 2), ("k3", "s", None, 3)],
        "idempotency_key string, source string, external_id string, amount int",
    ).withColumns({c: F.lit("2026-01-01").cast("timestamp") for c in ("ingested_at", "updated_at")})
    changes = spark.createDataFrame(
        [("n1", "s", "a", 10, 1), ("n2", "s", "a", None, 2), ("n3", "s", "c", 30, 2), ("n3", "s", "c", 30, 2), ("n4", "s", "c", 40, 3), ("n5", "s", None, 50, 3)],
        "idempotency_key string, source string, external_id string, amount int, change_id long",
    ).withColumn("merged_at", F.timestamp_seconds(F.lit(1_770_000_000) + F.col("change_id")))
    columns = stored.columns
    dealt = beside_changes(stored, changes).withColumn("place", F.pmod(F.xxhash64("source", "external_id"), F.lit(3))).repartition("place")
    got = folded_in_place(dealt, ["place"], ["amount"])
    joined = with_changes(stored, changes, ["amount"]).select(columns)
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, joined.collect()))
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_compaction_leaves_large_folders_of_a_log(spark, tmp_path):
    shared = SharedTables(spark, str(tmp_path))
    parts = [p for n in (100, 3, 2, 2) for p in shared.write("log", spark.range(n))]
    after = shared.merged_parts(Snapshot(parts=tuple(parts)), "log", spark.range(1).schema)
    assert sorted(p.rows for p in after.parts) == [7, 100] and parts[0] in after.parts
    assert shared.read(list(after.parts), spark.range(1).schema).count() == 107
