"""Streams: restart resumes from the checkpoint, replays change nothing, results equal the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq

from ledgerline.operators import revenue
from ledgerline.plans.common import run_store
from ledgerline.sources.tables import read_table
from ledgerline.streaming import feeds, outbox_stream, revenue_stream, webhook_stream
from ledgerline.streaming.event_dedup import EventDedup
from tests.sql_check import compare


def split_table(src_dir: str, name: str, parts: int, dst: str):
    """Slices of a table and the folder to write them to, one file per slice, when the test chooses."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    folder = os.path.join(dst, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)], folder


def test_daily_revenue_stream_resumes_without_double_counting(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    pieces, folder = split_table(sf_dir, "payments", 2, work)
    pq.write_table(pieces[0], os.path.join(folder, "part-0.parquet"))
    store = run_store(spark, "test_daily_stream")
    revenue_stream.stream_daily_revenue(spark, work, store)
    pq.write_table(pieces[1], os.path.join(folder, "part-1.parquet"))
    revenue_stream.stream_daily_revenue(spark, work, store)
    revenue_stream.stream_daily_revenue(spark, work, store)
    daily = store.read("daily")
    last = daily.agg({"batch_id": "max"}).first()[0]
    got = sorted(tuple(r) for r in daily.where(daily.batch_id == last).select("day", "total_cents", "txn_count").collect())
    exp = sorted(tuple(r) for r in revenue.revenue_breakdown(read_table(spark, sf_dir, "payments"), "day").collect())
    assert got == exp


def test_feed_sync_stream_restart_neither_loses_nor_duplicates(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    pieces, folder = split_table(sf_dir, "deal_feed", 3, work)
    for name in ("outbox",):
        pq.write_table(pq.read_table(os.path.join(sf_dir, f"{name}.parquet")), os.path.join(work, f"{name}.parquet"))
    store = run_store(spark, "test_feed_stream")
    pq.write_table(pieces[0], os.path.join(folder, "part-0.parquet"))
    feeds.stream_feed_sync(spark, work, "deal_feed", store)
    for i in (1, 2):
        pq.write_table(pieces[i], os.path.join(folder, f"part-{i}.parquet"))
    feeds.stream_feed_sync(spark, work, "deal_feed", store)
    appended = store.read("outbox")
    keys = [(r["external_id"], r["run_id"]) for r in appended.select("external_id", "run_id").collect()]
    assert len(keys) == len(set(keys))
    one_shot = feeds.sync_deals(spark, sf_dir)
    assert sorted(keys) == sorted((r["external_id"], r["run_id"]) for r in one_shot.collect())
    seqs = [r[0] for r in appended.select("seq").collect()]
    assert len(set(seqs)) == len(seqs)


def test_upsert_stream_rerun_is_idempotent(spark, sf_dir):
    store = run_store(spark, "test_upsert_stream")
    first = outbox_stream.stream_upsert(spark, sf_dir, store).read("payments").drop("ingested_at", "updated_at")
    first_rows = sorted(map(tuple, first.collect()), key=repr)
    second = outbox_stream.stream_upsert(spark, sf_dir, store).read("payments").drop("ingested_at", "updated_at")
    assert sorted(map(tuple, second.collect()), key=repr) == first_rows


def test_ttl_dedup_matches_brute_force(spark, sf_dir):
    got = webhook_stream.webhook_ttl_dedup(spark, sf_dir).toPandas()
    feed = pd.read_parquet(os.path.join(sf_dir, "webhook_feed.parquet"),
                           columns=["event_id", "received_at", "delivery_attempt", "type"])
    feed = feed.sort_values(["event_id", "received_at", "delivery_attempt", "type"], kind="mergesort")
    feed = feed.drop_duplicates(["event_id", "received_at"])
    keep = []
    for _, g in feed.groupby("event_id", sort=False):
        last = None
        for r in g.itertuples(index=False):
            if last is None or r.received_at - last >= pd.Timedelta(hours=24):
                keep.append((r.event_id, r.received_at.tz_convert(None)))
                last = r.received_at
    got_keys = sorted(zip(got["event_id"], pd.to_datetime(got["received_at"])))
    assert got_keys == sorted(keep)


def test_webhook_ingest_rerun_adds_nothing(spark, sf_dir):
    store = run_store(spark, "test_webhook_ingest")
    webhook_stream.stream_webhook_ingest(spark, sf_dir, store)
    n = store.read("outbox").count()
    webhook_stream.stream_webhook_ingest(spark, sf_dir, store)
    assert store.read("outbox").count() == n


def test_drain_stream_equals_settled_batch(spark, sf_dir):
    from ledgerline.plans import outbox_jobs

    got = outbox_stream.drain_outbox_stream(spark, sf_dir)
    compare(got, outbox_jobs.DRAIN_UNTIL_SETTLED_SQL, sf_dir)


def test_an_event_within_one_hour_reads_no_delivery_times_back():
    """Each read of state is a round trip to the executor, and most events are over within an hour."""
    calls, held = [], {}

    class Times:
        def getValue(self, key):
            calls.append(key)
            return held[key]

        def updateValue(self, key, value):
            held[key] = value

    class Summary:
        value = None

        def get(self):
            return self.value

        def exists(self):
            calls.append("exists")
            return self.value is not None

        def update(self, value):
            self.value = value

    dedup = EventDedup()
    dedup.times, dedup.summary = Times(), Summary()
    hour = 3_600_000_000
    judge = lambda *at: pd.concat(dedup.handleInputRows(("e",), iter([pd.DataFrame({"at": at})]), None)).values.tolist()
    assert judge(5, 3, 9) == [["e", 3, True]] and not calls
    assert judge(24 * hour + 4) == [["e", 24 * hour + 4, True]]
    assert judge(1) == [["e", 1, True], ["e", 3, False]]
