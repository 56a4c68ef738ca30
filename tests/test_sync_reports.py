"""Feed syncs (dedup per run, id-less records, cursors, sync mode), run reports and redaction."""

from __future__ import annotations

import datetime as dt
import json


from ledgerline.operators import reports, sync
from ledgerline.operators.quality import redact_json_text, redact_payloads
from ledgerline.plans import sync_jobs
from ledgerline.plans.common import run_store
from ledgerline.schemas import CHARGE_FEED, OUTBOX, RUN_REPORTS, SYNC_CURSORS
from tests.helpers import T0, UTC, outbox_df


def charge_feed(spark, rows):
    out = [(run, page, T0 + dt.timedelta(seconds=i), cid, "charge", "100", "usd", "succeeded", created, None, None,
            None) for i, (run, page, cid, created) in enumerate(rows)]
    return spark.createDataFrame(out, CHARGE_FEED)


def test_new_outbox_records_dedup_per_run(spark):
    feed = sync.FEEDS_BY_TABLE["charge_feed"]
    landed = charge_feed(spark, [
        ("r1", 1, "ch_1", "1767225600"), ("r1", 1, "ch_1", "1767225600"), ("r1", 2, "ch_2", "1767225601"),
        ("r2", 1, "ch_1", "1767225700"), ("r2", 1, None, "1767225700"), ("r3", 1, "ch_3", "1767225800"),
    ])
    outbox = spark.createDataFrame(
        [(1, "stripe", "payments", "ch_3", "{}", "consumed", 0, None, "r3", T0, None)], OUTBOX)
    new = sync.new_outbox_records(feed, landed, outbox)
    assert sorted((r["external_id"], r["run_id"]) for r in new.collect()) == [("ch_1", "r1"), ("ch_1", "r2"),
                                                                             ("ch_2", "r1")]
    payload = json.loads(new.where("external_id = 'ch_2'").first()["raw_payload"])
    assert payload["id"] == "ch_2" and payload["amount"] == "100" and "description" in payload
    rep = {r["run_id"]: r for r in sync.run_report_rows(feed, landed, new).collect()}
    assert (rep["r1"]["records_fetched"], rep["r1"]["records_upserted"], rep["r1"]["records_deduped"]) == (3, 2, 1)
    assert rep["r1"]["pages_fetched"] == 2 and rep["r1"]["status"] == "success"
    assert (rep["r2"]["records_failed"], rep["r2"]["status"]) == (1, "partial")
    assert rep["r2"]["failed_records"][0]["error"] == "record_missing_id: page 1"
    assert [tuple(b) for b in rep["r1"]["batches"]] == [("r1:p1", 2, "success", None), ("r1:p2", 1, "success", None)]
    assert (rep["r3"]["records_upserted"], rep["r3"]["status"]) == (0, "success")
    pages = sync.missing_id_pages(feed, landed).collect()
    assert [(r["run_id"], r["page"], r["missing"], r["records"]) for r in pages] == [("r2", 1, 1, 2)]
    stats = {r["run_id"]: (r["offered"], r["inserted"], r["deduped"])
             for r in sync.enqueue_stats(feed, landed, outbox).collect()}
    assert stats == {"r1": (3, 2, 1), "r2": (1, 1, 0), "r3": (1, 0, 1)}


def test_charge_cursor(spark):
    landed = charge_feed(spark, [("r", 1, "a", "1718611200"), ("r", 1, "b", " 1718611210 "),
                                 ("r", 1, "c", "not-a-time"), ("r", 1, "d", "1718611100")])
    seen = sync.charges_since(landed, "2024-06-17T08:00:00.000Z")
    assert sorted(r["id"] for r in seen.collect()) == ["a", "b"]
    row = sync.next_cursor(seen, "2024-06-17T08:00:00.000Z").first()
    assert (row["max_created"], row["next_cursor"]) == (1718611210, "2024-06-17T08:00:11.000Z")
    none = sync.next_cursor(sync.charges_since(landed, "2030-01-01T00:00:00.000Z"), "2030-01-01T00:00:00.000Z")
    assert none.first()["next_cursor"] == "2030-01-01T00:00:00.000Z"


def test_decide_sync_mode(spark):
    as_of = dt.datetime(2026, 7, 1, tzinfo=UTC)
    cur = spark.createDataFrame([
        ("stripe", "payments", "ch_3QxAbc", None, as_of - dt.timedelta(minutes=40), T0),
        ("hubspot", "payments", "opaque-token", None, None, T0),
        ("hubspot", "contacts", None, None, None, T0),
    ], SYNC_CURSORS)
    got = {(r["source"], r["entity"]): (r["stale"], r["mode"], r["reason"])
           for r in sync.decide_sync_mode(cur, as_of).collect()}
    assert got[("stripe", "payments")] == (True, "refused",
                                           "stale_cursor_but_rate_limited: invalid_cursor_format: ch_3QxAbc")
    assert got[("hubspot", "payments")] == (False, "incremental", None)
    assert got[("hubspot", "contacts")] == (False, "incremental", None)
    later = {r["source"]: r["mode"] for r in sync.decide_sync_mode(cur, as_of + dt.timedelta(minutes=20)).collect()}
    assert later["stripe"] == "full"


def run_reports_df(spark):
    def row(run, src, started, failed, upserted, backfill=False, status="success", fr=None, batches=None,
            finished=True):
        return (run, src, "payments", "incremental", started, started if finished else None, None, None, False,
                backfill, None, 1, 10, upserted, 0, failed, fr or [], batches or [], [], status, None)

    t = dt.datetime(2026, 6, 30, 12, tzinfo=UTC)
    return spark.createDataFrame([
        row("a", "stripe", t, 0, 5),
        row("b", "stripe", t + dt.timedelta(hours=1), 2, 0, status="partial",
            fr=[("x", None, None, None), (None, "normalize", "bad", "{...")]),
        row("c", "hubspot", t - dt.timedelta(days=2), 0, 3, backfill=True,
            batches=[("c:p1", None, None, None), (None, 50, "failed", "boom")]),
        row("d", "gcal", t, 0, 0, status="running", finished=False),
    ], RUN_REPORTS)


def test_run_reports(spark):
    rr = run_reports_df(spark)
    cls = {r["run_id"]: r["classification"] for r in reports.run_classification(rr).collect()}
    assert cls == {"a": "success", "b": "failure", "c": "recovery", "d": "success"}
    audit = [(r["run_id"], r["stored_status"], r["derived_status"]) for r in reports.run_status_audit(rr).collect()]
    assert audit == [("b", "partial", "failed")]
    batches = [tuple(r) for r in reports.run_batches(rr).collect()]
    assert batches == [("c", 1, "c:p1", 0, "success", None), ("c", 2, "", 50, "failed", "boom")]
    failed = [tuple(r) for r in reports.run_failed_records(rr).collect()]
    assert failed == [("b", 1, "x", "fetch", "", "", 2), ("b", 2, None, "normalize", "bad", "{...", 2)]
    as_of = dt.datetime(2026, 7, 1, tzinfo=UTC)
    s = reports.daily_summary(rr, as_of).first()
    assert (s["runs"], s["total_fetched"], s["total_failed"], s["sources"]) == (3, 30, 2, ["gcal", "stripe"])
    empty = reports.daily_summary(rr, as_of + dt.timedelta(days=30)).first()
    assert tuple(empty) == (0, 0, 0, [])
    health = {r["source"]: (r["latest_run_id"], r["ok"], r["all_ok"]) for r in reports.sync_health(spark, rr).collect()}
    assert health == {"stripe": ("b", True, True), "hubspot": ("c", True, True), "gcal": ("d", True, True)}
    runs = reports.list_runs(rr, "stripe", 1).collect()
    assert runs[0]["run_id"] == "b" and runs[0]["counts"]["failed"] == 2


def test_redaction_by_key_at_any_depth(spark):
    # Personal data below is made up for the test.
    doc = {"email": "a@b.example", "nested": {"card": {"number": "4242"}, "keep": 1},
           "arr": [{"phone": "555"}, {"x": "y"}], "deep": {"a": {"b": {"c": {"d": {"e": {"email": "z"}}}}}},
           "deeper": {"a": {"b": {"c": {"d": {"e": {"f": {"email": "kept"}}}}}}}}
    out = json.loads(redact_json_text(json.dumps(doc)))
    assert out["email"] == "[REDACTED]" and out["nested"]["card"] == "[REDACTED]" and out["nested"]["keep"] == 1
    assert out["arr"] == [{"phone": "[REDACTED]"}, {"x": "y"}]
    assert out["deep"]["a"]["b"]["c"]["d"]["e"]["email"] == "[REDACTED]"
    assert out["deeper"]["a"]["b"]["c"]["d"]["e"]["f"]["email"] == "kept"
    assert redact_json_text('{"email": ') is None and redact_json_text("NaN") is None
    ob = outbox_df(spark, [{"seq": 1, "payload": doc}, {"seq": 2, "payload": "{oops"}])
    got = {r["seq"]: r["redacted"] for r in redact_payloads(ob).collect()}
    assert json.loads(got[1])["email"] == "[REDACTED]" and got[2] is None


def test_cursors_of_new_feeds_and_of_failed_backfills(spark, small_dir, tmp_path, monkeypatch):
    """A stale charge cursor whose backfill breaks off: the attempt counts, and the next run within the hour is refused."""
    for name in ("charge_feed", "deal_feed", "contact_feed", "calendar_feed", "outbox"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([("stripe", "payments", "ch_1", None, None, T0)], SYNC_CURSORS).write.parquet(f"{tmp_path}/sync_cursors.parquet")
    store, at = run_store(spark, "test_cursors"), dt.datetime(2026, 7, 1, 1, tzinfo=UTC)

    def modes(minutes: int) -> dict:
        rows = sync_jobs.sync_from_stored_cursors(spark, str(tmp_path), at + dt.timedelta(minutes=minutes), store).collect()
        return {(r.source, r.entity): (r.mode, r.status) for r in rows}

    with monkeypatch.context() as patch:
        patch.setattr(sync, "next_cursor", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        first = modes(0)
    assert first["stripe", "payments"] == ("full", "failed") and first["hubspot", "payments"][1] != "failed"
    assert modes(30)["stripe", "payments"] == ("refused", "failed")
    assert modes(61)["stripe", "payments"][0] == "full"
    assert modes(62)["stripe", "payments"][0] == "incremental"
    assert store.read_current("sync_cursors", SYNC_CURSORS).count() == 4
