"""The nightly job: sync, drain and report over tables that successive runs share."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import drain, revenue, sync
from ledgerline.operators.daily_totals import moved_revenue, updated_totals
from ledgerline.operators.key_filter import key_bitmaps, merged_bitmaps, pieces_for, with_known, without_held
from ledgerline.operators.normalize import normalize_outbox
from ledgerline.operators.numbering import with_next_seq
from ledgerline.plans.common import DEFAULT_AS_OF, LANDING_ORDER, UTC, run_store, side_by_side, tables
from ledgerline.plans.unified_tables import merge_parts, unified_tables
from ledgerline.session import new_run_dir
from ledgerline.shared_tables import KEYS, Overtaken, SharedTables, Snapshot, in_layout
from ledgerline.store import TableStore

log = logging.getLogger(__name__)

# Tables that only grow, with the layout of their rows.
LOGS = {"outbox": schemas.OUTBOX, "dead_letters": schemas.DLQ, "run_reports": schemas.RUN_REPORTS, "rejects": schemas.REJECTS}


@dataclass(frozen=True)
class Ingested:
    """What one run did."""

    records_read: int = 0
    appended: int = 0
    consumed: int = 0
    dead_lettered: int = 0


class Warehouse:
    """The stored tables of a data folder as the ingests below a shared folder have continued them."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        self.spark, self.stored, self.shared = spark, tables(spark, data_dir), SharedTables(spark, root)
        self.unified = unified_tables(spark, data_dir)

    def rows(self, name: str, seen: Snapshot | None = None) -> DataFrame:
        """One of :data:`LOGS`, of the unified tables, or ``daily_revenue``, as of a commit (the newest by default)."""
        seen = seen or self.shared.head()
        if name in self.unified:
            return self.shared.keyed(seen, self.unified[name])
        if name == "daily_revenue":
            if parts := seen.of(name):
                return self.shared.read(parts, schemas.DAILY_REVENUE)
            return in_layout(revenue.revenue_breakdown(self.rows("payments", seen), "day"), schemas.DAILY_REVENUE)
        added = self.shared.read(seen.of(name), LOGS[name])
        if name != "outbox":
            return added
        # The first ingest settles all rows that were pending, and writes them as they then are.
        stored = self.stored("outbox")
        return (stored.where("status <> 'pending'") if begun(seen) else stored).unionByName(added)

    # ---------------------------------------------------------------- one ingest

    def ingest(self, until: dt.datetime | None = None) -> Ingested:
        """Take what landed since the last ingest (and before ``until``), drain it, and merge it into the unified tables.

        Everything becomes visible in one commit. If another run commits meanwhile, this one
        starts again from there. A run that finds nothing new changes nothing.
        """
        while True:
            seen = self.shared.head()
            try:
                return self._ingest(seen, until)
            except Overtaken:
                log.info("commit %d was made by another run; starting again", seen.number + 1)

    def _ingest(self, seen: Snapshot, until: dt.datetime | None) -> Ingested:
        shared, work = self.shared, run_store(self.spark, "ingest")
        pieces, bitmaps, last_seq = self._known_keys(seen, work)
        read = side_by_side(self.spark, {
            f.table: lambda f=f: self._take(f, seen, until, bitmaps, pieces, work) for f in sync.FEEDS
        })
        positions, new, logs, records = dict(seen.values.get("positions", {})), [], [], 0
        for feed in sync.FEEDS:
            if isinstance(read[feed.table], Exception):
                log.error("sync of %s failed; the other feeds go on", feed.table, exc_info=read[feed.table])
                logs += shared.write("run_reports", sync.failed_run_report(self.spark, feed, str(read[feed.table])))
                continue
            found, rows, reached, parts = read[feed.table]
            records += rows
            if rows:
                # Kept here for every feed, whether or not it has a row among the sync cursors.
                positions[feed.table] = reached
                new.append(found)
                logs += parts
        pending = None if begun(seen) else self.stored("outbox").where("status = 'pending'")
        if begun(seen) and not new and not logs:
            return Ingested()
        appended = reduce(DataFrame.unionByName, new).withColumns({"created_at": F.current_timestamp()}) if new else None
        if appended is not None:
            appended = in_full_layout(with_next_seq(appended, last_seq, LANDING_ORDER, work, "numbered"))
        batch = reduce(DataFrame.unionByName, [b for b in (pending, appended) if b is not None], shared.read([], schemas.OUTBOX))
        processed = work.write(normalize_outbox(batch, DEFAULT_AS_OF), "parsed")

        ends, counted = drain.settled_state(processed), Observation()
        ends = ends.observe(counted, F.count_if(F.col("status") == "consumed").alias("consumed"), F.count_if(F.col("status") == "failed").alias("failed"))
        logs += shared.write("outbox", in_layout(ends, schemas.OUTBOX))
        dead = drain.dead_letters(processed.where("error IS NOT NULL").withColumns(
            {"outcome": F.lit(drain.DLQ), "attempts": F.greatest("attempts", F.lit(drain.MAX_ATTEMPTS - 1))}
        ))
        logs += shared.write("dead_letters", in_layout(dead, schemas.DLQ))
        count = sum(p.rows for p in logs if p.table == "outbox") - (pending.count() if pending is not None else 0)

        merged = merge_parts(shared, seen, self.unified, processed)
        after = replace(seen, parts=(*seen.parts, *logs, *[p for parts in merged.values() for p in parts]))
        after = self._with_daily(seen, after, {p.bucket for p in merged["payments"]}, merged["payments"])
        if appended is not None:
            keys = key_bitmaps(work.read("numbered"), sync.OUTBOX_KEY, pieces)
            after = replace(after, parts=(*after.parts, *shared.write("outbox_keys", in_layout(keys, schemas.KEY_BITMAPS))))
        if not begun(seen):
            after = replace(after, parts=(*after.parts, *shared.write("outbox_keys", bitmaps)))
        for table in self.unified.values():
            after = shared.folded(after, table)
        shared.commit(seen, after.parts, {**after.values, "positions": positions, "last_seq": last_seq + count, "key_pieces": pieces})
        return Ingested(records, count, counted.get.get("consumed", 0), counted.get.get("failed", 0))

    def _known_keys(self, seen: Snapshot, work: TableStore) -> tuple[int, DataFrame, int]:
        """Bitmaps of the keys that the outbox holds, their length in pieces, and the largest seq."""
        if begun(seen):
            return seen.values["key_pieces"], self.shared.read(seen.of("outbox_keys"), schemas.KEY_BITMAPS), seen.values["last_seq"]
        count, last = self.stored("outbox").agg(F.count(F.lit(1)), F.coalesce(F.max("seq"), F.lit(0))).first()
        pieces = pieces_for(count)
        return pieces, work.write(in_layout(key_bitmaps(self.stored("outbox"), sync.OUTBOX_KEY, pieces), schemas.KEY_BITMAPS), "outbox_keys"), last

    def _take(self, feed: sync.Feed, seen: Snapshot, until: dt.datetime | None, bitmaps: DataFrame, pieces: int, work: TableStore) -> tuple:
        """The records of a feed that are new to the outbox, how many rows were read and how far, and its reports.

        Feeds land in order of fetched_at, so only rows beyond the last position are read.
        """
        position = seen.values.get("positions", {}).get(feed.table)
        landed = self.stored(feed.table)
        if position is not None:
            landed = landed.where(F.col("fetched_at") > F.lit(dt.datetime.fromtimestamp(0, UTC) + dt.timedelta(microseconds=position)))
        if until is not None:
            landed = landed.where(F.col("fetched_at") < F.lit(until))
        read = Observation()
        counted = landed.observe(read, F.count(F.lit(1)).alias("rows"), F.max(F.unix_micros("fetched_at")).alias("reached"))
        candidates = work.write(with_known(sync.landed_records(feed, counted), sync.OUTBOX_KEY, bitmaps, pieces), f"candidates/{feed.table}")
        if not (rows := read.get.get("rows", 0)):
            return None, 0, position, []
        new = work.write(without_held(candidates, sync.OUTBOX_KEY, self.rows("outbox", seen)), f"new/{feed.table}")
        reports = self.shared.write("run_reports", sync.run_report_rows(feed, landed, new))
        rejects = self.shared.write("rejects", in_layout(sync.quarantine(feed, landed), schemas.REJECTS))
        return new, rows, read.get["reached"], reports + rejects

    def _with_daily(self, seen: Snapshot, after: Snapshot, touched: set[int], changes: list) -> Snapshot:
        """Daily revenue after a merge, from the merged payments before and after it; no other payment is read."""
        payments = self.unified["payments"]
        keys = self.shared.read(changes, payments.changes).select(*KEYS)
        before, now = (self.shared.keyed(s, payments, touched).join(keys, KEYS, "left_semi") for s in (seen, after))
        totals = updated_totals(self.rows("daily_revenue", seen), moved_revenue(before, now))
        kept = [p for p in after.parts if p.table != "daily_revenue"]
        return replace(after, parts=(*kept, *self.shared.write("daily_revenue", in_layout(totals.coalesce(1), schemas.DAILY_REVENUE))))

    # ---------------------------------------------------------------- upkeep

    def compact(self) -> None:
        """Fold all changes into the unified tables and join small folders of the other tables. No value changes."""
        while True:
            seen = self.shared.head()
            after = seen
            for table in self.unified.values():
                after = self.shared.folded(after, table, everything=True)
            for name, layout in LOGS.items():
                after = self.shared.merged_parts(after, name, layout)
            if len(keys := seen.of("outbox_keys")) > 1:
                merged = self.shared.write("outbox_keys", merged_bitmaps(self.shared.read(keys, schemas.KEY_BITMAPS)))
                after = replace(after, parts=(*[p for p in after.parts if p not in keys], *merged))
            if after == seen:
                return
            try:
                self.shared.commit(seen, after.parts, after.values)
                return
            except Overtaken:
                log.info("another run committed during the compaction; starting again")


def begun(seen: Snapshot) -> bool:
    """Whether an ingest has committed before; other jobs may have."""
    return "last_seq" in seen.values


def in_full_layout(records: DataFrame) -> DataFrame:
    """Records with a seq as outbox rows."""
    none = {"last_error": F.lit(None), "consumed_at": F.lit(None)}
    return in_layout(records.withColumns(none), schemas.OUTBOX)


def nightly_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the nightly job and compare weekly collected revenue before and after it.

    ``state_dir`` is the folder in which successive runs keep what they add; without one,
    the run starts from the stored tables alone. Weeks without collected payments on
    either side do not appear.
    """
    house = Warehouse(spark, data_dir, state_dir or new_run_dir(spark, "nightly_ingest"))
    before = revenue.revenue_breakdown(house.rows("payments"), "week").toDF("week_start", "before_cents", "before_count")
    house.ingest()
    after = revenue.revenue_breakdown(house.rows("payments"), "week").toDF("week_start", "after_cents", "after_count")
    return before.join(after, "week_start", "full_outer").na.fill(0).orderBy("week_start")


# Ends of the first runs; the last one takes all that landed later.
RUN_ENDS = (dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2026, 4, 1, tzinfo=UTC), None)


def successive_ingests(spark: SparkSession, data_dir: str, ends: tuple[dt.datetime | None, ...] = RUN_ENDS,
                       state_dir: str | None = None) -> DataFrame:
    """Ingest again and again over shared tables, with a compaction after each run; one row per run with what it did."""
    house, out = Warehouse(spark, data_dir, state_dir or new_run_dir(spark, "successive_ingests")), []
    for number, until in enumerate(ends, 1):
        done = house.ingest(until)
        revenue_now = house.rows("daily_revenue").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("total_cents", "txn_count")]).first()
        out.append((number, done.records_read, done.appended, done.consumed, done.dead_lettered, *revenue_now))
        house.compact()
    return spark.createDataFrame(out, (
        "run_no int, records_read long, appended long, consumed long, dead_lettered long, collected_cents long, collected_count long"
    ))
