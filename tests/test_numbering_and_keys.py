"""Dense numbering, key bitmaps, daily totals and the layouts of shared tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerline.operators import revenue
from ledgerline.operators.daily_totals import moved_revenue, updated_totals
from ledgerline.operators.key_filter import key_bitmaps, pieces_for, with_known, without_held
from ledgerline.operators.numbering import numbered, with_next_seq
from ledgerline.plans.common import run_store
from tests.helpers import T0, payments_df


def test_rows_are_numbered_without_a_gap(spark):
    rows = spark.range(2000).select(F.col("id"), (F.col("id") * 7919 % 2000).alias("x"), F.lit("clash").alias("part")).repartition(7)
    got = numbered(rows, ["x"], run_store(spark, "numbered"), "rows").collect()
    assert sorted((r.x, r.place) for r in got) == [(i, i) for i in range(2000)]
    same = with_next_seq(rows.withColumn("x", F.lit(1)), 40, ["x"], run_store(spark, "numbered"), "rows")
    assert sorted(r.seq for r in same.collect()) == list(range(41, 2041))
    assert with_next_seq(rows.where("id < 0"), 5, ["x"], run_store(spark, "numbered"), "rows").count() == 0


def test_bitmaps_miss_no_held_key(spark):
    held = spark.range(5000).select((F.col("id") * 3).alias("k"), F.lit("a").alias("s"))
    pieces = pieces_for(5000)
    # Kept in two parts, as two runs would write them.
    bitmaps = key_bitmaps(held.where("k % 2 = 0"), ["k", "s"], pieces).unionByName(key_bitmaps(held.where("k % 2 = 1"), ["k", "s"], pieces))
    rows = run_store(spark, "keys").write(with_known(spark.range(15_000).select(F.col("id").alias("k"), F.lit("a").alias("s")), ["k", "s"], bitmaps, pieces), "k")
    assert rows.where("k % 3 = 0 AND NOT known").count() == 0
    assert rows.where("k % 3 <> 0 AND known").count() < 500
    plain = spark.range(15_000).select(F.col("id").alias("k"), F.lit("a").alias("s")).join(held, ["k", "s"], "left_anti")
    got = without_held(rows, ["k", "s"], held)
    assert sorted(r.k for r in got.collect()) == sorted(r.k for r in plain.collect())


def test_daily_totals_follow_the_payments(spark):
    """Random corrections of amounts, days and statuses, made up for the test."""
    draw = random.Random(2)

    def payment(i: int) -> tuple:
        return "stripe", f"c{i}", draw.randrange(3), draw.choice(["COLLECTED", "COLLECTED", "FAILED"]), T0.replace(day=draw.randrange(1, 4))

    now = {i: payment(i) for i in range(40)}
    totals = revenue.revenue_breakdown(payments_df(spark, list(now.values())), "day")
    for _ in range(2):
        new = {i: payment(i) for i in draw.sample(range(60), 25)}
        before = payments_df(spark, [now[i] for i in new if i in now])
        totals = run_store(spark, "totals").write(updated_totals(totals, moved_revenue(before, payments_df(spark, list(new.values())))), "t")
        now |= new
        full = revenue.revenue_breakdown(payments_df(spark, list(now.values())), "day")
        assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, full.collect()))
