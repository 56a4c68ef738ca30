"""Shared pieces of the named jobs: default parameters, table access, jobs that run side by side."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import apply_defaults, new_run_dir
from ledgerline.sources.tables import read_table
from ledgerline.store import TableStore

UTC = dt.timezone.utc
# Instant the scheduled jobs treat as "now" unless told otherwise (end of the data's activity span).
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=UTC)


def tables(spark: SparkSession, data_dir: str):
    """A function returning a stored table of ``data_dir`` by name, with session defaults applied."""
    apply_defaults(spark)

    def get(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    return get


def run_store(spark: SparkSession, job: str) -> TableStore:
    """A fresh store for one run of a job, below the cluster's shared checkpoint folder."""
    return TableStore(spark, new_run_dir(spark, job))


def max_seq(outbox: DataFrame) -> int:
    """Largest outbox seq (0 for an empty outbox): one scalar aggregate."""
    return outbox.agg(F.coalesce(F.max("seq"), F.lit(0).cast("bigint"))).first()[0]


# Order in which records that land together enter the outbox.
LANDING_ORDER = ["fetched_at", "run_id", "page", "external_id"]


def side_by_side(spark: SparkSession, jobs: dict[str, Callable[[], Any]]) -> dict[str, Any]:
    """Run jobs at the same time, each in a scheduler pool of its own; what each returned, or the exception that ended it."""

    def run(name: str) -> Any:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        return jobs[name]()

    with ThreadPoolExecutor(len(jobs)) as threads:
        started = {name: threads.submit(inheritable_thread_target(spark)(run), name) for name in jobs}
        return {name: job.exception() or job.result() for name, job in started.items()}
