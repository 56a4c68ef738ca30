"""Spark session defaults and the shared state folder of the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for day/week/month buckets, AQE for
# runtime coalescing and skew splitting of shuffles, and ANSI mode so that an
# overflowing money sum fails instead of wrapping.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerline", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job defaults; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session (timezone, ANSI, AQE)."""
    for k, v in SESSION_DEFAULTS.items():
        spark.conf.set(k, v)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names (spark.checkpoint.dir / setCheckpointDir).

    Job state (written tables, streaming checkpoints) lives below it so that it
    survives the loss of any executor. A cluster must name it. Only a local session
    that names none gets one: ``_checkpoints`` below the SQL warehouse folder.
    """
    sc = spark.sparkContext
    opt = sc._jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return str(opt.get())
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        conf = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(conf)
    return str(sc._jsc.sc().getCheckpointDir().get())


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint dir for one run of one job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/ledgerline/{job}/{uuid.uuid4().hex}"
