"""ledgerline: payment-feed ingestion and revenue metrics on Spark.

Raw, at-least-once records of three SaaS feeds (payment charges and refunds,
CRM deals and contacts, calendar events) land in a staging log, the outbox.
ledgerline normalises them into keyed unified tables with native column
expressions, upserts them idempotently in batch and in Structured Streaming,
dead-letters poison records after bounded retries, keeps cursors and run
reports, and answers revenue questions whose totals are cross-checked.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]
__version__ = "0.1.0"

# Functions of this package travel to the executors whole, so only the driver needs it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
