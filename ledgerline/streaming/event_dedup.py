"""The 24-hour rule for webhook event ids as keyed streaming state.

A delivery counts if it is the first of its event id, or comes 24 hours or more after the last one that
counted. State holds, per event id, when deliveries came and which of them count, so a
micro-batch reads its own deliveries only. A late delivery is put in its place and the
decisions after it are made again, so the outcome does not depend on the order of arrival.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

HOUR = 3_600_000_000  # microseconds
TTL = 24 * HOUR
DECISIONS = "event_id string, at long, counts boolean"


def decide_again(counting: list[int], first: int, last: int, next_from: Callable[[int], int | None]) -> list[int]:
    """The times that count once deliveries between ``first`` and ``last`` have come in.

    ``counting`` are those that counted before, in order; ``next_from`` finds the first delivery at or
    after a time. Only the decisions from ``first`` on are made again, and only until they meet the old ones.
    """
    kept = counting[: bisect_right(counting, first)]
    at = next_from(kept[-1] + TTL if kept else first)
    while at is not None:
        same = bisect_left(counting, at)
        if at > last and same < len(counting) and counting[same] == at:
            return kept + counting[same:]
        kept.append(at)
        at = next_from(at + TTL)
    return kept


class EventDedup(StatefulProcessor):
    """State per event id: delivery times by hour, the hours that have any, and the times that count.

    The last two grow with the time an event id is in use, not with its deliveries, and one hour
    of deliveries is the most that is read at once.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.times = handle.getMapState("times", "hour long", "at array<long>")
        self.summary = handle.getValueState("summary", "hours array<long>, counting array<long>")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        hours, counting = (list(x) for x in self.summary.get() or ([], []))
        ends: list[int] = []
        # Most events come within one hour: the last one written need not be fetched from the state again.
        latest: tuple[int | None, list[int]] = None, []
        for chunk in rows:
            new = np.unique(chunk["at"].to_numpy())
            ends = [min([*ends, int(new[0])]), max([*ends, int(new[-1])])]
            for hour in np.unique(new // HOUR).tolist():
                own = new[new // HOUR == hour]
                place = bisect_left(hours, hour)
                if place < len(hours) and hours[place] == hour:
                    own = np.union1d(own, np.array(self.times.getValue((hour,))[0], np.int64))
                else:
                    hours.insert(place, hour)
                latest = hour, own.tolist()
                self.times.updateValue((hour,), (latest[1],))

        def next_from(at: int) -> int | None:
            for hour in hours[bisect_left(hours, at // HOUR):][:2]:
                own = latest[1] if hour == latest[0] else self.times.getValue((hour,))[0]
                if own[-1] >= at:
                    return int(own[bisect_left(own, at)])
            return None

        now = decide_again(counting, *ends, next_from)
        self.summary.update((hours, now))
        before, after = set(counting), set(now)
        changed = sorted(before ^ after)
        ids = pd.Series([key[0]] * len(changed), dtype=object)
        yield pd.DataFrame({"event_id": ids, "at": changed, "counts": [at in after for at in changed]})

    def close(self) -> None:
        pass


def decisions(deliveries: DataFrame) -> DataFrame:
    """For a stream of deliveries: which times begin to count, and which no longer do. Deliveries without a time are left out."""
    times = deliveries.where("received_at IS NOT NULL").select("event_id", F.unix_micros("received_at").alias("at"))
    return times.groupBy("event_id").transformWithStateInPandas(EventDedup(), DECISIONS, "Append", "None")


def counting_deliveries(decided: DataFrame) -> DataFrame:
    """(event_id, received_at) of the deliveries that count, given all decisions with their batch_id."""
    last = decided.groupBy("event_id", "at").agg(F.max_by("counts", "batch_id").alias("counts")).where("counts")
    return last.select("event_id", F.timestamp_micros("at").alias("received_at"))
