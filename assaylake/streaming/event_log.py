"""Persistent state for deduplicating stream events, no matter how late a duplicate arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    date_sub,
    explode,
    sequence,
    to_date,
)

from assaylake.functions.dates import is_in_dates
from assaylake.operators.joins import lookup_join
from assaylake.session import cached
from assaylake.sources.batches import BatchLog
from assaylake.sources.lake import Lake


class EventLog:
    """Stores deduplicated events so that reads can be pruned by day.

    Recent batches are kept in a log. Once it holds ``most_batches``, they are compacted into daily partitions,
    rewriting only the affected days, and the log is reset.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        schema: str,
        time_column: str,
        most_batches: int = 20,
    ) -> None:
        self.lake = lake
        self.time_column = time_column
        self.most_batches = most_batches
        self._log = BatchLog(lake, f"state/events/{name}", f"{schema}, day date")
        self._days = f"state/event_days/{name}"

    def add(self, batch_id: int, events: DataFrame) -> DataFrame:
        """Store and return the events not seen in any earlier batch. Replaying a batch returns the same events."""
        incoming = events.distinct().withColumn("day", to_date(self.time_column))
        committed_batches = self._log.batches()
        if self._log.has(batch_id) or not committed_batches:
            return self._log.commit(batch_id, incoming.sortWithinPartitions("day"))
        if should_compact := len(committed_batches) >= self.most_batches:
            events_to_compact = self.around(self._log.read(), days=0)
            self.lake.replace_partitions(
                self._days, events_to_compact.hint("rebalance", "day"), ["day"]
            )
        with cached(incoming):
            new_events = lookup_join(
                incoming, self.around(incoming, days=0), events.columns, "left_anti"
            )
            return self._log.commit(
                batch_id,
                new_events.sortWithinPartitions("day"),
                snapshot=should_compact,
            )

    def around(self, events: DataFrame, days: int) -> DataFrame:
        """Return the stored events dated within ``days`` of any given event, each with its ``batch``."""
        nearby_day = explode(
            sequence(date_sub("day", days), date_add("day", days))
        ).alias("day")
        dates_df = events.select("day").distinct().select(nearby_day)
        # Safe to collect: the list has at most one entry per calendar day.
        dates = dates_df.agg(collect_set(col("day").cast("string"))).first()[0]
        return self._read().where(is_in_dates("day", dates))

    def _read(self) -> DataFrame:
        recent = self._log.read()
        if not self.lake.exists(self._days):
            return recent
        # A crash between compaction and the log reset leaves the compacted batches in both places.
        compacted = self.lake.read(self._days, recent.schema).where(
            col("batch") < self._log.batches()[0]
        )
        return recent.unionByName(compacted)
