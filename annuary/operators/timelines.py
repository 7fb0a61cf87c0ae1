"""Order-dependent calculations on skewed event logs, where one timeline may be very large.

A plain window would sort a whole timeline in one task. Instead, each timeline is partitioned into
time slices. Event-level windows stay within a slice, and a one-row summary of each slice carries
state forward to later slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    desc,
    first,
    flatten,
    min_by,
    reverse,
    row_number,
    sort_array,
    struct,
)

from annuary.functions.instants import time_bucket


@dataclass(frozen=True)
class Timeline:
    """Events grouped by ``group`` and ordered by ``time``, then by the unique ``tiebreak``.

    None of these columns may be null. ``slice_length`` affects only partitioning, not results.
    """

    group: Sequence[str]
    time: str
    tiebreak: str
    slice_length: timedelta = timedelta(days=1)

    def number_episodes(
        self, events: DataFrame, is_start: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with each event's 1-based episode number within its timeline.

        An episode starts at the first event and at every event where ``is_start`` is true.
        """
        sliced = self._sliced(events).withColumn(
            "_opens", is_start.eqNullSafe(True).cast("int")
        )
        slice_stats = sliced.groupBy(self._slice_key).agg(
            F.sum("_opens").alias("opened"),
            min_by("_opens", struct(self.time, self.tiebreak)).alias("first_opens"),
        )
        slice_window = self._across_slices.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        prior_starts = F.sum("opened").over(slice_window) - col("opened")
        implicit_start = 1 - first("first_opens").over(slice_window)
        offsets = slice_stats.select(
            *self._slice_key, (prior_starts + implicit_start).alias("_base")
        )
        event_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            sliced.join(offsets, self._slice_key)
            .withColumn(output_col, col("_base") + F.sum("_opens").over(event_window))
            .drop("_slice", "_opens", "_base")
        )

    def with_preceding(
        self, events: DataFrame, value_col: str, count: int, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, an array of ``value_col`` from up to ``count`` preceding events.

        Values are ordered oldest first. ``value_col`` must not contain nulls.
        """
        sliced = self._sliced(events)
        recency_window = Window.partitionBy(self._slice_key).orderBy(
            desc(self.time), desc(self.tiebreak)
        )
        oldest_first = sort_array(collect_list(struct("age", value_col)), asc=False)
        slice_tails = (
            sliced.withColumn("age", row_number().over(recency_window))
            .filter(col("age") <= count)
            .groupBy(self._slice_key)
            .agg(oldest_first[value_col].alias("tail"))
        )
        prior_tails = collect_list("tail").over(
            self._across_slices.rowsBetween(-count, -1)
        )
        carryover = slice_tails.select(
            *self._slice_key, flatten(prior_tails).alias("_carried")
        )
        in_slice_values = collect_list(value_col).over(
            self._within_slice.rowsBetween(-count, -1)
        )
        preceding_values = reverse(
            F.slice(reverse(concat("_carried", in_slice_values)), 1, count)
        )
        return (
            sliced.join(carryover, self._slice_key)
            .withColumn(output_col, preceding_values)
            .drop("_slice", "_carried")
        )

    def _sliced(self, events: DataFrame) -> DataFrame:
        return events.withColumn(
            "_slice", time_bucket(col(self.time), self.slice_length)
        )

    @property
    def _slice_key(self) -> list[str]:
        return [*self.group, "_slice"]

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(self._slice_key).orderBy(self.time, self.tiebreak)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy("_slice")
