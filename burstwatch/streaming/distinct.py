"""The detector on a stream, with messages that were sent again counted once.

After a reconnect a producer sends messages again, and after a restart of a
consumer records are delivered twice.  Both would look like a burst.  A message
is a repeat when the same line arrived up to an hour before it, itself a repeat or not.

Two copies of a line in one clock hour are less than an hour apart.  So only the
first of them can count, and it does unless the last copy of the hour before is
too near.  The state therefore holds a digest and two times for each line and
clock hour, however often the line came.  A third of all messages may be one line.

Rows may come in any order.  A late copy can make a message that has been counted
a repeat.  Each batch therefore adds to the partial counts of the detector what it
changes, which may be less than nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstwatch.functions.time import floor_time
from burstwatch.operators import lines, wire
from burstwatch.session import saved
from burstwatch.streaming import increments
from burstwatch.streaming.detector import DetectorStream

HOUR = 3600
SPAN_SCHEMA = "digest BINARY, hour BIGINT, first TIMESTAMP, last TIMESTAMP"


def line_spans(records: DataFrame) -> DataFrame:
    """The first and last arrival of each message line in each clock hour."""
    messages = wire.wire_content(lines.record_lines(records, keep=("arrival_time",)))
    digest = F.unhex(F.sha2("line", 256)).alias("digest")
    hour = F.floor(F.unix_seconds("arrival_time") / HOUR).alias("hour")
    return messages.groupBy(digest, hour).agg(F.min("arrival_time").alias("first"), F.max("arrival_time").alias("last"))


def _counted(first: Column, last_before: Column) -> Column:
    """``first`` unless it repeats a line of the hour before, else NULL."""
    gap = F.unix_micros(first) - F.unix_micros(last_before)
    return F.when(last_before.isNull() | (gap > HOUR * 1_000_000), first)


def changed_counts(spans: DataFrame, batch_id: int, tick_seconds: int) -> DataFrame:
    """What one batch changes in the number of distinct messages of each tick: ``tick_start, n``.

    ``spans`` holds the spans of the batch and those that earlier batches wrote for the same lines.
    """
    earlier = F.col(increments.BATCH_COL) < batch_id
    merged = spans.groupBy("digest", "hour").agg(
        F.min(F.when(earlier, F.col("first"))).alias("old_first"),
        F.max(F.when(earlier, F.col("last"))).alias("old_last"),
        F.min("first").alias("new_first"),
        F.max("last").alias("new_last"),
    )
    own = merged.select("digest", "hour", "old_first", "new_first", *(F.lit(None).cast("timestamp").alias(c) for c in ("old_last", "new_last")))
    behind = merged.select("digest", (F.col("hour") + 1).alias("hour"), "old_last", "new_last")
    paired = own.unionByName(behind, allowMissingColumns=True).groupBy("digest", "hour").agg(
        *(F.max(c).alias(c) for c in ("old_first", "new_first", "old_last", "new_last"))
    )
    before, after = (_counted(F.col(f"{age}_first"), F.col(f"{age}_last")) for age in ("old", "new"))
    sides = F.inline(F.array(F.struct(after.alias("at"), F.lit(1).alias("n")), F.struct(before.alias("at"), F.lit(-1).alias("n"))))
    moved = paired.filter(~before.eqNullSafe(after)).select(sides).filter("at IS NOT NULL")
    per_tick = moved.groupBy(floor_time(F.col("at"), tick_seconds).alias("tick_start")).agg(F.sum("n").cast("bigint").alias("n"))
    return per_tick.filter("n != 0")


class DistinctDetectorStream(DetectorStream):
    """Detects bursts of distinct messages; delivering any record again changes nothing."""

    def _partial_counts(self, batch: DataFrame, batch_id: int) -> DataFrame:
        path = self.paths.spans
        increments.write_batch_by_day(line_spans(batch), path, batch_id, "first")
        fresh = increments.read_batch(self.spark, path, SPAN_SCHEMA, batch_id)
        hours = [row[0] for row in fresh.select("hour").distinct().collect()]
        near = [((hour - 1) * HOUR, (hour + 2) * HOUR - 1) for hour in hours]
        stored = increments.read_days(self.spark, path, SPAN_SCHEMA, increments.days_within(self.spark, path, near), batch_id)
        if hours:
            stored = stored.filter(F.col("hour").between(min(hours) - 1, max(hours) + 1))
        same_lines = stored.join(fresh.select("digest").distinct(), "digest", "left_semi")
        return saved(changed_counts(same_lines, batch_id, self.cfg.tick_seconds), "changed-counts")
