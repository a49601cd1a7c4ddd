"""Wire messages counted per event-time minute, with a watermark.

This stream uses Spark's own stateful aggregation: messages are grouped by
the minute of their event time, the watermark trails the newest event time
by ``delay``, and each batch emits the new totals of the minutes it changed.
Messages older than the watermark are dropped, which bounds the state to the
minutes inside the delay.  A message dated after its arrival moves the
watermark no further than its arrival time does.  Totals land in batch
folders, the latest of each minute counts, and the trailing-hour counts are
computed from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstwatch.config import DEFAULT, DetectorConfig
from burstwatch.functions.time import floor_time
from burstwatch.operators import lines, score, ticks, wire
from burstwatch.streaming import increments

MINUTE_SCHEMA = "seen TIMESTAMP, tick_start TIMESTAMP, n BIGINT"


def minute_counts(records: DataFrame, cfg: DetectorConfig, delay: str) -> DataFrame:
    """Streaming ``seen, tick_start, n`` of wire messages per event-time tick.

    ``seen`` is the tick of the event time or, where that is earlier, of the arrival.
    """
    line_rows = lines.record_lines(records.select("arrival_time", "payload"), keep=("arrival_time",))
    timed = wire.parse_wire(line_rows).filter(F.col("event_time").isNotNull()).select(
        F.least("event_time", "arrival_time").alias("seen_at"),
        floor_time(F.col("event_time"), cfg.tick_seconds).alias("tick_start"),
    )
    window = F.window("seen_at", f"{cfg.tick_seconds} seconds")
    return (
        timed.withWatermark("seen_at", delay)
        .groupBy(window.alias("w"), "tick_start")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("seen"), "tick_start", "n")
    )


class EventTimeCounts:
    def __init__(self, spark: SparkSession, base: str, cfg: DetectorConfig = DEFAULT, delay: str = "10 minutes", checkpoint: str | None = None) -> None:
        self.spark = spark
        self.cfg = cfg
        self.delay = delay
        self.minutes = f"{base}/state/minutes"
        self.checkpoint = checkpoint or f"{base}/checkpoint"
        increments.ensure_table(spark, self.minutes, MINUTE_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        increments.write_batch(batch, self.minutes, batch_id)

    def start(self, source: DataFrame, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
        writer = (
            minute_counts(source, self.cfg, self.delay)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif interval:
            writer = writer.trigger(processingTime=interval)
        return writer.start()

    def run_available(self, source: DataFrame) -> None:
        self.start(source, available_now=True).awaitTermination()

    def scored(self) -> DataFrame:
        """``tick_start, sta_count, lta_count, score`` over the emitted minutes."""
        emitted = increments.read_batches(self.spark, self.minutes, MINUTE_SCHEMA)
        per_minute = increments.summed(increments.latest(emitted, ("seen", "tick_start"), ["n"]), ("tick_start",))
        counts = ticks.window_counts_from_ticks(per_minute, self.cfg)
        return counts.withColumn("score", score.score(self.cfg)).select("tick_start", "sta_count", "lta_count", "score")
