"""Trend reports on a stream of shard records.

Each micro-batch counts its tokens per ``(report, window, token)`` and adds
the counts to the partial store, so the reports over the summed counts equal
a batch run whatever order rows arrive in.  Windows close once the newest
window start seen is ``close_after_seconds`` beyond their end; with ``echo``
each closing window's report is printed, and a late row reprints its window.
The store is laid out by day, and a batch reads only the days of the windows it
prints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstwatch.operators import trends
from burstwatch.plans.trends import REPORTS, contents
from burstwatch.sinks.console import print_lines
from burstwatch.streaming import increments

COUNT_SCHEMA = "report STRING, window_start TIMESTAMP, token STRING, n BIGINT"


class TrendStream:
    def __init__(self, spark: SparkSession, base: str, specs=REPORTS, k: int = 3, echo: bool = False, close_after_seconds: int = 300, checkpoint: str | None = None) -> None:
        self.spark = spark
        self.counts = f"{base}/state/counts"
        self.checkpoint = checkpoint or f"{base}/checkpoint"
        self.specs = tuple(specs)
        self.k = k
        self.echo = echo
        self.progress = f"{base}/state/progress"
        self.close_after = close_after_seconds

    def process(self, batch: DataFrame, batch_id: int) -> None:
        partial = trends.report_counts(contents(batch.select("arrival_time", "payload")), self.specs)
        increments.write_batch_by_day(partial, self.counts, batch_id, "window_start")
        if self.echo:
            self._print_closing(batch_id, final=False)

    def _print_closing(self, batch_id: int, final: bool) -> None:
        own = increments.read_batch(self.spark, self.counts, COUNT_SCHEMA, batch_id)
        own = own.select("report", "window_start").distinct()
        start = F.unix_seconds("window_start")
        before = increments.newest_before(self.spark, self.progress, batch_id)
        came = [] if final else [row[0] for row in own.select(start).distinct().collect()]
        newest = max([*came, *([before] if before is not None else [])], default=None)
        increments.note_newest(self.spark, self.progress, batch_id, newest)
        if newest is None:
            return
        lengths = {name: seconds for name, seconds, _ in self.specs}
        end = start + F.coalesce(*[F.when(F.col("report") == name, F.lit(s)) for name, s in lengths.items()])
        longest = max(lengths.values())
        closed_to = min(came, default=newest) if before is None else before - self.close_after
        horizon = newest + longest if final else newest - self.close_after
        spans = [(closed_to - longest, horizon), *((window, window) for window in came if window <= closed_to)]
        days = increments.days_within(self.spark, self.counts, spans)
        parts = increments.read_days(self.spark, self.counts, COUNT_SCHEMA, days, batch_id)
        totals = increments.summed(parts, ("report", "window_start", "token"))
        flagged = totals.join(own.withColumn("_touched", F.lit(True)), ["report", "window_start"], "left")
        closing = flagged.filter((end <= horizon) & ((end > closed_to) | F.coalesce("_touched", F.lit(False)))).drop("_touched")
        report = trends.rank_reports(closing, self.k)
        text = report.select(
            "report", "window_start", "rank",
            F.format_string("%s %s %d %s (%d tweets) of %d", "report", F.col("window_start").cast("string"), "rank", "token", "n", "distinct_tokens").alias("line"),
        )
        print_lines(text, order_by=("window_start", "report", "rank"))

    def start(self, source: DataFrame, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif interval:
            writer = writer.trigger(processingTime=interval)
        return writer.start()

    def run_available(self, source: DataFrame) -> None:
        self.start(source, available_now=True).awaitTermination()
        if self.echo:
            self._print_closing(increments.last_batch(self.spark, self.progress) + 1, final=True)

    def token_counts(self, report: str | None = None) -> DataFrame:
        """``report, window_start, token, n`` summed over every committed batch."""
        parts = increments.read_days(self.spark, self.counts, COUNT_SCHEMA, None)
        if report is not None:
            parts = parts.filter(F.col("report") == report)
        return increments.summed(parts, ("report", "window_start", "token"))

    def reports(self) -> DataFrame:
        return trends.rank_reports(self.token_counts(), self.k)
