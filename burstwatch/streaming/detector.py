"""The STA/LTA detector on a stream of shard records.

Every micro-batch

1. adds its per-tick line counts, and its lines when they are kept, to the
   partial store (:mod:`burstwatch.streaming.increments`);
2. closes the ticks the stream has moved past: a tick closes once the newest
   tick seen is ``close_after_seconds`` beyond it.  Closing scores the tick
   from the totals of every batch so far and records it, flagged when
   detected;
3. writes the scored-line, counts and detection archives of the closing
   ticks, replacing each such tick's folder, registers their lines for SQL and
   reports them.

The store is laid out by day.  A batch reads only the days whose ticks it
closes or reopens, so its work does not grow with the age of the stream.

With a ``clock`` a tick also closes when its time is over, though no record
comes: a heartbeat joins the source, so that every trigger runs a batch.

A row that arrives after its tick closed still counts: its batch reopens the
closed ticks whose long window holds it and closes them again with the new
totals.  :meth:`DetectorStream.finish` closes the remaining ticks once the
input has ended, so every output ends equal to a batch run over the same
rows, in whatever order they came.

State lives in files under the given locations and in the stream's
checkpoint, so a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstwatch.config import DEFAULT, DetectorConfig
from burstwatch.functions.time import floor_time, shift_time
from burstwatch.operators import bursts, lines, score, ticks
from burstwatch.plans import inspection
from burstwatch.session import saved
from burstwatch.sinks import archive
from burstwatch.sinks.console import print_lines
from burstwatch.sources.tables import existing
from burstwatch.streaming import increments

LINE_SCHEMA = "seq_no BIGINT, line_no INT, line STRING, tick_start TIMESTAMP, shard INT, arrival_time TIMESTAMP"
FORWARDED_SCHEMA = "seq_no BIGINT, line_no INT, line STRING, tick_start TIMESTAMP, score DOUBLE"
BURST_SCHEMA = (
    "onset TIMESTAMP, last_tick TIMESTAMP, n_lines BIGINT, peak_score DOUBLE, "
    "first_content STRING, lang STRING, top_hashtags ARRAY<STRING>"
)
DAY = 86_400
CLOSED_COLUMNS = ["sta_count", "lta_count", "score", "detected"]


@dataclass(frozen=True)
class StreamPaths:
    """Where a detector stream keeps its state and writes its outputs."""

    checkpoint: str
    counts: str
    lines: str
    progress: str
    totals: str
    spans: str
    closed: str
    forwarded: str
    bursts: str
    scored_archive: str
    counts_archive: str
    detections_archive: str

    @classmethod
    def under(cls, base: str, checkpoint: str | None = None) -> "StreamPaths":
        return cls(
            checkpoint or f"{base}/checkpoint",
            f"{base}/state/counts",
            f"{base}/state/lines",
            f"{base}/state/progress",
            f"{base}/state/totals",
            f"{base}/state/spans",
            f"{base}/state/closed",
            f"{base}/forwarded",
            f"{base}/bursts",
            f"{base}/archive/scored",
            f"{base}/archive/counts",
            f"{base}/archive/detections",
        )


class DetectorStream:
    """Runs the detector over a stream of records through ``foreachBatch``.

    ``messages`` says what is counted instead of record lines: it turns records
    into one row per message with ``arrival_time``, the time that counts, and
    ``keys``, which split the detector into independent series.  ``keep_lines`` stages every line so detected
    ticks can be listed and archived; ``archives`` writes the scored-line,
    counts and detection archives as ticks close; ``echo`` prints each closing tick's
    score and each detection's line count; ``inspect_lines`` registers the
    lines of each closing detected tick for SQL and reports their count;
    ``running_total`` prints the number of detections after every close;
    ``score_lines`` prints the bare score of each tick as it closes, quiet ticks included;
    ``forward`` sends every line on with its tick's score as the tick closes.
    ``catalogue`` describes each burst once it has ended.
    ``clock`` tells the time in seconds since the epoch to a stream that
    follows a live source.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: StreamPaths,
        cfg: DetectorConfig = DEFAULT,
        keys: Sequence[str] = (),
        messages: Callable[[DataFrame], DataFrame] | None = None,
        keep_lines: bool = False,
        archives: bool = False,
        echo: bool = False,
        inspect_lines: bool = False,
        running_total: bool = False,
        score_lines: bool = False,
        forward: bool = False,
        catalogue: bool = False,
        clock: Callable[[], float] | None = None,
        close_after_seconds: int = 60,
    ) -> None:
        if messages and (keep_lines or archives or inspect_lines or forward or catalogue):
            raise ValueError("only detectors of record lines keep lines or archives")
        if catalogue and (cfg.formula != "sta_lta" or cfg.m < 2):
            raise ValueError("bursts are reported for STA/LTA scores with m of at least 2, which end them within a day")
        self.spark = spark
        self.paths = paths
        self.cfg = cfg
        self.keys = tuple(keys)
        self.messages = messages
        self.keep_lines = keep_lines or archives or inspect_lines or forward or catalogue
        self.archives = archives
        self.echo = echo
        self.inspect_lines = inspect_lines
        self.running_total = running_total
        self.score_lines = score_lines
        self.forward = forward
        self.catalogue = catalogue
        self.clock = clock
        self.close_after = close_after_seconds
        key_schema = "".join(f"{k} STRING, " for k in self.keys)
        self.count_schema = f"{key_schema}tick_start TIMESTAMP, n BIGINT"
        self.closed_schema = (
            f"{key_schema}tick_start TIMESTAMP, sta_count BIGINT, lta_count BIGINT, score DOUBLE, detected BOOLEAN"
        )
        if catalogue:
            increments.ensure_table(spark, paths.bursts, BURST_SCHEMA)
        if forward:
            increments.ensure_table(spark, paths.forwarded, FORWARDED_SCHEMA)
        if archives:
            empty = spark.createDataFrame([], "tick_start TIMESTAMP, value STRING")
            for path in (paths.scored_archive, paths.counts_archive, paths.detections_archive):
                archive.write_text_archive(empty, path, F.col("value"), only_given_ticks=True)

    # -- per batch -------------------------------------------------------

    def _partial_counts(self, batch: DataFrame, batch_id: int) -> DataFrame:
        if self.messages is None:
            counted = lines.with_line_count(batch.select("arrival_time", "payload"))
            return ticks.per_tick(counted, self.cfg, "arrival_time", F.col("n_lines"))
        return ticks.per_tick(self.messages(batch), self.cfg, "arrival_time", keys=self.keys)

    def _staged_lines(self, batch: DataFrame) -> DataFrame:
        line_rows = lines.record_lines(batch)
        return line_rows.select(
            "seq_no",
            F.col("line_no").cast("int").alias("line_no"),
            "line",
            floor_time(F.col("arrival_time"), self.cfg.tick_seconds).alias("tick_start"),
            "shard",
            "arrival_time",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch; safe to repeat for the same ``batch_id``."""
        batch = batch.filter("arrival_time IS NOT NULL")
        increments.write_batch_by_day(self._partial_counts(batch, batch_id), self.paths.counts, batch_id, "tick_start")
        if self.keep_lines:
            increments.write_batch_by_day(self._staged_lines(batch), self.paths.lines, batch_id, "tick_start")
        self._close(batch_id, final=False)

    def finish(self) -> None:
        """Close every tick still open; call once the input has ended."""
        self._close(increments.last_batch(self.spark, self.paths.progress) + 1, final=True)

    # -- closing ---------------------------------------------------------

    def _close(self, batch_id: int, final: bool) -> None:
        own = increments.read_batch(self.spark, self.paths.counts, self.count_schema, batch_id)
        second = F.unix_seconds("tick_start")
        before = increments.newest_before(self.spark, self.paths.progress, batch_id)
        came = [] if final else [row[0] for row in own.select(second).distinct().collect()]
        now = [int(self.clock())] if self.clock and not final else []
        newest = max([*came, *now, *([before] if before is not None else [])], default=None)
        increments.note_newest(self.spark, self.paths.progress, batch_id, newest)
        if newest is None:
            return
        long_window = self.cfg.lta_seconds
        closed_to = min(came, default=newest) - 1 if before is None else before - self.close_after
        horizon = newest + long_window if final else newest - self.close_after
        late = [tick for tick in came if before is not None and tick <= closed_to]

        # Counts of a tick lie in its long window, and a late row changes the ticks of the long window after it.
        spans = [(closed_to - long_window, horizon), *((tick - long_window, tick + long_window) for tick in late)]
        days = increments.days_within(self.spark, self.paths.counts, spans)
        totals = increments.summed(
            increments.read_days(self.spark, self.paths.counts, self.count_schema, days, batch_id), (*self.keys, "tick_start")
        )
        counts = ticks.window_counts_from_ticks(totals, self.cfg, self.keys)
        scored = counts.withColumn("score", score.score(self.cfg)).withColumn(
            "detected", (F.col("sta_count") > 0) & (F.col("score") > F.lit(self.cfg.threshold))
        )
        closing = scored.filter((second > closed_to) & (second <= horizon))
        if late:
            offsets = F.explode(F.sequence(F.lit(0), F.lit(self.cfg.lta_ticks - 1))).alias("k")
            changed = own.filter(second <= closed_to).select(*self.keys, "tick_start", offsets)
            moved = shift_time(F.col("tick_start"), F.col("k") * self.cfg.tick_seconds).alias("tick_start")
            reopened = changed.select(*self.keys, moved).filter(second <= closed_to).distinct()
            on = [scored[key].eqNullSafe(reopened[key]) for key in (*self.keys, "tick_start")]
            closing = closing.unionByName(scored.join(reopened, on, "left_semi"))
        columns = [*self.keys, "tick_start", *CLOSED_COLUMNS]
        increments.write_batch_by_day(closing.select(*columns), self.paths.closed, batch_id, "tick_start")
        closed_now = increments.read_batch(self.spark, self.paths.closed, self.closed_schema, batch_id).select(*columns)
        if self.score_lines:
            self._print_scores(closed_now, closed_to, min(horizon, newest))
        self._publish(closed_now, batch_id)

    def _print_scores(self, closed_now: DataFrame, after: int, upto: int) -> None:
        """Print the scores of ``closed_now``, and 0 for the ticks between two times whose long window is empty."""
        step = self.cfg.tick_seconds
        grid = self.spark.range((after // step + 1) * step, upto + 1, step).select(F.timestamp_seconds("id").alias("tick_start"))
        quiet = grid.join(closed_now, "tick_start", "left_anti").withColumn("score", F.lit(0.0))
        scores = closed_now.filter(F.unix_seconds("tick_start") <= upto).select("tick_start", "score").unionByName(quiet)
        print_lines(scores, "score", order_by=("tick_start",))

    def _detections_so_far(self, closed_now: DataFrame, batch_id: int) -> int:
        """The total of the batch before, corrected by the ticks that this batch closed or closed again."""
        total = increments.total_of(self.spark, self.paths.totals, batch_id - 1)
        if total is None:
            total = self._closed_in(None, batch_id - 1).filter("detected").count()
        days = {row[0] for row in closed_now.select(increments.utc_day(F.col("tick_start"))).distinct().collect()}
        again = closed_now.select(*self.keys, "tick_start").alias("now")
        earlier = self._closed_in(days, batch_id - 1).filter("detected").alias("then")
        on = [F.col(f"then.{key}").eqNullSafe(F.col(f"now.{key}")) for key in (*self.keys, "tick_start")]
        total += closed_now.filter("detected").count() - earlier.join(again, on, "left_semi").count()
        increments.note_total(self.spark, self.paths.totals, batch_id, total)
        return total

    def _lines_of(self, closed_now: DataFrame, batch_id: int, detected_only: bool = True) -> DataFrame:
        """Staged lines of the detected (else non-empty) ticks among ``closed_now``, with the score."""
        wanted = F.col("detected") if detected_only else F.col("sta_count") > 0
        found = closed_now.filter(wanted).select("tick_start", "score")
        days = {row[0] for row in found.select(increments.utc_day(F.col("tick_start"))).distinct().collect()}
        staged = increments.read_days(self.spark, self.paths.lines, LINE_SCHEMA, days, batch_id)
        return staged.join(found, "tick_start").select("seq_no", "line_no", "line", "tick_start", "score")

    def _withdraw(self, closed_now: DataFrame) -> None:
        """Empty the detection folders of ticks that late rows have pushed below the threshold."""
        kept = {folder.rpartition("=")[2]: folder for folder, _ in existing(self.spark, f"{self.paths.detections_archive}/tick_start=*")}
        folder = archive.tick_folder(F.col("tick_start")).alias("folder")
        for row in closed_now.filter("NOT detected AND sta_count > 0").select(folder).collect() if kept else ():
            if row["folder"] in kept:
                self.spark.createDataFrame([], "value STRING").write.mode("overwrite").text(kept[row["folder"]])

    def _report_bursts(self, closed_now: DataFrame, batch_id: int) -> None:
        """Describe the bursts that have ended and hold or touch a tick of ``closed_now``.

        Each tick of a burst holds ``m`` times the average of its long window, so
        a burst would have to grow without end to last for a day.  The ticks of one day before and after those that closed suffice.
        """
        step = self.cfg.tick_seconds
        second = F.unix_seconds("tick_start")
        first, last = closed_now.agg(F.min(second), F.max(second)).first()
        if first is None:
            increments.write_batch(self.spark.createDataFrame([], BURST_SCHEMA), self.paths.bursts, batch_id)
            return
        touched = closed_now.select(F.explode(F.array(*(shift_time(F.col("tick_start"), k * step) for k in (-1, 0, 1)))).alias("tick_start"))
        near = [(row[0] - DAY, row[0] + DAY) for row in closed_now.select(second - second % DAY).distinct().collect()]
        closed = self._closed_in(increments.days_within(self.spark, self.paths.closed, near), batch_id)
        newest = closed.agg(F.max(second)).first()[0]
        ticks = bursts.with_onset(closed.filter("detected"), self.cfg)
        onsets = ticks.join(touched.distinct(), "tick_start", "left_semi").select("onset").distinct()
        ended = ticks.groupBy("onset").agg(F.max(second).alias("last")).filter(F.col("last") < newest).select("onset")
        ticks = saved(ticks.join(onsets, "onset", "left_semi").join(ended, "onset", "left_semi"), "ended-bursts")
        days = {row[0] for row in ticks.select(increments.utc_day(F.col("tick_start"))).distinct().collect()}
        staged = increments.read_days(self.spark, self.paths.lines, LINE_SCHEMA, days, batch_id)
        increments.write_batch(bursts.described(ticks, staged), self.paths.bursts, batch_id)

    def _publish(self, closed_now: DataFrame, batch_id: int) -> None:
        if self.catalogue:
            self._report_bursts(closed_now, batch_id)
        if self.forward:
            increments.write_batch(self._lines_of(closed_now, batch_id, detected_only=False), self.paths.forwarded, batch_id)
        if self.archives:
            scored = self._lines_of(closed_now, batch_id, detected_only=False)
            archive.write_text_archive(
                scored, self.paths.scored_archive, archive.render_pair(F.col("line"), F.col("score")), only_given_ticks=True
            )
            pair = archive.render_pair(F.col("sta_count").cast("double"), F.col("lta_count").cast("double"))
            archive.write_text_archive(closed_now, self.paths.counts_archive, pair, one_row_per_tick=True, only_given_ticks=True)
            hits = self._lines_of(closed_now, batch_id)
            archive.write_text_archive(
                hits, self.paths.detections_archive, archive.render_pair(F.col("line"), F.col("score")), only_given_ticks=True
            )
            self._withdraw(closed_now)
        if self.echo:
            report = closed_now.select(
                "tick_start", F.format_string("%s score %s", F.col("tick_start").cast("string"), F.col("score")).alias("line")
            )
            print_lines(report, order_by=("tick_start",))
            detected = closed_now.filter("detected").select(
                "tick_start",
                F.format_string("%s detected %d lines", F.col("tick_start").cast("string"), F.col("sta_count")).alias("line"),
            )
            print_lines(detected, order_by=("tick_start",))
        if self.inspect_lines:
            inspection.inspect(self._lines_of(closed_now, batch_id))
        if self.running_total:
            print(f"detections so far: {self._detections_so_far(closed_now, batch_id)}")

    # -- running ---------------------------------------------------------

    def start(self, source: DataFrame, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
        """Start the query over a streaming DataFrame of shard records."""
        if self.clock and not available_now:
            beats = self.spark.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
            source = source.unionByName(beats.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in source.schema)))
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", self.paths.checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif interval:
            writer = writer.trigger(processingTime=interval)
        return writer.start()

    def run_available(self, source: DataFrame) -> None:
        """Process everything available now, then close the remaining ticks."""
        self.start(source, available_now=True).awaitTermination()
        self.finish()

    # -- results ---------------------------------------------------------

    def _closed_in(self, days: set[int] | None, upto: int | None = None) -> DataFrame:
        rows = increments.read_days(self.spark, self.paths.closed, self.closed_schema, days, upto)
        return increments.latest(rows, (*self.keys, "tick_start"), CLOSED_COLUMNS)

    def closed_ticks(self) -> DataFrame:
        """Every closed tick as last closed: counts, score and ``detected``."""
        return self._closed_in(None)

    def detections(self) -> DataFrame:
        return self.closed_ticks().filter("detected").select(*self.keys, "tick_start", "sta_count", "lta_count", "score")

    def detected_messages(self) -> DataFrame:
        """Every staged line of a detected tick with the tick's score."""
        found = self.detections().select("tick_start", "score")
        staged = increments.read_days(self.spark, self.paths.lines, LINE_SCHEMA, None)
        return staged.join(found, "tick_start").select("seq_no", "line_no", "line", "tick_start", "score")

    def reported_bursts(self) -> DataFrame:
        """Every burst that has ended, as last reported.

        A report whose burst late rows have since joined to another or undone
        no longer fits the detected ticks and is left out.
        """
        reports = increments.read_batches(self.spark, self.paths.bursts, BURST_SCHEMA)
        names = [field.name for field in self.spark.createDataFrame([], BURST_SCHEMA).schema]
        reports = increments.latest(reports, names[:2], names[2:])
        spans = bursts.with_onset(self.detections(), self.cfg).groupBy("onset").agg(F.max("tick_start").alias("last_tick"))
        return reports.join(spans, ["onset", "last_tick"], "left_semi").select(*names)

    def forwarded_lines(self) -> DataFrame:
        """Every line sent on, of each tick those of the last time it closed."""
        rows = increments.read_batches(self.spark, self.paths.forwarded, FORWARDED_SCHEMA)
        last = rows.groupBy("tick_start").agg(F.max(increments.BATCH_COL).alias(increments.BATCH_COL))
        return rows.join(last, ["tick_start", increments.BATCH_COL]).select("seq_no", "line_no", "line", "tick_start", "score")

    def read_detections_archive(self) -> DataFrame:
        return self._read_line_archive(self.paths.detections_archive)

    def read_scored_archive(self) -> DataFrame:
        return self._read_line_archive(self.paths.scored_archive)

    def _read_line_archive(self, path: str) -> DataFrame:
        raw = archive.read_text_archive(self.spark, path)
        line, value = archive.split_pair(F.col("value"))
        return raw.select("tick_start", line.alias("line"), value.cast("double").alias("score"))
