"""Streaming jobs over landed tables, and their end-of-input results.

``run_detector_stream`` is the long-running detector: it reads shard-record
files as they land in a source folder, keeps its progress in a checkpoint
folder and writes its archives under an archive folder, until stopped.  The
other functions run one stream over a table folder until everything
available is processed, close what is still open, and return the stream's
final result, which equals the batch query over the same rows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstwatch.config import DEFAULT, DetectorConfig
from burstwatch.operators import lines, terms, wire
from burstwatch.plans.ingest import IngestOutputs
from burstwatch.plans.trends import REPORTS
from burstwatch.session import saved, scratch_path
from burstwatch.sources.tables import read_shard_records, read_tracked_terms, stream_feed_lines, stream_shard_records
from burstwatch.streaming.detector import DetectorStream, StreamPaths
from burstwatch.streaming.distinct import DistinctDetectorStream
from burstwatch.streaming.event_time import EventTimeCounts
from burstwatch.streaming.history import TrendHistory
from burstwatch.streaming.ingest import IngestStream
from burstwatch.streaming.monitor import FeedMonitor
from burstwatch.streaming.positions import after_positions, settled_positions
from burstwatch.streaming.trends import TrendStream

SCORED = ["tick_start", "sta_count", "lta_count", "score"]


def run_detector_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    archive_root: str,
    cfg: DetectorConfig = DEFAULT,
    interval: str = "60 seconds",
    max_files_per_trigger: int | None = None,
    start: str | dict[int, int] = "oldest",
) -> StreamingQuery:
    """Start the detector with all its outputs; returns the running query.

    A tick closes when its minute is over, though no record comes.  Scores,
    counts and detections are archived as ticks close, each tick's
    score and each detection's line count are printed, and detected lines are
    registered for SQL.  Restarting with the same ``checkpoint`` and
    ``archive_root`` resumes after the last committed batch.  ``start`` says
    where the first run begins: at the ``oldest`` records, at the ``newest``, or
    behind a sequence number by shard.
    """
    stream = DetectorStream(
        spark, StreamPaths.under(archive_root, checkpoint), cfg,
        archives=True, echo=True, inspect_lines=True, running_total=True, clock=time.time,
    )
    positions = settled_positions(spark, f"{archive_root}/start", start, read_shard_records(spark, source_dir))
    source = after_positions(stream_shard_records(spark, source_dir, max_files_per_trigger=max_files_per_trigger), positions)
    return stream.start(source, interval=interval)


def run_feed_monitor(spark: SparkSession, source_dir: str, base: str, interval: str = "10 seconds") -> list[StreamingQuery]:
    """Start the live monitor over feed lines as they land; the same ``base`` resumes it."""
    return FeedMonitor(spark, base, clock=time.time).start(stream_feed_lines(spark, source_dir), interval)


def monitor_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Burst minutes that the monitor finds in the landed feed, from raw lines over published records."""
    monitor = FeedMonitor(spark, scratch_path(spark, "monitor"))
    monitor.run_available(stream_feed_lines(spark, root))
    return monitor.alerts()


def stream_scored_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message line as the stream sends it on, with its minute's score."""
    return _detector(spark, root, "scored-stream", forward=True).forwarded_lines()


def stream_burst_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Every burst as the stream reports it once it has ended."""
    return _detector(spark, root, "burst-stream", catalogue=True).reported_bursts()


def _detector(spark: SparkSession, root: str, name: str, **options) -> DetectorStream:
    stream = DetectorStream(spark, StreamPaths.under(scratch_path(spark, name)), **options)
    stream.run_available(stream_shard_records(spark, root))
    return stream


def detect_bursts_stream(spark: SparkSession, root: str) -> DataFrame:
    """The detector stream with all its outputs; returns its detections."""
    base = scratch_path(spark, "detector-stream")
    stream = DetectorStream(
        spark, StreamPaths.under(base), archives=True, echo=True, inspect_lines=True, running_total=True
    )
    stream.run_available(stream_shard_records(spark, root))
    return stream.detections()


def stream_tick_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every minute whose trailing hour holds lines, with counts and score."""
    closed = _detector(spark, root, "tick-stream", echo=True).closed_ticks()
    return closed.filter(F.col("lta_count") > 0).select(*SCORED)


def stream_detected_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Burst minutes detected on the stream."""
    return _detector(spark, root, "detection-stream").detections()


def stream_detect_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Burst minutes of distinct messages: what is sent or delivered again within an hour raises no alarm."""
    stream = DistinctDetectorStream(spark, StreamPaths.under(scratch_path(spark, "distinct-stream")))
    stream.run_available(stream_shard_records(spark, root))
    return stream.detections()


def stream_running_detections(spark: SparkSession, root: str) -> DataFrame:
    """The number of burst minutes detected over the whole stream."""
    stream = _detector(spark, root, "running-stream", running_total=True)
    return stream.detections().agg(F.count(F.lit(1)).alias("detections"))


def stream_detected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every line of each detected minute with its score, from the stream."""
    stream = _detector(spark, root, "messages-stream", inspect_lines=True)
    return stream.detected_messages()


def stream_detected_ticks_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Burst minutes detected separately for each message language."""

    def by_lang(records: DataFrame) -> DataFrame:
        return wire.with_line_lang(lines.record_lines(records, keep=("arrival_time",))).select("arrival_time", "lang")

    return _detector(spark, root, "lang-stream", keys=("lang",), messages=by_lang).detections()


def stream_detected_ticks_by_term(spark: SparkSession, root: str) -> DataFrame:
    """Burst minutes detected separately for each active tracked term."""
    active = saved(terms.active_terms(read_tracked_terms(spark, root)), "terms")

    def by_term(records: DataFrame) -> DataFrame:
        contents = wire.wire_content(lines.record_lines(records, keep=("arrival_time",)))
        return terms.mentions(contents.select("arrival_time", "content"), active).select("arrival_time", "term")

    return _detector(spark, root, "term-stream", keys=("term",), messages=by_term).detections()


def stream_detected_ticks_event_time(spark: SparkSession, root: str, delay_seconds: int = 3600) -> DataFrame:
    """Burst minutes by the messages' own times; those that arrive later than ``delay_seconds`` never count."""

    def on_time(records: DataFrame) -> DataFrame:
        parsed = wire.parse_wire(lines.record_lines(records, keep=("arrival_time",)))
        lag = F.unix_micros("arrival_time") - F.unix_micros("event_time")
        return parsed.filter(lag <= delay_seconds * 1_000_000).select(F.col("event_time").alias("arrival_time"))

    return _detector(spark, root, "event-detection-stream", messages=on_time).detections()


def stream_score_console(spark: SparkSession, root: str) -> DataFrame:
    """The score of every minute from the first with lines to the last; the stream prints each as the minute closes."""
    closed = _detector(spark, root, "score-stream", score_lines=True).closed_ticks()
    filled = saved(closed.filter("sta_count > 0").select("tick_start", "score"), "filled-ticks")
    bounds = filled.agg(F.min("tick_start").alias("first"), F.max("tick_start").alias("last")).filter("first IS NOT NULL")
    grid = bounds.select(F.explode(F.sequence("first", "last", F.expr(f"INTERVAL {DEFAULT.tick_seconds} SECONDS"))).alias("tick_start"))
    scores = grid.join(filled, "tick_start", "left").select("tick_start", F.coalesce("score", F.lit(0.0)).alias("score"))
    return scores.withColumn("line", F.col("score").cast("string"))


def stream_archive_detections(spark: SparkSession, root: str) -> DataFrame:
    """The detection archive written as ticks close, read back."""
    return _detector(spark, root, "archive-stream", archives=True).read_detections_archive()


def _trends(spark: SparkSession, root: str, name: str, specs, echo: bool = False) -> TrendStream:
    stream = TrendStream(spark, scratch_path(spark, name), specs, echo=echo)
    stream.run_available(stream_shard_records(spark, root))
    return stream


def stream_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each hashtag per minute, counted on the stream."""
    stream = _trends(spark, root, "hashtag-stream", [("hashtags_60s", 60, True)])
    return stream.token_counts().select("window_start", "token", "n")


def stream_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent hashtags of every minute, from the stream."""
    stream = _trends(spark, root, "top-hashtag-stream", [("hashtags_60s", 60, True)])
    return stream.reports().select("window_start", "rank", "token", "n")


def trend_report_stream(spark: SparkSession, root: str) -> DataFrame:
    """The three trend reports on the stream, printing each closed window."""
    return _trends(spark, root, "trend-stream", REPORTS, echo=True).reports()


def trend_history(spark: SparkSession, root: str) -> DataFrame:
    """Top hashtags and words of every hour, day and week, from the summaries a stream has stored."""
    history = TrendHistory(spark, scratch_path(spark, "trend-history"))
    history.start(stream_shard_records(spark, root), availableNow=True).awaitTermination()
    return history.report()


def stream_tick_counts_event_time(spark: SparkSession, root: str, delay: str = "10 minutes") -> DataFrame:
    """Wire messages per event-time minute and trailing hour, late ones dropped."""
    stream = EventTimeCounts(spark, scratch_path(spark, "event-time-stream"), delay=delay)
    stream.run_available(stream_shard_records(spark, root))
    return stream.scored()


def ingest_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Feed ingestion run as a stream over the landed feed lines."""
    base = scratch_path(spark, "ingest-stream")
    outputs = IngestOutputs(f"{base}/published", f"{base}/quarantine", f"{base}/ingested")
    stream = IngestStream(spark, outputs, f"{base}/checkpoint")
    stream.run_available(stream_feed_lines(spark, root))
    return stream.ingested()
