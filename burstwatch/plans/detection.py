"""Batch replays of the burst detector over recorded shard records.

Lines are the records' payloads decoded as UTF-8 and split at newlines; ticks
are the records' arrival times floored to the tick.  ``S`` counts lines in a
tick, ``L`` in the long window ending with it, and the default score is
``S / (4 * L / 60 + 10)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.config import DEFAULT, TEST_SETTINGS, DetectorConfig
from burstwatch.functions.time import floor_time, shift_time
from burstwatch.operators import detector, lines, score
from burstwatch.sources.tables import read_shard_records

TICK_COLUMNS = ["tick_start", "sta_count", "lta_count"]
SCORED_COLUMNS = ["tick_start", "sta_count", "lta_count", "score"]


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_shard_records(spark, root)


def record_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every message line of every record, across all shards, in record order."""
    return lines.record_lines(_records(spark, root)).select(
        "seq_no", "shard", "arrival_time", F.col("line_no").cast("int"), "line"
    )


def tick_counts(spark: SparkSession, root: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Lines per minute and per trailing hour, for every minute with lines."""
    counts = detector.record_tick_counts(_records(spark, root), cfg)
    return counts.filter(F.col("sta_count") > 0).select(*TICK_COLUMNS)


def tick_counts_dense(spark: SparkSession, root: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Every minute from the first with lines to the last, with both scores."""
    counts = detector.record_tick_counts(_records(spark, root), cfg, dense=True)
    return counts.select(
        *TICK_COLUMNS,
        score.as_written(cfg).alias("score_as_written"),
        score.sta_lta(cfg).alias("score"),
    )


def tick_counts_test_settings(spark: SparkSession, root: str) -> DataFrame:
    """Counts with 10 s ticks, a 60 s short and a 180 s long window, both scores."""
    cfg = TEST_SETTINGS
    counts = detector.record_tick_counts(_records(spark, root), cfg)
    return counts.filter(F.col("sta_count") > 0).select(
        *TICK_COLUMNS,
        score.sta_lta(cfg).alias("score"),
        score.as_written(cfg).alias("score_as_written"),
    )


def score_sta_lta(spark: SparkSession, root: str) -> DataFrame:
    """STA/LTA score of every minute with lines."""
    counts = detector.record_tick_counts(_records(spark, root), DEFAULT)
    return score.scored(counts, DEFAULT).select(*SCORED_COLUMNS)


def score_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The literal ``(4 * (S / 60) + 10) / L`` of every minute with lines."""
    cfg = DEFAULT.with_formula("as_written")
    counts = detector.record_tick_counts(_records(spark, root), cfg)
    return score.scored(counts, cfg).select(*SCORED_COLUMNS)


def score_series_long(spark: SparkSession, root: str) -> DataFrame:
    """Both operands of the literal score per minute, as rows, with squares."""
    counts = detector.record_tick_counts(_records(spark, root), DEFAULT)
    return score.series_long(counts, DEFAULT)


def detected_ticks(spark: SparkSession, root: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Minutes whose STA/LTA score is above the threshold: when, and how large."""
    return detector.detections(_records(spark, root), cfg)


def detected_ticks_warm(spark: SparkSession, root: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Burst minutes with ``is_warm``, false while the long window is still filling.

    A minute flagged in the first hour after the first record is scored on a
    partial long window; ``is_warm`` tells those apart from settled ones.
    """
    records = _records(spark, root)
    return detector.with_warm_flag(detector.detections(records, cfg), records, cfg)


def detected_ticks_by_shard(spark: SparkSession, root: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Burst minutes per transport shard, to show a burst that reaches one shard only.

    Each shard is its own series: its short and long counts hold only its own
    lines.  Counts stay per record, so a hot shard adds tick rows, not lines.
    """
    counts = detector.record_tick_counts(_records(spark, root), cfg, keys=("shard",))
    return score.detected(counts, cfg).select("shard", *SCORED_COLUMNS)


def detected_ticks_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Minutes the literal formula flags; it holds exactly when ``L <= 10``."""
    return detector.detections(_records(spark, root), DEFAULT.with_formula("as_written"))


def detected_ticks_test_settings(spark: SparkSession, root: str) -> DataFrame:
    """Ticks the literal formula flags with 10 s ticks and 60 s / 180 s windows."""
    cfg = TEST_SETTINGS.with_formula("as_written")
    return detector.detections(_records(spark, root), cfg)


def detect_from_start_position(
    spark: SparkSession, root: str, start: str = "2026-03-05 00:00:00"
) -> DataFrame:
    """Detections of a detector started at ``start`` (UTC), reading only newer records.

    The long window counts only what was read, so the first hour after the
    start is scored on a partial window.  The filter reaches the Parquet scan.
    """
    start_ts = F.to_timestamp(F.lit(f"{start} +0000"), "yyyy-MM-dd HH:mm:ss Z")
    records = _records(spark, root).filter(F.col("arrival_time") >= start_ts)
    return detector.detections(records, DEFAULT)


def running_detections(spark: SparkSession, root: str) -> DataFrame:
    """For each detected minute, how many minutes have been detected so far."""
    found = detector.detections(_records(spark, root), DEFAULT).select("tick_start")
    return score.running_count(found).select("tick_start", "detections_so_far")


def _scores(spark: SparkSession, root: str, cfg: DetectorConfig) -> DataFrame:
    counts = detector.record_tick_counts(_records(spark, root), cfg)
    return score.scored(counts, cfg)


def scored_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message line with its minute's STA/LTA score."""
    records = _records(spark, root)
    tick_scores = score.scored(detector.record_tick_counts(records, DEFAULT), DEFAULT)
    line_rows = lines.record_lines(records, keep=("seq_no", "arrival_time"))
    joined = detector.attach_scores(line_rows, tick_scores, DEFAULT)
    return joined.select("seq_no", F.col("line_no").cast("int"), "line", "tick_start", "score")


def detected_messages(spark: SparkSession, root: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Every message line of each detected minute, with the minute's score."""
    records = _records(spark, root)
    found = detector.detections(records, cfg)
    line_rows = lines.record_lines(records, keep=("seq_no", "arrival_time"))
    joined = detector.detected_lines(line_rows, found, cfg)
    return joined.select("seq_no", F.col("line_no").cast("int"), "line", "tick_start", "score")


def short_window_rows(spark: SparkSession, root: str, short_seconds: int = 180, tick_seconds: int = 60) -> DataFrame:
    """Each line in every sliding short window that holds it.

    A window is named by its last tick, so a line appears under its own tick
    and the ``short_seconds / tick_seconds - 1`` ticks after it.
    """
    per_window = short_seconds // tick_seconds
    line_rows = lines.record_lines(_records(spark, root), keep=("seq_no", "arrival_time"))
    own = floor_time(F.col("arrival_time"), tick_seconds)
    later = F.explode(F.sequence(F.lit(0), F.lit(per_window - 1))).alias("k")
    return line_rows.select("seq_no", F.col("line_no").cast("int"), own.alias("own"), later).select(
        shift_time(F.col("own"), F.col("k") * tick_seconds).alias("tick_start"), "seq_no", "line_no"
    )
