"""The detector job: replay recorded shard records through every output.

One run counts lines per tick once, then writes three text archives (scored
lines of every non-empty tick, short and long counts of every tick, lines of
detected ticks), prints each detection's line count and exposes the detected
lines to SQL.  Archives are replaced tick by tick, so a rerun over the same
input leaves them unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.config import DEFAULT, DetectorConfig
from burstwatch.operators import detector, lines, score
from burstwatch.plans import inspection
from burstwatch.session import checkpoint_root, scratch_path
from burstwatch.sinks import archive
from burstwatch.sources.tables import read_shard_records

SCORED = ["tick_start", "sta_count", "lta_count", "score"]


@dataclass(frozen=True)
class ArchivePaths:
    scored: str
    counts: str
    detections: str

    @classmethod
    def under(cls, base: str) -> "ArchivePaths":
        return cls(f"{base}/scored", f"{base}/counts", f"{base}/detections")


def dense_counts(records: DataFrame, cfg: DetectorConfig) -> DataFrame:
    """Counts of every tick from the first with lines to the last, with ``score``.

    The result has one row per tick; it is checkpointed so every output of a
    run reuses it without rescanning the records.
    """
    checkpoint_root(records.sparkSession)
    counts = detector.record_tick_counts(records, cfg, dense=True)
    return counts.withColumn("score", score.score(cfg)).checkpoint(eager=True)


def archive_scored_lines(records: DataFrame, tick_scores: DataFrame, cfg: DetectorConfig, path: str) -> None:
    """Every line of every non-empty tick as ``(line,score)``, per tick folder."""
    line_rows = lines.record_lines(records.select("seq_no", "arrival_time", "payload"), keep=("arrival_time",))
    scored = detector.attach_scores(line_rows, tick_scores.filter(F.col("sta_count") > 0), cfg)
    archive.write_text_archive(scored, path, archive.render_pair(F.col("line"), F.col("score")))


def archive_tick_counts(counts: DataFrame, path: str) -> None:
    """``(S,L)`` as doubles for every tick, empty ones included, per tick folder."""
    text = archive.render_pair(F.col("sta_count").cast("double"), F.col("lta_count").cast("double"))
    archive.write_text_archive(counts, path, text, one_row_per_tick=True)


def archive_detected_lines(records: DataFrame, found: DataFrame, cfg: DetectorConfig, path: str) -> None:
    """Lines of detected ticks as ``(line,score)``; other ticks write nothing."""
    line_rows = lines.record_lines(records.select("seq_no", "arrival_time", "payload"), keep=("arrival_time",))
    hits = detector.detected_lines(line_rows, found, cfg)
    archive.write_text_archive(hits, path, archive.render_pair(F.col("line"), F.col("score")))


def read_scored_archive(spark: SparkSession, path: str) -> DataFrame:
    """``tick_start, line, score`` from a ``(line,score)`` archive."""
    raw = archive.read_text_archive(spark, path)
    line, value = archive.split_pair(F.col("value"))
    return raw.select("tick_start", line.alias("line"), value.cast("double").alias("score"))


def read_counts_archive(spark: SparkSession, path: str) -> DataFrame:
    """``tick_start, sta_count, lta_count`` from an ``(S,L)`` archive."""
    raw = archive.read_text_archive(spark, path)
    sta, lta = archive.split_pair(F.col("value"))
    return raw.select(
        "tick_start",
        sta.cast("double").cast("bigint").alias("sta_count"),
        lta.cast("double").cast("bigint").alias("lta_count"),
    )


def run_detector(spark: SparkSession, records: DataFrame, paths: ArchivePaths, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Run every output of the detector over ``records``; returns the detections."""
    counts = dense_counts(records, cfg)
    found = counts.filter((F.col("sta_count") > 0) & (F.col("score") > F.lit(cfg.threshold))).select(*SCORED)
    archive_scored_lines(records, counts, cfg, paths.scored)
    archive_tick_counts(counts, paths.counts)
    archive_detected_lines(records, found, cfg, paths.detections)
    detected = read_scored_archive(spark, paths.detections)
    inspection.inspect(detected)
    return found


def detect_bursts(spark: SparkSession, root: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Replay the STA/LTA detector over the shard records with all its outputs."""
    paths = ArchivePaths.under(scratch_path(spark, "detector"))
    return run_detector(spark, read_shard_records(spark, root), paths, cfg)


def detect_bursts_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Replay the detector with the literal score, which fires in quiet hours."""
    return detect_bursts(spark, root, DEFAULT.with_formula("as_written"))


def archive_scored(spark: SparkSession, root: str) -> DataFrame:
    """Archive every line with its minute's score, one folder per tick, and read it back."""
    path = scratch_path(spark, "scored")
    records = read_shard_records(spark, root)
    archive_scored_lines(records, dense_counts(records, DEFAULT), DEFAULT, path)
    return read_scored_archive(spark, path)


def archive_counts(spark: SparkSession, root: str) -> DataFrame:
    """Archive every minute's short and long counts as doubles, and read them back."""
    path = scratch_path(spark, "counts")
    archive_tick_counts(dense_counts(read_shard_records(spark, root), DEFAULT), path)
    return read_counts_archive(spark, path)


def archive_detections(spark: SparkSession, root: str) -> DataFrame:
    """Archive the lines of every detected minute with its score, and read them back."""
    path = scratch_path(spark, "detections")
    records = read_shard_records(spark, root)
    counts = dense_counts(records, DEFAULT)
    found = counts.filter((F.col("sta_count") > 0) & (F.col("score") > F.lit(DEFAULT.threshold)))
    archive_detected_lines(records, found, DEFAULT, path)
    return read_scored_archive(spark, path)
