"""Record lines read as wire messages, and the variants of the detector that
need per-line fields: event time, language and tracked term."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.config import DEFAULT
from burstwatch.operators import detector, lines, score, terms, wire
from burstwatch.sources.tables import read_shard_records, read_tracked_terms

SCORED = ["tick_start", "sta_count", "lta_count", "score"]


def _lines(spark: SparkSession, root: str, keep=("seq_no", "arrival_time")) -> DataFrame:
    return lines.record_lines(read_shard_records(spark, root), keep=keep)


def wire_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every record line parsed as a wire message, or the reason it is not one."""
    parsed = wire.parse_wire(_lines(spark, root, keep=("seq_no",)))
    return parsed.select(
        "seq_no", F.col("line_no").cast("int"), "reason", *wire.WIRE_FIELDS, "lang", "event_time"
    )


def _timed_wire(spark: SparkSession, root: str) -> DataFrame:
    parsed = wire.parse_wire(_lines(spark, root, keep=("seq_no",)))
    return parsed.filter(F.col("event_time").isNotNull()).select("event_time")


def tick_counts_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Wire messages per minute and trailing hour by their own event time."""
    counts = detector.keyed_tick_counts(_timed_wire(spark, root), DEFAULT, keys=(), time_col="event_time")
    return counts.filter(F.col("sta_count") > 0).select("tick_start", "sta_count", "lta_count")


def detected_ticks_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Burst minutes by event time: late and batched arrivals count when posted."""
    counts = detector.keyed_tick_counts(_timed_wire(spark, root), DEFAULT, keys=(), time_col="event_time")
    return score.detected(counts, DEFAULT).select(*SCORED)


def _lang_lines(spark: SparkSession, root: str) -> DataFrame:
    return wire.with_line_lang(_lines(spark, root)).select("arrival_time", "lang")


def tick_counts_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Counts per message language; lines without one form their own series."""
    counts = detector.keyed_tick_counts(_lang_lines(spark, root), DEFAULT, keys=("lang",))
    return counts.filter(F.col("sta_count") > 0).select("lang", "tick_start", "sta_count", "lta_count")


def detected_ticks_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Burst minutes per language, so a regional quake shows in its own series."""
    counts = detector.keyed_tick_counts(_lang_lines(spark, root), DEFAULT, keys=("lang",))
    return score.detected(counts, DEFAULT).select("lang", *SCORED)


def _term_mentions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    contents = wire.wire_content(_lines(spark, root, keep=("seq_no", "arrival_time")))
    active = terms.active_terms(read_tracked_terms(spark, root))
    return contents, active


def tracked_lines(spark: SparkSession, root: str) -> DataFrame:
    """Record lines whose wire content mentions an active tracked term."""
    contents, active = _term_mentions(spark, root)
    return terms.with_terms(contents, active).select("seq_no", F.col("line_no").cast("int"), "content", "terms")


def detected_ticks_by_term(spark: SparkSession, root: str) -> DataFrame:
    """Burst minutes per tracked term, counting only lines that mention it."""
    contents, active = _term_mentions(spark, root)
    found = terms.mentions(contents.select("arrival_time", "content"), active)
    counts = detector.keyed_tick_counts(found.select("term", "arrival_time"), DEFAULT, keys=("term",))
    return score.detected(counts, DEFAULT).select("term", *SCORED)
