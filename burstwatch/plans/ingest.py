"""Feed ingestion: from landed raw status lines to published wire records.

The feed was filtered on quake terms at its source, so ingestion applies no
term filter of its own; ``tracked_statuses`` shows which tracked terms each
status mentions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.config import DEFAULT
from burstwatch.operators import score, statuses, terms, ticks
from burstwatch.session import saved, scratch_path
from burstwatch.sinks import records
from burstwatch.sources.tables import read_feed_lines, read_tracked_terms

INGESTED_COLUMNS = ["line_id", "landed_at", "content", "year", "month", "date", "time", "event_time"]
QUARANTINE_COLUMNS = ["line_id", "value", "reject_reason"]


def _validated(spark: SparkSession, root: str) -> DataFrame:
    return statuses.validate(read_feed_lines(spark, root))


def _passing(spark: SparkSession, root: str) -> DataFrame:
    return _validated(spark, root).filter(F.col("reject_reason").isNull())


def parse_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw feed line with the status fields the jobs use."""
    return statuses.parse_statuses(read_feed_lines(spark, root)).select(*statuses.PARSED_COLUMNS)


def status_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines the producer skips, each with the first reason it fails."""
    return _validated(spark, root).filter(F.col("reject_reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def wire_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each valid status as a wire message, its time split and read as UTC."""
    return statuses.to_wire(_passing(spark, root)).select(
        "line_id", *statuses.WIRE_COLUMNS, "hour", "minute", "second", "event_time"
    )


def tracked_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Valid statuses whose cleaned text mentions an active tracked term."""
    wire = statuses.to_wire(_passing(spark, root)).select("line_id", "content")
    active = terms.active_terms(read_tracked_terms(spark, root))
    return terms.with_terms(wire, active).select("line_id", "content", "terms")


@dataclass(frozen=True)
class IngestOutputs:
    published: str
    quarantine: str
    ingested: str


def run_ingest(spark: SparkSession, feed: DataFrame, outputs: IngestOutputs, key: str = "one") -> DataFrame:
    """Validate feed lines, quarantine rejects, publish kept lines, keep the table.

    Writes the quarantine (``line_id, value, reject_reason``), one wire record
    per kept line keyed ``key``, and the ingested wire messages, each replacing
    earlier output so a rerun on the same input leaves them unchanged.  The
    validated lines are checkpointed once so the three writes share one parse.
    Returns the ingested table as written.
    """
    validated = saved(statuses.validate(feed).drop("_json"), "validated")
    validated.filter(F.col("reject_reason").isNotNull()).select(*QUARANTINE_COLUMNS).write.mode(
        "overwrite"
    ).parquet(outputs.quarantine)
    wire = statuses.to_wire(validated.filter(F.col("reject_reason").isNull()))
    records.write_records(statuses.wire_record(wire, key), outputs.published, extra=("line_id",))
    wire.select(*INGESTED_COLUMNS).write.mode("overwrite").parquet(outputs.ingested)
    return spark.read.parquet(outputs.ingested)


def ingest_feed(spark: SparkSession, root: str) -> DataFrame:
    """Run ingestion over the landed feed into fresh output folders."""
    base = scratch_path(spark, "ingest")
    outputs = IngestOutputs(f"{base}/published", f"{base}/quarantine", f"{base}/ingested")
    return run_ingest(spark, read_feed_lines(spark, root), outputs)


def publish_records(spark: SparkSession, root: str) -> DataFrame:
    """Publish each valid status as one keyed wire record and read them back."""
    path = scratch_path(spark, "published")
    wire = statuses.to_wire(_passing(spark, root))
    records.write_records(statuses.wire_record(wire), path, extra=("line_id",))
    return records.read_records(spark, path, "line_id BIGINT, " + records.RECORD_SCHEMA)


def detect_from_feed(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Burst minutes straight from landed feed lines, on the statuses' own times.

    Rejected lines are quarantined with their reason in ``quarantine``, by
    default a fresh folder; lines whose creation time is not a valid time are
    skipped.
    """
    validated = _validated(spark, root)
    rejected = validated.filter(F.col("reject_reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    rejected.write.mode("overwrite").parquet(quarantine or scratch_path(spark, "quarantine"))
    timed = statuses.to_wire(validated.filter(F.col("reject_reason").isNull())).filter(
        F.col("event_time").isNotNull()
    )
    counts = ticks.window_counts(timed.select("event_time"), DEFAULT, "event_time")
    return score.detected(counts, DEFAULT).select("tick_start", "sta_count", "lta_count", "score")
