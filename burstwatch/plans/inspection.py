"""Detections exposed to SQL, their inferred schema and console reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.config import DEFAULT, DetectorConfig
from burstwatch.functions import json
from burstwatch.operators import detector, lines, score
from burstwatch.session import saved
from burstwatch.sinks.console import print_lines, printed
from burstwatch.sources.tables import read_shard_records

DETECTION_VIEW = "detected_lines"
REPORT_PREFIX = "Number of tweets per minute: "

# Per detected tick: the message count and its report line.
DETECTION_COUNT_SQL = f"""
SELECT tick_start,
       count(*) AS n_lines,
       concat('{REPORT_PREFIX}', CAST(count(*) AS STRING)) AS report
FROM {DETECTION_VIEW}
GROUP BY tick_start
"""

# Per detected tick: the schema inferred from the lines that are JSON.
DETECTION_SCHEMA_SQL = f"""
SELECT tick_start, schema_of_variant_agg(try_parse_json(line)) AS inferred_schema
FROM {DETECTION_VIEW}
GROUP BY tick_start
"""


def detected_line_rows(spark: SparkSession, root: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    records = read_shard_records(spark, root)
    found = detector.detections(records, cfg)
    line_rows = lines.record_lines(records, keep=("seq_no", "arrival_time"))
    return detector.detected_lines(line_rows, found, cfg)


def field_report(line_rows: DataFrame) -> DataFrame:
    """``field, type, n_lines`` over the lines that are JSON objects.

    Each object is exploded into its top-level fields; ``type`` is the one
    kind all non-null values share, else ``string``.  The aggregate is keyed
    by field name, so only a handful of small rows cross the shuffle.
    """
    parsed = json.with_parsed(line_rows.select("line"), F.col("line"))
    objects = parsed.filter(json.is_object(F.col("line"), F.col("_json")))
    fields = objects.select(F.explode(F.from_json("line", "map<string,variant>")).alias("field", "value"))
    kinds = fields.select("field", json.value_kind(F.schema_of_variant("value")).alias("kind"))
    grouped = kinds.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_lines"), F.collect_set("kind").alias("kinds")
    )
    single = F.when(F.size("kinds") == 1, F.get(F.col("kinds"), 0)).otherwise(F.lit("string"))
    return grouped.select("field", single.alias("type"), "n_lines")


def detection_schema(spark: SparkSession, root: str) -> DataFrame:
    """The schema inferred from the lines of all detected minutes, by field, which it also prints."""
    report = field_report(detected_line_rows(spark, root))
    text = F.format_string("%s: %s (%d lines)", "field", "type", "n_lines")
    return printed(report.withColumn("line", text), "schema", ("field",)).drop("line")


def inspect(detected: DataFrame) -> DataFrame:
    """Register detected lines for SQL, print each tick's schema and count.

    ``detected`` holds ``tick_start`` and ``line`` for every line of a
    detected tick.  All ticks are handled by one grouped query each.
    Returns ``tick_start, n_lines, report``.
    """
    rows = saved(detected.select("tick_start", "line"), "detected-lines")
    rows.createOrReplaceTempView(DETECTION_VIEW)
    schemas = rows.sparkSession.sql(DETECTION_SCHEMA_SQL).select(
        "tick_start", F.format_string("%s %s", F.col("tick_start").cast("string"), "inferred_schema").alias("line")
    )
    print_lines(schemas, order_by=("tick_start",))
    return printed(rows.sparkSession.sql(DETECTION_COUNT_SQL), "detection-counts", ("tick_start",), "report")


def inspect_detections(spark: SparkSession, root: str) -> DataFrame:
    """Per detected minute: its lines as a SQL table, their schema and count, both printed."""
    return inspect(detected_line_rows(spark, root))


def score_console(spark: SparkSession, root: str) -> DataFrame:
    """Print the score of every minute from the first with lines to the last."""
    counts = detector.record_tick_counts(read_shard_records(spark, root), DEFAULT, dense=True)
    scored = counts.select("tick_start", score.sta_lta(DEFAULT).alias("score"))
    return printed(scored.withColumn("line", F.col("score").cast("string")), "scores", ("tick_start",))


def detected_tick_stream_report(spark: SparkSession, root: str) -> DataFrame:
    """Print each detected minute as a ``(1,score)`` line."""
    found = detector.detections(read_shard_records(spark, root), DEFAULT)
    line = F.concat(F.lit("(1,"), F.col("score").cast("string"), F.lit(")")).alias("line")
    return printed(found.select("tick_start", "score", line), "detected-ticks", ("tick_start",))
