"""Wire messages: the flat JSON lines the producer publishes.

A wire message is a JSON object whose ``content``, ``year``, ``month``,
``date`` and ``time`` are strings; ``lang`` is optional.  Its event time is
read from the date parts as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstwatch.functions import json
from burstwatch.functions.time import time_from_parts

WIRE_FIELDS = ("content", "year", "month", "date", "time")


def parse_wire(line_rows: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reason``, the wire fields, ``lang``, ``id`` and ``event_time`` to each line.

    ``reason`` is ``invalid_json`` for a line that is not a JSON object,
    ``missing_field`` when a wire field is absent or not a string, else NULL.
    Fields are kept when they are strings; ``event_time`` is NULL when
    ``reason`` is set or the parts form no valid time.

    ``reason`` and ``event_time`` come out of a one-element ``inline``, which
    Spark does not push filters through.  A filter on either then reads the
    column instead of working out all fields of each line a second time.
    """
    line = F.col(line_col)
    with_json = json.with_parsed(line_rows, line).withColumn("_is_object", json.is_object(line, F.col("_json")))
    fields = {name: json.string_field(F.col("_json"), f"$.{name}") for name in (*WIRE_FIELDS, "lang")}
    out = with_json.select("*", *[F.when(F.col("_is_object"), expr).alias(name) for name, expr in fields.items()])
    complete = F.lit(True)
    for name in WIRE_FIELDS:
        complete = complete & F.col(name).isNotNull()
    reason = F.when(~F.col("_is_object"), F.lit("invalid_json")).when(~complete, F.lit("missing_field"))
    event_time = F.when(
        reason.isNull(), time_from_parts(F.col("year"), F.col("month"), F.col("date"), F.col("time"))
    )
    out = out.withColumn("id", F.when(F.col("_is_object"), json.integer_field(F.col("_json"), "$.id")))
    checked = out.withColumn("_reason", reason).withColumn("_event_time", event_time).drop("_json", "_is_object")
    found = F.inline(F.array(F.struct(F.col("_reason").alias("reason"), F.col("_event_time").alias("event_time"))))
    return checked.select("*", found).drop("_reason", "_event_time")


def wire_content(line_rows: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are JSON objects with a string ``content``, with that ``content``.

    Only the one field is read, so token jobs skip the full wire check.
    """
    line = F.col(line_col)
    parsed = F.col("_json")
    content = F.when(json.is_object(line, parsed), json.string_field(parsed, "$.content"))
    with_content = json.with_parsed(line_rows, line).withColumn("content", content).drop("_json")
    return with_content.filter(F.col("content").isNotNull())


def with_line_lang(line_rows: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``lang``, the line's top-level ``lang`` when it is a JSON string, else NULL."""
    line = F.col(line_col)
    parsed = F.col("_json")
    lang = F.when(json.is_object(line, parsed), json.string_field(parsed, "$.lang"))
    return json.with_parsed(line_rows, line).withColumn("lang", lang).drop("_json")
