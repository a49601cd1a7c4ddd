"""Raw feed statuses: parsing, validation and reshaping into wire messages.

A status passes when its line is a JSON object, its ``text`` is a string and
its ``created_at`` is a string of at least six parts at single spaces.  The
first failing check names the reject reason.  A passing status becomes a wire
message: the text with every newline removed and four parts of its creation
time, verbatim (any offset is ignored).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstwatch.functions import json
from burstwatch.functions.time import time_from_parts

PARSED_COLUMNS = ["line_id", "is_object", "kind", "status_id", "text", "created_at", "lang", "user_id"]
WIRE_COLUMNS = ["content", "year", "month", "date", "time"]


def parse_statuses(feed: DataFrame) -> DataFrame:
    """Feed lines with the status fields the jobs use, one row per line.

    ``kind`` is ``status`` for a string text, ``delete`` or ``limit`` for the
    notices of those names, ``other`` for any other object and NULL for a line
    that is not a JSON object.  Other columns of ``feed`` are kept.
    """
    value = F.col("value")
    parsed = F.col("_json")
    base = json.with_parsed(feed, value)
    is_obj = json.is_object(value, parsed)
    text = F.when(is_obj, json.string_field(parsed, "$.text"))
    kind = (
        F.when(~is_obj, F.lit(None).cast("string"))
        .when(text.isNotNull(), "status")
        .when(json.field_type(parsed, "$.delete").isNotNull(), "delete")
        .when(json.field_type(parsed, "$.limit").isNotNull(), "limit")
        .otherwise("other")
    )
    return base.select(
        *feed.columns,
        is_obj.alias("is_object"),
        kind.alias("kind"),
        F.when(is_obj, json.integer_field(parsed, "$.id")).alias("status_id"),
        text.alias("text"),
        F.when(is_obj, json.string_field(parsed, "$.created_at")).alias("created_at"),
        F.when(is_obj, json.string_field(parsed, "$.lang")).alias("lang"),
        F.when(is_obj, json.integer_field(parsed, "$.user.id")).alias("user_id"),
        F.when(is_obj, json.integer_field(parsed, "$.delete.status.id")).alias("deleted_id"),
    )


def with_reject_reason(statuses: DataFrame) -> DataFrame:
    """Add ``reject_reason``: NULL for a passing status, else the first failure."""
    parts = F.split(F.col("created_at"), " ")
    reason = (
        F.when(~F.col("is_object"), "invalid_json")
        .when(F.col("text").isNull(), "bad_text")
        .when(F.col("created_at").isNull() | (F.size(parts) < 6), "bad_created_at")
    )
    return statuses.withColumn("reject_reason", reason)


def to_wire(passing: DataFrame) -> DataFrame:
    """Reshape passing statuses: wire fields, time pieces and ``event_time``."""
    parts = F.split(F.col("created_at"), " ")
    shaped = passing.withColumns(
        {
            "content": F.replace(F.col("text"), F.lit("\n"), F.lit("")),
            "year": F.get(parts, 5),
            "month": F.get(parts, 1),
            "date": F.get(parts, 2),
            "time": F.get(parts, 3),
        }
    )
    pieces = F.split(F.col("time"), ":")
    return shaped.withColumns(
        {
            "hour": F.get(pieces, 0),
            "minute": F.get(pieces, 1),
            "second": F.get(pieces, 2),
            "event_time": time_from_parts(F.col("year"), F.col("month"), F.col("date"), F.col("time")),
        }
    )


def validate(feed: DataFrame) -> DataFrame:
    """Parsed feed lines with ``reject_reason`` (NULL when the line passes)."""
    return with_reject_reason(parse_statuses(feed))


def wire_record(wire: DataFrame, key: str = "one") -> DataFrame:
    """The keyed record the producer publishes: ``partition_key`` and JSON ``data``."""
    data = F.to_json(F.struct(*[F.col(c) for c in WIRE_COLUMNS]))
    return wire.withColumn("partition_key", F.lit(key)).withColumn("data", data)
