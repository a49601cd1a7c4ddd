"""From transport records to message lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstwatch.functions.text import decode_payload, line_array, line_count


def with_line_count(records: DataFrame) -> DataFrame:
    """Add ``n_lines``, the record's number of message lines.

    Counting jobs read only ``arrival_time`` and ``payload`` and never build
    per-line rows.
    """
    return records.withColumn("n_lines", line_count(decode_payload(F.col("payload"))))


def record_lines(records: DataFrame, keep: tuple[str, ...] = ("seq_no", "shard", "arrival_time")) -> DataFrame:
    """One row per message line: the record's ``keep`` columns, ``line_no`` and ``line``.

    Every line counts, JSON or not, and repeated records give repeated lines.
    """
    return records.select(
        *keep,
        F.posexplode(line_array(decode_payload(F.col("payload")))).alias("line_no", "line"),
    )
