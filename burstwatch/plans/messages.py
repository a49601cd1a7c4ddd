"""One clean table of messages from all records that were ever delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.operators import lines, wire
from burstwatch.session import scratch_path
from burstwatch.sources.tables import read_shard_records

MESSAGE_COLUMNS = ["event_time", "content", "lang", "id", "first_arrival", "deliveries"]


def write_message_table(records: DataFrame, messages: str, quarantine: str) -> None:
    """Write each message of ``records`` once, by event date, and every other line with its reason.

    Equal lines are one message, however often they were sent; they are
    counted before they are parsed.  Both outputs replace what an earlier run
    wrote.
    """
    line_rows = lines.record_lines(records, keep=("seq_no", "arrival_time"))
    unusable = wire.parse_wire(line_rows).filter("event_time IS NULL")
    reason = F.coalesce("reason", F.lit("bad_time")).alias("reason")
    unusable.select("seq_no", "line_no", "line", reason).write.mode("overwrite").parquet(quarantine)
    once = line_rows.groupBy("line").agg(F.min("arrival_time").alias("first_arrival"), F.count("*").alias("deliveries"))
    table = wire.parse_wire(once).filter("event_time IS NOT NULL").select(*MESSAGE_COLUMNS, F.to_date("event_time").alias("event_date"))
    table.write.mode("overwrite").partitionBy("event_date").parquet(messages)


def build_message_table(spark: SparkSession, root: str) -> DataFrame:
    """The message table of all recorded shard records, as written."""
    base = scratch_path(spark, "messages")
    write_message_table(read_shard_records(spark, root), f"{base}/messages", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/messages").select(*MESSAGE_COLUMNS)
