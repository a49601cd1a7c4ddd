"""Keyed record sinks: one record per message, with a partition key.

A message bus is the natural target (``format="kafka"`` with the bus's
options, writing ``key`` and ``value``); when no bus connector is installed
the records land as JSON files with the same two fields, which replays and
tests read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = "partition_key STRING, data STRING"


def write_records(records: DataFrame, path: str, key_col: str = "partition_key", data_col: str = "data", extra: tuple[str, ...] = ()) -> None:
    """Write ``(key, data)`` records, replacing earlier output at ``path``."""
    records.select(*extra, F.col(key_col).alias("partition_key"), F.col(data_col).alias("data")).write.mode(
        "overwrite"
    ).json(path)


def write_bus(records: DataFrame, options: dict[str, str], key_col: str = "partition_key", data_col: str = "data") -> None:
    """Publish ``(key, value)`` pairs through a message-bus connector."""
    records.select(F.col(key_col).alias("key"), F.col(data_col).alias("value")).write.format(
        options.get("format", "kafka")
    ).options(**{k: v for k, v in options.items() if k != "format"}).save()


def read_records(spark: SparkSession, path: str, schema: str = RECORD_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).json(path)
