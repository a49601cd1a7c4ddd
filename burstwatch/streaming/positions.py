"""Where a stream of records begins: at the oldest ones, at the newest, or at a position in each shard.

A position is the sequence number of the last record that is not to be read.
Positions are settled once, when the stream first starts, and kept beside its
checkpoint.  A stream that is started again reads on from its checkpoint, with
the same positions, so records that came while it stood still are not lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.sources.tables import existing

POSITION_SCHEMA = "shard INT, seq_no BIGINT"


def settled_positions(spark: SparkSession, path: str, start: str | dict[int, int], landed: DataFrame) -> dict[int, int]:
    """Positions kept at ``path``, or those that ``start`` gives, which are kept from now on.

    ``start`` is ``"oldest"``, ``"newest"`` (behind all ``landed`` records) or
    a position by shard.  Shards without a position are read from the start.
    """
    if not existing(spark, f"{path}/_SUCCESS"):
        if start == "newest":
            given = landed.groupBy("shard").agg(F.max("seq_no").alias("seq_no"))
        elif start == "oldest" or isinstance(start, dict):
            given = spark.createDataFrame(list({} if start == "oldest" else start.items()), POSITION_SCHEMA)
        else:
            raise ValueError("start must be 'oldest', 'newest' or positions by shard")
        given.write.mode("overwrite").parquet(path)
    return {row["shard"]: row["seq_no"] for row in spark.read.schema(POSITION_SCHEMA).parquet(path).collect()}


def after_positions(records: DataFrame, positions: dict[int, int]) -> DataFrame:
    """``records`` behind the given positions; the filter reaches the scan of the source."""
    skipped = F.lit(False)
    for shard, seq_no in sorted(positions.items()):
        skipped = skipped | ((F.col("shard") == shard) & (F.col("seq_no") <= seq_no))
    return records.filter(~skipped) if positions else records
