"""Exactly-once partial results of a stream, kept per micro-batch.

Each micro-batch aggregates its own rows, with map-side partial aggregation,
and writes the result into a folder named by its batch id, replacing what an
earlier attempt of the same batch wrote.  The stream's checkpoint records
which batches committed, so after a stop or a lost executor Spark replays at
most the batches that had not committed, and a replay overwrites instead of
adding.  Totals are sums over the batch folders, so the order in which rows
arrive never changes a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.sources.tables import existing

BATCH_COL = "batch_id"
PROGRESS_SCHEMA = "newest BIGINT"
TOTAL_SCHEMA = "total BIGINT"


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COL}={batch_id}"


def ensure_table(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty table at ``path`` so readers work before the first batch."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(batch_folder(path, -1))


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows, replacing any earlier attempt of the same batch."""
    rows.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: str, upto: int | None = None) -> DataFrame:
    """Rows of every committed batch (``upto`` and earlier when given), with ``batch_id``."""
    rows = spark.read.schema(f"{schema}, {BATCH_COL} BIGINT").parquet(path)
    if upto is not None:
        rows = rows.filter(F.col(BATCH_COL) <= upto)
    return rows


def summed(rows: DataFrame, keys: Sequence[str], value: str = "n") -> DataFrame:
    """Totals of ``value`` per key over all batches."""
    return rows.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def latest(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, ``columns`` as the latest batch wrote them."""
    picked = F.max_by(F.struct(*columns), F.col(BATCH_COL)).alias("_latest")
    return rows.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def last_batch(spark: SparkSession, progress: str) -> int:
    """Number of the last batch noted in ``progress``, or -1."""
    return max((int(folder.rpartition("=")[2]) for folder, _ in existing(spark, f"{progress}/{BATCH_COL}=*")), default=-1)


def newest_before(spark: SparkSession, progress: str, batch_id: int) -> int | None:
    """Newest time of all batches before ``batch_id``, in seconds since the epoch."""
    folder = batch_folder(progress, batch_id - 1)
    row = spark.read.schema(PROGRESS_SCHEMA).parquet(folder).first() if existing(spark, folder) else None
    return row and row["newest"]


def note_newest(spark: SparkSession, progress: str, batch_id: int, newest: int | None) -> None:
    write_batch(spark.createDataFrame([(newest,)], PROGRESS_SCHEMA), progress, batch_id)


def total_of(spark: SparkSession, totals: str, batch_id: int) -> int | None:
    """The running total that a batch noted, or None."""
    folder = batch_folder(totals, batch_id)
    row = spark.read.schema(TOTAL_SCHEMA).parquet(folder).first() if existing(spark, folder) else None
    return row and row["total"]


def note_total(spark: SparkSession, totals: str, batch_id: int, total: int) -> None:
    write_batch(spark.createDataFrame([(total,)], TOTAL_SCHEMA), totals, batch_id)


def days_within(spark: SparkSession, path: str, spans: list[tuple[int, int]]) -> set[int]:
    """Days stored at ``path`` that spans of seconds since the epoch touch."""
    stored = {int(folder.rpartition("=")[2]) for folder, _ in existing(spark, f"{path}/day=*")}
    return {day for day in stored if any(a // 86_400 <= day <= b // 86_400 for a, b in spans)}


def utc_day(time: Column) -> Column:
    """Days from the epoch to a timestamp, a number that every date has."""
    return F.floor(F.unix_seconds(time) / 86_400).cast("int")


def write_batch_by_day(rows: DataFrame, path: str, batch_id: int, time_col: str) -> None:
    """Write one batch's rows into a folder per UTC day, replacing any earlier attempt."""
    placed = rows.withColumn("day", utc_day(F.col(time_col))).withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
    writer = placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day", BATCH_COL).parquet(path)


def read_batch(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows that one batch wrote by day."""
    return _read_folders(spark, path, schema, [f for f, _ in existing(spark, f"{path}/day=*/{BATCH_COL}={batch_id}")])


def read_days(spark: SparkSession, path: str, schema: str, days: set[int] | None, upto: int | None = None) -> DataFrame:
    """Rows of the given days (all when None) from batches up to ``upto``; other folders are not even listed."""
    folders = [folder for folder, _ in existing(spark, f"{path}/day=*") if days is None or int(folder.rpartition("=")[2]) in days]
    rows = _read_folders(spark, path, schema, folders)
    return rows if upto is None else rows.filter(F.col(BATCH_COL) <= upto)


def _read_folders(spark: SparkSession, path: str, schema: str, folders: list[str]) -> DataFrame:
    full = f"{schema}, day INT, {BATCH_COL} BIGINT"
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(*folders)
