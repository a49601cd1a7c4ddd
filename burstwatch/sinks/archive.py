"""Text archives with one folder per tick.

Each archive line renders a pair as ``(a,b)``.  Folders are
``tick_start=YYYYMMDDTHHMMSSZ`` (UTC): names sort by time, a day's ticks
share a prefix, and a tick's lines live in one folder.  A write replaces the
archive it is given, so a rerun over the same input never duplicates lines,
and ticks without rows write nothing.

Line archives are rebalanced by tick before writing: adaptive execution
splits a hot tick, which can hold a large share of all lines, over several
files and packs quiet ticks together.  Archives with one row per tick cannot
skew; they are hash-partitioned by tick over the session's shuffle
partitions, so every core writes its share of the folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDER_FORMAT = "yyyyMMdd'T'HHmmss'Z'"
LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def render_pair(first: Column, second: Column) -> Column:
    """``(first,second)`` with both rendered as Spark renders them as text."""
    return F.concat(F.lit("("), first.cast("string"), F.lit(","), second.cast("string"), F.lit(")"))


def tick_folder(tick: Column) -> Column:
    """Partition value naming a tick's folder, in UTC whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(tick, F.current_timezone()), FOLDER_FORMAT)


def write_text_archive(
    rows: DataFrame,
    path: str,
    text: Column,
    tick_col: str = "tick_start",
    one_row_per_tick: bool = False,
    only_given_ticks: bool = False,
) -> None:
    """Write ``text`` per row into the tick's folder under ``path``.

    With ``only_given_ticks`` just the folders of ticks present in ``rows``
    are replaced and the rest of the archive stays, as a stream needs when it
    closes a few ticks at a time.
    """
    out = rows.select(text.alias("value"), tick_folder(F.col(tick_col)).alias("tick_start"))
    if one_row_per_tick:
        writers = int(out.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartition(writers, "tick_start")
    else:
        out = out.hint("rebalance", "tick_start")
    writer = out.write.mode("overwrite").option("lineSep", "\n")
    if only_given_ticks:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("tick_start").text(path)


def read_text_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived lines: ``tick_start TIMESTAMP, value STRING``.

    Folder listing runs as one Spark job whose tasks each list a share of the
    tick folders, rather than one task per folder.  An archive to which no
    tick wrote has no folders, and no rows.
    """
    previous = spark.conf.get(LISTING_PARALLELISM, None)
    spark.conf.set(LISTING_PARALLELISM, str(max(1, spark.sparkContext.defaultParallelism)))
    try:
        raw = spark.read.option("lineSep", "\n").text(path)
    finally:
        if previous is None:
            spark.conf.unset(LISTING_PARALLELISM)
        else:
            spark.conf.set(LISTING_PARALLELISM, previous)
    folder = F.col("tick_start") if "tick_start" in raw.columns else F.lit(None).cast("string")
    folder_time = F.to_timestamp(F.concat(folder, F.lit("+0000")), FOLDER_FORMAT + "Z")
    return raw.select(folder_time.alias("tick_start"), "value")


def split_pair(value: Column) -> tuple[Column, Column]:
    """Inverse of :func:`render_pair`: the text between the first ``(`` and the
    last ``,``, and the text after that comma, without the closing ``)``."""
    pattern = "(?s)^\\((.*),([^,]*)\\)$"
    return F.regexp_extract(value, pattern, 1), F.regexp_extract(value, pattern, 2)
