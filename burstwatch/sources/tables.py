"""Declared schemas and readers of the three input tables.

``shard_records`` holds transport records as a message stream delivered
them, ``feed_lines`` the raw lines of the filtered status feed and
``tracked_terms`` the subscription's terms and trend keywords.  Each table is
a directory or file of Parquet under a caller-given root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHARD_RECORDS_SCHEMA = (
    "seq_no BIGINT, shard INT, partition_key STRING, arrival_time TIMESTAMP, payload BINARY"
)
FEED_LINES_SCHEMA = "line_id BIGINT, landed_at TIMESTAMP, value STRING"
TRACKED_TERMS_SCHEMA = (
    "term_id BIGINT, term STRING, kind STRING, lang STRING, active BOOLEAN, added_at TIMESTAMP"
)


def existing(spark: SparkSession, pattern: str) -> list[tuple[str, bool]]:
    """Paths that match ``pattern`` on any store Spark can read, and whether each is a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [(status.getPath().toString(), status.isDirectory()) for status in found or ()]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder on any store Spark can write, so that a stream can wait for its first file."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` or ``name``, a file or a folder."""
    plain = f"{root}/{name}"
    return plain if existing(spark, plain) and not existing(spark, f"{plain}.parquet") else f"{plain}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(spark, root, name))


def read_shard_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shard_records", SHARD_RECORDS_SCHEMA)


def read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines", FEED_LINES_SCHEMA)


def read_tracked_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracked_terms", TRACKED_TERMS_SCHEMA)


def stream_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a table's Parquet files as they land in ``source_dir``.

    The files of a folder ``name.parquet`` or ``name`` are picked up, or else
    those named ``name*.parquet`` in ``source_dir`` itself.  Without any of
    these the table is missing, which is an error and not an empty stream.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for folder in (f"{source_dir}/{name}.parquet", f"{source_dir}/{name}"):
        if any(is_folder for _, is_folder in existing(spark, folder)):
            return reader.option("pathGlobFilter", "*.parquet").parquet(folder)
    if not existing(spark, f"{source_dir}/{name}*.parquet"):
        raise FileNotFoundError(f"no table {name} in {source_dir}")
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(source_dir)


def stream_shard_records(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return stream_table(spark, source_dir, "shard_records", SHARD_RECORDS_SCHEMA, **options)


def stream_feed_lines(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return stream_table(spark, source_dir, "feed_lines", FEED_LINES_SCHEMA, **options)
