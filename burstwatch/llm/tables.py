"""Readers of the document tables under a caller-given root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burstwatch.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` (``documents``, ``pages``, ``benchmark`` or ``labels``) with its stored columns."""
    return spark.read.parquet(table_path(spark, root, name))
