"""Stages that turn raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, root)``.  ``docs`` holds what the
stage before kept, and ``root`` the folder of the label and benchmark tables.
All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.llm.decontamination import without_passages
from burstwatch.llm.near_duplicates import without_near_duplicates
from burstwatch.llm.packing import packed_sequences
from burstwatch.llm.personal_data import redacted
from burstwatch.llm.tables import read
from burstwatch.llm.toxicity import without_toxic
from burstwatch.session import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not toxic, as the labelled ones show it."""
    return without_toxic(docs, read(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with equal or nearly equal texts."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_passages(docs, read(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and ``n_chars`` counted anew."""
    clean = redacted(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences filled with the texts."""
    return packed_sequences(docs)


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_passages", drop_benchmark_passages),
    ("redact_personal_data", redact_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Every stage in turn over the ``documents`` table, each written and read again."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name)
    return docs
