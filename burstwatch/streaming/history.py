"""Trends over any span from small stored summaries.

Each batch of records leaves one summary per report and hour: a sketch of the
frequent tokens and a sketch of the distinct ones.  Both stay small however
many messages come, and both merge.  So the trends of a day or a week come
from the summaries of its hours, and no message is read again.  A summary lies
in its batch's folder, so a repeated batch replaces it and counts nothing twice.

The frequent-token sketch keeps counts for up to ``TRACKED`` tokens.  Its
counts are off by less than 0.1 % of all tokens in the span.  The distinct
totals have a standard error of 0.8 %.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstwatch.functions.text import hashtags, tokens
from burstwatch.functions.time import floor_time, shift_time
from burstwatch.operators import lines, wire
from burstwatch.streaming import increments

TRACKED = 10_000
DISTINCT_BITS = 14
HOUR, DAY, WEEK = 3_600, 86_400, 604_800
FIRST_MONDAY = 4 * DAY  # seconds from the epoch
TOP = 3
CANDIDATES = 50  # read from a sketch, so that equal counts are ordered by token

SUMMARY_SCHEMA = (
    "report STRING, hour_start TIMESTAMP, "
    "frequent STRUCT<sketch: BINARY, maxItemsTracked: INT, itemDataType: STRING, itemDataTypeDDL: STRING>, distinct_tokens BINARY"
)


def week_start(time: Column) -> Column:
    """Start of the week of ``time``, a Monday."""
    return shift_time(floor_time(shift_time(time, -FIRST_MONDAY), WEEK), FIRST_MONDAY)


def summaries(records: DataFrame) -> DataFrame:
    """Frequent and distinct token sketches of ``records`` by report and hour."""
    contents = wire.wire_content(lines.record_lines(records, keep=("arrival_time",)))
    split = contents.select(floor_time(F.col("arrival_time"), HOUR).alias("hour_start"), tokens(F.col("content")).alias("words"))
    reports = [F.struct(F.lit("words").alias("report"), "words"), F.struct(F.lit("hashtags").alias("report"), hashtags(F.col("words")).alias("words"))]
    rows = split.select("hour_start", F.inline(F.array(*reports))).select("report", "hour_start", F.explode("words").alias("token"))
    return rows.groupBy("report", "hour_start").agg(
        F.expr(f"approx_top_k_accumulate(token, {TRACKED})").alias("frequent"),
        F.hll_sketch_agg("token", DISTINCT_BITS).alias("distinct_tokens"),
    )


def trends_of(stored: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` commonest tokens of every hour, day and week, with distinct totals, from stored summaries."""
    hour = F.col("hour_start")
    starts = {"hour": hour, "day": floor_time(hour, DAY), "week": week_start(hour)}
    spans = F.array(*(F.struct(F.lit(name).alias("span"), start.alias("span_start")) for name, start in starts.items()))
    keys = "report", "span", "span_start"
    merged = stored.select("report", "frequent", "distinct_tokens", F.inline(spans)).groupBy(*keys).agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(frequent, {TRACKED}), {CANDIDATES})").alias("items"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_tokens")).cast("double").alias("distinct_estimate"),
    )
    found = merged.select(*keys, "distinct_estimate", F.inline("items")).withColumnRenamed("item", "token")
    order = Window.partitionBy(*keys).orderBy(F.desc("count"), "token")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(*keys, "rank", "token", F.col("count").alias("n"), "distinct_estimate")


class TrendHistory:
    """Keeps the summaries of a record stream under ``base`` and reports from them."""

    def __init__(self, spark: SparkSession, base: str) -> None:
        self.spark = spark
        self.summaries = f"{base}/summaries"
        self.checkpoint = f"{base}/checkpoint"
        increments.ensure_table(spark, self.summaries, SUMMARY_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        increments.write_batch(summaries(batch), self.summaries, batch_id)

    def start(self, source: DataFrame, **trigger) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        return writer.trigger(**trigger).start() if trigger else writer.start()

    def report(self) -> DataFrame:
        return trends_of(increments.read_batches(self.spark, self.summaries, SUMMARY_SCHEMA))
