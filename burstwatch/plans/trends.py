"""Trend reports over record lines: hashtag and word counts per tumbling window.

Windows are epoch-aligned buckets of the records' arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.operators import lines, terms, trends, wire
from burstwatch.session import saved
from burstwatch.sinks.console import print_lines, printed
from burstwatch.sources.tables import read_shard_records, read_tracked_terms

# The three reports of the trend job: name, window length, hashtags only.
REPORTS = (("hashtags_60s", 60, True), ("hashtags_10s", 10, True), ("words_60s", 60, False))


def contents(records: DataFrame) -> DataFrame:
    """``arrival_time, content`` of every wire message line of the records."""
    line_rows = lines.record_lines(records.select("arrival_time", "payload"), keep=("arrival_time",))
    return wire.wire_content(line_rows).select("arrival_time", "content")


def _windowed(spark: SparkSession, root: str, seconds: int, only_hashtags: bool) -> DataFrame:
    return trends.windowed_tokens(contents(read_shard_records(spark, root)), seconds, only_hashtags)


def hashtag_counts(spark: SparkSession, root: str, seconds: int = 60) -> DataFrame:
    """Occurrences of each hashtag per minute."""
    return trends.token_counts(_windowed(spark, root, seconds, True))


def hashtag_counts_10s(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each hashtag per 10 s window."""
    return hashtag_counts(spark, root, 10)


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word token per minute."""
    return trends.token_counts(_windowed(spark, root, 60, False))


def distinct_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Number of different hashtags in each minute that has any."""
    return trends.distinct_tokens(trends.token_counts(_windowed(spark, root, 60, True)))


def approx_distinct_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based estimate of the distinct hashtags per minute."""
    return trends.approx_distinct(_windowed(spark, root, 60, True))


def _top(spark: SparkSession, root: str, seconds: int, only_hashtags: bool) -> DataFrame:
    counts = trends.token_counts(_windowed(spark, root, seconds, only_hashtags))
    return trends.top_tokens(counts, 3).select("window_start", F.col("rank").cast("int"), "token", "n")


def top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent hashtags of every minute."""
    return _top(spark, root, 60, True)


def top_hashtags_10s(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent hashtags of every 10 s window."""
    return _top(spark, root, 10, True)


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent word tokens of every minute."""
    return _top(spark, root, 60, False)


def keyword_hits(spark: SparkSession, root: str, word: str = "this") -> DataFrame:
    """Per minute, the tokens exactly equal to ``word`` (case-sensitive)."""
    return trends.keyword_hits(_windowed(spark, root, 60, False), word)


def keyword_list_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per minute, the tokens equal to any active trend keyword."""
    keywords = terms.active_keywords(read_tracked_terms(spark, root))
    return trends.keyword_list_hits(_windowed(spark, root, 60, False), keywords)


def nested_hashtag_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day, every hashtag's total as one list sorted by hashtag."""
    return trends.nested_totals(contents(read_shard_records(spark, root)))


def trend_report(spark: SparkSession, root: str) -> DataFrame:
    """Top three hashtags over 60 s and 10 s and top three words over 60 s.

    One scan and one aggregate feed the three reports; each row carries the
    window's distinct total.  Every window's report is printed.
    """
    report = saved(trends.multi_report(contents(read_shard_records(spark, root)), REPORTS, 3), "trend-report")
    seconds = F.element_at(F.create_map(*[F.lit(v) for name, s, _ in REPORTS for v in (name, s)]), F.col("report"))
    print_lines(trends.report_lines(report, seconds), order_by=("report", "window_start", "line_no"))
    return report


def trend_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The per-minute hashtag report as text lines, header first, which it also prints."""
    report = trends.ranked_report(_windowed(spark, root, 60, True), 3)
    return printed(trends.report_lines(report, 60), "trend-lines", ("window_start", "line_no"))
