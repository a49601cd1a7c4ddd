"""Trending hashtags and words per tumbling window.

Tokens are the ``content`` of wire messages split at single spaces, empty
tokens dropped, with case, punctuation and scripts kept.  Hashtags are tokens
starting with ``#``.  Counts are of occurrences, so a token repeated inside a
message counts each time.

Counting is a two-level aggregate keyed by ``(window_start, token)``.  Top-k
ranks within that aggregate's output: each ``(window, token)`` total lives in
exactly one partition, so Spark's per-partition group limit before the
window shuffle is exact and only ``k`` rows per window and partition move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstwatch.functions.text import hashtags, tokens
from burstwatch.functions.time import floor_time
from burstwatch.session import saved

REPORT_HEADER = "Top {k} topics in last {seconds} seconds ({total} total):"
REPORT_LINE = "{token} ({n} tweets)"


def windowed_tokens(contents: DataFrame, window_seconds: int, only_hashtags: bool, time_col: str = "arrival_time") -> DataFrame:
    """``window_start, tokens``: each message's token array in its window."""
    toks = tokens(F.col("content"))
    if only_hashtags:
        toks = hashtags(toks)
    return contents.select(
        floor_time(F.col(time_col), window_seconds).alias("window_start"), toks.alias("tokens")
    )


def token_counts(windowed: DataFrame) -> DataFrame:
    """``window_start, token, n``: occurrences of each token per window."""
    return (
        windowed.select("window_start", F.explode("tokens").alias("token"))
        .groupBy("window_start", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_tokens(counts: DataFrame, k: int = 3, keys: tuple[str, ...] = ("window_start",)) -> DataFrame:
    """The ``k`` tokens with the most occurrences per window, ties by token.

    Adds ``rank`` (1 to ``k``); a window with fewer tokens gives fewer rows.
    Tokens compare as UTF-8 bytes, which is code-point order.
    """
    order = Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc("token"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k)


def distinct_tokens(counts: DataFrame, keys: tuple[str, ...] = ("window_start",)) -> DataFrame:
    """``window_start, distinct_tokens``: how many different tokens each window holds."""
    return counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_tokens"))


def approx_distinct(windowed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``window_start, distinct_estimate`` from a HyperLogLog++ sketch per window.

    Sketches merge map-side, so no token crosses the shuffle.  With the
    default 1% relative standard deviation every window stays within 5%, and
    the estimate is never below one.
    """
    exploded = windowed.select("window_start", F.explode("tokens").alias("token"))
    return exploded.groupBy("window_start").agg(
        F.greatest(F.approx_count_distinct("token", rsd).cast("double"), F.lit(1.0)).alias("distinct_estimate")
    )


def keyword_hits(windowed: DataFrame, word: str) -> DataFrame:
    """``window_start, hits``: tokens exactly equal to ``word`` per window.

    Hits are counted inside each message's token array, so no per-token rows
    are made.
    """
    per_message = F.size(F.filter(F.col("tokens"), lambda t: t == F.lit(word)))
    counted = windowed.groupBy("window_start").agg(F.sum(per_message).cast("bigint").alias("hits"))
    return counted.filter(F.col("hits") > 0)


def keyword_list_hits(windowed: DataFrame, keywords: DataFrame) -> DataFrame:
    """``window_start, hits``: tokens equal to any keyword (exact, case kept)."""
    exploded = windowed.select("window_start", F.explode("tokens").alias("keyword"))
    matched = exploded.join(keywords.select("keyword"), "keyword")
    return matched.groupBy("window_start").agg(F.count(F.lit(1)).alias("hits"))


def nested_totals(contents: DataFrame, time_col: str = "arrival_time") -> DataFrame:
    """``day, totals``: per UTC day, every hashtag's occurrences as a sorted list.

    Totals are summed by ``(day, token)`` first; the gather then moves one
    small struct per hashtag and day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(time_col)) / 86400).cast("int"))
    per_day = contents.select(day.alias("day"), hashtags(tokens(F.col("content"))).alias("tokens"))
    counts = (
        per_day.select("day", F.explode("tokens").alias("token"))
        .groupBy("day", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy("day").agg(
        F.array_sort(F.collect_list(F.struct("token", "n"))).alias("totals")
    )


def ranked_report(windowed: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` tokens per window with the window's distinct total."""
    counts = saved(token_counts(windowed), "token-counts")
    top = top_tokens(counts, k)
    totals = distinct_tokens(counts)
    return top.join(totals, ["window_start"]).select(
        "window_start", F.col("rank").cast("int").alias("rank"), "token", "n", "distinct_tokens"
    )


def report_counts(contents: DataFrame, specs, time_col: str = "arrival_time") -> DataFrame:
    """Token occurrences for several reports from one pass over the messages.

    ``specs`` holds ``(name, window_seconds, only_hashtags)``.  Each message
    becomes one tagged token array per report, and a single aggregate keyed
    by ``(report, window_start, token)`` serves every report.  Returns
    ``report, window_start, token, n``.
    """
    toks = tokens(F.col("content"))
    tags = hashtags(toks)
    per_report = F.array(
        *[
            F.struct(
                F.lit(name).alias("report"),
                floor_time(F.col(time_col), seconds).alias("window_start"),
                (tags if only else toks).alias("tokens"),
            )
            for name, seconds, only in specs
        ]
    )
    tagged = contents.select(F.inline(per_report))
    return (
        tagged.select("report", "window_start", F.explode("tokens").alias("token"))
        .groupBy("report", "window_start", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rank_reports(counts: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` tokens per report and window, with the window's distinct total.

    Returns ``report, window_start, rank, token, n, distinct_tokens``.
    """
    keys = ("report", "window_start")
    top = top_tokens(counts, k, keys)
    totals = distinct_tokens(counts, keys)
    return top.join(totals, list(keys)).select(
        "report", "window_start", F.col("rank").cast("int").alias("rank"), "token", "n", "distinct_tokens"
    )


def multi_report(contents: DataFrame, specs, k: int = 3, time_col: str = "arrival_time") -> DataFrame:
    """Several ranked reports from one pass over the messages, whose counts are saved for both uses."""
    return rank_reports(saved(report_counts(contents, specs, time_col), "token-counts"), k)


def report_lines(report: DataFrame, window_seconds: int | Column, k: int = 3) -> DataFrame:
    """Render a ranked report: its rows' windows with ``line_no`` and ``line``.

    Line 0 is the header with the distinct total, lines 1 to ``k`` read
    ``TOKEN (N tweets)``.
    """
    seconds = F.lit(window_seconds) if isinstance(window_seconds, int) else window_seconds
    header = F.format_string(REPORT_HEADER.format(k=k, seconds="%d", total="%d"), seconds, F.col("distinct_tokens"))
    body = F.format_string(REPORT_LINE.format(token="%s", n="%d"), F.col("token"), F.col("n"))
    body = F.struct(F.col("rank").cast("int").alias("line_no"), body.alias("line"))
    both = F.array(F.struct(F.lit(0).alias("line_no"), header.alias("line")), body)
    keys = [c for c in ("report", "window_start") if c in report.columns]
    return report.select(*keys, F.inline(F.when(F.col("rank") == 1, both).otherwise(F.array(body))))
