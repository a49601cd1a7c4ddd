"""Bursts: longest runs of adjacent detected ticks, and what lies after them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstwatch.config import DetectorConfig
from burstwatch.functions import json
from burstwatch.functions.text import hashtags, tokens
from burstwatch.operators import score
from burstwatch.session import saved


def begins_burst(cfg: DetectorConfig, keys: Sequence[str] = ()) -> Column:
    """True for a detected tick whose tick before isn't detected, per key."""
    before = F.lag(F.unix_seconds("tick_start")).over(Window.partitionBy(*keys).orderBy("tick_start"))
    return F.coalesce(F.unix_seconds("tick_start") - before > cfg.tick_seconds, F.lit(True))


def with_onset(detected: DataFrame, cfg: DetectorConfig) -> DataFrame:
    """Detected ticks with the ``onset`` of their burst.

    The window that numbers them holds detected ticks alone, never messages.
    """
    run = F.unix_seconds("tick_start") / cfg.tick_seconds - F.row_number().over(Window.orderBy("tick_start"))
    return detected.withColumn("run", run).withColumn("onset", F.min("tick_start").over(Window.partitionBy("run"))).drop("run")


def _commonest(rows: DataFrame, value: str, k: int, name: str) -> DataFrame:
    """The ``k`` commonest values of each burst as a list, ties by code point."""
    counts = rows.filter(F.col(value).isNotNull()).groupBy("onset", value).agg(F.count("*").alias("n"))
    order = Window.partitionBy("onset").orderBy(F.desc("n"), F.asc(value))
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    ranked = F.array_sort(F.collect_list(F.struct("rank", F.col(value).alias("value"))))
    return top.groupBy("onset").agg(ranked.getField("value").alias(name))


def described(ticks: DataFrame, line_rows: DataFrame) -> DataFrame:
    """One row per burst of ``ticks``: span, size, peak, earliest message, main language and top hashtags.

    ``ticks`` are detected ones with their ``onset``.  ``line_rows`` hold the
    lines with ``tick_start`` and the record's ``arrival_time``, ``seq_no`` and
    ``shard``; those outside the bursts are left out.
    """
    spans = ticks.groupBy("onset").agg(
        F.max("tick_start").alias("last_tick"), F.sum("sta_count").alias("n_lines"), F.max("score").alias("peak_score")
    )
    inside = line_rows.join(ticks.select("tick_start", "onset"), "tick_start")
    parsed = json.with_parsed(inside, F.col("line")).filter(json.is_object(F.col("line"), F.col("_json")))
    fields = [json.string_field(F.col("_json"), f"$.{name}").alias(name) for name in ("content", "lang")]
    place = F.struct("arrival_time", "seq_no", "shard", "line_no").alias("place")
    messages = saved(parsed.select("onset", place, *fields).filter("content IS NOT NULL"), "burst-messages")
    first = messages.groupBy("onset").agg(F.min(F.struct("place", "content")).getField("content").alias("first_content"))
    tags = messages.select("onset", F.explode(hashtags(tokens(F.col("content")))).alias("tag"))
    return (
        spans.join(first, "onset", "left")
        .join(_commonest(messages, "lang", 1, "langs"), "onset", "left")
        .join(_commonest(tags, "tag", 3, "top_hashtags"), "onset", "left")
        .select(
            "onset",
            "last_tick",
            "n_lines",
            "peak_score",
            "first_content",
            F.get("langs", F.lit(0)).alias("lang"),
            F.coalesce("top_hashtags", F.array().cast("array<string>")).alias("top_hashtags"),
        )
    )


def latest_onsets(counts: DataFrame, cfg: DetectorConfig) -> DataFrame:
    """``tick_start, burst_onset``: for every tick with lines, the start of the latest burst that began by then.

    The latest onset is carried through each day on its own, and from day to
    day over one row a day.
    """
    day = F.floor(F.unix_seconds("tick_start") / 86_400).alias("day")
    starts = score.detected(counts, cfg).filter("tick_start IS NOT NULL").withColumn("begins", begins_burst(cfg))
    starts = starts.filter("begins").select("tick_start", F.col("tick_start").alias("onset"))
    ticks = counts.filter("sta_count > 0").select("tick_start", day).join(starts, "tick_start", "left")
    days = ticks.groupBy("day").agg(F.max("onset").alias("onset"))
    earlier = F.max("onset").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    in_day = F.max("onset").over(Window.partitionBy("day").orderBy("tick_start"))
    carried = ticks.withColumn("in_day", in_day).join(days.select("day", earlier.alias("earlier")), "day")
    return carried.select("tick_start", F.coalesce("in_day", "earlier").alias("burst_onset"))


def flagged_by_setting(counts: DataFrame, cfg: DetectorConfig, slopes: Sequence[float], offsets: Sequence[float]) -> DataFrame:
    """What each pair of slope ``m`` and offset ``b`` of the score would flag: ticks, bursts and lines.

    Every tick is scored with all settings at once; only flagged ticks go on.
    """
    grid = F.array(*(F.struct(F.lit(float(m)).alias("m"), F.lit(float(b)).alias("b")) for m in slopes for b in offsets))
    rate = F.col("sta_count") / (cfg.sta_seconds / 60)
    trailing = F.col("lta_count") / (cfg.lta_seconds / 60)
    scored = counts.filter("sta_count > 0").select("tick_start", "sta_count", "lta_count", F.inline(grid))
    found = scored.filter(rate / (F.col("m") * trailing + F.col("b")) > cfg.threshold)
    found = found.withColumn("begins", begins_burst(cfg, ("m", "b")))
    totals = found.groupBy("m", "b").agg(
        F.count("*").alias("detected_ticks"), F.count_if("begins").alias("bursts"), F.sum("sta_count").alias("detected_lines")
    )
    names = "detected_ticks", "bursts", "detected_lines"
    settings = counts.sparkSession.range(1).select(F.inline(grid))
    return settings.join(totals, ["m", "b"], "left").select("m", "b", *(F.coalesce(n, F.lit(0).cast("bigint")).alias(n) for n in names))
