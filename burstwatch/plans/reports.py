"""Reports for those who run the feed: how shards deliver, and which bursts there were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstwatch.config import DEFAULT
from burstwatch.functions.text import decode_payload, line_array
from burstwatch.functions.time import floor_time
from burstwatch.operators import bursts, detector, lines, score, terms, ticks, wire
from burstwatch.session import saved
from burstwatch.sources.tables import read_shard_records, read_tracked_terms

LATE_SECONDS = 60
SLOPES, OFFSETS = (1, 2, 4, 8), (2, 5, 10, 20, 50)
SUGGESTIONS = 10


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per shard and hour: records, redelivered copies, lines, unusable lines and how late messages came.

    A record gives one row for itself and one for each of its lines, so the
    records are read and their lines parsed once.
    """
    records = (
        read_shard_records(spark, root)
        .groupBy("shard", "seq_no")
        .agg(F.min(F.struct("arrival_time", "payload")).alias("r"), F.count("*").alias("rows"))
        .select("shard", "rows", "r.*")
    )
    rows = records.select(
        "shard",
        "arrival_time",
        "rows",
        F.posexplode(F.concat(F.array(F.lit(None).cast("string")), line_array(decode_payload(F.col("payload"))))).alias("row_no", "line"),
    )
    is_record, is_message = F.col("row_no") == 0, F.col("event_time").isNotNull()
    lag = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / 1_000_000
    return (
        wire.parse_wire(rows)
        .groupBy("shard", floor_time(F.col("arrival_time"), 3600).alias("hour_start"))
        .agg(
            F.count_if(is_record).alias("records"),
            F.sum(F.when(is_record, F.col("rows") - 1)).alias("copies"),
            F.count_if(~is_record).alias("n_lines"),
            F.count_if(~is_record & ~is_message).alias("bad_lines"),
            F.count_if(is_message & (lag > LATE_SECONDS)).alias("late"),
            F.expr(
                "percentile_disc(0.5) WITHIN GROUP (ORDER BY (unix_micros(arrival_time) - unix_micros(event_time)) / 1000000D)"
            ).cast("double").alias("median_lag"),
        )
    )


def burst_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Every burst once: its span, size, peak, earliest message, main language and top hashtags."""
    records = read_shard_records(spark, root)
    found = saved(detector.detections(records, DEFAULT), "detections")
    ticks = saved(bursts.with_onset(found, DEFAULT), "bursts")
    return bursts.described(ticks, detector.with_tick(lines.record_lines(records), DEFAULT))


def messages_after_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Every message with the latest burst before it and the seconds since that burst began.

    Bursts begin with a minute, so all messages of a minute have the same
    latest burst.  It is found once for each minute and joined to its messages.
    """
    records = read_shard_records(spark, root)
    onsets = saved(bursts.latest_onsets(saved(detector.record_tick_counts(records, DEFAULT), "ticks"), DEFAULT), "onsets")
    contents = wire.wire_content(lines.record_lines(records, keep=("seq_no", "arrival_time")))
    since = (F.unix_micros("arrival_time") - F.unix_micros("burst_onset")) / 1_000_000
    return detector.with_tick(contents, DEFAULT).join(onsets, "tick_start", "left").select(
        "seq_no", F.col("line_no").cast("int").alias("line_no"), "content", "burst_onset", since.alias("seconds_after")
    )


def burst_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Burst minutes of the whole feed, of each language, of each shard and of each language on each shard.

    Lines are counted once, by language, shard and minute.  One aggregate over
    these counts gives the series of all four levels.
    """
    parsed = wire.with_line_lang(lines.record_lines(read_shard_records(spark, root), keep=("shard", "arrival_time")))
    counts = ticks.per_tick(parsed.select("lang", "shard", "arrival_time"), DEFAULT, "arrival_time", keys=("lang", "shard"))
    levels = [["tick_start"], ["tick_start", "lang"], ["tick_start", "shard"], ["tick_start", "lang", "shard"]]
    level = F.element_at(F.array(*map(F.lit, ("lang_shard", "lang", "shard", "all"))), 1 + F.grouping("shard") + 2 * F.grouping("lang"))
    # grouping() is 1 where a level does not divide by the column.
    series = counts.groupingSets(levels, "tick_start", "lang", "shard").agg(F.sum("n").alias("n"), level.alias("level"))
    keys = "level", "lang", "shard"
    found = score.detected(ticks.window_counts_from_ticks(series, DEFAULT, keys), DEFAULT)
    return found.select(*keys, "tick_start", "sta_count", "lta_count", "score")


def calibrate_detector(spark: SparkSession, root: str) -> DataFrame:
    """Minutes, bursts and lines that each setting of the score would flag."""
    counts = detector.record_tick_counts(read_shard_records(spark, root), DEFAULT)
    return bursts.flagged_by_setting(counts, DEFAULT, SLOPES, OFFSETS)


def suggest_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per language, the untracked words that burst messages hold more often than others."""
    records = read_shard_records(spark, root)
    found = saved(detector.detections(records, DEFAULT), "detections").select("tick_start", F.lit(True).alias("burst"))
    parsed = wire.parse_wire(lines.record_lines(records, keep=("arrival_time",))).filter("content IS NOT NULL")
    flagged = detector.with_tick(parsed, DEFAULT).join(found, "tick_start", "left")
    words = F.array_distinct(F.transform(F.regexp_extract_all("content", F.lit(terms.WORD_RUN), 0), F.lower))
    # The null word stands for the message itself, so that one pass counts messages and words.
    counted = flagged.select("lang", "burst", F.explode(F.concat(F.array(F.lit(None).cast("string")), words)).alias("word"))
    counted = counted.groupBy("lang", "word").agg(F.count("burst").alias("in_bursts"), F.count("*").alias("n"))
    counted = saved(counted.withColumn("others", F.col("n") - F.col("in_bursts")).drop("n"), "word-counts")
    totals = counted.filter("word IS NULL").select(F.col("lang").alias("of"), F.col("in_bursts").alias("all_bursts"), F.col("others").alias("all_others"))
    tracked = terms.active_terms(read_tracked_terms(spark, root)).select(F.col("term").alias("word"))
    rows = counted.filter("word IS NOT NULL").join(tracked, "word", "left_anti").join(totals, F.col("lang").eqNullSafe(F.col("of")))
    # Shares of one language have equal denominators, so these whole numbers order them exactly.
    whole = "decimal(38,0)"
    lead = F.col("in_bursts").cast(whole) * F.greatest("all_others", F.lit(1)) - F.col("others").cast(whole) * F.col("all_bursts")
    order = Window.partitionBy("lang").orderBy(F.desc("lead"), "word")
    ranked = rows.withColumn("lead", lead).filter("lead > 0").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= SUGGESTIONS).select(
        "lang",
        "rank",
        "word",
        F.coalesce(F.try_divide("in_bursts", "all_bursts"), F.lit(0.0)).alias("burst_share"),
        F.coalesce(F.try_divide("others", "all_others"), F.lit(0.0)).alias("other_share"),
    )
