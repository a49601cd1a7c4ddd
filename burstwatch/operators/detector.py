"""The STA/LTA detector over message lines.

``tick_counts`` turns records into short and long counts per tick,
``attach_scores`` gives each message line its tick's score and
``detected_lines`` keeps the lines of detected ticks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstwatch.config import DetectorConfig
from burstwatch.functions.time import floor_time
from burstwatch.operators import lines, score, ticks


def record_tick_counts(
    records: DataFrame,
    cfg: DetectorConfig,
    time_col: str = "arrival_time",
    dense: bool = False,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Short and long line counts per tick straight from records.

    Only the record's time, payload and ``keys`` are read, and each record
    contributes its line count, so no per-line rows are made.  With ``dense``
    every tick from the first with lines to the last is present, else every
    tick whose long window holds lines.  ``keys`` give separate series.
    """
    counted = lines.with_line_count(records.select(*keys, time_col, "payload"))
    build = ticks.dense_window_counts if dense else ticks.window_counts
    return build(counted, cfg, time_col, F.col("n_lines"), keys=keys)


def keyed_tick_counts(rows: DataFrame, cfg: DetectorConfig, keys: Sequence[str], time_col: str = "arrival_time") -> DataFrame:
    """Counts per key and tick, one input row per message; keys never mix."""
    return ticks.window_counts(rows, cfg, time_col, keys=keys)


def with_tick(line_rows: DataFrame, cfg: DetectorConfig, time_col: str = "arrival_time") -> DataFrame:
    return line_rows.withColumn("tick_start", floor_time(F.col(time_col), cfg.tick_seconds))


def attach_scores(line_rows: DataFrame, tick_scores: DataFrame, cfg: DetectorConfig, time_col: str = "arrival_time") -> DataFrame:
    """Each line with its tick's ``score`` (many lines to one tick).

    The tick table has one row per tick.  Spark broadcasts it when its bytes
    are few, and else splits the partitions of burst ticks.
    """
    return with_tick(line_rows, cfg, time_col).join(tick_scores.select("tick_start", "score"), "tick_start")


def detected_lines(line_rows: DataFrame, detections: DataFrame, cfg: DetectorConfig, time_col: str = "arrival_time") -> DataFrame:
    """Lines of detected ticks with the tick's score."""
    return attach_scores(line_rows, detections, cfg, time_col)


def detections(records: DataFrame, cfg: DetectorConfig, time_col: str = "arrival_time") -> DataFrame:
    """Detected ticks: ``tick_start, sta_count, lta_count, score``."""
    return score.detected(record_tick_counts(records, cfg, time_col), cfg).select(
        "tick_start", "sta_count", "lta_count", "score"
    )


def with_warm_flag(detected: DataFrame, records: DataFrame, cfg: DetectorConfig, time_col: str = "arrival_time") -> DataFrame:
    """Adds ``is_warm``: a full long window of input lies behind the tick.

    The long window of tick ``t`` spans ``[t + tick - lta, t + tick)``, so it
    is full once ``t`` is at least ``lta - tick`` seconds after the tick of the
    first record read.  The first tick is a scalar subquery, one value
    aggregated partially on every task, so no rows are joined or shuffled.
    """
    first_tick = records.agg(F.min(floor_time(F.col(time_col), cfg.tick_seconds))).scalar()
    behind = F.unix_seconds(F.col("tick_start")) - F.unix_seconds(first_tick)
    return detected.withColumn("is_warm", behind >= F.lit(cfg.lta_seconds - cfg.tick_seconds))
