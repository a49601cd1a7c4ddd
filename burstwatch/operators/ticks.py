"""Short and long window counts per tick.

Rows are first counted per tick, with map-side partial aggregation, so a hot
minute that holds a large share of all messages collapses to one row per task
before any shuffle.  The trailing windows are then summed by sending each
tick's count to every tick whose long window holds it (``lta_ticks`` copies
of a tick row, not of a message) and aggregating by the receiving tick.  This
is a plain, fully parallel aggregate keyed by tick: no window frame pulls a
whole series into one task, and the same plan shape serves the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstwatch.config import DetectorConfig
from burstwatch.functions.time import floor_time, shift_time
from burstwatch.session import saved


def per_tick(
    rows: DataFrame,
    cfg: DetectorConfig,
    time_col: str,
    weight: Column | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Messages per tick: ``keys, tick_start, n``; only ticks with messages appear."""
    weight = F.lit(1) if weight is None else weight
    counted = rows.groupBy(*keys, floor_time(F.col(time_col), cfg.tick_seconds).alias("tick_start")).agg(
        F.sum(weight.cast("bigint")).alias("n")
    )
    return counted.filter("n > 0")


def window_counts_from_ticks(ticks: DataFrame, cfg: DetectorConfig, keys: Sequence[str] = ()) -> DataFrame:
    """``keys, tick_start, sta_count, lta_count`` for every tick with ``lta_count > 0``.

    ``sta_count`` counts the ``sta_ticks`` ticks ending with the tick and
    ``lta_count`` the ``lta_ticks`` ticks ending with it; ticks after the last
    message stay in the result while the long window still holds messages.
    """
    offset = F.explode(F.sequence(F.lit(0), F.lit(cfg.lta_ticks - 1))).alias("offset")
    spread = ticks.select(*keys, "tick_start", "n", offset).select(
        *keys,
        shift_time(F.col("tick_start"), F.col("offset") * cfg.tick_seconds).alias("tick_start"),
        F.when(F.col("offset") < cfg.sta_ticks, F.col("n")).otherwise(F.lit(0)).alias("sta_n"),
        F.col("n"),
    )
    return spread.groupBy(*keys, "tick_start").agg(
        F.sum("sta_n").alias("sta_count"), F.sum("n").alias("lta_count")
    )


def window_counts(
    rows: DataFrame,
    cfg: DetectorConfig,
    time_col: str,
    weight: Column | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Short and long counts of every tick whose long window holds rows."""
    return window_counts_from_ticks(per_tick(rows, cfg, time_col, weight, keys), cfg, keys)


def dense_window_counts(
    rows: DataFrame,
    cfg: DetectorConfig,
    time_col: str,
    weight: Column | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Counts of every tick from each series' first tick with rows to its last.

    Empty ticks get ``sta_count = 0``, and ``lta_count = 0`` after a long
    window without rows.  The tick range is generated from the series'
    bounds, one row per tick, and left-joined to the sparse counts.  The
    counts per tick are saved first, so that ``rows`` are read once.
    """
    ticks = saved(per_tick(rows, cfg, time_col, weight, keys), "ticks")
    counts = window_counts_from_ticks(ticks, cfg, keys)
    step = cfg.tick_seconds * 1_000_000
    bounds = ticks.groupBy(*keys).agg(
        F.unix_micros(F.min("tick_start")).alias("first_us"),
        F.unix_micros(F.max("tick_start")).alias("last_us"),
    )
    grid = bounds.select(
        *keys, F.explode(F.sequence("first_us", "last_us", F.lit(step))).alias("tick_us")
    ).select(*keys, F.timestamp_micros("tick_us").alias("tick_start"))
    on = [F.col(f"g.{k}").eqNullSafe(F.col(f"c.{k}")) for k in (*keys, "tick_start")]
    joined = grid.alias("g").join(counts.alias("c"), on, "left")
    return joined.select(
        *[F.col(f"g.{k}").alias(k) for k in keys],
        F.col("g.tick_start").alias("tick_start"),
        F.coalesce(F.col("c.sta_count"), F.lit(0)).cast("bigint").alias("sta_count"),
        F.coalesce(F.col("c.lta_count"), F.lit(0)).cast("bigint").alias("lta_count"),
    )
