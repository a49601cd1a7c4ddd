"""Scores, detections and running totals over tick counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstwatch.config import DetectorConfig


def sta_lta(cfg: DetectorConfig, sta: Column | None = None, lta: Column | None = None) -> Column:
    """``sta_rate / (m * lta_rate + b)`` with both rates in messages per minute."""
    sta = F.col("sta_count") if sta is None else sta
    lta = F.col("lta_count") if lta is None else lta
    sta_rate = sta.cast("double") / F.lit(cfg.sta_seconds / 60.0)
    lta_rate = lta.cast("double") / F.lit(cfg.lta_seconds / 60.0)
    return F.try_divide(sta_rate, F.lit(cfg.m) * lta_rate + F.lit(cfg.b))


def sta_term(cfg: DetectorConfig, sta: Column | None = None) -> Column:
    """The literal formula's numerator ``m * (S / 60) + b``."""
    sta = F.col("sta_count") if sta is None else sta
    return F.lit(cfg.m) * (sta.cast("double") / F.lit(60.0)) + F.lit(cfg.b)


def as_written(cfg: DetectorConfig, sta: Column | None = None, lta: Column | None = None) -> Column:
    """The literal ``(m * (S / 60) + b) / L``; NULL when ``L = 0``.

    It fires when the hour holds few messages, not during bursts.
    """
    lta = F.col("lta_count") if lta is None else lta
    return F.try_divide(sta_term(cfg, sta), lta.cast("double"))


def score(cfg: DetectorConfig, sta: Column | None = None, lta: Column | None = None) -> Column:
    """The score the configuration selects."""
    if cfg.formula == "as_written":
        return as_written(cfg, sta, lta)
    return sta_lta(cfg, sta, lta)


def scored(counts: DataFrame, cfg: DetectorConfig) -> DataFrame:
    """Counts of non-empty ticks with their ``score``."""
    return counts.filter(F.col("sta_count") > 0).withColumn("score", score(cfg))


def detected(counts: DataFrame, cfg: DetectorConfig) -> DataFrame:
    """Ticks with messages whose score is strictly above the threshold.

    Consecutive detected ticks stay separate rows.
    """
    return scored(counts, cfg).filter(F.col("score") > F.lit(cfg.threshold))


def series_long(counts: DataFrame, cfg: DetectorConfig) -> DataFrame:
    """Both operands of the literal score per non-empty tick, as a long series.

    ``sta_term`` is ``m * (S / 60) + b`` and ``lta_count`` is ``L``; each row
    carries the value and its square.
    """
    wide = counts.filter(F.col("sta_count") > 0).select(
        "tick_start",
        sta_term(cfg).alias("sta_term"),
        F.col("lta_count").cast("double").alias("lta_count"),
    )
    long = wide.unpivot("tick_start", ["sta_term", "lta_count"], "series", "value")
    return long.withColumn("value_squared", F.col("value") * F.col("value"))


def running_count(rows: DataFrame, time_col: str = "tick_start", keys: Sequence[str] = (), out: str = "detections_so_far") -> DataFrame:
    """Number of rows at or before each row's time, per key.

    Rows are numbered inside each day in parallel; only the per-day totals,
    one row per day, go through an unpartitioned prefix sum.
    """
    day = F.to_date(F.col(time_col))
    with_day = rows.withColumn("_day", day)
    in_day = with_day.withColumn(
        "_in_day",
        F.count(F.lit(1)).over(
            Window.partitionBy(*keys, "_day").orderBy(time_col).rangeBetween(Window.unboundedPreceding, 0)
        ),
    )
    day_totals = with_day.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_n"))
    before = day_totals.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    on = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in (*keys, "_day")]
    joined = in_day.alias("a").join(before.alias("b"), on, "inner")
    cols = [F.col(f"a.{c}") for c in rows.columns]
    return joined.select(*cols, (F.col("a._in_day") + F.col("b._before")).cast("bigint").alias(out))
