"""Counting and detection queries against their reference SQL run in DuckDB.

The SQL counts lines from the payload bytes and uses window frames, a method
independent of the Spark plans.  ``odd`` holds repeated rows, empty payloads
and a truncated multi-byte tail.
"""

from __future__ import annotations

import os

import pytest

from burstwatch.plans import detection, detection_sql

from .support import bag, duckdb_rows, spark_bag

CASES = [
    (detection.tick_counts, detection_sql.LINE_COUNTS_PER_MINUTE_SQL),
    (detection.tick_counts_dense, detection_sql.DENSE_MINUTE_COUNTS_SQL),
    (detection.score_sta_lta, detection_sql.STA_LTA_SCORE_PER_MINUTE_SQL),
    (detection.score_as_written, detection_sql.LITERAL_SCORE_PER_MINUTE_SQL),
    (detection.score_series_long, detection_sql.LONG_SCORE_OPERANDS_SQL),
    (detection.detected_ticks, detection_sql.BURST_MINUTES_SQL),
    (detection.detected_ticks_as_written, detection_sql.LITERAL_FORMULA_FLAGGED_MINUTES_SQL),
    (detection.running_detections, detection_sql.RUNNING_DETECTION_TOTAL_SQL),
    (detection.short_window_rows, detection_sql.SLIDING_SHORT_WINDOW_MEMBERSHIP_SQL),
    (detection.detect_from_start_position, detection_sql.START_POSITION_BURST_MINUTES_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_dir, dataset, query, sql):
    root = os.path.join(data_dir, dataset)
    got = spark_bag(query(spark, root))
    want = bag(duckdb_rows(root, sql))
    assert got == want
    assert sum(got.values()) > 0
