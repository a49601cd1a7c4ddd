"""Live streams: minutes that end without input, restarts, and dates far from today.  All messages are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from burstwatch.config import DEFAULT, DetectorConfig
from burstwatch.operators import detector, score, statuses, ticks
from burstwatch.plans import detection, reports, streams
from burstwatch.sources.tables import SHARD_RECORDS_SCHEMA, read_feed_lines, stream_feed_lines
from burstwatch.streaming.detector import DetectorStream, StreamPaths
from burstwatch.streaming.monitor import FeedMonitor

from .support import spark_bag

SHORT = DetectorConfig(tick_seconds=2, sta_seconds=2, lta_seconds=60)
FEED = pa.schema([("line_id", pa.int64()), ("landed_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())])


def land_statuses(folder, name, first_id, count):
    """Land ``count`` made-up statuses and one broken line, received now."""
    status = json.dumps({"text": "shaking\nhere", "created_at": "Mon Mar 02 10:00:00 +0000 2026"})
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(first_id + k, now, status) for k in range(count)] + [(first_id + count, now, '{"text": ')]
    pq.write_table(pa.table([list(c) for c in zip(*rows)], schema=FEED), folder / f"{name}.parquet")


def wait_for(found, seconds=90):
    end = time.monotonic() + seconds
    while not found():
        assert time.monotonic() < end, "nothing came in time"
        time.sleep(0.5)


def expected_alerts(spark, landing):
    passing = statuses.validate(read_feed_lines(spark, str(landing))).filter("reject_reason IS NULL")
    counts = ticks.window_counts(passing, SHORT, "landed_at")
    return score.detected(counts, SHORT).select("tick_start", "sta_count", "lta_count", "score")


def test_monitor_alerts_without_new_lines_and_after_a_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    (landing / "feed_lines").mkdir(parents=True)
    for number in (1, 2):
        land_statuses(landing / "feed_lines", f"part{number}", 100 * number, 5 * number)
        monitor = FeedMonitor(spark, str(tmp_path / "monitor"), SHORT, clock=time.time, close_after_seconds=2)
        queries = monitor.start(stream_feed_lines(spark, str(landing)), "1 second")
        try:
            # No line follows, so only the clock can end the tick of those that came.
            wait_for(lambda: monitor.alerts().count() == number)
        finally:
            for query in queries:
                query.stop()
    assert spark_bag(monitor.alerts()) == spark_bag(expected_alerts(spark, landing))
    assert monitor.quarantined().count() == 2


def test_monitor_over_recorded_lines(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    passing = statuses.validate(read_feed_lines(spark, root)).filter("reject_reason IS NULL")
    want = score.detected(ticks.window_counts(passing, DEFAULT, "landed_at"), DEFAULT)
    got = spark_bag(streams.monitor_feed_stream(spark, root))
    assert got == spark_bag(want.select("tick_start", "sta_count", "lta_count", "score"))
    assert got


def test_scored_messages_leave_the_stream_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    columns = ["seq_no", "line_no", "line", "tick_start", "score"]
    want = detection.scored_messages(spark, root)
    assert set(columns) <= set(want.columns)
    assert spark_bag(streams.stream_scored_messages(spark, root)) == spark_bag(want.select(*columns))


def test_late_rows_replace_the_lines_of_their_minute(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 1)
    rows = [(k, 0, "one", t0 + dt.timedelta(minutes=k), bytearray(b"a\nb")) for k in (0, 1, 5, 1, 0)]
    stream = DetectorStream(spark, StreamPaths.under(str(tmp_path)), forward=True)
    for batch_id, part in enumerate([rows[:3], rows[3:]]):
        stream.process(spark.createDataFrame(part, SHARD_RECORDS_SCHEMA), batch_id)
    stream.finish()
    records = spark.createDataFrame(rows, SHARD_RECORDS_SCHEMA)
    scores = score.scored(detector.record_tick_counts(records, DEFAULT), DEFAULT)
    want = detector.attach_scores(detection.lines.record_lines(records), scores, DEFAULT)
    assert spark_bag(stream.forwarded_lines()) == spark_bag(want.select("seq_no", "line_no", "line", "tick_start", "score"))


def test_far_dates_do_not_end_a_stream(spark, tmp_path):
    times = ["0001-01-01 00:00:05", "2026-03-01 10:00:00", "9999-12-31 23:59:30"]
    rows = spark.createDataFrame([(t, k) for t in times for k in range(12)], "t STRING, k INT")
    records = rows.select(
        F.col("k").cast("bigint").alias("seq_no"), F.lit(0).alias("shard"), F.lit("one").alias("partition_key"),
        F.col("t").cast("timestamp").alias("arrival_time"), F.lit(b"x").alias("payload"),
    )
    stream = DetectorStream(spark, StreamPaths.under(str(tmp_path)))
    stream.process(records, 0)
    stream.process(records.filter("seq_no < 3"), 1)
    stream.finish()
    found = stream.detections().select(F.col("tick_start").cast("string"), "sta_count").collect()
    assert sorted(map(tuple, found)) == [(t[:-2] + "00", 15) for t in times]


def test_bursts_are_reported_when_they_end(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = spark_bag(streams.stream_burst_catalogue(spark, root))
    assert got == spark_bag(reports.burst_catalogue(spark, root))
    assert got


def test_late_rows_join_two_bursts(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 1, 23, 58)

    def minute(k, lines):
        return [(100 * k + n, 0, "one", t0 + dt.timedelta(minutes=k), bytearray(b'{"content": "#a b"}')) for n in range(lines)]

    parts = [minute(0, 20) + minute(2, 40), minute(3, 1) + minute(9, 1), minute(1, 30)]
    stream = DetectorStream(spark, StreamPaths.under(str(tmp_path)), catalogue=True)
    seen = []
    for batch_id, part in enumerate(parts):
        stream.process(spark.createDataFrame(part, SHARD_RECORDS_SCHEMA), batch_id)
        seen.append(sorted((r.onset - t0, r.n_lines) for r in stream.reported_bursts().collect()))
    later = dt.timedelta(minutes=2)
    assert seen == [[(0 * later, 20)], [(0 * later, 20), (later, 40)], [(0 * later, 90)]]


def test_detector_starts_at_the_newest_records_and_resumes(spark, tmp_path):
    source = tmp_path / "landing" / "shard_records"
    source.mkdir(parents=True)
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

    def land(name, first, minute):
        names = ["seq_no", "shard", "partition_key", "arrival_time", "payload"]
        rows = [(first + k, k % 2, "one", t0 + dt.timedelta(minutes=minute), b"line") for k in range(20)]
        table = pa.table(dict(zip(names, map(list, zip(*rows)))))
        table = table.set_column(1, "shard", table["shard"].cast(pa.int32()))
        pq.write_table(table.set_column(3, "arrival_time", table["arrival_time"].cast(pa.timestamp("us", tz="UTC"))), source / f"{name}.parquet")

    def run():
        base = str(tmp_path / "detector")
        query = streams.run_detector_stream(spark, str(tmp_path / "landing"), f"{base}/checkpoint", base, interval="1 second", start="newest")
        stream = DetectorStream(spark, StreamPaths.under(base), archives=True)
        return query, stream

    land("old", 0, 0)
    for number in (1, 2):
        query, stream = run()
        try:
            if number == 1:
                wait_for(lambda: query.lastProgress)
                land("new1", 100, 1)
            wait_for(lambda: stream.detections().count() == number)
            finished = query.lastProgress["batchId"] + 1
            wait_for(lambda: query.lastProgress["batchId"] > finished)  # so that its archives are written
        finally:
            query.stop()
        land(f"new{number + 1}", 100 * (number + 1), number + 1)  # lands while the stream stands still
    starts = [r.tick_start.minute for r in stream.detections().orderBy("tick_start").collect()]
    assert starts == [1, 2]
    archived = stream.read_detections_archive()
    assert archived.count() == 40
