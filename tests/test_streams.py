"""Streaming jobs: final results equal the batch queries, across restarts.

The restart test lands record files in two batches, the second holding rows
older than ticks the first batch already closed, and stops the stream in
between; the detector must end equal to a batch run over all the rows.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from burstwatch.config import DEFAULT
from burstwatch.operators import detector, score
from burstwatch.plans import detection, ingest, streams, trends, wire
from burstwatch.sources.tables import SHARD_RECORDS_SCHEMA, stream_shard_records
from burstwatch.streaming.detector import DetectorStream, StreamPaths

from .support import spark_bag

DATASET = "sf0.001"

PAIRS = [
    (streams.stream_detected_ticks, detection.detected_ticks, DATASET),
    (streams.stream_detected_messages, detection.detected_messages, DATASET),
    (streams.stream_detected_ticks_by_lang, wire.detected_ticks_by_lang, "sf0.01"),
    (streams.stream_hashtag_counts, trends.hashtag_counts, DATASET),
    (streams.stream_top_hashtags, trends.top_hashtags, DATASET),
    (streams.trend_report_stream, trends.trend_report, DATASET),
    (streams.ingest_feed_stream, ingest.ingest_feed, DATASET),
    (streams.detect_bursts_stream, detection.detected_ticks, DATASET),
]


@pytest.mark.parametrize("stream_query,batch_query,dataset", PAIRS, ids=[s.__name__ for s, _, _ in PAIRS])
def test_stream_equals_batch(spark, data_dir, stream_query, batch_query, dataset):
    root = os.path.join(data_dir, dataset)
    got = spark_bag(stream_query(spark, root))
    assert got == spark_bag(batch_query(spark, root))
    assert sum(got.values()) > 0


def test_stream_tick_counts(spark, data_dir):
    root = os.path.join(data_dir, DATASET)
    counts = detector.record_tick_counts(detection.read_shard_records(spark, root), DEFAULT)
    want = counts.filter(F.col("lta_count") > 0).select("tick_start", "sta_count", "lta_count", score.score(DEFAULT).alias("score"))
    assert spark_bag(streams.stream_tick_counts(spark, root)) == spark_bag(want)


def test_running_detections_and_archive(spark, data_dir):
    root = os.path.join(data_dir, DATASET)
    found = detection.detected_ticks(spark, root)
    assert streams.stream_running_detections(spark, root).collect()[0]["detections"] == found.count()
    archived = streams.stream_archive_detections(spark, root)
    want = detection.detected_messages(spark, root).select("tick_start", "line", "score")
    assert spark_bag(archived) == spark_bag(want)


def _land(folder, name, rows):
    """Land ``rows`` as one Parquet file, as a shipper drops them."""
    schema = pa.schema([
        ("seq_no", pa.int64()), ("shard", pa.int32()), ("partition_key", pa.string()),
        ("arrival_time", pa.timestamp("us", tz="UTC")), ("payload", pa.binary()),
    ])
    columns = list(zip(*[(s, sh, k, t.replace(tzinfo=dt.timezone.utc), bytes(p)) for s, sh, k, t, p in rows]))
    pq.write_table(pa.table([list(c) for c in columns], schema=schema), os.path.join(folder, f"{name}.parquet"))


def test_restart_without_loss_or_duplicates(spark, tmp_path):
    source = tmp_path / "landing" / "shard_records"
    source.mkdir(parents=True)
    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)

    def rec(seq, minute, payload):
        return (seq, 0, "one", t0 + dt.timedelta(minutes=minute, seconds=seq % 50), bytearray(payload))

    quiet = [rec(i, i, b"q") for i in range(40)]
    burst = [rec(100 + i, 45, b"a\nb\nc") for i in range(20)]
    late = [rec(200 + i, 30, b"late\nline") for i in range(15)] + [rec(300, 46, b"")]
    repeated = burst[:5]

    paths = StreamPaths.under(str(tmp_path / "detector"))
    _land(str(source), "part1", quiet + burst)
    first = DetectorStream(spark, paths, archives=True, close_after_seconds=120)
    first.start(stream_shard_records(spark, str(tmp_path / "landing")), available_now=True).awaitTermination()

    _land(str(source), "part2", late + repeated)
    second = DetectorStream(spark, paths, archives=True, close_after_seconds=120)
    second.run_available(stream_shard_records(spark, str(tmp_path / "landing")))

    everything = spark.createDataFrame(quiet + burst + late + repeated, SHARD_RECORDS_SCHEMA)
    want = detector.detections(everything, DEFAULT)
    assert spark_bag(second.detections()) == spark_bag(want)
    assert want.count() > 0
    counts = detector.record_tick_counts(everything, DEFAULT)
    closed = second.closed_ticks().filter(F.col("lta_count") > 0).select("tick_start", "sta_count", "lta_count")
    assert spark_bag(closed) == spark_bag(counts.filter(F.col("lta_count") > 0))
    lines = detection.lines.record_lines(everything, keep=("seq_no", "arrival_time"))
    archived_want = detector.detected_lines(lines, want, DEFAULT).select("tick_start", "line", "score")
    assert spark_bag(second.read_detections_archive()) == spark_bag(archived_want)
    scores = score.scored(counts, DEFAULT)
    scored_want = detector.attach_scores(lines, scores, DEFAULT).select("tick_start", "line", "score")
    assert spark_bag(second.read_scored_archive()) == spark_bag(scored_want)
