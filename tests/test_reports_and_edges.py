"""Console reports, tables stored as folders, and rows at the edges of the rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from burstwatch.config import DEFAULT
from burstwatch.functions import json
from burstwatch.operators import detector, terms
from burstwatch.plans import detection, ingest, inspection, replay, streams, trends, wire
from burstwatch.sources.tables import SHARD_RECORDS_SCHEMA, stream_shard_records
from burstwatch.streaming.detector import DetectorStream, StreamPaths

from .support import spark_bag

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def record(seq, minute, payload):
    return (seq, 0, "one", T0 + dt.timedelta(minutes=minute, seconds=seq % 50), bytearray(payload))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A record table stored as a folder, with 25 bursts of made-up messages."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows, line = [], b'{"content": "#quake in #town", "n": 1}'
    for burst in range(25):
        rows += [record(len(rows) + k, 90 * burst, line + b"\n" + line) for k in range(10)]
        rows.append(record(len(rows), 90 * burst + 7, b"not json"))
    spark.createDataFrame(rows, SHARD_RECORDS_SCHEMA).repartition(3).write.parquet(f"{folder}/shard_records.parquet")
    return folder


@pytest.mark.parametrize(
    ("query", "column", "order"),
    [
        (inspection.score_console, "line", ["tick_start"]),
        (inspection.detected_tick_stream_report, "line", ["tick_start"]),
        (trends.trend_report_lines, "line", ["window_start", "line_no"]),
    ],
)
def test_reports_print_every_row(spark, root, capsys, query, column, order):
    rows = query(spark, root).orderBy(*order).collect()
    assert len(rows) >= 25
    assert capsys.readouterr().out.splitlines() == [row[column] for row in rows]


def test_trend_report_prints_each_window(spark, root, capsys):
    report = trends.trend_report(spark, root).collect()
    printed = Counter(capsys.readouterr().out.splitlines())
    assert sum(printed.values()) == len(report) + sum(r["rank"] == 1 for r in report)
    assert printed["#quake (20 tweets)"] == sum(r.token == "#quake" and r.n == 20 for r in report)
    assert any(line.startswith("Top 3 topics in last 10 seconds (2 total):") for line in printed)


@pytest.mark.parametrize("query", [inspection.inspect_detections, replay.detect_bursts, streams.detect_bursts_stream])
def test_every_detection_is_reported(spark, root, capsys, query):
    assert query(spark, root).count() == 25
    assert capsys.readouterr().out.splitlines().count("Number of tweets per minute: 20") == 25


@pytest.mark.parametrize("count", [0, 20])
def test_archives_without_a_detection_are_read_as_empty(spark, tmp_path, count):
    # Twenty lines in one minute are too many for the literal score.
    records = spark.createDataFrame([record(k, 0, b"line") for k in range(20)], SHARD_RECORDS_SCHEMA).limit(count)
    paths = replay.ArchivePaths.under(str(tmp_path / "batch"))
    assert replay.run_detector(spark, records, paths, DEFAULT.with_formula("as_written")).collect() == []
    assert replay.read_scored_archive(spark, paths.detections).collect() == []
    assert replay.read_scored_archive(spark, paths.scored).count() == count
    stream = DetectorStream(spark, StreamPaths.under(str(tmp_path / "stream")), DEFAULT, archives=True)
    assert stream.read_detections_archive().collect() == []


def test_schema_of_detected_lines_is_printed(spark, root, capsys):
    assert sorted(map(tuple, inspection.detection_schema(spark, root).collect())) == [("content", "string", 500), ("n", "bigint", 500)]
    assert capsys.readouterr().out.splitlines() == ["content: string (500 lines)", "n: bigint (500 lines)"]


def test_stream_reads_a_folder_table_and_misses_none(spark, root, tmp_path):
    assert spark_bag(streams.stream_detected_ticks(spark, root)) == spark_bag(detection.detected_ticks(spark, root))
    with pytest.raises(FileNotFoundError):
        stream_shard_records(spark, str(tmp_path))


def test_ticks_without_lines_do_not_widen_the_range(spark):
    rows = [record(0, 0, b"\n"), record(1, 5, b"a"), record(2, 7, b"b"), record(3, 9, b"\n\n")]
    counts = detector.record_tick_counts(spark.createDataFrame(rows, SHARD_RECORDS_SCHEMA), DEFAULT, dense=True)
    got = sorted((r.tick_start, r.sta_count) for r in counts.collect())
    assert got == [(T0 + dt.timedelta(minutes=m), n) for m, n in ((5, 1), (6, 0), (7, 1))]


def test_terms_of_symbols_and_of_several_words(spark):
    tracked = [(k, t, "track", None, True, T0) for k, t in enumerate(["Quake ", "🌋", "big one", "c++", None, " "])]
    table = spark.createDataFrame(tracked, "term_id BIGINT, term STRING, kind STRING, lang STRING, active BOOLEAN, added_at TIMESTAMP")
    texts = ["a QUAKE!", "earthquakes", "look 🌋🌋", "x🌋", "the BIG ONE", "big  one", "c++ quake", "c+++", None, ""]
    rows = spark.createDataFrame([(t,) for t in texts], "content STRING")
    got = {r.content: r.terms for r in terms.with_terms(rows, terms.active_terms(table)).collect()}
    assert got == {"a QUAKE!": ["quake"], "look 🌋🌋": ["🌋"], "the BIG ONE": ["big one"], "c++ quake": ["c++", "quake"], "c+++": ["c++"]}


def test_only_whole_json_values_are_parsed(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    good = ['{"a":1}', ' {"a":[{"b":1}]} ', '{"a":1,"a":2}', "[1]", "null", '{"a":"}] x"}']
    bad = ['{"a":1} junk', '{"a":1},{"b":2}', '{"a":1}] x', '{"a":1}} x', '{"a":1}],[{"b":2}', '{"a":', "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "line STRING")
    parsed = json.with_parsed(rows, F.col("line")).select("line", F.col("_json").isNotNull().alias("ok")).collect()
    assert {r.line for r in parsed if r.ok} == set(good)
    assert len(parsed) == len(good) + len(bad)


def test_late_rows_withdraw_a_detection_and_old_days_are_left_alone(spark, tmp_path):
    def batch(rows):
        return spark.createDataFrame(rows, SHARD_RECORDS_SCHEMA)

    paths = StreamPaths.under(str(tmp_path))
    old = [record(k, 0, b"old") for k in range(30)]
    burst = [record(100 + k, 3 * 1440, b"new") for k in range(12)] + [record(200, 3 * 1440 + 10, b"end")]
    late = [record(300 + k, 3 * 1440 - 20, b"late\n" * 50) for k in range(20)]
    DetectorStream(spark, paths, archives=True).process(batch(old), 0)
    DetectorStream(spark, paths, archives=True).process(batch(burst), 1)
    again = DetectorStream(spark, paths, archives=True)
    assert {r.line for r in again.read_detections_archive().collect()} == {"old", "new"}
    # A file that cannot be read shows whether the old day is opened.
    broken = tmp_path / f"state/counts/day={(T0 - dt.datetime(1970, 1, 1)).days}/batch_id=0/part-broken.parquet"
    broken.write_bytes(b"broken")
    again.process(batch(late), 2)
    broken.unlink()
    again.finish()
    everything = batch(old + burst + late)
    want = detector.detections(everything, DEFAULT)
    assert spark_bag(again.detections()) == spark_bag(want)
    lines = detection.lines.record_lines(everything, keep=("seq_no", "arrival_time"))
    assert spark_bag(again.read_detections_archive()) == spark_bag(detector.detected_lines(lines, want, DEFAULT).select("tick_start", "line", "score"))
    assert "new" not in {r.line for r in again.read_detections_archive().collect()}


def test_event_time_stream_returns_every_message(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = streams.stream_tick_counts_event_time(spark, root).filter("sta_count > 0").drop("score")
    assert spark_bag(got) == spark_bag(wire.tick_counts_event_time(spark, root))


def test_rejected_feed_lines_are_quarantined(spark, data_dir, tmp_path):
    root, path = f"{data_dir}/sf0.001", str(tmp_path / "quarantine")
    ingest.detect_from_feed(spark, root, path)
    assert spark_bag(spark.read.parquet(path)) == spark_bag(ingest.status_rejects(spark, root))
