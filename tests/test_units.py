"""Line splitting, tick windows and scores on small rows built here.

The payloads include invalid UTF-8, empty records, trailing and inner blank
lines, and one minute that holds most of the messages.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from burstwatch.config import DEFAULT, DetectorConfig
from burstwatch.functions.text import decode_payload, hashtags, line_array, line_count, tokens
from burstwatch.operators import detector, score, ticks, wire

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _records(spark, rows):
    return spark.createDataFrame(
        [(i, 0, "k", t, p) for i, (t, p) in enumerate(rows)],
        "seq_no BIGINT, shard INT, partition_key STRING, arrival_time TIMESTAMP, payload BINARY",
    )


def test_line_split_edge_cases(spark):
    payloads = [b"a\n\nb\n\n", b"\n", b"", b"x", b"caf\xc3", b"\xff\xfe\nz", b"\n\na"]
    df = spark.createDataFrame([(bytearray(p),) for p in payloads], "payload BINARY")
    text = decode_payload(F.col("payload"))
    got = df.select(line_array(text).alias("lines"), line_count(text).alias("n")).collect()
    want = [["a", "", "b"], [], [""], ["x"], ["caf�"], ["��", "z"], ["", "", "a"]]
    assert [r["lines"] for r in got] == want
    assert [r["n"] for r in got] == [len(w) for w in want]


def test_tokens_and_hashtags(spark):
    df = spark.createDataFrame([("#a  #A x#d # #a héllo",)], "content STRING")
    row = df.select(tokens(F.col("content")).alias("t"), hashtags(tokens(F.col("content"))).alias("h")).first()
    assert row["t"] == ["#a", "#A", "x#d", "#", "#a", "héllo"]
    assert row["h"] == ["#a", "#A", "#", "#a"]


def test_window_counts_keep_quiet_ticks_inside_long_window(spark):
    cfg = DetectorConfig(tick_seconds=60, sta_seconds=60, lta_seconds=180)
    rows = [(T0, b"a\nb"), (T0 + dt.timedelta(seconds=30), b"c"), (T0 + dt.timedelta(minutes=1), b"")]
    counts = detector.record_tick_counts(_records(spark, rows), cfg).orderBy("tick_start").collect()
    got = [(r["tick_start"], r["sta_count"], r["lta_count"]) for r in counts]
    minute = dt.timedelta(minutes=1)
    assert got == [(T0, 3, 3), (T0 + minute, 1, 4), (T0 + 2 * minute, 0, 4), (T0 + 3 * minute, 0, 1)]


def test_dense_counts_cover_first_to_last_tick(spark):
    cfg = DetectorConfig(tick_seconds=60, sta_seconds=60, lta_seconds=120)
    rows = [(T0, b"a"), (T0 + dt.timedelta(minutes=4), b"b")]
    dense = ticks.dense_window_counts(
        detector.lines.with_line_count(_records(spark, rows)), cfg, "arrival_time", F.col("n_lines")
    )
    got = [(r["sta_count"], r["lta_count"]) for r in dense.orderBy("tick_start").collect()]
    assert got == [(1, 1), (0, 1), (0, 0), (0, 0), (1, 1)]


def test_hot_minute_scores_and_detects(spark):
    quiet = [(T0 + dt.timedelta(minutes=m), b"q") for m in range(30)]
    # One minute holds most messages: sixty records of ten lines each.
    hot = [(T0 + dt.timedelta(minutes=30, seconds=s), b"\n".join([b"m"] * 10)) for s in range(60)]
    found = detector.detections(_records(spark, quiet + hot), DEFAULT).collect()
    assert len(found) == 1
    row = found[0]
    assert row["tick_start"] == T0 + dt.timedelta(minutes=30)
    assert (row["sta_count"], row["lta_count"]) == (600, 630)
    assert abs(row["score"] - 600 / (4 * 630 / 60 + 10)) < 1e-12


def test_warm_flag_marks_full_long_window(spark):
    cfg = DetectorConfig(tick_seconds=60, sta_seconds=60, lta_seconds=600)
    # A quiet first minute, then bursts of 100 lines at minutes 1, 9 and 12.
    rows = [(T0, b"q")]
    for m in (1, 9, 12):
        rows += [(T0 + dt.timedelta(minutes=m, seconds=s), b"\n".join([b"b"] * 10)) for s in range(10)]
    records = _records(spark, rows)
    got = detector.with_warm_flag(detector.detections(records, cfg), records, cfg).collect()
    # Brute force: the long window [t - 540 s, t + 60 s) is full when t - 540 s >= T0.
    want = {T0 + dt.timedelta(minutes=m): m * 60 - 540 >= 0 for m in (1, 9, 12)}
    assert {r["tick_start"]: r["is_warm"] for r in got} == want


def test_shard_series_match_per_shard_runs(spark):
    # Shard 0 is quiet; shard 1 also carries a burst at minute 30; shard 2 has an empty record.
    rows = [(0, T0 + dt.timedelta(minutes=m), b"q") for m in range(40)]
    rows += [(1, T0 + dt.timedelta(minutes=m), b"q\nq") for m in range(40)]
    rows += [(1, T0 + dt.timedelta(minutes=30, seconds=s), b"\n".join([b"h"] * 5)) for s in range(60)]
    rows += [(2, T0, b"")]
    records = spark.createDataFrame(
        [(i, sh, "k", t, p) for i, (sh, t, p) in enumerate(rows)],
        "seq_no BIGINT, shard INT, partition_key STRING, arrival_time TIMESTAMP, payload BINARY",
    )
    counts = detector.record_tick_counts(records, DEFAULT, keys=("shard",))
    got = sorted(tuple(r) for r in score.detected(counts, DEFAULT).select("shard", "tick_start", "score").collect())
    # Brute force: run the unkeyed detector on each shard's records alone.
    want = []
    for sh in (0, 1, 2):
        alone = detector.detections(records.filter(F.col("shard") == sh), DEFAULT).collect()
        want += [(sh, r["tick_start"], r["score"]) for r in alone]
    assert got == sorted(want)
    assert [(sh, t) for sh, t, _ in got] == [(1, T0 + dt.timedelta(minutes=30))]


def test_score_threshold_is_strict(spark):
    counts = spark.createDataFrame([(T0, 10, 0), (T0, 11, 0)], "tick_start TIMESTAMP, sta_count BIGINT, lta_count BIGINT")
    got = score.detected(counts, DEFAULT).select("sta_count").collect()
    assert [r[0] for r in got] == [11]


def test_filters_on_wire_messages_do_not_read_the_fields_again(spark, capsys):
    parsed = wire.parse_wire(spark.createDataFrame([("{}",)], "line STRING"))
    for condition in ("event_time IS NOT NULL", "event_time IS NULL", "reason = 'missing_field'"):
        parsed.filter(condition).explain()
        filters = [rest.partition("+- ")[0] for rest in capsys.readouterr().out.split("Filter ")[1:]]
        assert filters and not any("variant_get" in shown for shown in filters)
