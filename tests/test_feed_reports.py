"""Delivery, burst and detection reports against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from burstwatch.plans import inspection, reports, streams, wire

from .support import floor_seconds, records, spark_bag, split_lines

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def parsed(line):
    """The line as a dict if it is a JSON object."""
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def event_time(message):
    """Event time of a complete wire message, else None."""
    parts = [(message or {}).get(k) for k in ("content", "year", "month", "date", "time")]
    if not all(isinstance(p, str) for p in parts) or parts[2] not in MONTHS or not re.fullmatch(r"\d\d?", parts[3]):
        return None
    try:
        return dt.datetime.strptime(f"{parts[1]} {MONTHS.index(parts[2]) + 1} {parts[3]} {parts[4]}", "%Y %m %d %H:%M:%S")
    except ValueError:
        return None


def detected(counts):
    """``(tick, short count, long count, score)`` of detected minutes."""
    for tick, n in sorted(counts.items()):
        long = sum(counts.get(tick - dt.timedelta(minutes=k), 0) for k in range(60))
        score = n / (4 * long / 60 + 10)
        if score > 1:
            yield tick, n, long, score


def test_delivery_report(spark, root):
    distinct, rows = {}, Counter()
    for r in records(root):
        distinct[r["shard"], r["seq_no"]] = r
        rows[r["shard"], r["seq_no"]] += 1
    hours = defaultdict(lambda: [0, 0, 0, 0, 0, []])
    for key, r in distinct.items():
        hour = hours[r["shard"], floor_seconds(r["arrival_time"], 3600)]
        times = [event_time(parsed(line)) for line in split_lines(r["payload"])]
        lags = [(r["arrival_time"] - t).total_seconds() for t in times if t]
        for k, value in enumerate((1, rows[key] - 1, len(times), len(times) - len(lags), sum(lag > 60 for lag in lags), lags)):
            hour[k] += value
    want = Counter((*key, *h[:5], round(sorted(h[5])[(len(h[5]) - 1) // 2], 6) if h[5] else None) for key, h in hours.items())
    got = Counter((*r[:7], None if r[7] is None else round(r[7], 6)) for r in reports.delivery_report(spark, root).collect())
    assert got == want


def test_burst_catalogue(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    counts, by_tick = Counter(), defaultdict(list)
    for r in records(root):
        tick = floor_seconds(r["arrival_time"], 60)
        for k, line in enumerate(split_lines(r["payload"])):
            counts[tick] += 1
            by_tick[tick].append((r["arrival_time"], r["seq_no"], r["shard"], k, line))
    want = Counter()
    for _, run in groupby(enumerate(detected(counts)), lambda x: x[1][0] - dt.timedelta(minutes=x[0])):
        ticks = [t for _, t in run]
        messages = [(place, m) for t in ticks for *place, line in by_tick[t[0]] if isinstance((m := parsed(line) or {}).get("content"), str)]
        langs = Counter(m["lang"] for _, m in messages if isinstance(m.get("lang"), str))
        tags = Counter(w for _, m in messages for w in m["content"].split(" ") if w.startswith("#"))
        top = [w for w, _ in sorted(tags.items(), key=lambda x: (-x[1], x[0]))[:3]]
        first = min(messages, key=lambda x: x[0])[1]["content"] if messages else None
        lang = min(langs, key=lambda x: (-langs[x], x), default=None)
        want[ticks[0][0], ticks[-1][0], sum(t[1] for t in ticks), round(max(t[3] for t in ticks), 9), first, lang, tuple(top)] += 1
    got = reports.burst_catalogue(spark, root).collect()
    assert Counter((*r[:3], round(r[3], 9), *r[4:6], tuple(r[6])) for r in got) == want
    assert len(want) > 1


def test_event_time_detections_leave_out_late_messages(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    counts = Counter()
    for r in records(root):
        for line in split_lines(r["payload"]):
            time = event_time(parsed(line))
            if time and r["arrival_time"] - time <= dt.timedelta(hours=1):
                counts[floor_seconds(time, 60)] += 1
    got = streams.stream_detected_ticks_event_time(spark, root).collect()
    assert sorted((*r[:3], round(r[3], 9)) for r in got) == [(*t[:3], round(t[3], 9)) for t in detected(counts)]
    assert got


@pytest.mark.parametrize(
    ("stream", "batch"),
    [(streams.stream_detected_ticks_by_term, wire.detected_ticks_by_term), (streams.stream_score_console, inspection.score_console)],
)
def test_streams_end_equal_to_batch_jobs(spark, root, stream, batch):
    assert spark_bag(stream(spark, root)) == spark_bag(batch(spark, root))


def test_tracked_lines_match_searching_each_term(spark, root):
    table = spark.read.parquet(f"{root}/tracked_terms.parquet").filter("kind = 'track' AND active AND term IS NOT NULL").collect()
    terms = sorted({r.term.strip().lower() for r in table} - {""})
    want = Counter()
    for r in records(root):
        for k, line in enumerate(split_lines(r["payload"])):
            content = (parsed(line) or {}).get("content")
            if isinstance(content, str):
                found = tuple(t for t in terms if re.search(rf"(?<!\w){re.escape(t)}(?!\w)", content, re.IGNORECASE))
                want[r["seq_no"], k, content, found] += bool(found)
    assert spark_bag(wire.tracked_lines(spark, root)) == +want
