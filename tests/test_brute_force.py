"""Line, wire, trend and term queries against plain-Python versions.

Each expected result is computed row by row from the Parquet files with the
standard library, following the documented semantics directly.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pytest

from burstwatch.plans import detection, trends, wire

from .support import bag, floor_seconds, records, spark_bag, split_lines

DATASETS = ["sf0.001", "odd"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _lines(root):
    for rec in records(root):
        for no, line in enumerate(split_lines(rec["payload"])):
            yield rec, no, line


def _wire(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _string(obj, name):
    value = obj.get(name)
    return value if isinstance(value, str) else None


def _event_time(year, month, date, time):
    if not (re.fullmatch(r"[0-9]{4}", year) and re.fullmatch(r"[0-9]{1,2}", date)
            and re.fullmatch(r"[0-9]{2}:[0-9]{2}:[0-9]{2}", time)):
        return None
    names = [m.lower() for m in MONTHS]
    if month.lower() not in names:
        return None
    try:
        hh, mm, ss = (int(p) for p in time.split(":"))
        return dt.datetime(int(year), names.index(month.lower()) + 1, int(date), hh, mm, ss)
    except ValueError:
        return None


def _contents(root):
    for rec, _no, line in _lines(root):
        obj = _wire(line)
        if obj is not None and _string(obj, "content") is not None:
            yield rec["arrival_time"], obj["content"]


def _token_counts(root, seconds, only_hashtags):
    counts = Counter()
    for arrival, content in _contents(root):
        for tok in content.split(" "):
            if tok and (tok.startswith("#") or not only_hashtags):
                counts[(floor_seconds(arrival, seconds), tok)] += 1
    return counts


@pytest.mark.parametrize("dataset", DATASETS)
def test_record_lines(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    want = bag((rec["seq_no"], rec["shard"], rec["arrival_time"], no, line) for rec, no, line in _lines(root))
    assert spark_bag(detection.record_lines(spark, root)) == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_wire_lines(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    want = []
    for rec, no, line in _lines(root):
        obj = _wire(line)
        if obj is None:
            want.append((rec["seq_no"], no, "invalid_json", None, None, None, None, None, None, None))
            continue
        fields = [_string(obj, n) for n in ("content", "year", "month", "date", "time", "lang")]
        reason = "missing_field" if any(f is None for f in fields[:5]) else None
        when = None if reason else _event_time(*fields[1:5])
        want.append((rec["seq_no"], no, reason, *fields, when))
    assert spark_bag(wire.wire_lines(spark, root)) == bag(want)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("seconds", [60, 10])
def test_hashtag_counts(spark, data_dir, dataset, seconds):
    root = os.path.join(data_dir, dataset)
    want = bag((w, tok, n) for (w, tok), n in _token_counts(root, seconds, True).items())
    assert spark_bag(trends.hashtag_counts(spark, root, seconds)) == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_word_counts(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    want = bag((w, tok, n) for (w, tok), n in _token_counts(root, 60, False).items())
    assert spark_bag(trends.word_counts(spark, root)) == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_top_hashtags(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    per_window = defaultdict(list)
    for (w, tok), n in _token_counts(root, 60, True).items():
        per_window[w].append((-n, tok))
    want = []
    for w, items in per_window.items():
        for rank, (neg, tok) in enumerate(sorted(items)[:3], start=1):
            want.append((w, rank, tok, -neg))
    assert spark_bag(trends.top_hashtags(spark, root)) == bag(want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_tracked_lines(spark, data_dir, dataset):
    import pyarrow.parquet as pq

    root = os.path.join(data_dir, dataset)
    terms = set()
    for t in pq.read_table(os.path.join(root, "tracked_terms.parquet")).to_pylist():
        if t["kind"] == "track" and t["active"] and t["term"] is not None and t["term"].strip():
            terms.add(t["term"].strip().lower())
    word = r"[^\W]"
    patterns = {t: re.compile(r"(?<!" + word + ")" + re.escape(t) + r"(?!" + word + ")", re.IGNORECASE) for t in terms}
    want = []
    for rec, no, line in _lines(root):
        obj = _wire(line)
        if obj is None or _string(obj, "content") is None:
            continue
        found = sorted(t for t, p in patterns.items() if p.search(obj["content"]))
        if found:
            want.append((rec["seq_no"], no, obj["content"], found))
    got = spark_bag(wire.tracked_lines(spark, root))
    assert got == bag(want)
    assert sum(got.values()) > 0
