"""Reports on bursts, the message table and stored trends against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from burstwatch.operators import bursts
from burstwatch.config import DEFAULT
from burstwatch.plans import messages, reports, streams
from burstwatch.sources.tables import read_shard_records
from burstwatch.streaming.history import TrendHistory

from .support import bag, floor_seconds, records, spark_bag, split_lines

MINUTE = dt.timedelta(minutes=1)
MONTHS = dict(zip("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split(), range(1, 13)))


def json_object(line):
    def plain(number):
        raise ValueError(number)

    try:
        value = json.loads(line, parse_constant=plain)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def line_rows(root):
    """Every line as its record, place, text, minute and JSON object."""
    return [
        (r, k, line, floor_seconds(r["arrival_time"], 60), json_object(line))
        for r in records(root)
        for k, line in enumerate(split_lines(r["payload"]))
    ]


def scored(ticks, m=4, b=10):
    """``S, L, score`` of each minute in ``ticks`` that the score flags."""
    found = {}
    for tick, s in ticks.items():
        trailing = sum(ticks.get(tick - k * MINUTE, 0) for k in range(60))
        if s / (m * trailing / 60 + b) > 1:
            found[tick] = (s, trailing, s / (m * trailing / 60 + b))
    return found


def text(value):
    return value if isinstance(value, str) else None


def test_messages_after_bursts(spark, root, line_rows):
    found = scored(Counter(tick for *_, tick, _ in line_rows))
    onsets = sorted(tick for tick in found if tick - MINUTE not in found)
    want = []
    for r, k, _, _, value in line_rows:
        if value and text(value.get("content")) is not None:
            onset = max((o for o in onsets if o <= r["arrival_time"]), default=None)
            want.append((r["seq_no"], k, value["content"], onset, onset and (r["arrival_time"] - onset).total_seconds()))
    assert spark_bag(reports.messages_after_bursts(spark, root)) == bag(want)
    assert onsets


def test_burst_breakdown(spark, root, line_rows):
    series = defaultdict(Counter)
    for r, _, _, tick, value in line_rows:
        lang = text(value.get("lang")) if value else None
        for key in (("all", None, None), ("lang", lang, None), ("shard", None, r["shard"]), ("lang_shard", lang, r["shard"])):
            series[key][tick] += 1
    want = [(*key, tick, *row) for key, ticks in series.items() for tick, row in scored(ticks).items()]
    assert spark_bag(reports.burst_breakdown(spark, root)) == bag(want)
    assert {row[0] for row in want} >= {"all", "lang"}


def test_calibrate_detector(spark, root, line_rows):
    ticks = Counter(tick for *_, tick, _ in line_rows)
    want = []
    for m in reports.SLOPES:
        for b in reports.OFFSETS:
            found = scored(ticks, m, b)
            starts = sum(tick - MINUTE not in found for tick in found)
            want.append((float(m), float(b), len(found), starts, sum(row[0] for row in found.values())))
    assert spark_bag(reports.calibrate_detector(spark, root)) == bag(want)


def test_no_records_give_a_full_calibration_grid(spark):
    empty = spark.createDataFrame([], "tick_start TIMESTAMP, sta_count BIGINT, lta_count BIGINT")
    assert bursts.flagged_by_setting(empty, DEFAULT, [1], [2, 3]).count() == 2


def test_suggest_terms(spark, root, line_rows):
    found = scored(Counter(tick for *_, tick, _ in line_rows))
    held, totals = defaultdict(Counter), Counter()
    for _, _, _, tick, value in line_rows:
        if value and text(value.get("content")) is not None:
            key = text(value.get("lang")), tick in found
            totals[key] += 1
            held[key].update({word.lower() for word in re.findall(r"\w+", value["content"])})
    tracked = {r.term for r in reports.terms.active_terms(reports.read_tracked_terms(spark, root)).collect()}
    want = []
    for lang in {lang for lang, _ in totals}:
        share = lambda word, burst: Fraction(held[lang, burst][word], totals[lang, burst] or 1)
        lead = {word: share(word, True) - share(word, False) for word in held[lang, True] if word not in tracked}
        best = sorted((word for word in lead if lead[word] > 0), key=lambda word: (-lead[word], word.encode()))[:10]
        want += [(lang, k + 1, word, float(share(word, True)), float(share(word, False))) for k, word in enumerate(best)]
    assert spark_bag(reports.suggest_terms(spark, root)) == bag(want)


def test_message_table(spark, root, line_rows, tmp_path):
    sent = defaultdict(list)
    for r, _, line, _, value in line_rows:
        parts = [text(value.get(name)) for name in ("year", "month", "date", "time")] if value else [None]
        if None in parts or text(value.get("content")) is None:
            continue
        if re.fullmatch(r"\d{4}", parts[0]) and parts[1] in MONTHS and re.fullmatch(r"\d\d?", parts[2]) and re.fullmatch(r"\d\d:\d\d:\d\d", parts[3]):
            sent[line].append(r["arrival_time"])
    want = []
    for line, times in sent.items():
        value = json.loads(line)
        when = dt.datetime(int(value["year"]), MONTHS[value["month"]], int(value["date"]), *map(int, value["time"].split(":")))
        number = value.get("id")
        want.append((when, value["content"], text(value.get("lang")), number if type(number) is int else None, min(times), len(times)))
    for _ in range(2):  # a second run changes nothing
        messages.write_message_table(read_shard_records(spark, root), f"{tmp_path}/messages", f"{tmp_path}/quarantine")
    table = spark.read.parquet(f"{tmp_path}/messages").select(*messages.MESSAGE_COLUMNS)
    assert spark_bag(table) == bag(want)
    rejected = spark.read.parquet(f"{tmp_path}/quarantine")
    assert rejected.count() + sum(map(len, sent.values())) == len(line_rows)
    assert rejected.filter("reason IS NULL OR seq_no IS NULL").count() == 0


def test_trend_history(spark, root, line_rows):
    counts = defaultdict(Counter)
    for r, _, _, _, value in line_rows:
        if value and text(value.get("content")) is not None:
            day = floor_seconds(r["arrival_time"], 86_400)
            starts = {"hour": floor_seconds(r["arrival_time"], 3_600), "day": day, "week": day - dt.timedelta(days=day.weekday())}
            for token in filter(None, value["content"].split(" ")):
                for span, start in starts.items():
                    counts["words", span, start][token] += 1
                    if token.startswith("#"):
                        counts["hashtags", span, start][token] += 1
    got = defaultdict(list)
    for r in sorted(streams.trend_history(spark, root).collect(), key=lambda r: r.rank):
        got[r.report, r.span, r.span_start].append(r)
    assert got.keys() == counts.keys()
    for key, rows in got.items():
        exact, total = counts[key], counts[key].total()
        assert [r.rank for r in rows] == list(range(1, min(3, len(exact)) + 1))
        assert [(-r.n, r.token) for r in rows] == sorted((-r.n, r.token) for r in rows)
        listed = {r.token for r in rows}
        assert all(abs(r.n - exact[r.token]) <= total / 1_000 for r in rows)
        assert max((n for token, n in exact.items() if token not in listed), default=0) <= min(exact[t] for t in listed) + total / 500
        assert abs(rows[0].distinct_estimate - len(exact)) <= len(exact) / 20


def test_stored_trends_add_up_and_repeated_batches_count_once(spark, data_dir, tmp_path):
    all_records = read_shard_records(spark, os.path.join(data_dir, "sf0.001"))
    history = TrendHistory(spark, str(tmp_path / "parts"))
    for batch_id, part in enumerate(("seq_no % 2 = 0", "seq_no % 2 = 1", "seq_no % 2 = 1")):
        history.process(all_records.filter(part), min(batch_id, 1))
    whole = TrendHistory(spark, str(tmp_path / "whole"))
    whole.process(all_records, 0)
    columns = ["report", "span", "span_start", "rank", "token", "n"]
    assert spark_bag(history.report().select(*columns)) == spark_bag(whole.report().select(*columns))
