"""Messages sent again and posts deleted by their authors, against plain Python.  Built messages are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from burstwatch.plans import posts, streams
from burstwatch.sources.tables import FEED_LINES_SCHEMA, SHARD_RECORDS_SCHEMA, read_feed_lines, stream_feed_lines, stream_shard_records
from burstwatch.streaming.detector import StreamPaths
from burstwatch.streaming.distinct import DistinctDetectorStream

from .support import bag, floor_seconds, records, spark_bag, table_file

HOUR = dt.timedelta(hours=1)


def object_of(line):
    try:
        value = json.loads(line)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def distinct_bursts(rows):
    """Burst minutes of records, with every message compared to the one before it."""
    once = {(r["shard"], r["seq_no"]): r for r in rows}.values()
    counts, last = Counter(), {}
    for row in sorted(once, key=lambda r: (r["arrival_time"], r["seq_no"], r["shard"])):
        for line in bytes(row["payload"] or b"").decode("utf-8", errors="replace").split("\n"):
            if isinstance(object_of(line).get("content"), str):
                if line not in last or row["arrival_time"] - last[line] > HOUR:
                    counts[floor_seconds(row["arrival_time"], 60)] += 1
                last[line] = row["arrival_time"]
    found = []
    for tick, n in counts.items():
        trailing = sum(counts[tick - dt.timedelta(minutes=k)] for k in range(60) if tick - dt.timedelta(minutes=k) in counts)
        score = n / (4 * trailing / 60 + 10)
        if score > 1:
            found.append((tick, n, trailing, score))
    return bag(found)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_bursts_of_recorded_messages(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    assert spark_bag(streams.stream_detect_distinct(spark, root)) == distinct_bursts(records(root))


def test_distinct_bursts_in_any_order_with_a_restart(spark, tmp_path):
    chance = random.Random(5)
    start = dt.datetime(2026, 3, 1, 22)
    rows = []
    for seq in range(1500):
        # Few texts over five hours, so that the gap between two copies is often just an hour.
        minute = chance.choice([30, 90, 91, 150, 151, chance.randrange(300)])
        line = json.dumps({"content": f"quake {chance.randrange(150)}"})
        payload = line if seq % 3 else f"{line}\n{line}\n[]\n"
        rows.append((seq, seq % 4, "one", start + dt.timedelta(minutes=minute, seconds=chance.choice([0, 1])), bytearray(payload.encode())))
    names = ["seq_no", "shard", "partition_key", "arrival_time", "payload"]
    want = distinct_bursts([dict(zip(names, row)) for row in rows])
    assert want

    landing = tmp_path / "landing"
    for part in (rows[:500], rows[500:] + rows[:200], rows[300:900]):
        spark.createDataFrame(part, SHARD_RECORDS_SCHEMA).coalesce(1).write.mode("append").parquet(str(landing / "shard_records"))
        stream = DistinctDetectorStream(spark, StreamPaths.under(str(tmp_path / "detector")))
        stream.start(stream_shard_records(spark, str(landing)), available_now=True).awaitTermination()
    stream.finish()
    assert spark_bag(stream.detections()) == want


def remaining_posts(lines):
    """``id, content, first_landed`` of the posts that no notice names."""
    versions, gone = defaultdict(list), set()
    for line in lines:
        status = object_of(line["value"])
        notice = status.get("delete")
        named = notice.get("status") if isinstance(notice, dict) else None
        deleted = named.get("id") if isinstance(named, dict) else None
        if type(deleted) is int:
            gone.add(deleted)
        text, created = status.get("text"), status.get("created_at")
        if type(status.get("id")) is int and isinstance(text, str) and isinstance(created, str) and len(created.split(" ")) >= 6:
            versions[status["id"]].append((line["landed_at"], line["line_id"], text.replace("\n", "")))
    return bag((key, max(seen)[2], min(seen)[0]) for key, seen in versions.items() if key not in gone)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_posts_without_the_deleted_ones(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    lines = pq.read_table(table_file(root, "feed_lines")).to_pylist()
    got = posts.apply_deletions(spark, root)
    assert got.columns == posts.POST_COLUMNS
    assert spark_bag(got.select("id", "content", "first_landed")) == remaining_posts(lines)


def test_a_later_notice_removes_a_written_post(spark, tmp_path):
    start = dt.datetime(2026, 3, 1)

    def post(key, text, created="Sun Mar 01 10:00:00 +0900 2026"):
        return {"id": key, "text": text, "created_at": created}

    def notice(key):
        return {"delete": {"status": {"id": key}}}

    said = [
        post(1, "secret one"), post(2, "old\ntext"), notice(3), post(4, "no time", "Sun Foo 01 10:00:00 +0000 2026"), notice(9),
        post(2, "new\ntext"), post(3, "secret three"), notice(1), notice(1), {"id": 5}, post(6, "both") | notice(4),
    ]
    rows = [(k, start + dt.timedelta(minutes=k), json.dumps(value)) for k, value in enumerate(said)] + [(99, start, None)]
    table = posts.PostTable(spark, str(tmp_path / "posts"), folders=3)
    landing = str(tmp_path / "landing")
    seen = []
    for part in (rows[:5], rows[5:], rows[:5]):
        spark.createDataFrame(part, FEED_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{landing}/feed_lines")
        feed = stream_feed_lines(spark, landing)
        table.follow(feed, str(tmp_path / "checkpoint"), availableNow=True).awaitTermination()
        found = table.posts().select("id", "content", F.col("event_time").cast("string"), F.minute("first_landed"))
        seen.append(sorted(map(tuple, found.collect())))
    later = [(2, "newtext", "2026-03-01 10:00:00", 1), (6, "both", "2026-03-01 10:00:00", 10)]
    assert seen == [[(1, "secret one", "2026-03-01 10:00:00", 0), (2, "oldtext", "2026-03-01 10:00:00", 1), (4, "no time", None, 3)], later, later]
    written = spark.read.parquet(str(tmp_path / "posts"))
    assert written.filter("newest.content LIKE 'secret%'").count() == 0
    table.apply(read_feed_lines(spark, landing))
    assert sorted(r.id for r in table.posts().collect()) == [2, 6]
