"""What running streams print.  All records are made up."""

from __future__ import annotations

import datetime as dt
import os

from burstwatch.plans import inspection, streams
from burstwatch.sources.tables import SHARD_RECORDS_SCHEMA
from burstwatch.streaming.detector import DetectorStream, StreamPaths

from .support import spark_bag

T0 = dt.datetime(2026, 3, 1, 22)


def minute(spark, *loads):
    rows = [(k, 0, "one", T0 + dt.timedelta(minutes=at), bytearray(b"x")) for at, n in loads for k in range(n)]
    return spark.createDataFrame(rows, SHARD_RECORDS_SCHEMA)


def test_scores_are_printed_as_minutes_close(spark, tmp_path, capsys):
    stream = DetectorStream(spark, StreamPaths.under(str(tmp_path)), score_lines=True)
    printed = []
    for batch_id, loads in enumerate([[(0, 12), (2, 3)], [(150, 30)], [(2, 3)]]):
        stream.process(minute(spark, *loads), batch_id)
        printed.append([float(line) for line in capsys.readouterr().out.split()])
    stream.finish()
    last = [float(line) for line in capsys.readouterr().out.split()]

    first, quiet = 12 / (4 * 12 / 60 + 10), 3 / (4 * 15 / 60 + 10)
    assert printed[0] == [first, 0.0]
    assert printed[1] == [quiet] + [0.0] * 147
    assert printed[2] == [6 / (4 * 18 / 60 + 10)] + [0.0] * 59  # the minutes whose hour holds the late rows
    assert last == [30 / (4 * 30 / 60 + 10)]


def test_score_console_equals_the_batch_report(spark, data_dir, capsys):
    root = os.path.join(data_dir, "sf0.001")
    got = streams.stream_score_console(spark, root)
    printed = capsys.readouterr().out.split()
    assert spark_bag(got) == spark_bag(inspection.score_console(spark, root))
    assert printed == [row["line"] for row in got.orderBy("tick_start").collect()]


def test_running_total_follows_late_rows_and_restarts(spark, tmp_path, capsys):
    parts = [[(0, 20)], [(1, 30), (5, 1)], [(3, 40)], [(3, 1), (0, 700)]]
    totals = []
    for batch_id, loads in enumerate(parts + parts[-1:]):
        stream = DetectorStream(spark, StreamPaths.under(str(tmp_path)), running_total=True)
        stream.process(minute(spark, *loads), min(batch_id, len(parts) - 1))  # the last batch is repeated after a stop
        said = capsys.readouterr().out.split()
        totals.append((int(said[-1]), stream.detections().count()))
    assert totals == [(0, 0), (2, 2), (3, 3), (1, 1), (1, 1)]
