"""Console reports.

Lines are streamed to the driver one partition at a time, in order, so a long
report never has to fit in driver memory at once.
"""

from __future__ import annotations

import sys
from typing import TextIO

from pyspark.sql import DataFrame

from burstwatch.session import saved


def print_lines(df: DataFrame, column: str = "line", order_by: tuple[str, ...] = (), out: TextIO | None = None) -> int:
    """Print ``column`` of every row, one per line; returns the number printed."""
    out = out or sys.stdout
    rows = df.orderBy(*order_by) if order_by else df
    printed = 0
    for row in rows.select(column).toLocalIterator(prefetchPartitions=True):
        print(row[0], file=out)
        printed += 1
    out.flush()
    return printed


def printed(df: DataFrame, name: str, order_by: tuple[str, ...], column: str = "line") -> DataFrame:
    """``df`` after printing its ``column`` in order; it is computed once and saved for both uses."""
    rows = saved(df, name)
    print_lines(rows, column, order_by)
    return rows
