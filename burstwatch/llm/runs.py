"""Groups of rows inside tasks: equal keys in order, and large groups dealt out in squares."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Consecutive rows whose first ``keys`` columns are equal, as the key and the rest of each row.

    Rows must arrive sorted by these columns.  A run may span batches, and its
    rows are read as they are taken, before the next run begins.
    """
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for key, members in groupby(rows, lambda row: row[:keys]):
        yield key, (row[keys:] for row in members)


def batch_of(rows: Iterable[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    """Rows of plain values as one batch, which may be empty."""
    sides = list(zip(*rows, strict=True)) or [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(side, kind) for side, kind in zip(sides, columns.values(), strict=True)], list(columns))


def spark_schema(columns: dict[str, pa.DataType]) -> StructType:
    return from_arrow_schema(pa.schema(list(columns.items())))


def squares(rows: DataFrame, key: str, member: str, size: int) -> DataFrame:
    """``rows`` dealt out so that every two members of a key meet, about ``size`` by ``size`` at a time.

    ``rows`` has the number of ``members`` of each key, or null for a key with
    at most ``size`` of them.  The members are split
    by hash into sides, and each pair of sides is one square (``key``,
    ``low``, ``high``).  The result is partitioned and sorted by square.
    """
    sides = F.coalesce(F.ceil(F.col("members") / size), F.lit(1).cast("bigint"))
    square = key, "low", "high"
    return (
        rows.withColumn("side", F.pmod(F.xxhash64(member), sides))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), sides - 1)))
        .withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
        .repartition(*square)
        .sortWithinPartitions(*square)
        .select(*square, *(c for c in rows.columns if c not in (key, "members")))
    )
