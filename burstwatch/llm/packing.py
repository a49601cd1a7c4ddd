"""Training sequences packed by best fit into bins of several permitted lengths.

Texts are cut into pieces no longer than the longest permitted sequence.
Pieces are taken longest first.  Each goes to the open bin that it fills
best, and where none has room a bin is opened whose length costs least per
unit of the length still to be packed.  At the end every bin shrinks to the
shortest permitted length that holds its contents.

Lengths are counted in UTF-8 bytes, the tokens of byte-level models.

Scaling: each task packs the rows of its own partition in blocks of
``BLOCK_ROWS``, without a shuffle.  A block of thousands of texts leaves only
its last bins part empty, so packing all texts together would save next to
nothing.  A task's memory is bounded by one block and by ``BLOCK_BYTES``.

Defined cases: null and empty texts fill nothing and appear in no bin.
Repeated rows are packed as often as they occur, ties in length keep the order
of the rows, and further columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.llm.tables import read

CAPACITIES = (2048, 4096, 8192)
BLOCK_ROWS = 20_000
BLOCK_BYTES = 32 << 20
SCHEMA = (
    "bin_id STRING, capacity INT, used INT, "
    "pieces ARRAY<STRUCT<doc_id: BIGINT, start: BIGINT, size: INT, text: STRING>>"
)
PIECES = pa.list_(
    pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("size", pa.int32()), ("text", pa.string())])
)


@dataclass
class Bin:
    capacity: int
    used: int = 0
    pieces: list[int] = field(default_factory=list)


def sequence_cost(capacity: int) -> float:
    """Cost of training on one sequence: linear layers plus attention over its length."""
    return capacity * (1 + capacity / 65_536)


def open_length(size: int, left: int, capacities: Sequence[int], cost: Callable[[int], float]) -> int:
    """Permitted length with the least cost per unit it can hold of the ``left`` units to come."""
    return min((c for c in capacities if c >= size), key=lambda c: (cost(c) / min(c, max(size, left)), c))


def pack(
    sizes: Sequence[int], capacities: Sequence[int] = CAPACITIES, cost: Callable[[int], float] = sequence_cost
) -> list[Bin]:
    """Bins for pieces of the given ``sizes``, none above the largest capacity."""
    capacities = sorted(capacities)
    bins: list[Bin] = []
    room: list[tuple[int, int]] = []  # free length and number of each bin with room, sorted
    left = sum(sizes)
    for piece in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        size = sizes[piece]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            free, number = open_length(size, left, capacities, cost), len(bins)
            bins.append(Bin(free))
        bins[number].used += size
        bins[number].pieces.append(piece)
        if free > size:
            insort(room, (free - size, number))
        left -= size
    for each in bins:
        each.capacity = capacities[bisect_left(capacities, each.used)]
    return bins


def cut(text: bytes, longest: int) -> Iterator[tuple[int, int]]:
    """Start and end of pieces of at most ``longest`` bytes, never inside a character."""
    start = 0
    while len(text) - start > longest:
        end = start + longest
        while text[end] & 0xC0 == 0x80:
            end -= 1
        yield start, end
        start = end
    if start < len(text):
        yield start, len(text)


def packed_sequences(
    docs: DataFrame, capacities: Sequence[int] = CAPACITIES, cost: Callable[[int], float] = sequence_cost
) -> DataFrame:
    """Bins filled with the texts of ``docs`` (``doc_id``, ``text``), one row per bin.

    ``pieces`` lists what a bin holds, in order, with the byte offset of each
    piece in its document.  The smallest permitted length must be 4 or more.
    """
    longest = max(capacities)

    def packed(pieces: list[tuple[int, int, bytes]], block: int) -> pa.RecordBatch:
        bins = pack([len(text) for _, _, text in pieces], capacities, cost)
        task = TaskContext.get()
        prefix = f"{task.partitionId() if task else 0}-{block}"
        contents = [
            [
                {"doc_id": doc, "start": start, "size": len(text), "text": text.decode("utf-8", "replace")}
                for doc, start, text in (pieces[k] for k in each.pieces)
            ]
            for each in bins
        ]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([f"{prefix}-{k}" for k in range(len(bins))]),
                pa.array([b.capacity for b in bins], pa.int32()),
                pa.array([b.used for b in bins], pa.int32()),
                pa.array(contents, PIECES),
            ],
            ["bin_id", "capacity", "used", "pieces"],
        )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[tuple[int, int, bytes]] = []
        held = block = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                raw, doc = text.as_py() or b"", doc_id.as_py()
                pieces += [(doc, start, raw[start:end]) for start, end in cut(raw, longest)]
                held += len(raw)
                if len(pieces) >= BLOCK_ROWS or held >= BLOCK_BYTES:
                    yield packed(pieces, block)
                    pieces, held, block = [], 0, block + 1
        if pieces:
            yield packed(pieces, block)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(fill, SCHEMA)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into training sequences."""
    return packed_sequences(read(spark, root, "documents"))
