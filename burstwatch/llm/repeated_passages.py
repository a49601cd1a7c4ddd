"""Removal of passages that occur more than once in a corpus, byte for byte.

Every byte covered by a string of ``PASSAGE`` bytes that also starts somewhere
else is removed.  The suffixes of all texts are compared by polynomial prefix
hashes, in three steps that keep the sorted set small:

1. Each passage-long window is filed under the least hash of the ``GRAM``-byte
   strings in it, its anchor.  Equal windows have equal anchors.  Neighbouring
   windows with one anchor form a fragment.  Fragments whose anchor occurs
   nowhere else hold no repeats.
2. Fragments that are equal as a whole are repeats from end to end.
3. The rest, the ends of repeated passages, are gathered by anchor.  Their
   suffixes are merge-sorted.  A binary search over the prefix hashes finds how
   far two suffixes agree, and the next byte tells their order.  Neighbours
   that agree over a whole passage are confirmed byte by byte.

Scaling: fragments are numbers of about 85 bytes of text each, and are counted
before they are shuffled.  Only one copy of each distinct fragment from step 3
is sent as text.  An anchor with more than ``GROUP`` of them is split over
several tasks, which then exchange one hash for each distinct window.  Texts
are joined by their hash, so equal texts count as one throughout.

Defined cases: null and empty texts keep an empty rest.  Texts shorter than a
passage stay whole.  Repeated rows are repeats of each other, and further
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.llm.shingles import mixed
from burstwatch.llm.tables import read
from burstwatch.session import saved

PASSAGE, GRAM = 200, 32
GROUP = 5_000
CHUNK_BYTES = 1 << 19
SORTED = 1 << 17  # suffixes merge-sorted at a time, more only if they are one group
VERIFIED = 1 << 14  # pairs of windows compared byte by byte at a time
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)  # odd, so that they have inverses modulo 2**64
LETTERS = mixed(np.arange(1, 513, dtype=np.uint64)).reshape(2, 256)


@lru_cache(maxsize=4)
def _powers(number: int, length: int) -> np.ndarray:
    powers = np.full(length, number, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class PrefixHashes:
    """Hash of any stretch of some bytes in constant time, from sums over its prefixes."""

    def __init__(self, data: np.ndarray, which: int = 0) -> None:
        length = (len(data) >> 16) + 1 << 16
        base = BASES[which]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        self._powers = _powers(base, length)
        np.multiply(LETTERS[which][data], self._powers[: len(data)], out=self._sums[1:])
        np.cumsum(self._sums[1:], out=self._sums[1:])
        self._shift = _powers(pow(base, -1, 1 << 64), length)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._shift[: len(self._sums)][starts])

    def common(self, one: np.ndarray, other: np.ndarray, limit: int) -> np.ndarray:
        """Length of the common extension of two places, ``limit`` at most, by binary search."""
        sums, shift = self._sums, self._shift
        same = np.full(len(one), limit)
        rest = np.flatnonzero((sums[one + limit] - sums[one]) * shift[one] != (sums[other + limit] - sums[other]) * shift[other])
        one, other = one[rest], other[rest]
        one_sum, other_sum, scale = sums[one], sums[other], shift[other] * self._powers[one]
        found, step = np.zeros(len(rest), np.int64), 1 << (limit.bit_length() - 1)
        while step:
            reach = np.minimum(found + step, limit)
            found = np.where(sums[one + reach] - one_sum == (sums[other + reach] - other_sum) * scale, reach, found)
            step >>= 1
        same[rest] = found
        return same


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    count, least, reach = len(values) - width + 1, values, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[:count], least[width - reach : width - reach + count])


def fragments(text: bytes) -> tuple[np.ndarray, ...]:
    """Anchor, hash, start, number of windows and self-repetition of each fragment of ``text``."""
    hashes = PrefixHashes(np.frombuffer(text, np.uint8))
    grams = hashes.of(slice(0, len(text) - GRAM + 1), slice(GRAM, None))
    least = least_in_windows(grams, PASSAGE - GRAM + 1)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    counts = np.diff(np.append(starts, len(least)))
    anchors, ends = least[starts], starts + counts - 1 + PASSAGE
    # An anchor that occurs twice in a text may repeat windows inside one fragment.
    marked = np.zeros(1 << 16, bool)
    marked[anchors & np.uint64(0xFFFF)] = True
    values, times = np.unique(grams[marked[grams & np.uint64(0xFFFF)]], return_counts=True)
    again = times[np.searchsorted(values, anchors)] > 1
    return anchors, mixed(hashes.of(starts, ends) + counts.astype(np.uint64)), starts, counts, again


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if len(raw := text.as_py()) >= PASSAGE:
                anchors, whole, starts, counts, again = fragments(raw)
                keys = np.full(len(starts), key, np.int64)
                parts.append((anchors.view(np.int64), whole.view(np.int64), keys, starts, counts, again))
        if parts:
            columns = [pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "whole", "text_key", "start", "windows", "again"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        packed = pa.array([pack(text.as_py()) for text in batch.column(2)], pa.binary())
        yield batch.set_column(2, "text", packed)


PIECE_SCHEMA = "anchor BIGINT, block INT, split BOOLEAN, single BOOLEAN, text_key BIGINT, start BIGINT, piece BINARY"
SPAN_SCHEMA = "text_key BIGINT, start BIGINT, stop BIGINT, window BIGINT"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted fragments of each packed text as bytes."""
    unpack = zstandard.ZstdDecompressor().decompress
    names = ["anchor", "block", "split", "single", "text_key", "start"]
    types = [pa.int64(), pa.int32(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64()]
    for batch in batches:
        for text, wanted in zip(batch.column(0), batch.column(1), strict=True):
            raw, rows = unpack(text.as_py()), wanted.as_py()
            columns = [pa.array([row[name] for row in rows], kind) for name, kind in zip(names, types, strict=True)]
            pieces = [raw[row["start"] : row["start"] + row["windows"] - 1 + PASSAGE] for row in rows]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(pieces, pa.binary())], [*names, "piece"])


def merge_sorted(data: np.ndarray, hashes: PrefixHashes, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes of ``data`` that begin at ``at`` within each group, and how far each agrees with the one before.

    Suffixes are dealt out by their first eight bytes, and all that share them
    are merge-sorted at once.  Two are compared by the byte after their common
    extension, up to ``PASSAGE`` bytes.  Those that differ in the first eight
    bytes count as agreeing in none.
    """
    heads = np.lib.stride_tricks.sliding_window_view(data, 8)[at].view(">u8")[:, 0].astype(np.uint64)
    order = np.lexsort((heads, group))
    opens = np.flatnonzero(np.diff(group[order], prepend=-1).astype(bool) | (np.diff(heads[order], prepend=np.uint64(0)) != 0))
    sizes = np.diff(np.append(opens, len(order)))
    begin, size = np.repeat(opens, sizes), np.repeat(sizes, sizes)
    width, moving = 1, np.flatnonzero(size > 1)
    while len(moving):
        first, own = begin[moving], at[order[moving]]
        run, rank = np.divmod(moving - first, width)
        low = first + np.minimum((run ^ 1) * width, size[moving])
        high = np.minimum(low + width, first + size[moving])
        found, ties_first = low.copy(), run & 1 == 1
        for _ in range(width.bit_length()):
            middle = (found + high) >> 1
            other = at[order[np.minimum(middle, len(order) - 1)]]
            same = hashes.common(own, other, PASSAGE)
            end = np.minimum(same, PASSAGE - 1)
            precedes = np.where(same < PASSAGE, data[other + end] < data[own + end], ties_first)
            searching = found < high
            high = np.where(searching & ~precedes, middle, high)
            found = np.where(searching & precedes, middle + 1, found)
        merged = order.copy()
        merged[first + (run >> 1) * 2 * width + rank + found - low] = order[moving]
        order, width = merged, 2 * width
        moving = moving[size[moving] > width]
    same = np.zeros(len(order), np.int64)
    inner = np.flatnonzero(begin != np.arange(len(order)))
    same[inner] = hashes.common(at[order[inner]], at[order[inner - 1]], PASSAGE)
    return order, same


def sorted_by_group(data: np.ndarray, hashes: PrefixHashes, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``merge_sorted`` returns, made from a few whole groups at a time so that its working memory stays small."""
    order, same = np.argsort(group, kind="stable"), np.zeros(len(at), np.int64)
    ends = np.append(np.flatnonzero(np.diff(group[order])) + 1, len(order))
    start = 0
    while start < len(order):
        stop = ends[max(np.searchsorted(ends, start + SORTED, "right") - 1, np.searchsorted(ends, start, "right"))]
        part = order[start:stop]
        ranked, same[start:stop] = merge_sorted(data, hashes, at[part], group[part])
        order[start:stop] = part[ranked]
        start = stop
    return order, same


def repeated_windows(anchors: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, ...]:
    """Piece, offset, repetition of every window, and whether it is the first of its kind, in sorted order.

    Equal windows hold their anchor at the same distance, so only windows that
    agree in both are sorted together.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.array([len(raw) for raw in pieces])
    counts, begins = lengths - PASSAGE + 1, np.cumsum(lengths) - lengths
    piece = np.repeat(np.arange(len(pieces)), counts)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    at, hashes = begins[piece] + offset, PrefixHashes(data)
    wanted, anchored = np.repeat(anchors, lengths), []
    for start in range(0, len(data) - GRAM + 1, SORTED):
        stop = min(start + SORTED, len(data) - GRAM + 1)
        grams = hashes.of(slice(start, stop), slice(start + GRAM, stop + GRAM))
        anchored.append(start + np.flatnonzero(grams == wanted[start:stop]))
    anchored = np.concatenate(anchored)
    distance = anchored[np.searchsorted(anchored, at)] - at
    del wanted
    order, same = sorted_by_group(data, hashes, at, np.unique(anchors, return_inverse=True)[1][piece] * PASSAGE + distance)
    at, again = at[order], np.flatnonzero(same == PASSAGE)
    windows = np.lib.stride_tricks.sliding_window_view(data, PASSAGE)
    equal = np.zeros(len(at), bool)
    for part in np.array_split(again, 1 + len(again) // VERIFIED):
        equal[part] = (windows[at[part]] == windows[at[part - 1]]).all(axis=1)
    return piece[order], offset[order], equal | np.append(equal[1:], False), ~equal


def window_keys(pieces: list[bytes], piece: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """One number for each of the given windows, from two independent hashes, by which tasks compare them."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.array([len(raw) for raw in pieces])
    at = (np.cumsum(lengths) - lengths)[piece] + offset
    return mixed(PrefixHashes(data).of(at, at + PASSAGE) ^ PrefixHashes(data, 1).of(at, at + PASSAGE)).view(np.int64)


def _spans(rows: list[tuple]) -> pa.RecordBatch:
    """Repeated spans of single fragments, and the distinct windows of groups split over several tasks."""
    anchors, split, single, keys, starts = (np.array([row[k] for row in rows]) for k in range(5))
    pieces = [row[5] for row in rows]
    piece, offset, repeated, first = repeated_windows(anchors.view(np.uint64), pieces)
    found = repeated & single[piece]
    order = np.lexsort((offset[found], piece[found]))
    where, begin = piece[found][order], offset[found][order]
    opens = np.ones(len(begin), bool)
    opens[1:] = (where[1:] != where[:-1]) | (begin[1:] > begin[:-1] + PASSAGE)
    closes = np.append(opens[1:], True)[: len(begin)]
    shared = first & split[piece]
    at = starts[piece[shared]] + offset[shared]
    key = np.concatenate([keys[where[opens]], keys[piece[shared]]])
    start = np.concatenate([starts[where[opens]] + begin[opens], at])
    stop = np.concatenate([starts[where[closes]] + begin[closes] + PASSAGE, at + PASSAGE])
    sent = window_keys(pieces, piece[shared], offset[shared]) if shared.any() else np.zeros(0, np.int64)
    window = pa.array(np.concatenate([np.zeros(opens.sum(), np.int64), sent]))
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(start), pa.array(stop), window], ["text_key", "start", "stop", "window"])


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find repeats among fragments sorted by anchor and block, a few whole groups at a time."""
    rows, held, group = [], 0, None
    for batch in batches:
        for anchor, block, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (anchor, block) != group:
                if held >= CHUNK_BYTES:
                    yield _spans(rows)
                    rows, held = [], 0
                group = (anchor, block)
            rows.append((anchor, *row))
            held += len(row[-1])
    if rows:
        yield _spans(rows)


REST_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, rest BINARY"


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        sizes, removed, runs, rests = [], [], [], []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            raw, kept, done, count = unpack(text.as_py()), [], 0, 0
            last = -1
            for span in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                count += span[0] > last
                if span[0] > done:
                    kept.append(raw[done : span[0]])
                done = last = max(last, span[1])
            kept.append(raw[done:])
            rests.append(b"".join(kept))
            sizes.append(len(raw))
            removed.append(len(raw) - len(rests[-1]))
            runs.append(count)
        numbers = [pa.array(column, pa.int64()) for column in (sizes, removed, runs)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *numbers, pa.array(rests, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "rest"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of every row of ``docs`` (``doc_id``, ``text``), as bytes in ``rest``.

    ``n_removed`` counts the bytes removed and ``n_spans`` the runs they form.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    schema = "anchor BIGINT, whole BIGINT, text_key BIGINT, start BIGINT, windows BIGINT, again BOOLEAN"
    every = texts.select("text_key", "text").mapInArrow(_fragments, schema)
    uses = every.groupBy("anchor").agg(F.sum(F.when(F.col("again"), 2).otherwise(1)).alias("uses")).filter("uses > 1")
    place = ["anchor", "whole", "text_key", "start", "windows"]
    shared = saved(every.join(uses.select("anchor"), "anchor").groupBy(place).agg(F.count("*").alias("copies")), "fragments")

    kinds = shared.groupBy("anchor", "whole").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("text_key", "start", "windows")).alias("place")
    )
    repeated = shared.join(kinds.filter("copies > 1").select("anchor", "whole"), ["anchor", "whole"])
    whole = repeated.select("text_key", "start", (F.col("start") + F.col("windows") + (PASSAGE - 1)).alias("stop"))

    groups = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("least")).filter("least = 1")
    blocks = F.ceil(F.col("kinds") / GROUP)
    wanted = kinds.join(groups, "anchor").select(
        "place.text_key",
        F.struct(
            "anchor",
            F.pmod("whole", blocks).cast("int").alias("block"),
            (blocks > 1).alias("split"),
            (F.col("copies") == 1).alias("single"),
            "place.*",
        ).alias("wanted"),
    )
    packed = texts.mapInArrow(_pack, "doc_id BIGINT, text_key BIGINT, text BINARY")
    pieces = (
        packed.groupBy("text_key")
        .agg(F.first("text").alias("text"))
        .join(wanted.groupBy("text_key").agg(F.collect_list("wanted").alias("wanted")), "text_key")
        .select("text", "wanted")
        .mapInArrow(_cut, PIECE_SCHEMA)
    )
    resolved = saved(
        pieces.repartition("anchor", "block").sortWithinPartitions("anchor", "block").select(
            "anchor", "block", "split", "single", "text_key", "start", "piece"
        ).mapInArrow(_resolve, SPAN_SCHEMA),
        "spans",
    )
    across = resolved.filter("window <> 0")
    across = across.join(across.groupBy("window").count().filter("count > 1").select("window"), "window")
    spans = whole.unionByName(resolved.filter("window = 0").drop("window")).unionByName(across.drop("window"))
    by_text = spans.groupBy("text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return packed.join(by_text, "text_key", "left").select("doc_id", "text", "spans").mapInArrow(_remove, REST_SCHEMA)


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed from every document, with the hash of what is left."""
    left = without_repeated_passages(read(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
