"""Benchmark passages in documents, found by fingerprints of item-sized windows.

Every window of a document with as many shingles as some benchmark item gets a
SimHash fingerprint.  A document shorter than an item is one window for it, so
an item cut short is found too.  Fingerprints are looked up by eight blocks of eight
bits: two that differ in at most 23 bits differ in at most two bits of some
block, so each block value lists all items within two bits of it and no item
within the radius is missed.  Candidates are then compared exactly, by the
weight of the shingles in common against the weight of all.  Shingles that
many items hold weigh less.  Weights come from counts over the whole benchmark.

A window can only be similar to an item when most of its weight lies in
shingles that the benchmark holds.  Windows below that bound are not
fingerprinted, which loses no match.

Scaling: documents are read in place, without a shuffle.  The benchmark is
taken in blocks of about half of ``BLOCK_ITEMS`` items, which bounds what a task
and the driver hold, with one pass over the documents for each block.  Every
block needs the weights of all common shingles.  Those are the shingles that
more than one item in ``RARE`` holds, so there are at most ``RARE`` times as many
as an average item has, however large the benchmark is.  All others weigh alike.

Defined cases: words are compared in lower case and without ASCII punctuation.
Items without words match nothing, and items of fewer than five words are
compared as one run of words.  Null texts hold nothing.  Repeated rows are
searched row by row, and further columns are ignored by ``find_passages`` and
kept by ``without_passages``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.llm.shingles import shingle_hashes, word_hashes
from burstwatch.llm.tables import read

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BLOCKS, BLOCK_ERRORS = 8, 2
RADIUS = BLOCKS * (BLOCK_ERRORS + 1) - 1
BLOCK_ITEMS = 10_000
RARE = 1_000
BITS = np.arange(64, dtype=np.uint64)
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
WITHOUT_PUNCTUATION = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))
MATCH_SCHEMA = "doc_id BIGINT, item_id BIGINT, first_word BIGINT, n_words BIGINT, similarity DOUBLE"


def plain_words(text: str) -> np.ndarray:
    return word_hashes(text.lower().encode("utf-8", "replace").translate(WITHOUT_PUNCTUATION))


class ShingleWeights(NamedTuple):
    """Weights of the shingles that many benchmark items hold, in order of their hashes, and of any other."""

    common: np.ndarray
    weights: np.ndarray
    other: float

    def of(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return np.full(len(shingles), self.other)
        at = np.minimum(np.searchsorted(self.common, shingles), len(self.common) - 1)
        return np.where(self.common[at] == shingles, self.weights[at], self.other)


class BenchmarkIndex:
    """Fingerprints and shingles of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], weights: ShingleWeights, min_similarity: float) -> None:
        self.weights, self.min_similarity = weights, min_similarity
        runs = [(item_id, plain_words(text or "")) for item_id, text in items]
        runs = [(item_id, words) for item_id, words in runs if len(words)]
        self.ids = [item_id for item_id, _ in runs]
        self.widths = np.array([min(SHINGLE_WORDS, len(words)) for _, words in runs], np.int64)
        shingles = [shingle_hashes(words, SHINGLE_WORDS) for _, words in runs]
        self.sizes = np.array([len(s) for s in shingles], np.int64)
        self.sets = [np.unique(s) for s in shingles]
        self.known = np.unique(np.concatenate([*self.sets, np.zeros(0, np.uint64)]))
        whole = np.zeros(1, np.int64)
        self.fingerprints = [self.fingerprints_of(s, whole, whole + len(s))[0] for s in shingles]
        # Items by width and size, block, and each value within BLOCK_ERRORS bits of the item's.
        self.near: dict[tuple[int, int, int, int], list[int]] = defaultdict(list)
        close = [v for v in range(256) if v.bit_count() <= BLOCK_ERRORS]
        for number, (width, size) in enumerate(zip(self.widths.tolist(), self.sizes.tolist(), strict=True)):
            for block in range(BLOCKS):
                for errors in close:
                    self.near[width, size, block, (self.fingerprints[number] >> 8 * block & 255) ^ errors].append(number)

    def holds(self, shingles: np.ndarray) -> np.ndarray:
        """Whether an item of the block holds each shingle."""
        return self.known[np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)] == shingles

    def fingerprints_of(self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[int]:
        """SimHash of each window: the sign of the weighted sum of its shingles' bits, from sums over prefixes."""
        signs = (shingles[:, None] >> BITS & np.uint64(1)).astype(np.int8) * 2 - 1
        sums = np.zeros((len(shingles) + 1, 64))
        np.cumsum(signs * self.weights.of(shingles)[:, None], axis=0, out=sums[1:])
        bits = (sums[ends] - sums[starts] > 1e-9).astype(np.uint64) << BITS
        return np.bitwise_or.reduce(bits, axis=1).tolist()

    def candidates(self, fingerprint: int, width: int, size: int) -> list[int]:
        """Items of this size whose fingerprints differ in at most ``RADIUS`` bits."""
        keys = ((width, size, block, fingerprint >> 8 * block & 255) for block in range(BLOCKS))
        listed = {item for key in keys for item in self.near.get(key, ())}
        return [item for item in listed if (self.fingerprints[item] ^ fingerprint).bit_count() <= RADIUS]

    def similarity(self, item: int, window: np.ndarray) -> float:
        both = np.concatenate([self.sets[item], np.unique(window)])
        total = self.weights.of(np.unique(both)).sum()
        return float((self.weights.of(both).sum() - total) / total)

    def matches(self, text: str) -> dict[int, tuple[float, int, int]]:
        """Best window for each item found in ``text``: similarity, first word and words."""
        words, best = plain_words(text), {}
        for width in np.unique(self.widths).tolist():
            if len(words) < width:
                continue
            shingles = shingle_hashes(words, width)
            held = self.holds(shingles)
            if not held.any():
                continue
            weight = self.weights.of(shingles)
            # What the known shingles of a window weigh beyond the least share of its weight.
            excess = np.concatenate([[0.0], np.cumsum(weight * (held - self.min_similarity + 1e-9))])
            # Start and length of each window, and the size of the items it is compared with.
            windows = [
                (start, min(size, len(shingles)), size)
                for size in np.unique(self.sizes[self.widths == width]).tolist()
                for start in np.flatnonzero(excess[min(size, len(shingles)) :] >= excess[: -min(size, len(shingles))]).tolist()
            ]
            if not windows:
                continue
            starts, lengths, _ = np.array(windows).T
            first, last = starts.min(), (starts + lengths).max()
            prints = self.fingerprints_of(shingles[first:last], starts - first, starts + lengths - first)
            for (start, length, size), fingerprint in zip(windows, prints, strict=True):
                for item in self.candidates(fingerprint, width, size):
                    found = self.similarity(item, shingles[start : start + length])
                    if found >= self.min_similarity - 1e-9 and found > best.get(item, (0.0,))[0]:
                        best[item] = (found, start, length + width - 1)
        return best


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct shingles of each item."""
    for batch in batches:
        sets = [np.unique(shingle_hashes(plain_words(text), SHINGLE_WORDS)) for text in batch.column(0).to_pylist()]
        shingles = np.concatenate([np.zeros(0, np.uint64), *sets])
        yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64))], ["shingle"])


def shingle_weights(items: DataFrame, n_items: int) -> ShingleWeights:
    """Weights by how many of all ``items`` hold a shingle: the logarithm of one plus its rarity, at most ``RARE``."""
    counts = items.select("text").mapInArrow(_item_shingles, "shingle BIGINT").groupBy("shingle").count()
    rows = counts.filter(F.col("count") > max(1, n_items / RARE)).collect()
    common = np.array([row[0] for row in rows], np.int64).view(np.uint64)
    weights = np.log1p(n_items / np.array([row[1] for row in rows], np.float64))
    order = np.argsort(common)
    return ShingleWeights(common[order], weights[order], log(1 + min(n_items, RARE)))


def benchmark_indexes(benchmark: DataFrame, min_similarity: float) -> Iterator[Callable[[], BenchmarkIndex]]:
    """For each block of items of ``benchmark`` (``item_id``, ``text``), what builds its index inside a task."""
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).filter("text IS NOT NULL")
    n_items = items.count()
    weights = shingle_weights(items, n_items)
    blocks = max(1, ceil(2 * n_items / BLOCK_ITEMS))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for block in range(blocks):
        rows = [tuple(row) for row in items.filter(number == block).collect()]
        yield partial(BenchmarkIndex, rows, weights, min_similarity)


def find_passages(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row for each benchmark item that a row of ``docs`` holds, at its best place."""
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).filter("text IS NOT NULL")

    def search(build_index: Callable[[], BenchmarkIndex]) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = build_index()
            for batch in batches:
                rows = [
                    (doc_id, index.ids[item], start, words, similarity)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                    for item, (similarity, start, words) in index.matches(text).items()
                ]
                types = [pa.int64()] * 4 + [pa.float64()]
                columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in MATCH_SCHEMA.split(", ")])

        return texts.mapInArrow(find, MATCH_SCHEMA)

    return reduce(DataFrame.unionByName, map(search, benchmark_indexes(benchmark, min_similarity)))


def without_passages(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Rows of ``docs`` that hold no benchmark item."""

    def clean_of(rows: DataFrame, build_index: Callable[[], BenchmarkIndex]) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = build_index()
            for batch in batches:
                yield batch.filter(pa.array([not index.matches(t or "") for t in batch.column("text").to_pylist()], pa.bool_()))

        return rows.mapInArrow(keep, docs.schema)

    return reduce(clean_of, benchmark_indexes(benchmark, min_similarity), docs)


def document_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return find_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))
