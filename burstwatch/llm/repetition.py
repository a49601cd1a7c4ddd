"""Quality rules on repetition inside a document, found with suffix arrays.

The words of a document are sorted as suffixes by prefix doubling.  The
longest common prefix of neighbours in that order gives, for every position,
the longest word sequence that also starts somewhere else in the document.
The spans of all repeats of at least ``min_repeat`` words are joined, and a
document fails when they cover too much of it or one repeat is too long.

Each document is judged alone, so the job is one pass over the table without
a shuffle, and memory is bounded by the longest text.

Defined cases: a null or empty text has no words and fails the word minimum.
Repeated rows are judged row by row, null ids are kept, and further columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.llm.tables import read

MIN_WORDS = 50
MAX_WINDOW_REPEAT_PCT = 50
MIN_REPEAT = 10
MAX_COVERED = 0.3
MAX_LONGEST = 100
NOT_SYMBOLS = bytes(set(range(256)) - set(b"#*$%&|<>"))
CONTINUATION_AND_SPACE = bytes(range(0x80, 0xC0)) + b" \t\n\x0b\x0c\r"

SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, repeat_covered DOUBLE, longest_repeat BIGINT"
)


def suffix_order(ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of the suffixes of ``ids``, and the ranks of their first 1, 2, 4, ... items.

    Ranks have one trailing zero per position past the end, below all others.
    """
    n = len(ids)
    rank, width, levels = ids.astype(np.int64) + 1, 1, []
    while True:
        levels.append(rank)
        after = np.zeros(n, np.int64)
        after[: max(0, n - width)] = rank[width:]
        key = rank * (n + 2) + after
        order = np.argsort(key, kind="stable")
        fresh = np.ones(n, np.int64)
        fresh[1:] = key[order][1:] != key[order][:-1]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(fresh)
        width *= 2
        if fresh.all() or width >= 2 * n:
            return order, levels


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` and the next one."""
    n = len(order)
    a, b = order[:-1].copy(), order[1:].copy()
    length = np.zeros(max(0, n - 1), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        width, rank = 1 << level, levels[level]
        inside = np.maximum(a, b) + width <= n
        same = inside.copy()
        same[inside] = rank[a[inside]] == rank[b[inside]]
        for at in (a, b, length):
            at[same] += width
    return length


def covered(n: int, starts: np.ndarray, lengths: np.ndarray | int) -> int:
    """Positions of ``range(n)`` that the given spans cover together."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + lengths, -1)
    return int((np.cumsum(edge[:-1]) > 0).sum())


def longest_repeats(ids: np.ndarray, min_repeat: int) -> tuple[int, int]:
    """Words covered by repeats of ``min_repeat`` words or more, and the longest repeat."""
    if len(ids) <= min_repeat:
        return 0, 0
    order, levels = suffix_order(ids)
    length = common_prefixes(order, levels)
    long = length >= min_repeat
    if not long.any():
        return 0, 0
    starts = np.concatenate([order[:-1][long], order[1:][long]])
    return covered(len(ids), starts, np.tile(length[long], 2)), int(length.max())


def window_repeats(ids: np.ndarray, width: int = 3) -> int:
    """Words inside windows of ``width`` words that occur twice or more."""
    n = len(ids) - width + 1
    if n < 2:
        return 0
    key = ids[:n].astype(np.int64)
    for k in range(1, width):
        key = np.unique(key, return_inverse=True)[1] * (len(ids) + 1) + ids[k : n + k]
    _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
    return covered(len(ids), np.flatnonzero(counts[inverse] > 1), width)


def measure(text: bytes, min_repeat: int = MIN_REPEAT) -> tuple:
    """The counts of one text, in the order of the result's columns."""
    words = text.split()
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    in_repeats, longest = longest_repeats(ids, min_repeat)
    return (
        len(words),
        len(text.translate(None, CONTINUATION_AND_SPACE)),
        len(text.translate(None, NOT_SYMBOLS)),
        len(lines) - len(set(lines)),
        window_repeats(ids),
        in_repeats / len(words) if words else 0.0,
        longest,
    )


def repetition_report(
    docs: DataFrame,
    min_repeat: int = MIN_REPEAT,
    max_covered: float = MAX_COVERED,
    max_longest: int = MAX_LONGEST,
) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (``doc_id``, ``text``).

    ``base_failed`` is the plain rule (too few words, or too many words in
    repeated three-word windows).  ``kept`` is false for those, and where
    repeats cover more than ``max_covered`` of the words or one repeat is
    longer than ``max_longest`` words.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for batch in batches:
            rows = [measure(text.as_py() or b"", min_repeat) for text in batch.column(1)]
            found = [pa.array(c) for c in zip(*rows, strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *found], names)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    few = F.col("n_words") < MIN_WORDS
    looping = 100 * F.col("n_repeat_words") > MAX_WINDOW_REPEAT_PCT * F.col("n_words")
    fine = (F.col("repeat_covered") <= max_covered) & (F.col("longest_repeat") <= max_longest)
    return (
        texts.mapInArrow(judge, SCHEMA)
        .withColumn("base_failed", few | looping)
        .withColumn("kept", ~F.col("base_failed") & fine)
    )


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    return repetition_report(read(spark, root, "documents"))
