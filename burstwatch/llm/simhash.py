"""Groups of near-duplicate documents, by 64-bit fingerprints that differ in few bits.

A bit of a document's fingerprint is set if it is set in the hashes of more
than half of its word shingles.  Fingerprints at most four bits apart are
linked, and every such link is found:

* The 64 bits are cut into three parts.  Two of them hold at most two of the
  differing bits together, so each pair of parts is searched on its own.
* The anchors of a part are the words of the binary Golay code.  Every
  23-bit word has exactly one of them within the covering radius of three.
* Two words at most two bits apart have a word between them, one bit from
  each.  Its anchor lies within the radius plus one of both.  So a fingerprint
  goes to the anchors of its pair of parts and of all words one bit away,
  29 in all on average, and meets there every fingerprint it is linked with.

Scaling: equal fingerprints count as one from the start.  Crowded anchors are
dealt out in squares of ``BLOCK`` by ``BLOCK`` fingerprints, and a square
returns one link less than it joins fingerprints, not each similar pair.

Defined cases: a text without words, empty or null, has the fingerprint zero
and is linked like any other.  A text with fewer words than a shingle is one
shingle.  Rows without a ``doc_id`` get a fingerprint but no group.  Rows that
repeat a ``doc_id`` keep a row each.  Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.llm.components import connected_components
from burstwatch.llm.runs import squares
from burstwatch.llm.tables import read
from burstwatch.session import saved

MAX_BITS = 4
HASH_SEED = 42
BLOCK = 4_096
PARTS = (0, 21), (21, 21), (42, 22)  # first bit and width

CODE_BITS, CHECK_BITS, RADIUS = 23, 11, 3
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def remainders() -> list[int]:
    """Remainder of each single bit after division by the code's generator."""
    found = [1]
    while len(found) < CODE_BITS:
        shifted = found[-1] << 1
        found.append(shifted ^ GENERATOR if shifted >> CHECK_BITS else shifted)
    return found


def corrections(bits: list[int]) -> np.ndarray:
    """The bits to flip, at most ``RADIUS``, to reach the anchor of a word with a given remainder."""
    table = np.zeros(1 << CHECK_BITS, np.uint64)
    for flips in range(RADIUS + 1):
        for chosen in combinations(range(CODE_BITS), flips):
            table[reduce(xor, (bits[k] for k in chosen), 0)] = sum(1 << k for k in chosen)
    return table


REMAINDERS = remainders()
CORRECTIONS = corrections(REMAINDERS)


def nearest_anchors(words: np.ndarray, width: int) -> np.ndarray:
    """Anchor of each word, then those of the words that differ from it in one of ``width`` bits, in a row each."""
    left = np.zeros(len(words), np.uint64)
    for k in range(width):
        left ^= (words >> np.uint64(k) & np.uint64(1)) * np.uint64(REMAINDERS[k])
    flips = np.array([0, *(1 << k for k in range(width))], np.uint64)
    changes = np.array([0, *REMAINDERS[:width]], np.uint64)
    return words[:, None] ^ flips ^ CORRECTIONS[left[:, None] ^ changes]


def anchor_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number in ``prints`` and key of each anchor that a fingerprint goes to."""
    near = [nearest_anchors(prints >> np.uint64(at) & np.uint64((1 << width) - 1), width) for at, width in PARTS]
    keys = []
    for pair, (a, b) in enumerate(combinations(range(len(PARTS)), 2)):
        one, other = near[a] | np.uint64(pair << CODE_BITS), near[b]
        keys += [one << np.uint64(CODE_BITS) | other[:, :1], one[:, :1] << np.uint64(CODE_BITS) | other[:, 1:]]
    table = np.sort(np.concatenate(keys, axis=1), axis=1)
    first = np.ones(table.shape, bool)
    first[:, 1:] = table[:, 1:] != table[:, :-1]
    return np.nonzero(first)[0], table[first]


def fingerprint(text: bytes, shingle_words: int) -> np.uint64:
    words = text.lower().split()
    if not words:
        return np.uint64(0)
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    begins = (ends - [len(word) + 1 for word in words]).tolist()
    last = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    hashed = (xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(begins, last, strict=False))
    hashes = np.fromiter(hashed, np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[k : k + BLOCK].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes)).view(np.uint64)[0]


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the fingerprint of each text, as a signed number."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)]
            signed = pa.array(np.array(made, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return texts.mapInArrow(make, "doc_id BIGINT, fingerprint BIGINT")


def joining_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Pairs of places that join all of ``prints`` that similar ones lead to, one less than places joined."""
    rest, reached = np.arange(len(prints)), []
    while len(rest):
        if not reached:
            reached, rest = [int(rest[0])], rest[1:]
        place = reached.pop()
        close = np.bitwise_count(prints[rest] ^ prints[place]) <= max_bits
        found = rest[close].tolist()
        yield from ((place, other) for other in found)
        reached += found
        rest = rest[~close]


def shared_squares(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Heads and fingerprints of each square (the first three columns) that holds more than one."""
    held = np.empty((5, 0), np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            held = np.hstack([held, np.array([column.to_numpy() for column in batch.columns])])
        ends = np.flatnonzero((held[:3, 1:] != held[:3, :-1]).any(axis=0)) + 1
        if batch is None:
            ends = np.append(ends, held.shape[1])
        begins = np.concatenate([[0], ends[:-1]])
        for k in np.flatnonzero(ends - begins > 1).tolist():
            yield held[3, begins[k] : ends[k]], held[4, begins[k] : ends[k]]
        held = held[:, ends[-1] if len(ends) else 0 :]


def similar_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that join all ``head``s whose ``fingerprint``s differ in ``max_bits`` at most."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = anchor_keys(batch.column(1).to_numpy().view(np.uint64))
            placed = [pa.array(keys.view(np.int64)), *(column.take(pa.array(rows)) for column in batch.columns)]
            yield pa.RecordBatch.from_arrays(placed, ["anchor", "head", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for heads, held in shared_squares(batches):
            links = [(heads[a], heads[b]) for a, b in joining_links(held.view(np.uint64), max_bits)]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side) for side in np.array(links, np.int64).T], ["a", "b"])

    placed = prints.select("head", "fingerprint").mapInArrow(place, "anchor BIGINT, head BIGINT, fingerprint BIGINT")
    crowded = placed.groupBy("anchor").agg(F.count("*").alias("members")).filter(F.col("members") > BLOCK)
    dealt = squares(placed.join(crowded, "anchor", "left"), "anchor", "head", BLOCK)
    return dealt.mapInArrow(compare, "a BIGINT, b BIGINT")


def fingerprint_groups(docs: DataFrame, shingle_words: int = 5, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint`` (16 hex digits) and group of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}: anchors find no wider links")
    made = saved(fingerprints(docs, shingle_words), "fingerprints")
    prints = saved(made.groupBy("fingerprint").agg(F.min("doc_id").alias("head")).filter("head IS NOT NULL"), "prints")
    components = connected_components(similar_prints(prints, max_bits)).withColumnRenamed("id", "head")
    groups = prints.join(components, "head", "left").select("fingerprint", F.coalesce("component", "head").alias("component"))
    return made.join(groups, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"),
    )


def document_fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, on shingles of four words."""
    return fingerprint_groups(read(spark, root, "documents"), shingle_words=4)
