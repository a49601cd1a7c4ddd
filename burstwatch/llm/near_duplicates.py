"""Groups of near-duplicate documents, by sketches, banding and exact checks.

Each document becomes a set of word shingles and a sketch of it, made by fast
similarity sketching: in each round every shingle is hashed into one place of
the sketch, and a place keeps the least hash of the first round that reached
it.  Places still empty after as many rounds as places take the least hash
over all shingles.  So every place is filled, however small the set, and two
sketches agree in a place with the probability of the sets' similarity.

Documents whose sketches agree in a whole band are candidates.  A pair with a
similarity of 0.8 shares none of the 36 bands with a probability below one in
a million.  Candidates are linked only when their full sets pass.

Scaling: equal sets count as one document from the start.  Of the documents
that share a band, each is first compared with one centre.  Then the buckets
that still hold several components are compared within: the buckets are
dealt out in squares of about ``BLOCK`` by ``BLOCK`` documents, and only links
that join two components leave a task, however many pairs are similar.  No
bucket is capped.  Sets count as equal if their 128-bit hashes are.

Defined cases: texts without words, null texts and null ids have no links.  A
``doc_id`` names one document; rows that repeat it share its links.  Further
columns are ignored.  ``without_near_duplicates`` keeps them, and tells rows
apart whatever their ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.llm.components import connected_components
from burstwatch.llm.runs import batch_of, runs, squares
from burstwatch.llm.shingles import mixed, shingle_set
from burstwatch.llm.tables import read
from burstwatch.session import saved

BANDS, ROWS = 36, 5
PLACES = BANDS * ROWS
BLOCK = 1_000
EMPTY = np.uint64(2**64 - 1)
ROUND_SHIFT, VALUE_SHIFT = np.uint64(54), np.uint64(10)
SEEDS = mixed(np.arange(1, 2 * PLACES + 1, dtype=np.uint64))

SKETCH_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, set_hash BINARY, bands ARRAY<BIGINT>"


def sketch(items: np.ndarray) -> np.ndarray:
    """Sketch of a non-empty set of 64-bit hashes."""
    places = np.full(PLACES, EMPTY)
    step = ceil(6 * PLACES / len(items))
    for first in range(0, PLACES, step):
        rounds = np.arange(first, min(first + step, PLACES), dtype=np.uint64)[:, None]
        hashes = mixed(items ^ SEEDS[rounds])
        values = rounds << ROUND_SHIFT | hashes >> VALUE_SHIFT
        np.minimum.at(places, (hashes % np.uint64(PLACES)).ravel(), values.ravel())
        if (places != EMPTY).all():
            return places
    for place in np.flatnonzero(places == EMPTY):
        least = mixed(items ^ SEEDS[PLACES + place]).min()
        places[place] = np.uint64(PLACES + place) << ROUND_SHIFT | least >> VALUE_SHIFT
    return places


def band_keys(places: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in places.reshape(BANDS, ROWS).T:
        keys = mixed(keys ^ column)
    return keys


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Size, hash and band keys of each document's shingle set."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, bands = [], [], []
            for text in batch.column(1):
                items = shingle_set(text.as_py() or b"", shingle_words)
                sizes.append(len(items))
                hashes.append(xxhash.xxh3_128_digest(items.tobytes()))
                bands.append(band_keys(sketch(items)).view(np.int64) if len(items) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_hash", "bands"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return texts.mapInArrow(make, SKETCH_SCHEMA)


def similar_pairs(pairs: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full shingle sets have ``min_percent`` of their union in common."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed, known, last = [], None, None
            for text_a, text_b in zip(batch.column(2), batch.column(3), strict=True):
                one, other = text_a.as_py(), text_b.as_py()
                if one != last:
                    known, last = shingle_set(one, shingle_words), one
                items = shingle_set(other, shingle_words)
                common = len(np.intersect1d(known, items, assume_unique=True))
                passed.append(100 * common >= min_percent * (len(known) + len(items) - common))
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    one, other = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a BIGINT, b BIGINT")


def joining_links(members: list[tuple], min_percent: int) -> Iterator[tuple[int, int]]:
    """Links between similar sets that join components, at most one less than there are components.

    A member is ``(head, component, set)`` with the set as 64-bit hashes.
    """
    heads, components = (np.array([m[k] for m in members]) for k in (0, 1))
    sets = [np.frombuffer(m[2], np.uint64) for m in members]
    sizes = np.array([len(s) for s in sets])
    begins = np.cumsum(sizes) - sizes
    names, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    found, times = np.unique(components, return_counts=True)
    held = np.zeros(len(names), np.int32)
    for k in np.flatnonzero(components != found[times.argmax()]).tolist():
        if (components == components[k]).all():
            return
        own = numbers[begins[k] : begins[k] + sizes[k]]
        held[own] = 1
        common = np.add.reduceat(held[numbers], begins)
        held[own] = 0
        close = 100 * common >= min_percent * (sizes[k] + sizes - common)
        for other in np.flatnonzero(close).tolist():
            if components[other] != components[k]:
                components[components == components[other]] = components[k]
                yield heads[k], heads[other]


def links_between(rows: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links that join the components in each band of ``rows``, confirmed on full sets."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle_words).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["head", "items"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, members in runs(batches, 3):
            yield batch_of(joining_links(list(members), min_percent), {"a": pa.int64(), "b": pa.int64()})

    sets = texts.mapInArrow(hashed, "head BIGINT, items BINARY")
    dealt = squares(rows.join(sets, "head").select("band", "members", "head", "component", "items"), "band", "head", BLOCK)
    return dealt.mapInArrow(compare, "a BIGINT, b BIGINT")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Group of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, and
    ``kept`` marks the document that has it.
    """
    made = saved(sketches(docs, shingle_words), "sketches")
    sets = (
        made.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_hash")
        .agg(F.min("doc_id").alias("head"), F.min_by("bands", "doc_id").alias("bands"))
    )
    sets = saved(sets, "sets")
    in_band = sets.select("head", F.explode("bands").alias("band"))
    centres = in_band.groupBy("band").agg(F.min("head").alias("centre"), F.max("head").alias("last")).filter("centre < last")
    shared = saved(in_band.join(centres.drop("last"), "band"), "shared")
    compared = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).join(
        shared.select(F.col("head").alias("doc_id")).distinct(), "doc_id", "left_semi"
    )
    texts = saved(compared.filter("text IS NOT NULL"), "texts")

    to_centre = shared.filter("head > centre").groupBy("head").agg(F.mode("centre").alias("a")).toDF("b", "a")
    links = saved(similar_pairs(to_centre, texts, shingle_words, min_percent), "links")
    components = connected_components(links).withColumnRenamed("id", "head")
    rows = shared.join(components, "head", "left").select("band", "head", F.coalesce("component", "head").alias("component"))
    open_bands = rows.groupBy("band").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("members")
    )
    rows = rows.join(open_bands.filter("least < most").select("band", "members"), "band")
    links = links.unionByName(saved(links_between(rows, texts, shingle_words, min_percent), "links"))

    components = connected_components(links).withColumnRenamed("id", "head")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "head", "doc_id")).alias("component_id")
    return (
        made.drop("bands")
        .join(sets.select("set_hash", "head"), "set_hash", "left")
        .join(components, "head", "left")
        .select("doc_id", "n_shingles", component)
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group, that with the smallest ``doc_id``.

    Rows are grouped by number, so those without a ``doc_id`` or with a
    repeated one are compared like all others.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row").alias("row")
    kept = members.groupBy("component_id").agg(first).select("row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, on shingles of four words."""
    return near_duplicate_groups(read(spark, root, "documents"), shingle_words=4)
