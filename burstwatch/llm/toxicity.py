"""Toxicity of texts, scored after disguised words are restored.

Labelled documents teach a lexicon: words and word beginnings found almost
only in toxic documents, each with the share of toxic documents among those
that hold it.  A text's score is the chance that at least one of its lexicon
words means what it mostly means.  Disguised words are first restored by the
character language model of ``deobfuscation``, which is counted over all
documents.

The lexicon is learned from at most ``LABELLED_ROWS`` labelled rows, chosen by
a hash of their ids.  Of near copies, told by their least shingle hashes, one
counts, so that a text copied many times does not vouch for its rare words.
Counting and scoring are one pass each over the documents without a shuffle
of texts.  The broadcast sample of labels is bounded by ``LABELLED_ROWS``.

Defined cases: null and empty texts get the base score.  Without labelled
rows every document gets 0.  Repeated labels of a document count once, toxic
before clean.  Rows that repeat a ``doc_id`` are scored row by row, and
further columns are ignored by ``toxicity_scores`` and kept by ``without_toxic``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from math import ceil, log, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstwatch.llm.deobfuscation import Restorer, letter_costs
from burstwatch.llm.shingles import shingle_set
from burstwatch.llm.tables import read
from burstwatch.session import saved

LABELLED_ROWS = 20_000
COPY_WORDS, COPY_HASHES = 3, 3
BEGINNINGS = (4, 5, 6)
MIN_SHARE, DOUBT = 0.9, 2
LUCK = 1e-3
THRESHOLD = 0.7
HELD_OUT_FOLD, FOLDS = 1, 3


def fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def terms(word: str) -> set[str]:
    """A word and its beginnings, which end in a star."""
    return {word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)}


def _without_copies(labelled: DataFrame) -> DataFrame:
    """One of the ``labelled`` texts with the same label and the same least shingle hashes.

    Near copies mostly share these hashes, and other texts never do.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [shingle_set(text.encode("utf-8", "replace"), COPY_WORDS)[:COPY_HASHES].tobytes() for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks, pa.binary())], ["text", "toxic", "mark"])

    return labelled.select("text", "toxic").mapInArrow(mark, "text STRING, toxic INT, mark BINARY").dropDuplicates(["mark", "toxic"])


def _term_counts(sample: DataFrame, costs: np.ndarray, only: frozenset[str] | None) -> DataFrame:
    """Number of documents in ``sample`` that hold each term, or each of ``only``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(costs)
        for batch in batches:
            total: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                held = {t for word in restorer.words(text or "") for t in terms(word)}
                total.update(held if only is None else held & only)
            yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["term", "n"])

    return sample.select("text").mapInArrow(count, "term STRING, n BIGINT").groupBy("term").agg(F.sum("n").alias("n"))


def learn_lexicon(docs: DataFrame, labels: DataFrame, costs: np.ndarray) -> tuple[dict[str, float], float]:
    """Share of toxic documents by term, and the share of toxic documents that hold none."""
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
    known = known.agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).filter("text <> ''")
    sample = saved(_without_copies(texts.join(F.broadcast(known), "doc_id")), "labelled")

    toxic, clean = sample.filter("toxic = 1"), sample.filter("toxic = 0")
    total, n_toxic = sample.count(), toxic.count()
    if not n_toxic:
        return {}, 0.0
    # So many documents with a term are all toxic by luck with a probability below LUCK.
    least = ceil(log(LUCK) / log(min(n_toxic, total - 1) / total)) if total > 1 else 1
    in_toxic = {r.term: r.n for r in _term_counts(toxic, costs, None).filter(F.col("n") >= least).collect()}
    in_clean = {r.term: r.n for r in _term_counts(clean, costs, frozenset(in_toxic)).collect()}
    shares = {t: n / (n + in_clean.get(t, 0) + DOUBT) for t, n in in_toxic.items() if n >= MIN_SHARE * (n + in_clean.get(t, 0))}
    return shares, 1 / (2 + total)


def text_score(words: Iterable[str], lexicon: dict[str, float], base: float) -> float:
    """Chance that one of ``words`` is meant as in toxic texts; a word counts by its surest term."""
    doubts = []
    for word in words:
        share = max(
            lexicon.get(word, 0.0),
            lexicon.get(word[:4] + "*", 0.0),
            lexicon.get(word[:5] + "*", 0.0),
            lexicon.get(word[:6] + "*", 0.0),
        )
        if share:
            doubts.append(1 - share)
    return 1 - (1 - base) * prod(doubts)


def _scorer(docs: DataFrame, labels: DataFrame):
    costs = letter_costs(docs)
    lexicon, base = learn_lexicon(docs, labels, costs)

    def scores(texts: list[str | None], restorer: Restorer) -> pa.Array:
        return pa.array([text_score(restorer.words(t or ""), lexicon, base) for t in texts], pa.float64())

    return costs, scores


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score of every row of ``docs`` (``doc_id``, ``text``), learned from the given ``labels`` alone."""
    costs, scores = _scorer(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(costs)
        for batch in batches:
            found = scores(batch.column(1).to_pylist(), restorer)
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    scored = texts.mapInArrow(score, "doc_id BIGINT, score DOUBLE")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``docs`` whose text scores below ``threshold``."""
    costs, scores = _scorer(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(costs)
        for batch in batches:
            found = scores(batch.column("text").to_pylist(), restorer).to_numpy()
            yield batch.filter(pa.array(found < threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of the held-out third of ids."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    scored = toxicity_scores(docs, labels.filter(fold(F.col("doc_id")) != HELD_OUT_FOLD))
    held_out = F.coalesce(fold(F.col("doc_id")) == HELD_OUT_FOLD, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
