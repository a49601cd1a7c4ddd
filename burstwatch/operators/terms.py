"""Tracked terms and the messages that mention them.

A text mentions a term when it holds the term, ignoring case, with no
Unicode letter, digit or underscore directly before or after it.  Such a
match covers whole runs of word characters, so texts and terms are joined on
the term's first word run, and only terms that are not one run are confirmed
by a regular expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_RUN = "[\\p{L}\\p{N}_]+"
NOT_WORD_BEFORE = "(?<![\\p{L}\\p{N}_])"
NOT_WORD_AFTER = "(?![\\p{L}\\p{N}_])"


def _trimmed(col):
    return F.regexp_replace(col, "^[\\s\\p{Z}]+|[\\s\\p{Z}]+$", "")


def active_terms(tracked: DataFrame, kind: str = "track") -> DataFrame:
    """Distinct active terms of ``kind``, trimmed and lower-cased: ``term, first_run``."""
    term = F.lower(_trimmed(F.col("term")))
    terms = (
        tracked.filter((F.col("kind") == kind) & F.col("active") & F.col("term").isNotNull())
        .select(term.alias("term"))
        .filter(F.col("term") != "")
        .distinct()
    )
    return terms.withColumn("first_run", F.regexp_extract(F.col("term"), WORD_RUN, 0))


def active_keywords(tracked: DataFrame) -> DataFrame:
    """Distinct active trend keywords, trimmed but case kept: ``keyword``."""
    return (
        tracked.filter((F.col("kind") == "keyword") & F.col("active") & F.col("term").isNotNull())
        .select(_trimmed(F.col("term")).alias("keyword"))
        .distinct()
    )


def mentions(rows: DataFrame, terms: DataFrame, text_col: str = "content") -> DataFrame:
    """One row per input row and distinct term its text mentions, with ``term``.

    Rows mentioning nothing are dropped.  The distinct word runs of a text are
    joined to the terms that begin with them, so the cost of a text does not
    grow with the number of terms.  Spark sends the terms to all tasks when
    they are few, and else shuffles both sides.  Terms without a word run are
    kept under the empty run and tried on every text.
    """
    runs = F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(WORD_RUN), 0)))
    found = rows.withColumn("first_run", F.explode(runs)).join(terms, "first_run")
    quoted = F.concat(F.lit("\\Q"), F.replace(F.col("term"), F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    pattern = F.concat(F.lit("(?iu)" + NOT_WORD_BEFORE), quoted, F.lit(NOT_WORD_AFTER))
    # A term that is one run was looked up as a whole.
    one_run = F.col("term") == F.col("first_run")
    return found.filter(one_run | F.regexp_like(F.col(text_col), pattern)).drop("first_run")


def with_terms(rows: DataFrame, terms: DataFrame, text_col: str = "content") -> DataFrame:
    """Rows that mention at least one term, with ``terms`` sorted by code point."""
    numbered = rows.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("_whole"), text_col)
    found = mentions(numbered, terms, text_col).groupBy("_row")
    listed = found.agg(F.first("_whole").alias("_whole"), F.array_sort(F.collect_list("term")).alias("terms"))
    return listed.select("_whole.*", "terms")
