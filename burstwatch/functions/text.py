"""Payload decoding, record splitting and tokenising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_payload(payload: Column) -> Column:
    """Decode a binary payload as UTF-8.

    Each maximal invalid byte sequence becomes one U+FFFD, so truncated
    multi-byte characters at the end of a record survive as a marker instead
    of failing the job.
    """
    return F.make_valid_utf8(payload.cast("string"))


def _without_trailing_newlines(text: Column) -> Column:
    return F.rtrim(text, F.lit("\n"))


def line_array(text: Column) -> Column:
    """Split a record's text into message lines at ``\\n``.

    Trailing empty pieces are dropped while leading and inner ones stay, and
    an empty record still holds one empty line: ``"a\\n\\nb\\n\\n"`` gives
    ``["a", "", "b"]``, ``"\\n"`` gives ``[]`` and ``""`` gives ``[""]``.
    """
    trimmed = _without_trailing_newlines(text)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, "\n"))
    )


def line_count(text: Column) -> Column:
    """Number of lines :func:`line_array` yields, without building the array.

    Counting newline bytes keeps the hot counting path free of per-line rows.
    """
    trimmed = _without_trailing_newlines(text)
    newlines = F.octet_length(trimmed) - F.octet_length(F.replace(trimmed, F.lit("\n"), F.lit("")))
    return (
        F.when(text == "", F.lit(1))
        .when(trimmed == "", F.lit(0))
        .otherwise(newlines + 1)
        .cast("bigint")
    )


def tokens(content: Column) -> Column:
    """Tokens of a message: split at single spaces, empty tokens dropped.

    Case, punctuation and non-Latin scripts are kept as they are.
    """
    return F.filter(F.split(content, " "), lambda t: t != "")


def hashtags(token_array: Column) -> Column:
    """Tokens that start with ``#``, the bare ``#`` included."""
    return F.filter(token_array, lambda t: t.startswith("#"))
