"""Words restored from leetspeak, spacing and drawn-out letters by a character language model.

A disguised word is a lattice: a digit or sign may stand for letters or for
nothing, and a repeated letter may be kept or dropped.  The Viterbi algorithm
finds the readings that a character trigram model finds likeliest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Symbols of the model: 0 for the edge of a word, 1 to 26 for a to z, 27 for any other letter.
SYMBOLS = 28
SYMBOL = np.zeros(256, np.int32)
SYMBOL[0x80:] = 27
for _offset in (ord("a"), ord("A")):
    SYMBOL[_offset : _offset + 26] = np.arange(1, 27)

STANDS_FOR = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "£": "l",
}
EDGES = ".,;:!?\"'()[]{}<>|*#%&/\\~`=_-"
SWAP, DROP, REPEAT = 0.5, 2.5, 1.5
READINGS = 3
CACHED_WORDS = 200_000
DRAWN_OUT = re.compile(r"([^\W\d_])\1\1")
SPACED_OUT = re.compile(r"(?<!\S)[^\s.,_*-](?:[\s.,_*-]{1,3}[^\s.,_*-]){3,}(?!\S)")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SYMBOLS**3, np.int64)
    for batch in batches:
        for text in batch.column(0):
            codes = SYMBOL[np.frombuffer(text.as_py() or b"", np.uint8)]
            if len(codes) > 2:
                total += np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=SYMBOLS**3)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["trigram", "n"])


def letter_costs(docs: DataFrame) -> np.ndarray:
    """Negative log probability of a symbol after two others, counted over the ``text`` of all ``docs``.

    The driver receives one row for each of at most 28**3 trigrams.
    """
    counts = docs.select(F.col("text").cast("binary")).mapInArrow(_count, "trigram BIGINT, n BIGINT")
    table = np.full(SYMBOLS**3, 0.1)
    for row in counts.groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        table[row.trigram] += row.n
    table = table.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return -np.log(table / table.sum(axis=2, keepdims=True))


class Restorer:
    """Likeliest readings of disguised words, remembered for words seen before."""

    def __init__(self, costs: np.ndarray) -> None:
        self._costs = costs.tolist()
        self._known: dict[str, tuple[str, ...]] = {}

    def readings(self, word: str) -> tuple[str, ...]:
        if word not in self._known:
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            self._known[word] = self._decode(word)
        return self._known[word]

    def _decode(self, word: str) -> tuple[str, ...]:
        paths = {(0, 0, ""): (0.0, "")}  # last two symbols and last letter: cost and letters so far
        for char in word:
            options = [(char, 0.0)] if char.isalpha() else [(c, SWAP) for c in STANDS_FOR.get(char, "")]
            reached: dict[tuple[int, int, str], tuple[float, str]] = {}
            for (before, last, letter), (cost, read) in paths.items():
                steps = []
                if not char.isalpha():
                    steps.append(((before, last, letter), cost + (DROP if options else 0.0), read))
                for new, price in options:
                    if new == letter:
                        steps.append(((before, last, letter), cost + price + REPEAT, read))
                    symbol = ord(new) - 96 if "a" <= new <= "z" else 27
                    steps.append(((last, symbol, new), cost + price + self._costs[before][last][symbol], read + new))
                for state, total, text in steps:
                    if state not in reached or total < reached[state][0]:
                        reached[state] = (total, text)
            paths = reached
        ended = sorted((cost + self._costs[before][last][0], read) for (before, last, _), (cost, read) in paths.items())
        return tuple(dict.fromkeys(read for _, read in ended if read))[:READINGS]

    def words(self, text: str) -> set[str]:
        """Distinct words of ``text`` in lower case, disguised ones as their readings."""
        text = text.lower()
        drawn_out = DRAWN_OUT.search(text) is not None
        found = set()
        for token in set(text.split()):
            word = token.strip(EDGES)
            if word.endswith("$$$"):
                word = word.rstrip("$" + EDGES)
            if word.isalpha():
                found.add(word)
                if drawn_out and DRAWN_OUT.search(word):
                    found.update(self.readings(word))
            elif any(map(str.isalpha, word)):
                found.update(self.readings(word))
        for match in SPACED_OUT.finditer(text):
            found.update(self.readings("".join(match[0].split())))
        return found
