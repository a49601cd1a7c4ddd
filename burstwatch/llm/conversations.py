"""Repair of damaged conversations, so that user and assistant take turns again.

A conversation is aligned with the turns it should have: an optional system
turn, then user and assistant in alternation, any number of times.  Blank and
repeated turns go.  Every other turn is kept, given to the other side, or
deleted, and missing turns are inserted without text.  The cheapest way wins.

The alignment is the table of Wagner and Fischer.  Its columns are the turns
still to come, so that one table serves targets of every length: a target's
end looks the same whatever its beginning.  Only a band around the diagonal
is filled, as Ukkonen proposed.  Leaving the band costs a known number of
insertions or deletions.  As long as the best repair found isn't cheaper than
that, the band is doubled.  Every target of least cost is traced back, and of
those repairs the audit that comes first in ASCII order is taken.

Scaling: what a task holds of a conversation is a role, a digest and two marks
for each turn, never its text.  The repaired turns are joined to their texts
by row, so one very long conversation is spread over all tasks again.

Defined cases: turns without number come first.  Turns with equal numbers stand
in the order of role and text digest.  Null roles and texts count as empty
ones, and an empty or unknown role is never kept.  Rows without ``conv_id``
form one conversation.  An empty table has no conversations.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstwatch.llm.runs import batch_of, runs, spark_schema
from burstwatch.session import saved

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
FIRST_BAND = 4
FAR = 1 << 40
ROLES = {"s": "system", "u": "user", "a": "assistant"}
IN_ORDER = {"su", "ua", "au"}

REPORT = {
    "conv_id": pa.int64(),
    **dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], pa.int64()),
    "audit": pa.string(),
    "roles": pa.string(),
    "sources": pa.list_(pa.int64()),
}
DIGESTS = {"conv_id": pa.int64(), "repaired_sha256": pa.string()}


class Alignment:
    """Least costs of giving turns ``i`` and later ``left`` turns of the target, for all ``i`` and ``left``.

    A turn is its role's initial and its fault: blank and duplicate turns can
    only be deleted, truncated ones cost one more if they stay.
    """

    def __init__(self, turns: list[tuple[str, str]], band: int):
        self.turns, self.band = turns, band
        self.costs = [INSERT * np.arange(band + 1)]
        for i in reversed(range(len(turns))):
            low, high = self.bounds(i)
            left = np.arange(low, high + 1)
            costs = DELETE + self.row(i + 1, left)
            initial, fault = turns[i]
            if fault not in ("blank", "duplicate"):
                stays = self.row(i + 1, left - 1) + TRUNCATED * (fault == "truncated")
                costs = np.minimum(costs, stays + np.where(initial == self.expected(left), 0, REROLE))
            # An insertion leads to the neighbour on the left, so the least cost spreads along the row.
            costs = np.minimum.accumulate(costs - INSERT * left) + INSERT * left
            self.costs.append(costs)
        self.costs.reverse()

    def bounds(self, i: int) -> tuple[int, int]:
        rest = len(self.turns) - i
        return max(0, rest - self.band), rest + self.band

    @staticmethod
    def expected(left):
        """Role that comes when ``left`` turns are to come: an even number begins with the user."""
        return np.where(left % 2 == 0, "u", "a")

    def row(self, i: int, left: np.ndarray) -> np.ndarray:
        low, high = self.bounds(i)
        inside = (left >= low) & (left <= high)
        return np.where(inside, self.costs[-1][np.where(inside, left - low, 0)], FAR)

    def cost(self, i: int, left: int) -> int:
        low, high = self.bounds(i)
        return int(self.costs[i][left - low]) if low <= left <= high else FAR

    def trace(self, i: int, left: int) -> tuple[str, str, list[int | None]]:
        """The first of the cheapest audits in ASCII order, with the roles and source turns it leads to."""
        audit, roles, sources = [], [], []
        while i < len(self.turns) or left:
            cost, role = self.cost(i, left), "au"[left % 2 == 0]
            if i < len(self.turns) and cost == DELETE + self.cost(i + 1, left):
                audit.append("D")
                i += 1
                continue
            if cost == INSERT + self.cost(i, left - 1):
                audit.append("I")
                sources.append(None)
            else:
                audit.append("K" if self.turns[i][0] == role else "R")
                sources.append(i)
                i += 1
            roles.append(role)
            left -= 1
        return "".join(audit), "".join(roles), sources


def repair(turns: list[tuple[str, str]]) -> tuple[int, str, str, list[int | None]]:
    """Cost, audit, roles and source turns of the cheapest repair of ``turns`` (role initial and fault)."""
    band = FIRST_BAND
    while True:
        table = Alignment(turns, band)
        # The target starts at a turn: the first, or the one after a system turn that is kept.
        starts = [(0, 0, "", [])]
        deleted = 0
        for i, (initial, fault) in enumerate(turns):
            if initial == "s" and fault not in ("blank", "duplicate"):
                starts.append((i + 1, deleted + TRUNCATED * (fault == "truncated"), "D" * i + "K", [i]))
            deleted += DELETE
            if deleted > INSERT * band:
                break
        options = [
            (spent + table.cost(i, left), i, left, begun, kept)
            for i, spent, begun, kept in starts
            for left in range(2 * bool(kept), table.bounds(i)[1] + 1, 2)
        ]
        least = min(option[0] for option in options)
        if least < INSERT * band:
            break
        band *= 2
    found = []
    for cost, i, left, begun, kept in options:
        if cost == least:
            audit, roles, sources = table.trace(i, left)
            found.append((begun + audit, "s" * len(kept) + roles, kept + sources))
    return least, *min(found, key=lambda option: option[0])


def audited(turns: list[tuple]) -> tuple:
    """Report of one conversation's ``turns`` (number, role, digest of the text, its last character, row)."""
    numbers = {turn[0] for turn in turns} - {None}
    faults, seen = [], set()
    for _, role, digest, last, _ in turns:
        fault = "" if last in (".", "!", "?") else "truncated"
        fault = "duplicate" if (role, digest) in seen else fault
        faults.append("blank" if not last else fault)
        seen.add((role, digest))
    initials = [turn[1][:1] for turn in turns]
    illegal = sum(one + other not in IN_ORDER for one, other in pairwise(initials))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit, roles, sources = repair(list(zip(initials, faults, strict=True)))
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, roles, [None if k is None else turns[k][4] for k in sources]


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report on every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and its turns after repair.

    The report counts missing turn numbers (``gaps``), the first fault of each
    turn, and neighbours whose roles don't follow each other (``illegal``).
    ``audit`` has a letter for each edit: keep, rerole, delete, insert.  The
    repaired turns are numbered by ``place``.
    """

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv_id,), members in runs(batches, 1):
            yield batch_of([(conv_id, *audited(list(members)))], REPORT)

    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.monotonically_increasing_id().alias("row"), F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *texts)
    rows = saved(rows, "turns")
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    marks = rows.select("conv_id", "turn", "role", F.sha2("text", 256).alias("digest"), last.alias("last"), "row")
    order = "conv_id", "turn", "role", "digest"
    report = saved(marks.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(audit, spark_schema(REPORT)), "audits")

    after = report.select("conv_id", "roles", F.posexplode("sources").alias("place", "row"))
    role = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))[F.substring("roles", F.col("place") + 1, F.lit(1))]
    after = after.select("conv_id", "place", "row", role.alias("given")).join(rows.select("row", "role", "text"), "row", "left")
    same = F.substring("role", 1, 1) == F.substring("given", 1, 1)
    turns = after.select(
        "conv_id", "place", F.when(same, F.col("role")).otherwise(F.col("given")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report.drop("roles", "sources"), turns


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in order of ``place``, read turn by turn."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv_id,), members in runs(batches, 1):
            total = sha256()
            for place, role, text in members:
                total.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield batch_of([(conv_id, total.hexdigest())], DIGESTS)

    ordered = turns.select("conv_id", "place", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(digest, spark_schema(DIGESTS))
