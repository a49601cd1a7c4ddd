"""Conversation repair against a search through all edits.  All turns are made up."""

import random
from functools import cache
from hashlib import sha256

import pytest

from burstwatch.llm.conversations import repair, repaired, transcript_digests

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, place INT, audit STRING"


def cheapest(turns):
    """Least cost and first audit over all edits of ``turns``, by role expected next."""
    after = {"start": "u", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(k, state, inserted):
        options = []
        if k == len(turns) and state in ("start", "a"):
            options.append((0, ""))
        if inserted < 3:  # more insertions in a row never pay
            cost, audit = best(k, after[state], inserted + 1)
            options.append((cost + 2, "I" + audit))
        if k < len(turns):
            initial, fault = turns[k]
            cost, audit = best(k + 1, state, 0)
            options.append((cost + 3, "D" + audit))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                cost, audit = best(k + 1, after[state], 0)
                options.append((cost + more, "K" + audit) if initial == after[state] else (cost + more + 2, "R" + audit))
                if initial == "s" and state == "start":
                    cost, audit = best(k + 1, "s", 0)
                    options.append((cost + more, "K" + audit))
        return min(options, default=(10**9, ""))

    return best(0, "start", 0)


@pytest.mark.parametrize("length", [0, 1, 2, 3, 5, 8, 13, 40])
def test_repair_is_the_cheapest(length):
    rng = random.Random(length)
    for _ in range(60):
        turns = [(rng.choice("uuaas x"), rng.choice(["", "", "", "truncated", "duplicate", "blank"])) for _ in range(length)]
        cost, audit, roles, sources = repair(turns)
        assert (cost, audit) == cheapest(turns)
        body = roles.removeprefix("s")
        assert body == "ua" * (len(body) // 2) and (body or not roles)
        assert len(sources) == len(roles) == len(audit) - audit.count("D")


def test_long_faulty_conversation_widens_the_band():
    turns = [("u", "")] * 300
    cost, audit, _, _ = repair(turns)
    assert (cost, audit) == (300, "KR" * 150)


def test_report_and_repaired_turns(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi?"),
        (1, 1, "user", "Hi?"),
        (1, 4, "user", "And then"),
        (2, None, "assistant", None),
        (2, 7, None, "Who?"),
        (None, 0, "user", "One."),
        (None, 1, "assistant", "Two. \n"),
    ]
    report, after = repaired(spark.createDataFrame([(*turn, 0, "x") for turn in turns], SCHEMA))
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (2, 0, 1, 1, 2, 6, "KKDR"),
        2: (0, 1, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    texts = {}
    for r in sorted(after.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[None] == ["user:One.", "assistant:Two. \n"]
    assert texts[1] == ["system:Be brief.", "user:Hi?", "assistant:And then"]
    digests = {r.conv_id: r.repaired_sha256 for r in transcript_digests(after).collect()}
    assert digests == {k: sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}


def test_no_turns(spark):
    report, after = repaired(spark.createDataFrame([], SCHEMA))
    assert report.collect() == after.collect() == []
