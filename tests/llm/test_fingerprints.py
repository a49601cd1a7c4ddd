"""Fingerprint groups against a comparison of every two fingerprints."""

import random
import re

import numpy as np
import xxhash

from burstwatch.llm import simhash

SCHEMA = "doc_id BIGINT, text STRING, head BIGINT, fingerprint INT, members INT"


def groups_by_comparison(prints, max_bits):
    """Smallest id that links lead to, for ``prints`` of id and fingerprint."""
    found = {doc_id: doc_id for doc_id in prints}
    changed = True
    while changed:
        changed = False
        for one, a in prints.items():
            for other, b in prints.items():
                if (a ^ b).bit_count() <= max_bits and found[other] > found[one]:
                    found[other], changed = found[one], True
    return found


def linked(pairs, ids):
    found = {k: k for k in ids}
    for _ in ids:
        for a, b in pairs:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_every_close_pair_shares_an_anchor():
    rng = random.Random(3)
    for differing in (0, 1, 2, 3, 4, 4, 4, 4) * 50:
        one = rng.getrandbits(64)
        other = one ^ sum(1 << k for k in rng.sample(range(64), differing))
        rows, keys = simhash.anchor_keys(np.array([one, other], np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_code_words_cover_every_word():
    words = np.random.default_rng(5).integers(0, 1 << 23, 5_000, np.uint64)
    anchors = simhash.nearest_anchors(words, 0)[:, 0]
    assert (np.bitwise_count(words ^ anchors) <= 3).all()
    assert (simhash.nearest_anchors(anchors, 0)[:, 0] == anchors).all()


def test_links_join_what_similar_fingerprints_lead_to(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # so that crowded anchors are split
    rng = random.Random(11)
    prints = {k: rng.getrandbits(64) for k in range(40)}
    for k in range(40, 240):
        near = prints[rng.choice([0, 1, rng.randrange(k)])]
        prints[k] = near ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 4, 5])))
    rows = [(k, int(np.uint64(v).view(np.int64))) for k, v in prints.items()]
    links = simhash.similar_prints(spark.createDataFrame(rows, "head BIGINT, fingerprint BIGINT"), 4).collect()
    assert linked(links, prints) == groups_by_comparison(prints, 4)


def test_fingerprints_and_groups_of_texts(spark):
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.randint(1, 400))) for _ in range(30)]
    texts += [texts[0], texts[0].upper(), texts[1] + " more", None, "", " \n", "One", "ÀB c d", "la " * 5_000]
    rows = [(k, text, 1, 2, 3) for k, text in enumerate(texts)]
    rows += [(3, texts[3], 1, 2, 3), (None, texts[0], 1, 2, 3)]
    got = simhash.fingerprint_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)

    def expected(text):
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[k : k + 5]) for k in range(max(1, len(words) - 4))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    prints = {k: expected(text) for k, text in enumerate(texts)}
    groups = groups_by_comparison(prints, 4)
    seen = {(r.doc_id, r.fingerprint): r.component_id for r in got}
    assert {k: seen[k, f"{v:016x}"] for k, v in prints.items()} == groups
    assert seen[None, f"{prints[0]:016x}"] is None


def test_no_documents(spark):
    assert simhash.fingerprint_groups(spark.createDataFrame([], SCHEMA)).collect() == []
