"""Document operators against plain versions, on texts that the tests make up."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from burstwatch.llm import (
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    repeated_passages,
    repetition,
    toxicity,
)
from burstwatch.llm.components import connected_components
from burstwatch.llm.deobfuscation import Restorer, letter_costs

DOC_SCHEMA = "doc_id BIGINT, text STRING, head BIGINT, anchor STRING, n_words INT"


def documents(spark, texts):
    """A table of ``(doc_id, text)`` rows with further columns whose names the jobs use themselves."""
    return spark.createDataFrame([(doc_id, text, 1, "x", 2) for doc_id, text in texts], DOC_SCHEMA)


def made_up_text(rng, words):
    return " ".join("".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus():
    """Texts with copies, near copies, shared passages, loops and odd rows."""
    rng = random.Random(7)
    texts = [made_up_text(rng, rng.randint(1, 300)) for _ in range(40)]
    for k in range(0, 20, 2):
        words = texts[k].split()
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    passage = made_up_text(rng, 80)
    texts += [f"{made_up_text(rng, 20)} {passage} {made_up_text(rng, 20)}" for _ in range(12)]
    texts += [texts[3], texts[3], None, "", " \n\t", "one", "One  two", "one two", "la " * 400, "é" * 500, "a\nb c\na\nb c\n \n\nb c "]
    texts.append(made_up_text(rng, 20_000))
    return list(enumerate(texts))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repetition_counts_match_their_definition(spark, corpus):
    got = {r.doc_id: r for r in repetition.repetition_report(documents(spark, corpus)).collect()}
    for doc_id, text in corpus:
        words, row = words_of(text), got[doc_id]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.base_failed and row.kept)


def test_longest_repeats_match_trying_every_pair():
    rng = np.random.default_rng(3)
    for _ in range(200):
        ids, least = rng.integers(0, 3, rng.integers(1, 25)), int(rng.integers(1, 5))
        inside, longest = set(), 0
        for a, b in combinations(range(len(ids)), 2):
            n = 0
            while b + n < len(ids) and ids[a + n] == ids[b + n]:
                n += 1
            if n >= least:
                longest = max(longest, n)
                inside |= {*range(a, a + n), *range(b, b + n)}
        assert repetition.longest_repeats(ids, least) == (len(inside), longest)


def test_a_long_repeated_passage_is_rejected(spark):
    rng = random.Random(1)
    passage, rest = made_up_text(rng, 120), made_up_text(rng, 900)
    docs = documents(spark, [(1, f"{passage} {rest} {passage}"), (2, f"{passage} {rest}")])
    assert {r.doc_id: r.kept for r in repetition.repetition_report(docs).collect()} == {1: False, 2: True}


def shingles(text, size):
    words = words_of(text.lower() if text else text)
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicate_groups_match_comparing_all_pairs(spark, corpus, size):
    sets = {doc_id: shingles(text, size) for doc_id, text in corpus}
    component = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {k: low if v == high else v for k, v in component.items()}
    docs = documents(spark, [*corpus, (None, corpus[0][1]), corpus[5]])
    got = near_duplicates.near_duplicate_groups(docs, size).collect()
    assert len(got) == len(corpus) + 2
    for row in got:
        if row.doc_id is None:
            assert (row.component_id, row.kept) == (None, True)
        else:
            want = component[row.doc_id]
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), want, row.doc_id == want)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(11)
    one, two, three, four = (made_up_text(rng, 60) for _ in range(4))
    rows = [(None, one), (None, one), (5, two), (5, two), (5, three), (4, f"{two} more"), (None, three), (None, four), (None, None), (6, "")]
    kept = near_duplicates.without_near_duplicates(documents(spark, rows)).collect()
    want = [(None, one), (4, f"{two} more"), (5, three), (None, four), (None, None), (6, "")]
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(want)


def test_buckets_dealt_out_in_squares_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    rng = random.Random(2)
    base = made_up_text(rng, 150).split()
    texts = []
    for k in range(40):
        words = list(base)
        for at in rng.sample(range(150), rng.randint(0, 12)):
            words[at] = f"w{k}x{at}"
        texts.append((k, " ".join(words)))
    test_near_duplicate_groups_match_comparing_all_pairs(spark, texts, 5)


def test_sketch_places_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(5)
    for size in (3, 40, 2000):
        agreed = []
        for _ in range(60):
            items = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
            one, other = items[: size + size // 2], items[size // 2 :]
            agreed.append((near_duplicates.sketch(one) == near_duplicates.sketch(other)).mean())
        assert abs(np.mean(agreed) - len(np.intersect1d(one, other)) / len(items)) < 0.05


def test_components_of_long_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 300)] + [(5, 5), (300, 299)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT")).collect()))
    assert got == {**{k: 100 for k in range(101, 161)}, **{k: 7 for k in range(200, 301)}}


def test_repeated_passages_match_a_search_of_every_window(spark, corpus):
    size = repeated_passages.PASSAGE
    texts = [*corpus, (None, corpus[1][1]), (900, "ab" * 101), (901, "xyz" + "q" * 205)]
    raw = [(text or "").encode() for _, text in texts]
    starts = Counter(t[k : k + size] for t in raw for k in range(len(t) - size + 1))
    want = Counter()
    for (doc_id, _), t in zip(texts, raw, strict=True):
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - size + 1):
            if starts[t[k : k + size]] > 1:
                gone[k : k + size] = True
        rest = bytes(b for b, out in zip(t, gone, strict=False) if not out)
        want[doc_id, len(t), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), hashlib.sha256(rest).hexdigest()] += 1
    for group in (repeated_passages.GROUP, 2):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(repeated_passages, "GROUP", group)
            rows = repeated_passages.without_repeated_passages(documents(spark, texts)).collect()
        got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(bytes(r.rest)).hexdigest()) for r in rows)
        assert got == want


def test_suffixes_are_sorted_by_their_bytes():
    rng = random.Random(4)
    data = b"".join(rng.choice([b"abc" * 30, b"ab" * 130, rng.randbytes(90)]) for _ in range(12)) + bytes(repeated_passages.PASSAGE)
    at = np.array(rng.sample(range(len(data) - repeated_passages.PASSAGE), 500))
    group = at % 3
    letters = np.frombuffer(data, np.uint8)
    order, same = repeated_passages.merge_sorted(letters, repeated_passages.PrefixHashes(letters), at, group)
    keys = [(g, data[k : k + repeated_passages.PASSAGE]) for g, k in zip(group[order], at[order], strict=True)]
    assert sorted(order) == list(range(500)) and keys == sorted(keys)
    assert [s == repeated_passages.PASSAGE for s in same[1:]] == [a == b for a, b in zip(keys, keys[1:], strict=False)]


def test_suffixes_sorted_a_few_groups_at_a_time_keep_their_order(monkeypatch):
    rng = np.random.default_rng(5)
    letters = np.frombuffer(b"abcab" * 300, np.uint8)
    at, group = rng.integers(0, len(letters) - repeated_passages.PASSAGE, 400), rng.integers(0, 30, 400)
    hashes = repeated_passages.PrefixHashes(letters)
    order, same = repeated_passages.merge_sorted(letters, hashes, at, group)
    for most in (1, 50, 1000):
        monkeypatch.setattr(repeated_passages, "SORTED", most)
        got = repeated_passages.sorted_by_group(letters, hashes, at, group)
        assert (got[0] == order).all() and (got[1] == same).all()


def test_many_fragments_are_compared_in_little_memory():
    data, size = np.random.default_rng(6).integers(0, 256, 3_000_000, np.uint8), 300
    starts = np.arange(0, len(data), size)
    anchors = repeated_passages.PrefixHashes(data).of(starts + 130, starts + 130 + repeated_passages.GRAM).view(np.int64)
    repeated_passages._powers.cache_clear()
    rows = [(int(a), 0, False, True, k, 0, data[k : k + size].tobytes()) for a, k in zip(anchors, starts.tolist(), strict=True)]
    names = ["anchor", "block", "split", "single", "text_key", "start", "piece"]
    batch = pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows])
    tracemalloc.start()
    try:
        assert sum(found.num_rows for found in repeated_passages._resolve([batch])) == 0
        assert tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()



def test_passages_with_equal_hashes_but_other_bytes_are_no_repeats(monkeypatch):
    monkeypatch.setattr(repeated_passages, "LETTERS", np.zeros((2, 256), np.uint64))
    rng = random.Random(5)
    pieces = [rng.randbytes(repeated_passages.PASSAGE) for _ in range(3)]
    anchor = repeated_passages.mixed(np.zeros(3, np.uint64))
    assert not repeated_passages.repeated_windows(anchor, pieces)[2].any()


def test_packing_holds_every_byte_once(spark, corpus):
    docs = documents(spark, corpus).repartition(3)
    capacities = (256, 512, 1024)
    bins = packing.packed_sequences(docs, capacities).collect()
    held = sorted((p.doc_id, p.start, p.text) for b in bins for p in b.pieces)
    whole = {doc_id: "".join(text for other, _, text in held if other == doc_id) for doc_id, _, _ in held}
    assert whole == {doc_id: text for doc_id, text in corpus if text}
    for each in bins:
        assert each.used == sum(len(p.text.encode()) for p in each.pieces) <= each.capacity
        assert each.capacity == min(c for c in capacities if c >= each.used)
    assert len({b.bin_id for b in bins}) == len(bins)
    assert sum(b.used for b in bins) > 0.98 * sum(b.capacity for b in bins)


def plain_personal_data(text):
    """The strict patterns, searched directly."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [(m.start(), 1, m.end())] * all(int(p) <= 255 for p in m[0].split("."))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        found += [(m.start(), 2, m.end())] * (12 <= len(digits) <= 19 and total % 10 == 0)
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [(m.start(), 3, m.end())] * (9 <= sum(c.isdigit() for c in m[0]) <= 15)
    return sorted(found)


def test_strict_personal_data_matches_a_plain_search():
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choices("aé@.-+0012345 ()%", k=rng.randint(0, 40)))
        assert personal_data.strict_spans(text) == plain_personal_data(text)
    assert personal_data.strict_spans("a" * 300_000 + "@" + "1" * 300_000) == []


def test_personal_data_is_found_and_redacted(spark):
    # Invented addresses and numbers.
    rng = random.Random(6)
    texts = [(k, f"{made_up_text(rng, 5)} user{k}@mail.example.com {rng.randrange(10**15)} é") for k in range(60)]
    texts += [(100, "mail me: bob (at) mail (dot) example"), (101, None), (102, ""), (103, "call +1 (017) 555-7713."), (0, texts[0][1])]
    docs = documents(spark, texts)
    got = personal_data.find_personal_data(docs).collect()
    assert len(got) == len(texts)
    for row in got:
        strict = plain_personal_data(dict(texts)[row.doc_id] or "")
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(s[1] == k for s in strict) for k in range(4))
        assert row.base_sha256 == hashlib.sha256(personal_data.listed(strict).encode()).hexdigest()
        assert set(filter(None, personal_data.listed(strict).split(","))) <= set(row.spans.split(","))
    clean = {r.doc_id: r.text for r in personal_data.redacted(docs).collect()}
    assert clean[101] is None
    assert clean[103] == "call [PHONE]."
    assert "@" not in "".join(t or "" for t in clean.values())
    assert clean[100] == "mail me: [EMAIL]"
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0


def test_training_sample_holds_every_format_of_a_large_corpus(spark):
    # Invented addresses and numbers: two formats, each far more often than the sample is large, and one text copied.
    texts = [f"at last user{k}@mail.example.com" if k % 2 else f"at last {k}00000000001x" for k in range(1000, 3000)]
    docs = documents(spark, list(enumerate(texts + texts[:1] * 2000)))
    sample = personal_data.training_sample(docs, 100).collect()
    assert len({(r.source, r.start, r.kind) for r in sample}) == len(sample) == 100
    assert 20 < sum(r.y for r in sample) < 80
    assert personal_data.fit_selector(docs, 100) is not None


def test_common_wider_notations_are_found_and_look_alikes_kept(spark):
    # Invented addresses and numbers.
    rng = random.Random(12)
    forms = [
        "user{0}@mail.example.com",
        "+1 (017) 555-{0}",
        "192.0.2.{1}",
        "user{0} (at) mail (dot) example",
        "user{0} at mail dot example",
        "1 (017) 555-{0}",
        "(017) 555-{0}",
        "id {0}00000{0}",
        "x{0}12345f",
        "2024-01-02 {1}",
        "look at example{0}.com",
        "at 10.{0}",
        "row 120 130 150",
    ]
    texts = [f"{made_up_text(rng, 6)} {forms[k % 13].format(1000 + k, k % 200)} {made_up_text(rng, 3)}" for k in range(1300)]
    clean = {r.doc_id: r.text for r in personal_data.redacted(documents(spark, list(enumerate(texts)))).collect()}
    for form, kind in enumerate(["EMAIL", "PHONE", "IP", "EMAIL", "EMAIL", "PHONE", "PHONE"]):
        assert all(f"[{kind}]" in clean[k] for k in range(form, 1300, 13)), forms[form]
    for form in (8, 9, 10, 11, 12):
        assert all(clean[k] == texts[k] for k in range(form, 1300, 13)), forms[form]


def test_benchmark_passages_are_found_and_clean_texts_kept(spark, corpus):
    rng = random.Random(8)
    items = [(k, made_up_text(rng, rng.randint(6, 50))) for k in range(30)] + [(30, "Ein kurzer Satz"), (31, None), (32, "?!")]
    leaks = {500 + k: f"{made_up_text(rng, 30)} {items[k][1].upper()}. {made_up_text(rng, 30)}" for k in range(30)}
    words = items[29][1].split()
    leaks[600] = f"start {' '.join([*words[:-1], 'changed'])} end" if len(words) > 20 else items[29][1]
    leaks[601] = "Hier steht: ein kurzer Satz!"
    texts = [*corpus, *leaks.items(), (500, leaks[500])]
    benchmark = spark.createDataFrame([(*item, 0) for item in items], "item_id BIGINT, text STRING, doc_id INT")
    found = decontamination.find_passages(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(500 + k, k) for k in range(30)} | {(600, 29), (601, 30)}
    clean = decontamination.without_passages(documents(spark, texts), benchmark)
    assert Counter(r.doc_id for r in clean.collect()) == Counter(doc_id for doc_id, _ in corpus)
    assert decontamination.find_passages(documents(spark, texts), benchmark.limit(0)).count() == 0


def shingle_list(text):
    words = text.split()
    return [tuple(words[k : k + 5]) for k in range(len(words) - 4)]


@pytest.mark.parametrize("block_items", [10, 10_000])
def test_benchmark_passages_match_trying_every_window(spark, monkeypatch, block_items):
    """Items share an opening, so weights differ, and must not depend on how many items are searched at once."""
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", block_items)
    rng = random.Random(11)
    opening = made_up_text(rng, 12)
    items = [f"{opening} {made_up_text(rng, 30)}" if k % 2 else made_up_text(rng, 42) for k in range(24)]
    docs = []
    for k, item in enumerate(items * 3):
        words = item.split()
        for place in rng.sample(range(42), k % 3):
            words[place] = "edited"
        docs.append(f"{made_up_text(rng, 9)} {' '.join(words)} {opening}")

    sets = [set(shingle_list(item)) for item in items]
    held = Counter(s for found in sets for s in found)

    def weight(shingles):
        return sum(np.log1p(len(items) / max(1, held[s])) for s in shingles)

    want = {}
    for doc_id, doc in enumerate(docs):
        found = shingle_list(doc)
        windows = [set(found[start : start + 38]) for start in range(len(found) - 37)]
        for item_id, item in enumerate(sets):
            best = max(weight(item & window) / weight(item | window) for window in windows)
            if best >= 0.8:
                want[doc_id, item_id] = best
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id BIGINT, text STRING")
    found = decontamination.find_passages(documents(spark, enumerate(docs)), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == pytest.approx(want)
    assert len(docs) / 3 <= len(want) < len(docs)


def test_a_text_shorter_than_the_benchmark_item_is_compared(spark):
    words = made_up_text(random.Random(10), 40).split()
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id BIGINT, text STRING")
    docs = documents(spark, [(k, " ".join(part)) for k, part in enumerate([words[:39], words[3:], words[:20]])])
    found = decontamination.find_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.first_word, r.n_words) for r in found} == {(0, 0, 39), (1, 0, 37)}
    assert [r.doc_id for r in decontamination.without_passages(docs, benchmark).collect()] == [2]


def test_disguised_words_are_restored(spark):
    docs = documents(spark, [(k, "the idiot was a stupid loser and the pathetic clown is here") for k in range(50)])
    words = Restorer(letter_costs(docs)).words("An 1d10t, s t u p i d l0ser!! cl0wwwn $$$ 123 pathetic###")
    assert {"idiot", "loser", "clown", "pathetic"} <= words
    assert any(word.startswith("stupid") for word in words)


def test_toxic_texts_score_high_on_held_out_rows(spark):
    # Invented texts; one in four holds mild insults.
    rng = random.Random(9)
    rows, labels = [], []
    for k in range(400):
        words = made_up_text(rng, 60).split()
        if k % 4 == 0:
            words[10], words[30] = rng.choices(["idiot", "1diot", "moron", "m0ron"], k=2)
        rows.append((k, " ".join(words)))
        labels.append((k, int(k % 4 == 0), 1))
    docs = documents(spark, [*rows, (900, None), (901, "")])
    known = spark.createDataFrame(labels[:300] + labels[:3], "doc_id BIGINT, toxic INT, quality INT")
    got = {r.doc_id: r for r in toxicity.toxicity_scores(docs, known).collect()}
    assert np.mean([got[k].predicted == (k % 4 == 0) for k in range(300, 400)]) > 0.95
    assert got[900].predicted == got[901].predicted == 0
    assert all(0 <= r.score <= 1 for r in got.values())
    kept = toxicity.without_toxic(docs, known)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k, r in got.items() if not r.predicted)
    assert toxicity.toxicity_scores(docs, known.limit(0)).agg({"score": "max"}).first()[0] == 0
