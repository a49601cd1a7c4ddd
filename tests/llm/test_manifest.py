"""Manifests and proofs against a tree that is hashed level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from burstwatch.llm import manifest

SCHEMA = "doc_id BIGINT, lang STRING, leaf STRING, claimed STRING, level INT, position INT"


def joined(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [joined(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("block_levels", [1, 3, 12])
def test_roots_and_changed_rows(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(manifest, "BLOCK", 1 << block_levels)
    sizes = {None: 3, "": 1, "de": 37, "en": 8, "é": 2}
    rows = [(k, lang, joined(f"{lang} {k}")) for lang, size in sizes.items() for k in range(size)]
    rows += [(None, "de", joined("no id")), (5, "de", joined("repeated id"))]
    changed = {(4, "de"), (0, ""), (7, "en")}
    given = [(k, lang, leaf, joined("new") if (k, lang) in changed else leaf, 1, 1) for k, lang, leaf in rows]
    got = manifest.proven_rows(spark.createDataFrame(given, SCHEMA)).collect()

    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [r[2] for r in sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))] for lang in langs}
    subroots = {lang: root_of(leaves[lang]) for lang in langs}
    root = root_of([subroots[lang] for lang in langs])
    lang_of = {leaf: lang for _, lang, leaf in rows}
    assert len(got) == len(rows)
    for row in got:
        lang = lang_of[row.leaf]
        assert (row.subroot, row.root) == (subroots[lang], root)
        assert leaves[lang][row.position] == row.leaf
        assert row.verified == ((row.doc_id, lang) not in changed or row.leaf == joined("repeated id"))
        assert row.verified == (row.folded_root == root)


def test_proofs_of_some_rows_fetch_only_missing_nodes(spark):
    rows = [("t", k, joined(str(k)), k, "") for k in range(21)]
    leaves = spark.createDataFrame(rows, "tree STRING, position BIGINT, digest STRING, doc_id BIGINT, claimed STRING")
    leaves = leaves.withColumn("size", F.lit(21).cast("bigint"))
    nodes = manifest.tree_nodes(leaves)
    proofs = manifest.multiproofs(leaves.filter("position IN (0, 1, 20)"), nodes)
    folded = proofs.select(manifest.folded(F.col("leaf"), F.col("siblings"), F.col("position"))).distinct().collect()
    assert [r[0] for r in folded] == [root_of([r[2] for r in rows])]
    assert sorted(manifest.missing_nodes({0, 1, 20}, 21)) == [(1, 1), (2, 1), (2, 4), (3, 1)]


def test_fields_are_told_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("", None), (None, ""), ("-", "é")], "a STRING, b STRING")
    digests = [r[0] for r in rows.select(manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert len(set(digests)) == 5
    assert digests[4] == joined("1:-", "2:é")


def test_no_rows(spark):
    assert manifest.proven_rows(spark.createDataFrame([], SCHEMA)).collect() == []
