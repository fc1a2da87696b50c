"""Merkle manifests against trees built one by one from all records. All texts are invented."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from cartwheel.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of ``nodes`` and the siblings of each, lowest level first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    paths = []
    for i in range(len(nodes)):
        path = []
        for level in levels[:-1]:
            run = i // 8 * 8
            path.append((level[run:i], level[i + 1 : run + 8]))
            i //= 8
        paths.append(path)
    return levels[-1][0], paths


def fold(node, path):
    for before, after in path:
        node = digest(*before, node, *after)
    return node


SIZES = {None: 3, "de": 1, "en": 700, "fr": 512, "Ж": 9}


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(4)
    rows = [(i, lang, rng.choice(["Straße", "", None, "a b" * 2000, f"text {i}"])) for lang, n in SIZES.items()
            for i in rng.sample(range(5000), n)]
    rows += [rows[-1], (None, "en", "no id"), (17, "en", "one id"), (17, "en", "two texts")]
    rng.shuffle(rows)
    now = [(*r, "changed" if i % 3 == 0 else r[2], "x") for i, r in enumerate(rows)]
    docs = spark.createDataFrame(now, "doc_id long, lang string, text string, now string, leaf string").repartition(7)
    got = manifest.merkle_manifest(docs, ["doc_id", "lang", "text"], "lang", "doc_id", {"text": "now"})
    return now, got.withColumn("proof", manifest.proof_digest(got.path)).collect()


def test_every_record_is_proved(judged):
    rows, got = judged
    parts = sorted({r[1] for r in rows}, key=lambda p: (p is not None, (p or "").encode()))
    leaves = {p: sorted(((r[0] is not None, r[0] or 0, leaf(*r[:3]), leaf(*r[:2], r[3])) for r in rows if r[1] == p)) for p in parts}
    trees = {p: tree([x[2] for x in leaves[p]]) for p in parts}
    root, tops = tree([trees[p][0] for p in parts])
    expected = []
    for p, top in zip(parts, tops):
        for (known, key, old, new), inner in zip(leaves[p], trees[p][1]):
            path = inner + top
            proof = digest(*(s for before, after in path for s in (*before, *after)))
            expected.append((key if known else None, p, old, trees[p][0], root, new, fold(new, path), len(path) + 1, proof))
    seen = [(r.key, r.part, r.leaf, r.subroot, r.root, r.changed, r.version[-1], len(r.version), r.proof) for r in got]
    order = lambda row: tuple(map(str, row))
    assert sorted(seen, key=order) == sorted(expected, key=order)


def test_only_changed_records_leave_the_root(judged):
    rows, got = judged
    assert sum(r.version[-1] != r.root for r in got) == sum(r[2] != r[3] for r in rows)


def test_lone_and_missing_records(spark):
    docs = spark.createDataFrame([(1, None, "x")], "doc_id long, lang string, text string")
    (one,) = manifest.merkle_manifest(docs, ["text"], "lang", "doc_id").collect()
    assert one.leaf == one.subroot == one.root == one.version[0] == leaf("x") and one.path == []
    assert manifest.merkle_manifest(docs.limit(0), ["text"], "lang", "doc_id").count() == 0
