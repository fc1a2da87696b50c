"""Certified cutoffs catch bad documents and spare good ones. All texts are invented."""

from __future__ import annotations

import random

import pytest

from cartwheel.llm import rules


def corpus(spark, n, langs=("en", None)):
    """Texts of random words, every fifth of them full of symbols and labelled bad."""
    rng = random.Random(n)
    rows, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(40)]
        if i % 5 == 0:
            words[::3] = ["#$%&"] * len(words[::3])
        rows.append((i, " ".join(words), langs[i % len(langs)]))
        labels.append((i, int(i % 5 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int")


@pytest.mark.parametrize("n, caught", [(400, 0), (900, 180)])
def test_enough_labels_certify_a_cutoff(spark, n, caught):
    judged = rules.judge_quality(*corpus(spark, n)).filter("not base_failed")
    assert [r.doc_id % 5 for r in judged.filter("not kept").collect()] == [0] * caught


def test_cutoffs_stop_where_good_documents_would_go(spark):
    docs, labels = corpus(spark, 900)
    swapped = labels.selectExpr("doc_id", "1 - quality quality")  # now the clean texts are the bad ones
    assert rules.judge_quality(docs, swapped).filter("not base_failed and not kept").isEmpty()


def test_quality_rules_reject_bad_documents_only(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = rules.judge_quality(docs, labels).filter("not base_failed").join(labels, "doc_id").groupBy("quality", "kept").count()
    counts = {(r.quality, r.kept): r["count"] for r in found.collect()}
    assert counts.get((0, False), 0) > 0.8 * (counts.get((0, False), 0) + counts.get((0, True), 0))
    assert counts.get((1, False), 0) <= 0.02 * counts[1, True]
