"""Near-duplicate stage of the training-text pipeline on odd rows. All texts are invented."""

from __future__ import annotations

import random

import corpus_pipeline


def test_texts_that_share_an_id_stay(spark):
    rng = random.Random(1)
    river, stone, moon = (" ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(60)) for _ in range(3))
    rows = [(1, river), (1, stone), (2, river), (3, river + " end"), (None, moon), (None, moon), (4, None), (5, "")]
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, key string, row int")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    texts = sorted((r.text or "" for r in kept.collect()), key=lambda t: t[:20])
    assert len(texts) == 5 and [t for t in texts if t.startswith(stone)] and [t for t in texts if t.startswith(moon)] == [moon]
    assert sum(t.startswith(river) for t in texts) == 1
    assert corpus_pipeline.keep_one_of_each(spark, docs.limit(0), "").isEmpty()
