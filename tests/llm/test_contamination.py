"""Benchmark passages against a word-by-word reading. All texts are invented."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import contamination, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, window=10):
    """(words, words inside a window of an item, ids of the items found) of every text."""
    windows: dict = {}
    for item, text in items:
        w = words_of(text)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[k : k + window]), set()).add("" if item is None else str(item))
    out = []
    for text in texts:
        w, hit, found = words_of(text), set(), set()
        for k in range(len(w)):
            for size in range(1, window + 1):
                held = windows.get(tuple(w[k : k + size])) if k + size <= len(w) else None
                if held:
                    hit.update(range(k, k + size))
                    found |= held
        out.append((len(w), len(hit), sorted(found)))
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéÖ7", k=rng.randint(1, 6))) for _ in range(150)]
    prompt = " ".join(rng.choices(words, k=14))
    items = [(i, f"{prompt} {' '.join(rng.choices(words, k=rng.randint(0, 25)))}") for i in range(30)]
    items += [(3, items[3][1]), (3, "another text of item three with more than ten words in a single row"), (40, "Zq"), (41, "zq! ZQ"),
              (42, None), (43, "?!"), (None, "go " * 15), (44, "go " * 12)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(40)]
    for _ in range(60):  # cut quotes, quotes in a row and quotes of several items
        quotes = (rng.choice(items)[1] or "" for _ in range(rng.randint(1, 3)))
        texts.append(", ".join([rng.choice(texts)[:80], *(q[rng.randint(0, 20) : rng.randint(60, 200)] for q in quotes)]).upper())
    return [*texts, None, "", "zq", "x zq zq", "go " * 400, f"{prompt}. " * 50, " ".join(rng.choices(words, k=30_000))], items


def rows(found):
    return {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}


@pytest.mark.parametrize("block_bytes", [4 << 20, 2000])
def test_passages_equal_a_reading_word_by_word(spark, corpus, block_bytes):
    texts, items = corpus
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    items_table = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.benchmark_matches(docs, items_table, block_bytes=block_bytes)
    assert rows(got) == dict(enumerate(brute_force(texts, items)))
    for r in got.collect():
        w = words_of(texts[r.doc_id])
        for m in r.matches:  # every match is a verbatim passage of the item it names
            passage = " ".join(w[m.start : m.start + m.length])
            assert any(f" {passage} " in f" {' '.join(words_of(t))} " for i, t in items if ("" if i is None else str(i)) == m.item_id)


def test_stored_shards_are_searched_again(spark, corpus, scratch):
    texts, items = corpus
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    contamination.suffix_shards(docs).write.parquet(f"{scratch}/suffix-shards")
    shards = spark.read.parquet(f"{scratch}/suffix-shards")
    for some, window in ((items[:5], 10), (items[5:], 10), (items, 4)):
        found = contamination.find_passages(shards, spark.createDataFrame(some, "item_id long, text string"), window)
        assert rows(found) == dict(enumerate(brute_force(texts, some, window)))


def test_a_prompt_of_many_items_is_matched_once(spark):
    prompt = "these twelve words open every single question of this made up benchmark"
    items = spark.range(3000).select(F.col("id").alias("item_id"), F.format_string(f"{prompt} q%d", "id").alias("text"))
    docs = spark.createDataFrame([(1, f"{prompt}. " * 200)], "doc_id long, text string")
    found = contamination.benchmark_matches(docs, items).first()
    assert len(found.matches) == 200 and len(found["items"]) == 3000 and found.n_hit == found.n_words == 2400


def test_rows_pass_through_and_empty_tables(spark):
    schema = "doc_id long, text string, shard string, items int, row string"
    docs = spark.createDataFrame([(1, "a b", "x", 1, "r"), (1, "a b", "x", 1, "r"), (None, None, None, None, None)], schema)
    items = spark.createDataFrame([("i", "A")], "item_id string, text string")
    for block_bytes in (4 << 20, 1):
        found = contamination.benchmark_matches(docs, items, keep_row=True, block_bytes=block_bytes)
        assert sorted(found.select("row.*").collect(), key=str) == sorted(docs.collect(), key=str)
        assert sorted(r.n_hit for r in found.collect()) == [0, 1, 1]
        assert contamination.benchmark_matches(docs.limit(0), items, block_bytes=block_bytes).count() == 0
    assert [r.n_hit for r in contamination.benchmark_matches(docs, items.limit(0)).collect()] == [0, 0, 0]


def test_report_of_contaminated_documents(spark, corpus, scratch):
    texts, items = corpus
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/quoted/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/quoted/benchmark.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_contamination(spark, f"{scratch}/quoted").collect()}
    for i, (n_words, n_hit, found) in enumerate(brute_force(texts, items)):
        assert got[i] == (n_words, n_hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), n_hit > 0)
