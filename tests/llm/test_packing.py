"""Packed sequences put together again, against the tokenizer library. All texts are invented."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwheel.llm import packing

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = ["", None, " \n ", "It's  BIG’s 'S 12³ a_b\x0b\x1c\x85c\xa0d", "<|endoftext|>x <|startoftext|>", "Σας ΟΔΟΣ İx ǅ é é 日本語 😀!?", "\x00\x7f~", "ÀÉÎ straße ª²"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgéßXY", k=rng.randint(1, 9))) + rng.choice(["", "", ",", "."]) for _ in range(500)]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([3, 40, 300]))), rng.choices(["a", "b", "c", None], [6, 3, 1, 1])[0]) for i in range(400)]
    rows += [(400 + i, t, "odd") for i, t in enumerate(ODD)]
    return rows + [(500, " ".join(rng.choices(words, k=9000)), "a"), (None, "no id", "b")]


@pytest.fixture(scope="module")
def packed(spark, rows):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, part int, ids int").repartition(6)
    return packing.pack(packing.encode_words(docs, MODEL, end_id=1), 64).cache()


def test_every_token_is_packed_once(packed, rows):
    library, found = Tokenizer.from_file(MODEL), defaultdict(list)
    for p in packed.collect():
        found[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.tokens))
    for doc_id, text, _ in rows:
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 1], 0
        for start, part, tokens in sorted(found[doc_id]):
            assert start == at and part and tokens == len(ids) and ids[at : at + len(part)] == part
            at += len(part)
        assert at == len(ids)


def test_sequences_are_full_and_mixed(packed, rows):
    source, by_sequence = {r[0]: r[2] for r in rows}, defaultdict(list)
    for p in packed.collect():
        by_sequence[p.sequence_id].append((p.offset, len(p.ids) // 4, source[p.doc_id]))
    total, full = Counter(), []
    for held in by_sequence.values():
        at, mix = 0, Counter()
        for offset, n, name in sorted(held, key=lambda p: p[0]):
            assert offset == at
            at += n
            mix[name] += n
        assert at <= 64 and at & (at - 1) == 0
        total += mix
        full += [mix] if at == 64 else []
    share = {s: 64 * n / total.total() for s, n in total.items()}
    assert len(full) >= total.total() // 64 - 4 and all(abs(mix[s] - share[s]) < 2.5 for mix in full for s in share)
    whole = {r.sequence_id: len(r.ids) // 4 for r in packing.sequences(packed).collect()}
    assert whole == {k: sum(n for _, n, _ in held) for k, held in by_sequence.items()}


@pytest.mark.parametrize("totals, shares", [([50_000, 7, 0, 120_001], None), ([9000, 9000, 300], [0.2, 0.7, 0.1]), ([5, 400_000], [0.0, 1.0])])
def test_queues_run_over_many_chunks(totals, shares, monkeypatch):
    monkeypatch.setattr(packing, "CHUNK", 16)
    mixture = packing.Mixture(totals, shares or [n / sum(totals) for n in totals], 32)
    held = Counter()
    for queue, total in enumerate(totals):
        ends = np.unique([*range(0, total, 777), total])
        row, begin, number, offset = mixture.cuts(queue, ends[:-1], ends[1:]) if total else ([], [], [], [])
        size = np.diff([*begin, total])
        assert sum(size) == total and min(size, default=1) > 0
        for n, o, k in zip(number, offset, size):
            for place in range(o, o + k):
                held[int(n), place] += 1
    assert set(held.values()) == {1} and len(held) == sum(totals)
    lengths = Counter(n for n, _ in held)
    assert all(max(p for m, p in held if m == n) == k - 1 and k & (k - 1) == 0 for n, k in list(lengths.items())[:50])


def test_target_shares_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    tokens = packing.encode_words(docs.filter("source in ('a', 'b')"), MODEL, end_id=1)
    early = packing.pack(tokens, 64, {"a": 0.25, "b": 0.75}).filter("sequence_id = 3")
    sizes = early.join(docs, "doc_id").selectExpr("source", "octet_length(ids) / 4 n")
    assert {r[0]: r[1] for r in sizes.groupBy("source").sum("n").collect()} == {"a": 16, "b": 48}
    assert packing.pack(packing.encode_words(docs.limit(0), MODEL, end_id=1)).count() == 0
