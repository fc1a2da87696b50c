"""Removal of word passages that an earlier document already holds.

Rabin-Karp hashes of every fixed-length word window are counted across the
corpus in Spark; windows that also start in a document with a smaller id merge
into maximal intervals, and the words in them are removed.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cartwheel.llm.frames import count_groups, covered, lists, packed_rows, stored, text_blocks, texts, unpacked

#: Multipliers of the two rolling hashes; arithmetic is modulo 2**64.
BASES = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Two Rabin-Karp hashes of each run of ``size`` words, by its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros((0, 2), np.uint64)
    codes = np.frombuffer(b"".join(map(xxh3_128_digest, words)), np.uint64).reshape(-1, 2)
    hashes = codes[:n].copy()
    for k in range(1, size):
        hashes *= BASES
        hashes += codes[k : k + n]
    return hashes


def first_of_equal(hashes: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """Which entries of sorted hashes differ from the one before."""
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])
    return new


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id",
                             text_col: str = "text", group_size: int = 2_000_000) -> DataFrame:
    """(doc_id, text, n_words, n_removed): texts without passages of earlier documents.

    Words are runs of characters other than ASCII white space. A word goes when
    a window of ``window`` words around it also starts in a document with a
    smaller id; the words left are joined by one space. Null and empty texts
    have no words; texts shorter than a window stay whole. Rows with a null id
    are neither compared nor changed. Rows that share an id count as one
    document. Other columns are not read.

    Each task keeps only the smallest document of a window it meets, so a
    passage in a third of all documents costs one entry per task, and the
    entries of about ``group_size`` windows are counted together. Windows are
    compared by 96 bits of hashes: by calculation, 100 TB of text then hold one
    false match with a chance of about a thousandth.
    """
    rows = texts(docs, id_col, text_col)
    known = rows.filter("doc_id is not null")
    groups = count_groups(known, 1 / 6, group_size)

    def send(batches):
        for part in text_blocks(batches):
            words = [t.split() for t in part.column("text").to_pylist()]
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            counts = np.array([len(w) for w in words])
            hashes = window_hashes(list(chain.from_iterable(words)), window)
            at = np.repeat(np.arange(len(ids)), counts)
            inside = at[: len(hashes)] == at[window - 1 :][: len(hashes)]
            owner = ids[at[: len(hashes)][inside]]
            hashes, checks = hashes[inside, 0], (hashes[inside, 1] >> np.uint64(32)).astype(np.uint32)
            if not len(hashes):
                continue
            order = np.lexsort((owner, checks, hashes))
            hashes, checks, owner = hashes[order], checks[order], owner[order]
            new = first_of_equal(hashes, checks)
            first = owner[np.flatnonzero(new)][np.cumsum(new) - 1]
            late = owner > first
            if late.any():
                spot = np.full(late.sum(), int(hashes[0] % np.uint64(groups)))
                yield packed_rows(spot, {"hashes": hashes[late], "checks": checks[late], "owners": owner[late]}, late=True)
            sent, checks, owner = hashes[new], checks[new], first[new]
            by_doc = np.argsort(owner, kind="stable")  # long equal runs pack well
            sent, checks, owner = sent[by_doc], checks[by_doc], owner[by_doc]
            yield packed_rows((sent % np.uint64(groups)).astype(np.int64),
                              {"hashes": sent, "checks": checks, "owners": owner}, late=False)

    def count(table: pa.Table) -> pa.Table:
        late = table.column("late").to_numpy()
        hashes, owners = [], []
        for flag in (False, True):
            part = table.filter(pa.array(late == flag))
            hashes.append(unpacked(part.column("hashes"), np.uint64))
            owners.append(unpacked(part.column("owners"), np.int64))
        checks = unpacked(table.filter(pa.array(~late)).column("checks"), np.uint32)
        order = np.lexsort((owners[0], checks, hashes[0]))
        key, owner = hashes[0][order], owners[0][order]
        new = first_of_equal(key, checks[order])
        repeated = owner > owner[np.flatnonzero(new)][np.cumsum(new) - 1] if len(key) else new
        return pa.table({"owner": np.concatenate([owner[repeated], owners[1]]),
                         "hash": np.concatenate([key[repeated], hashes[1]]).view(np.int64)})

    marks = stored(
        known.mapInArrow(send, "group long, late boolean, hashes binary, checks binary, owners binary")
        .groupBy("group").applyInArrow(count, "owner long, hash long"),
        "passages",
    )

    def remove(batches):
        for part in text_blocks(batches):
            out = []
            ends, hashes = lists(part.column("found"))
            hashes = hashes.to_numpy(zero_copy_only=False).view(np.uint64)
            for text, a, b in zip(part.column("text").to_pylist(), ends, ends[1:]):
                words = text.split()
                gone = np.zeros(len(words), bool)
                if a < b:
                    starts = np.flatnonzero(np.isin(window_hashes(words, window)[:, 0], hashes[a:b]))
                    gone = covered(len(words), starts, starts + window)
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
                out.append((b" ".join(kept), len(words), int(gone.sum())))
            kept, n_words, n_removed = zip(*out)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "text": pa.array(kept, pa.binary()),
                "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})

    found = marks.groupBy(F.col("owner").alias("doc_id")).agg(F.collect_list("hash").alias("found"))
    return (
        rows.join(found, "doc_id", "left")
        .mapInArrow(remove, "doc_id long, text binary, n_words long, n_removed long")
        .withColumn("text", F.col("text").cast("string"))
    )
