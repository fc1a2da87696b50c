"""Text quality by votes of labelled neighbours in a latent-semantic space.

Terms are byte trigrams and binned traits of style. Their weights use counts of
the whole corpus; a bounded sample of labelled texts fixes the latent space.
Every document is then compared with every labelled text of the sample, block
by block, and the most similar ones vote.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.frames import text_blocks, texts

TRIGRAMS = 4096
BINS = 8
TRAITS = 7
TERMS = TRIGRAMS + TRAITS * BINS
ROWS = 512
UPPER, LETTER, MARK = (np.array([test(chr(b)) or b >= 128 and also for b in range(256)]) for test, also in (
    (str.isupper, False), (lambda c: c.isascii() and c.isalnum(), True), (lambda c: c in "#*$%&|<>!", False)))


def traits(text: bytes) -> list[float]:
    """Shares between 0 and 1: capitals, marks, other signs, stuttered, repeated words and lines, and length."""
    data = np.frombuffer(text, np.uint8)
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(data))
    return [UPPER[data].sum() / n, MARK[data].sum() / n, (~LETTER[data]).sum() / n,
            sum(map(eq, words, words[1:])) / max(1, len(words)),
            1 - len(set(words)) / max(1, len(words)) ** 0.9 if words else 0,
            1 - len(set(lines)) / len(lines), min(1, np.log1p(len(words)) / 12)]


def term_counts(cells: list[bytes]) -> np.ndarray:
    """(texts, TERMS): damped trigram counts and style traits spread over neighbouring bins."""
    out = np.zeros((len(cells), TERMS), np.float32)
    for i, text in enumerate(cells):
        data = np.frombuffer(text, np.uint8).astype(np.uint32)
        if len(data) > 2:
            codes = (data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA77) ^ data[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
            out[i, :TRIGRAMS] = np.bincount(codes, minlength=TRIGRAMS)
    np.log1p(out, out=out)
    place = np.clip(np.array([traits(t) for t in cells]).reshape(-1, TRAITS), 0, 1) ** 0.5 * (BINS - 1)
    low = np.minimum(place.astype(int), BINS - 2)
    spot = TRIGRAMS + np.arange(TRAITS) * BINS + low
    row = np.arange(len(cells))[:, None]
    out[row, spot] = 1 - (place - low)
    out[row, spot + 1] = place - low
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class Neighbours:
    """A fitted space: term weights, latent axes, and the labelled texts in it."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    voters: int = 15

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Latent unit vectors of texts. Style weighs as much as wording."""
        weighted = counts * self.weights
        weighted[:, :TRIGRAMS] = unit(weighted[:, :TRIGRAMS])
        weighted[:, TRIGRAMS:] = unit(weighted[:, TRIGRAMS:])
        return unit(weighted @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the most similar labelled texts, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosines = self.place(counts) @ self.vectors.T
        k = min(self.voters, cosines.shape[1])
        best = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, best, 1), 1e-6).astype(np.float64) ** 8
        return (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)


def blocks(batches):
    for part in text_blocks(batches):
        for at in range(0, part.num_rows, ROWS):
            yield part.slice(at, ROWS)


def fit_neighbours(docs: DataFrame, labels: DataFrame, sample: int = 3000, dimensions: int = 64,
                   id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Neighbours:
    """Fit the space on at most ``sample`` labelled texts, chosen by a hash of their ids.

    Term weights count all of ``docs``. Null or conflicting labels are left out;
    without any label every score is 0.5.
    """
    rows = texts(docs, id_col, text_col)

    def count(batches):
        held, total = np.zeros(TERMS, np.int64), 0
        for part in blocks(batches):
            held += (term_counts(part.column("text").to_pylist()) > 0).sum(axis=0)
            total += part.num_rows
        yield pa.RecordBatch.from_pydict({"term": np.arange(TERMS + 1), "n": np.append(held, total)})

    counts = {r.term: r.n for r in rows.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    total = counts.get(TERMS, 0)
    weights = np.array([np.log((1 + total) / (1 + counts.get(t, 0))) + 0.1 for t in range(TERMS)], np.float32)
    weights[TRIGRAMS:] = 1

    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label_col).alias("label"))
        .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter("doc_id is not null and label = other and label in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", "label")
    )

    def vectors(batches):
        for part in blocks(batches):
            counted = term_counts(part.column("text").to_pylist()).astype(np.float16)
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array([c.tobytes() for c in counted], pa.binary())], ["label", "counts"])

    found = rows.join(chosen, "doc_id").limit(sample).mapInArrow(vectors, "label int, counts binary").collect()
    known = np.frombuffer(b"".join(bytes(r["counts"]) for r in found), np.float16).reshape(-1, TERMS).astype(np.float32)
    model = Neighbours(weights, np.eye(TERMS, 1, dtype=np.float32), np.zeros((0, 1), np.float32), np.array([r["label"] for r in found], float))
    if len(known):
        weighted = known * weights
        weighted[:, :TRIGRAMS], weighted[:, TRIGRAMS:] = unit(weighted[:, :TRIGRAMS]), unit(weighted[:, TRIGRAMS:])
        axes = np.random.default_rng(3).standard_normal((TERMS, dimensions + 16)).astype(np.float32)
        for _ in range(6):  # subspace iteration towards the leading right singular vectors
            axes = np.linalg.qr(weighted.T @ (weighted @ axes))[0]
        _, _, turn = np.linalg.svd(weighted @ axes, full_matrices=False)
        model.axes = np.ascontiguousarray((axes @ turn.T)[:, :dimensions])
        model.vectors = model.place(known)
    return model


def score_texts(docs: DataFrame, model: Neighbours, id_col: str = "doc_id", text_col: str = "text",
                keep_row: bool = False) -> DataFrame:
    """(doc_id, score): how likely each text has label 1, from 0 to 1.

    Null and empty texts are scored as empty ones. Every row gives one row;
    ``keep_row`` adds the whole input row as the struct ``row``.
    """
    rows = texts(docs, id_col, text_col, keep_row)
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("score", T.DoubleType()), *rows.schema[2:]])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for part in blocks(batches):
            scores = pa.array(shared.value.score(term_counts(part.column("text").to_pylist())), pa.float64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), scores, *part.columns[2:]], schema.names)

    return rows.mapInArrow(score, schema)
