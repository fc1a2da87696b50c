"""Packing documents into training sequences of a controlled mixture of sources.

Every source is a queue of tokens. Deficit round-robin fills one window after
another: a source earns its target share of each window, pays for the tokens it
sends, and carries the difference on. Documents are cut where a source's turn
ends, so every window holds the target proportions and none needs padding.

The turns depend only on how many tokens each queue holds. They are therefore
planned in chunks that any task can work out again from a few totals, and each
document finds its places in the sequences without meeting the others.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm.frames import stored, text_blocks
from cartwheel.llm.memory import Memory
from cartwheel.llm.tokens import byte_letters

#: Sources with queues of their own. All others, the smallest, share one more queue.
QUEUES = 255
#: Windows that one chunk holds, about. Sequences are numbered by chunk.
CHUNK, NUMBERS = 1024, 4096


class WordEncoder:
    """Packed ids of words, for tokenizers that drop white space.

    The library reads each distinct word once. For plain Latin words its merges
    alone are needed, if the file asks for no more than NFC, lower case, a split
    pattern and byte letters: these change nothing else there.
    """

    def __init__(self, model: str):
        spec = json.loads(model)
        self.library = Tokenizer.from_str(model)
        self.library.no_padding()
        self.library.no_truncation()
        if self.encode("a  b.\n") != self.encode("a") + self.encode("b."):
            raise ValueError("only tokenizers that drop white space are covered")
        self.dtype = np.dtype("<u2" if self.library.get_vocab_size() < 1 << 16 else "<u4")
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.letters = dict(enumerate(byte_letters()))
        steps = [[s["type"] for s in (spec[k] or {}).get(v, [])] for k, v in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        plain = steps == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]) if plain else None
        self.parts = Memory(self.merged, lambda k, v: 150 + len(k) + len(v))
        self.words = Memory(self.word, lambda k, v: 150 + len(k) + len(v))

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def merged(self, part: str) -> bytes:
        spelled = part.encode().decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.library.model.tokenize(spelled)], self.dtype).tobytes()

    def word(self, word: str) -> bytes:
        if self.pattern and word.isprintable() and max(word) < "ɐ" and not any(s in word for s in self.special):
            return b"".join(map(self.parts.__getitem__, self.pattern.findall(word.lower())))
        return np.array(self.encode(word), self.dtype).tobytes()

    def texts(self, column: pa.Array) -> pa.Array:
        """The packed ids of each text of a column."""
        words = pc.ascii_split_whitespace(column)
        ends = words.offsets.to_numpy() - words.offsets[0].as_py()
        flat = words.flatten().dictionary_encode()
        coded = pa.array([self.words[w] if w else b"" for w in flat.dictionary.to_pylist()], pa.binary()).take(flat.indices)
        places = np.frombuffer(coded.buffers()[1], np.int32)[coded.offset :] if len(coded) else np.zeros(1, np.int32)
        return pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(places[ends].copy()), coded.buffers()[2] or pa.py_buffer(b"")])


@lru_cache(maxsize=2)
def word_encoder(model: str) -> WordEncoder:
    """One encoder for each Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(model)


def encode_words(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source") -> DataFrame:
    """(doc_id, source, part, before, tokens, ids): every text as packed ids with ``end_id`` at its end.

    ``before`` counts the tokens that the same task (``part``) has already given
    for the source. Null and empty texts have the end id only.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    width = WordEncoder(model.value).dtype.itemsize
    end = end_id.to_bytes(width, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, given, part = word_encoder(model.value), {}, TaskContext.get().partitionId()
        for batch in text_blocks(batches):
            ids = pc.binary_join_element_wise(encoder.texts(batch.column("text")), end, b"")
            tokens = pc.binary_length(ids).to_numpy(zero_copy_only=False) // width
            before = []
            for source, n in zip(batch.column("source").to_pylist(), tokens.tolist()):
                before.append(given.get(source, 0))
                given[source] = before[-1] + n
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64()),
                 pa.array(tokens, pa.int64()), ids], ["doc_id", "source", "part", "before", "tokens", "ids"])

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{source_col}`").cast("string").alias("source"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, source string, part int, before long, tokens long, ids binary")


class Mixture:
    """Which tokens of each queue go into which sequence.

    ``totals`` holds the tokens of every queue and ``shares`` its target share of
    each window. While all queues last, every chunk takes the same number of
    tokens of each; when one runs dry, the others share its place.
    """

    def __init__(self, totals: list[int], shares: list[float], length: int):
        self.length, self.stages, chunk = length, [], 0
        start, left = [0] * len(totals), list(totals)
        while any(left):
            rates = [s if n else 0.0 for s, n in zip(shares, left)]
            rates = rates if any(rates) else [float(n) for n in left]
            rounds = min(n / r for n, r in zip(left, rates) if r)
            take = [min(n, round(r * rounds)) for n, r in zip(left, rates)]
            take = [n if r and n / r <= rounds * (1 + 1e-12) else t for n, r, t in zip(left, rates, take)]
            chunks = max(1, round(sum(take) / (CHUNK * length)))
            self.stages.append((chunk, chunks, start, take))
            chunk, start, left = chunk + chunks, [a + b for a, b in zip(start, take)], [a - b for a, b in zip(left, take)]

    def chunk_of(self, queue: int, token: int) -> int:
        """The chunk that holds one token of a queue."""
        for chunk, chunks, start, take in self.stages:
            if token < start[queue] + take[queue]:
                return chunk + ((token - start[queue] + 1) * chunks - 1) // take[queue]
        raise IndexError(token)

    @lru_cache(maxsize=64)
    def turns(self, chunk: int) -> tuple[np.ndarray, np.ndarray]:
        """For each sequence of a chunk and each queue: its first token, and its place in the sequence.

        The last line of the first array holds where the queues stand afterwards.
        """
        first, chunks, start, take = next(s for s in reversed(self.stages) if s[0] <= chunk)
        edge = [[a + n * k // chunks for a, n in zip(start, take)] for k in (chunk - first, chunk - first + 1)]
        left = np.array(edge[1]) - np.array(edge[0])
        share = left / left.sum()
        # What rounding kept from a queue in earlier chunks is still owed to it.
        deficit = np.array([n * (chunk - first) % chunks / chunks for n in take])
        windows, rest = divmod(int(left.sum()), self.length)
        rooms = [self.length] * windows + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        sent = np.zeros((len(rooms), len(left)), np.int64)
        for row, room in zip(sent, rooms):
            deficit += share * room
            row[:] = np.clip(np.floor(deficit), 0, left)
            while (missing := room - int(row.sum())) > 0:
                able = np.flatnonzero(row < left)
                row[able[np.argsort(row[able] - deficit[able], kind="stable")[:missing]]] += 1
            while missing < 0:
                able = np.flatnonzero(row)
                back = able[np.argsort(deficit[able] - row[able], kind="stable")[:-missing]]
                row[back] -= 1
                missing += len(back)
            deficit -= row
            left -= row
        firsts = np.array(edge[0]) + np.vstack([np.zeros_like(sent[:1]), np.cumsum(sent, axis=0)])
        return firsts, np.cumsum(sent, axis=1) - sent

    def cuts(self, queue: int, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(row, start, sequence, offset) of all pieces of the documents that hold tokens [start, end) of a queue."""
        chunks = sorted({c for a, b in zip(starts.tolist(), ends.tolist()) for c in range(self.chunk_of(queue, a), self.chunk_of(queue, b - 1) + 1)})
        turns = [self.turns(c) for c in chunks]
        edges = np.concatenate([t[:-1, queue] for t, _ in turns])
        places = np.concatenate([p[:, queue] for _, p in turns])
        numbers = np.concatenate([c * NUMBERS + np.arange(len(p)) for c, (_, p) in zip(chunks, turns)])
        low, high = np.searchsorted(edges, starts, "right") - 1, np.searchsorted(edges, ends, "left")
        rows = np.repeat(np.arange(len(starts)), high - low)
        at = np.arange(len(rows)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[rows]
        begins = np.maximum(edges[at], starts[rows])
        # A sequence without a token of the queue shares its edge with the next one.
        used = np.append(edges[1:], ends.max(initial=0) + 1)[at] > begins
        return rows[used], begins[used], numbers[at][used], (places[at] + begins - edges[at])[used]


def pack(tokens: DataFrame, length: int = 2048, shares: dict[str | None, float] | None = None) -> DataFrame:
    """(doc_id, start, tokens, ids, sequence_id, offset): the pieces of all documents of ``encode_words``.

    A piece is ``ids`` (packed, four bytes each) from token ``start`` of a
    document of ``tokens`` tokens, and lies at ``offset`` of its sequence. Every
    token lies in exactly one piece. Sequences hold ``length`` tokens; what is
    left at the end of a chunk goes into sequences whose lengths are powers of
    two, so that nothing is padding.

    ``shares`` gives the target share of sources in each sequence; sources it
    does not name, and all by default, keep their share of all tokens. Only the
    255 largest sources have queues of their own. Repeated documents and null
    ids are packed as they come; a null source is a source.
    """
    tokens = stored(tokens, "tokens")
    sums = stored(tokens.groupBy("source", "part").agg(F.sum("tokens").alias("n")), "queue-parts")
    order = [F.desc("n"), F.asc_nulls_first("source")]
    largest = sums.groupBy("source").agg(F.sum("n").alias("n")).orderBy(*order).limit(QUEUES).collect()
    names, every = {r["source"]: i for i, r in enumerate(largest)}, sums.agg(F.sum("n")).first()[0] or 0
    totals = [r["n"] for r in largest]
    totals.append(every - sum(totals))
    target = [(shares or {}).get(s, n / every) for s, n in zip(names, totals)] + [totals[-1] / max(every, 1)]
    mixture = (totals, target, length)

    queue = F.lit(len(names))
    for name, i in names.items():
        queue = F.when(F.col("source").eqNullSafe(F.lit(name)), i).otherwise(queue)
    earlier = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("queue", queue).select(
        "queue", F.col("source").alias("of"), F.col("part").alias("in"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    placed = tokens.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))).select(
        "doc_id", "queue", (F.col("first") + F.col("before")).alias("first"), "tokens", "ids")
    return placed.mapInArrow(lambda batches: pieces(batches, mixture),
                             "doc_id long, start long, tokens long, ids binary, sequence_id long, offset long")


@lru_cache(maxsize=1)
def mixture_of(totals: tuple[int, ...], shares: tuple[float, ...], length: int) -> Mixture:
    return Mixture(list(totals), list(shares), length)


def pieces(batches: Iterator[pa.RecordBatch], plan: tuple[list[int], list[float], int]) -> Iterator[pa.RecordBatch]:
    """The pieces of placed documents, queue by queue."""
    mixture = mixture_of(tuple(plan[0]), tuple(plan[1]), plan[2])
    for batch in text_blocks(batches, 16 << 20, "ids"):
        queues = batch.column("queue").to_numpy()
        for queue in np.unique(queues):
            docs = batch.take(pa.array(np.flatnonzero(queues == queue)))
            first, sizes = docs.column("first").to_numpy(), docs.column("tokens").to_numpy()
            rows, begins, numbers, offsets = mixture.cuts(int(queue), first, first + sizes)
            held = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
            data = b"".join(docs.column("ids").to_pylist())
            ids = np.frombuffer(data, f"<u{len(data) // int(held[-1])}").astype("<u4")
            cuts = np.append(held[rows] + begins - first[rows], held[-1]) * 4
            cells = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(ids)])
            each = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [docs.column("doc_id").take(each), pa.array(begins - first[rows]), docs.column("tokens").take(each), cells,
                 pa.array(numbers), pa.array(offsets)], ["doc_id", "start", "tokens", "ids", "sequence_id", "offset"])


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids): the packed ids of every sequence, its pieces put together."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return pieces.groupBy("sequence_id").agg(F.unhex(F.array_join(F.transform(parts, lambda p: p["ids"]), "")).alias("ids"))
