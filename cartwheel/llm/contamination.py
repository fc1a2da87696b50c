"""Removal of documents that hold passages of benchmark items.

Documents become shards with a suffix array over their words. Every distinct
suffix of the benchmark is looked up in each shard by binary search, and
neighbouring hits join into the longest verbatim matches. Shards can be stored
and searched again with other benchmarks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.frames import stored, text_blocks, texts

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_BYTES = bytes(
    c if c >= 128 or chr(c).isalnum() and not chr(c).isupper() else ord(chr(c).lower()) if chr(c).isupper() else 32
    for c in range(256)
)
#: Suffixes are in order up to this many words, the longest window that can be looked up.
DEPTH = 16
SHARD = "shard string, doc_id array<long>, sizes array<long>, vocabulary binary, codes binary, suffixes binary"
FOUND = ("shard string, place long, doc_id long, n_words long, "
         "matches array<struct<start: long, length: long, item_id: string>>, items array<string>")


def item_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def sorted_suffixes(codes: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``codes`` start, ordered by their first ``DEPTH`` entries; those at a 0 are left out."""
    rank, step, n = codes.astype(np.int64), 1, len(codes)
    while step < DEPTH:
        ahead = np.zeros(n, np.int64)
        ahead[: max(0, n - step)] = rank[step:] + 1
        keys = rank * (n + 1) + ahead
        order = np.argsort(keys)
        keys = keys[order]
        rank[order] = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
        step *= 2
    return order[np.count_nonzero(codes == 0) :]


def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in blocks, each as one row with its words and their suffix array."""
    for part in text_blocks(batches, 1 << 20):
        words = [item_words(t) for t in part.column("text").to_pylist()]
        # An empty word stands before and after every document, so that its number is 0.
        flat = pa.array([b"", *chain.from_iterable(chain(w, (b"",)) for w in words)], pa.large_binary()).dictionary_encode()
        codes, vocabulary = flat.indices.to_numpy()[1:], flat.dictionary.to_pylist()
        columns = {
            "shard": pa.array([uuid.uuid4().hex]),
            "doc_id": pa.ListArray.from_arrays([0, len(words)], part.column("doc_id")),
            "sizes": pa.array([[len(w) for w in words]], pa.list_(pa.int64())),
            "vocabulary": pa.array([b" ".join(vocabulary[1:])], pa.binary()),
            "codes": pa.array([codes.astype(np.int32).tobytes()], pa.binary()),
            "suffixes": pa.array([sorted_suffixes(codes).astype(np.int32).tobytes()], pa.binary()),
        }
        if "row" in part.schema.names:
            columns["row"] = pa.ListArray.from_arrays([0, len(words)], part.column("row"))
        yield pa.RecordBatch.from_pydict(columns)


def suffix_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_row: bool = False) -> DataFrame:
    """Documents as shards of about 1 MB of text, each with its suffix array; write them to search them often.

    A shard lists its documents' ids and numbers of words, its distinct words,
    the number of every word (0 ends a document) and the suffix array.
    Null and empty texts have no words; repeated rows are kept. ``keep_row``
    adds the whole input rows; otherwise other columns are not read.
    """
    source = texts(docs, id_col, text_col, keep_row)
    schema = T.StructType.fromDDL(SHARD)
    if keep_row:
        schema = schema.add("row", T.ArrayType(source.schema["row"].dataType))
    return source.mapInArrow(build_shards, schema)


class Benchmark:
    """The distinct windows of benchmark items, each to be looked up once.

    Windows that always follow each other, in the same items, form a chain. So
    a passage that many items share is one match, and its items are noted once.
    An item shorter than a window is a window of its own.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window, self.names = window, sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(self.names)}
        words = [(number[name], item_words(text)) for name, text in items]
        self.vocabulary = sorted(set(chain.from_iterable(w for _, w in words)))
        code = {w: i for i, w in enumerate(self.vocabulary, 1)}
        rows, item, new = [], [], []
        for i, own in words:
            own = [code[w] for w in own]
            for k in range(max(1, len(own) - window + 1) if own else 0):
                rows.append(own[k : k + window] + [0] * (window - len(own)))
                item.append(i), new.append(k == 0)
        table, item, new = np.array(rows, np.int32).reshape(-1, window), np.array(item, np.int64), np.array(new, bool)
        _, self.first, which = np.unique(table.view(f"S{4 * window}").ravel(), return_index=True, return_inverse=True)
        self.table = table[self.first]
        self.sizes = np.count_nonzero(self.table, axis=1)
        # A window continues a chain if it and the one before it never occur apart.
        times, inner = np.bincount(which), np.flatnonzero(~new)
        pairs, back, together = np.unique(which[inner - 1] * len(self.first) + which[inner], return_inverse=True, return_counts=True)
        new[inner] = (together[back] != times[which[inner]]) | (together[back] != times[which[inner - 1]])
        chains = np.cumsum(new)
        self.chain = chains[self.first]
        held = np.unique(self.chain[which] * len(self.names) + item)
        self.holders = held % max(1, len(self.names))
        self.held_from = np.searchsorted(held, np.arange(len(rows) + 2) * len(self.names))

    def spots(self, vocabulary: list[bytes], codes: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, place) for every occurrence of a window in a shard."""
        number = dict(zip(vocabulary, range(1, len(vocabulary) + 1)))
        known = np.array([0, *map(number.get, self.vocabulary, repeat(-1))], np.int32)
        wanted = known[self.table]
        asked = np.flatnonzero((wanted >= 0).all(axis=1))
        codes = np.concatenate([codes, np.zeros(self.window, np.int32)])

        def bound(asked: np.ndarray, after: bool) -> np.ndarray:
            """How many suffixes come before each window, or before the first one after it."""
            low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(suffixes))
            goal, beyond = wanted[asked], np.arange(self.window) >= self.sizes[asked, None]
            for _ in range(len(suffixes).bit_length()):
                middle = (low + high) // 2
                found = codes[suffixes[np.minimum(middle, len(suffixes) - 1)][:, None] + np.arange(self.window)]
                differs = (found != goal) & ~beyond
                at = differs.argmax(axis=1)[:, None]
                step = np.take_along_axis(found, at, 1)[:, 0] - np.take_along_axis(goal, at, 1)[:, 0]
                step[~differs.any(axis=1)] = -1 if after else 0
                right = (step < 0) & (low < high)
                low, high = np.where(right, middle + 1, low), np.where(right, high, middle)
            return low

        if not len(asked) or not len(suffixes):
            return asked[:0], asked[:0]
        low = bound(asked, False)
        there = codes[suffixes[np.minimum(low, len(suffixes) - 1)][:, None] + np.arange(self.window)]
        here = ((there == wanted[asked]) | (np.arange(self.window) >= self.sizes[asked, None])).all(axis=1)
        asked, low = asked[here], low[here]
        hits = bound(asked, True) - low
        within = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
        return np.repeat(asked, hits), suffixes[np.repeat(low, hits) + within].astype(np.int64)

    def search(self, sizes: np.ndarray, *shard) -> tuple[pa.Array, pa.Array]:
        """Per document of a shard: its longest matches by place, and the items that hold them."""
        which, spot = self.spots(*shard)
        order = np.lexsort((spot, spot - self.first[which]))
        which, spot = which[order], spot[order]
        run = np.ones(len(spot), bool)
        run[1:] = (np.diff(spot) != 1) | (np.diff(self.first[which]) != 1) | (np.diff(self.chain[which]) != 0)
        head = np.flatnonzero(run)
        last = np.append(head[1:], len(spot))[: len(head)] - 1
        start, length, chains = spot[head], spot[last] - spot[head] + self.sizes[which[last]], self.chain[which[head]]
        order = np.lexsort((length, start))
        start, length, chains = start[order], length[order], chains[order]
        begins = np.cumsum(sizes + 1) - sizes - 1
        doc = np.searchsorted(begins, start, "right") - 1
        names = pa.array(self.names, pa.string())
        matches = pa.StructArray.from_arrays(
            [pa.array(start - begins[doc]), pa.array(length), names.take(pa.array(self.holders[self.held_from[chains]]))],
            ["start", "length", "item_id"])
        width = len(self.held_from)
        doc_chain = np.unique(doc * width + chains)
        chains = doc_chain % width
        counts = self.held_from[chains + 1] - self.held_from[chains]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        held = self.holders[np.repeat(self.held_from[chains], counts) + within]
        held = np.unique(np.repeat(doc_chain // width, counts) * max(1, len(self.names)) + held)
        owner, held = held // max(1, len(self.names)), held % max(1, len(self.names))

        def by_document(owners, values):
            return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(len(sizes) + 1)), pa.int32()), values)

        return by_document(doc, matches), by_document(owner, names.take(pa.array(held)))


def words_inside(matches: str) -> Column:
    """How many words lie in any of the matches, which are ordered by start."""
    def add(sofar: Column, match: Column) -> Column:
        end = match.start + match.length
        return F.struct(F.greatest(sofar.upto, end).alias("upto"),
                        (sofar.hit + F.greatest(F.lit(0), end - F.greatest(sofar.upto, match.start))).alias("hit"))

    zero = F.lit(0).cast("long")
    return F.aggregate(matches, F.struct(zero.alias("upto"), zero.alias("hit")), add, lambda sofar: sofar.hit)


def count_blocks(benchmark: DataFrame, text_col: str, block_bytes: int) -> int:
    """How many blocks of about ``block_bytes`` the texts of a benchmark make."""
    return 1 + (benchmark.agg(F.sum(F.octet_length(F.col(f"`{text_col}`")))).first()[0] or 0) // block_bytes


def find_passages(shards: DataFrame, benchmark: DataFrame, window: int = 10, item_col: str = "item_id",
                  item_text_col: str = "text", block_bytes: int = 4 << 20) -> DataFrame:
    """(doc_id, n_words, n_hit, matches, items): verbatim benchmark passages in the documents of suffix shards.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    ``matches`` lists (start, length, item_id) in words for the longest runs that
    a document shares with items over at least ``window`` words (16 at most), or
    over the whole of a shorter item. A run ends where the set of items that hold
    it changes; ``item_id`` is the first of them and ``items`` lists all of the
    document's. ``n_hit`` counts the words inside matches. Items without words
    match nothing, a null item id reads as empty text, and every document row is
    reported. Shards with rows give these back in the column ``row``.

    Benchmarks are looked up in blocks of about ``block_bytes``, each in a job of
    its own whose result is stored, so a task holds one block at a time. For
    more than one block, the shards must be stored too. For one block, plain
    texts (doc_id, text and perhaps row) do as well: each task then builds its
    shards and searches them at once.
    """
    if not 1 <= window <= DEPTH:
        raise ValueError(f"window must be between 1 and {DEPTH} words")
    items = benchmark.select(
        F.coalesce(F.col(f"`{item_col}`").cast("string"), F.lit("")).alias("item"),
        F.coalesce(F.col(f"`{item_text_col}`"), F.lit("")).cast("binary").alias("text"),
    )
    blocks = count_blocks(benchmark, item_text_col, block_bytes)
    schema = T.StructType.fromDDL(FOUND)
    keep_row, built = "row" in shards.columns, "suffixes" in shards.columns
    if keep_row:
        row = shards.schema["row"].dataType
        schema = schema.add("row", row.elementType if built else row)

    def search(table):
        def run(batches):
            for batch in batches if built else build_shards(batches):
                for i in range(batch.num_rows):
                    cell = {name: batch.column(name)[i] for name in batch.schema.names}
                    sizes = cell["sizes"].values.to_numpy(zero_copy_only=False)
                    codes, suffixes = (np.frombuffer(cell[c].as_py(), np.int32) for c in ("codes", "suffixes"))
                    found = table.value.search(sizes, cell["vocabulary"].as_py().split(), codes, suffixes)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([cell["shard"].as_py()] * len(sizes), pa.string()), pa.array(np.arange(len(sizes))),
                        cell["doc_id"].values, pa.array(sizes), *found, *([cell["row"].values] if keep_row else [])], schema.names)
        return run

    parts: list[DataFrame] = []
    for block in range(blocks):
        mine = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        table = shards.sparkSession.sparkContext.broadcast(Benchmark([(r.item, bytes(r.text)) for r in mine], window))
        part = shards.mapInArrow(search(table), schema)
        if block:
            part = part.filter(F.size("matches") > 0).select("shard", "place", "matches", "items")
        parts.append(part if blocks == 1 else stored(part, "benchmark-block"))
    found = parts[0]
    if blocks > 1:
        more = reduce(DataFrame.union, parts[1:]).groupBy("shard", "place").agg(F.flatten(F.collect_list("matches")).alias("more_matches"),
                                                  F.flatten(F.collect_list("items")).alias("more_items"))
        found = found.join(more, ["shard", "place"], "left").withColumns({
            "matches": F.array_sort(F.coalesce(F.concat("matches", "more_matches"), "matches")),
            "items": F.array_sort(F.array_distinct(F.coalesce(F.concat("items", "more_items"), "items"))),
        })
    return found.select("doc_id", "n_words", words_inside("matches").alias("n_hit"), "matches", "items",
                        *(["row"] if keep_row else []))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                      block_bytes: int = 4 << 20, keep_row: bool = False) -> DataFrame:
    """``find_passages`` over documents whose suffix shards serve this search alone."""
    if count_blocks(benchmark, item_text_col, block_bytes) > 1:
        shards = stored(suffix_shards(docs, id_col, text_col, keep_row), "suffix-shards")
    else:
        shards = texts(docs, id_col, text_col, keep_row)
    return find_passages(shards, benchmark, window, item_col, item_text_col, block_bytes)
