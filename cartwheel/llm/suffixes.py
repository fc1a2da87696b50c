"""Removal of byte strings that occur earlier in the corpus, with suffix arrays.

Sorting every suffix of a corpus in one place cannot scale, and most suffixes
are unique. So places that can hold a repeat are found first: each fixed-length
string is tied to an anchor, the smallest hash of a short gram inside it, which
depends on its bytes alone. Equal strings have equal anchors. Stretches of text
tied to one anchor that are equal as a whole are settled by their hashes; only
stretches that share an anchor but differ somewhere go to suffix arrays. An
anchor in a very common line ties more text together than one task can hold, so
the strings of such anchors are dealt and settled one by one, by their hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.frames import count_groups, covered, lists, packed_rows, stored, text_blocks, texts, unpacked

#: Bytes of the grams that anchor strings; shorter ones tie more text together by chance.
GRAM = 32
CHUNK = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Random odd codes of the 256 byte values, so that hashes do not depend on alphabet order.
CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def powers(multiplier: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, multiplier, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def stretches(data: np.ndarray, owner: np.ndarray, size: int):
    """(start, end, anchor, content) of the stretches of ``data`` tied to one anchor each.

    Every start of a ``size``-byte string within one owner lies in exactly one
    stretch [start, end - size]. ``anchor`` and ``content`` are 64-bit hashes of
    the anchor gram and of the stretch's bytes. Text is read in overlapping
    chunks, so memory does not follow a document's length.
    """
    reach = size - GRAM + 1
    place = np.uint64((1 << 21) - 1)
    power = powers(MULTIPLIER, CHUNK + size)
    inverse = powers(np.uint64(pow(int(MULTIPLIER), -1, 1 << 64)), CHUNK + size)
    for base in range(0, max(0, len(data) - size + 1), CHUNK):
        codes = CODES[data[base : base + CHUNK + size - 1]]
        n = len(codes) - size + 1
        gram, width = codes, 1
        while width < GRAM:
            gram = gram[:-width] * power[width] + gram[width:]
            width *= 2
        mixed = (gram ^ (gram >> np.uint64(29))) * MULTIPLIER
        least = (mixed & ~place) | np.arange(len(mixed), dtype=np.uint64)
        width = 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:n], least[reach - width :][:n])
        anchor = (least & place).astype(np.int64)
        first, last = owner[base : base + n], owner[base + size - 1 :][:n]
        inside = first == last
        fresh = np.ones(n, bool)
        fresh[1:] = (anchor[1:] != anchor[:-1]) | (first[1:] != first[:-1]) | ~inside[:-1]
        starts = np.flatnonzero(fresh & inside)
        breaks = np.append(np.flatnonzero(fresh | ~inside), n)
        ends = breaks[np.searchsorted(breaks, starts, "right")] + size - 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power[: len(codes)], dtype=np.uint64)])
        content = (sums[ends] - sums[starts]) * inverse[starts]
        content ^= (ends - starts).astype(np.uint64) * CODES[0]
        yield starts + base, ends + base, gram[anchor[starts]], content


def suffix_order(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``data`` to ``depth`` bytes, and which neighbours share them all.

    Larsson-Sadakane refinement: suffixes are ordered by eight bytes, then the
    groups still tied are ordered by the rank of the suffix that begins where
    the known bytes end, which doubles the known length; groups of one are
    never looked at again. Returned are the places in ``starts`` in suffix
    order and, for each, whether its common prefix with the one before reaches
    ``depth`` bytes.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    known = min(8, depth)
    key = np.zeros(n, np.uint64)
    for k in range(known):
        key = (key << np.uint64(8)) | padded[k : k + n]
    order = np.argsort(key)
    fresh = np.diff(key[order], prepend=~key[order[:1]]) != 0
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    group = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    rank[order] = group
    while known < depth:
        tied = np.flatnonzero(~fresh | ~np.append(fresh[1:], True))
        if not len(tied):
            break
        step = min(known, depth - known)
        members = order[tied]
        both = group[tied] * (n + 1) + rank[np.minimum(members + step, n)] + 1
        again = np.argsort(both)
        both = both[again]
        order[tied] = members[again]
        fresh[tied[1:]] = both[1:] != both[:-1]
        group = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
        rank[order] = group
        known += step
    wanted = np.zeros(n, bool)
    wanted[starts] = True
    picked = np.flatnonzero(wanted[order])
    same = np.zeros(len(picked), bool)
    same[1:] = group[picked[1:]] == group[picked[:-1]]
    return order[picked], same


def repeated_starts(shards: list[tuple[np.ndarray, np.ndarray]], size: int) -> list[np.ndarray]:
    """For each shard, which of its strings also start earlier, in it or a shard before it.

    A shard is (data, starts), both in the order of the corpus. Each has its own
    suffix array; its distinct strings, being sorted, are looked up in those of
    the shards before it by binary search.
    """
    late, before = [], []
    for data, starts in shards:
        order, same = suffix_order(data, starts, size)
        cuts = np.flatnonzero(~same)
        firsts = np.minimum.reduceat(order, cuts) if len(cuts) else order
        old = np.ones(len(data), bool)
        old[firsts] = False
        if len(shards) > 1 and len(firsts):
            strings = np.lib.stride_tricks.sliding_window_view(data, size)[firsts]
            strings = np.ascontiguousarray(strings).view(f"S{size}").ravel()
            for known in before:
                at = np.minimum(np.searchsorted(known, strings), len(known) - 1)
                old[firsts[known[at] == strings]] = True
            before.append(strings)
        late.append(old[starts])
    return late


def fingerprints(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """16 bytes for each ``size``-byte string at ``starts``: hashes of its head and its tail, which overlap or meet."""
    codes, width, power = CODES[data], 1, powers(MULTIPLIER, size)
    while 2 * width <= size:
        codes = codes[:-width] * power[width] + codes[width:]
        width *= 2
    return np.stack([codes[starts], codes[starts + size - width]], 1)


def settled_strings(prints: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first of each group of equal strings, and of those that also start earlier."""
    order = np.lexsort((start, doc, prints[:, 1], prints[:, 0]))
    prints, doc, start = prints[order], doc[order], start[order]
    again = np.zeros(len(order), bool)
    again[1:] = (prints[1:] == prints[:-1]).all(1)
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))
    late = again & ((doc > doc[first]) | (start > start[first]))  # a repeated row is not an earlier place
    return order[~again], order[late]


def spans(doc: np.ndarray, start: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, start, length) of the spans that neighbouring ``size``-byte strings make up."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    heads, tails = np.flatnonzero(fresh), np.flatnonzero(np.append(fresh[1:], True)[: len(order)])
    return doc[heads], start[heads], (start[tails] - start[heads] + size).astype(np.int32)


def remove_repeated_strings(docs: DataFrame, size: int = 100, id_col: str = "doc_id", text_col: str = "text",
                            group_size: int = 500_000, shard_bytes: int = 2 << 20) -> DataFrame:
    """(doc_id, content, n_bytes, n_removed, n_spans): texts without earlier byte strings.

    Texts are UTF-8 bytes. A byte goes when a string of ``size`` bytes around it
    also starts earlier: in a document with a smaller id, or further left in its
    own. Strings are judged on the input and never cross documents. ``content``
    is binary, since a cut may fall inside a character. Null and empty texts
    give no bytes; texts shorter than ``size`` stay whole. Rows with a null id
    are neither compared nor changed; rows that share an id count as one
    document. Other columns are not read.
    """
    rows = texts(docs, id_col, text_col)
    known = rows.filter(f"doc_id is not null and octet_length(text) >= {size}")
    groups = count_groups(known, 1 / 42, group_size)

    def send(batches):
        for part in text_blocks(batches):
            cells = part.column("text").to_pylist()
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            lengths = np.array([len(c) for c in cells])
            heads = np.cumsum(lengths) - lengths
            owner = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
            found = list(stretches(np.frombuffer(b"".join(cells), np.uint8), owner, size))
            start, end, anchor, content = (np.concatenate(x) for x in zip(*found))
            doc = owner[start]
            start, end, doc = start - heads[doc], end - heads[doc], ids[doc]
            order = np.lexsort((start, doc, content, anchor))
            start, end, doc, anchor, content = (x[order] for x in (start, end, doc, anchor, content))
            again = np.zeros(len(start), bool)
            again[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
            if again.any():  # settled here: an equal stretch starts earlier in this block
                first = np.maximum.accumulate(np.where(again, 0, np.arange(len(again))))
                late = again & ((doc > doc[first]) | (start > start[first]))
                yield packed_rows(np.full(late.sum(), int(anchor[0] % np.uint64(groups))),
                                  {"docs": doc[late], "starts": start[late].astype(np.int64),
                                   "sizes": (end - start)[late].astype(np.int32),
                                   "anchors": anchor[late], "contents": content[late]}, late=True)
            left = np.flatnonzero(~again)
            left = left[np.lexsort((start[left], doc[left]))]
            yield packed_rows((anchor[left] % np.uint64(groups)).astype(np.int64),
                              {"docs": doc[left], "starts": start[left].astype(np.int64),
                               "sizes": (end - start)[left].astype(np.int32),
                               "anchors": anchor[left], "contents": content[left]}, late=False)

    kinds = {"docs": np.int64, "starts": np.int64, "sizes": np.int32, "anchors": np.uint64, "contents": np.uint64}

    def settle(table: pa.Table) -> pa.Table:
        settled = table.column("late").to_numpy()
        done, new = ({k: unpacked(t.column(k), v) for k, v in kinds.items()}
                     for t in (table.filter(pa.array(settled)), table.filter(pa.array(~settled))))
        order = np.lexsort((new["starts"], new["docs"], new["contents"], new["anchors"]))
        new = {k: v[order] for k, v in new.items()}
        n = len(order)
        shared, again = np.zeros(n, bool), np.zeros(n, bool)
        shared[1:] = new["anchors"][1:] == new["anchors"][:-1]
        again[1:] = shared[1:] & (new["contents"][1:] == new["contents"][:-1])
        if n:  # a repeated row is not an earlier place
            first = np.maximum.accumulate(np.where(again, 0, np.arange(n)))
            late = again & ((new["docs"] > new["docs"][first]) | (new["starts"] > new["starts"][first]))
        else:
            late = again
        # Equal stretches: all but the first go. First ones whose anchor has other stretches are compared.
        heads = np.flatnonzero(~again)
        twin = np.zeros(len(heads), bool)
        twin[1:] = new["anchors"][heads[1:]] == new["anchors"][heads[:-1]]
        unsure = heads[twin | np.append(twin[1:], False)]
        parts = [done, {k: v[late] for k, v in new.items()}, {k: v[unsure] for k, v in new.items()}]
        cells = {k: np.concatenate([p[k] for p in parts]) for k in ("docs", "starts", "sizes", "anchors")}
        n_settled = len(done["docs"]) + int(late.sum())
        common = np.zeros(len(cells["docs"]), bool)
        if len(unsure):
            anchor = np.unique(new["anchors"][unsure], return_inverse=True)[1]
            common[n_settled:] = np.bincount(anchor, new["sizes"][unsure])[anchor] > 2 * shard_bytes
        return pa.table({"owner": cells["docs"], "settled": np.arange(len(cells["docs"])) < n_settled,
                         "start": cells["starts"], "size": cells["sizes"], "anchor": cells["anchors"].view(np.int64),
                         "common": common})

    marks = stored(
        known.mapInArrow(send, "group long, late boolean, docs binary, starts binary, sizes binary,"
                               " anchors binary, contents binary")
        .groupBy("group").applyInArrow(
            settle, "owner long, settled boolean, start long, size int, anchor long, common boolean"),
        "stretches",
    )
    unsure = marks.filter("not settled").groupBy(F.col("owner").alias("doc_id")).agg(
        F.collect_list(F.struct("start", "size", "anchor", "common")).alias("spans"))
    volume, strings = marks.filter("not settled").agg(
        F.sum(F.expr("if(common, 0, size)")), F.sum(F.expr(f"if(common, size - {size - 1}, 0)"))).first()
    shards = 1 + (volume or 0) // shard_bytes
    # Groups from here on hold strings of common anchors by their hashes, then as many hold spans settled on the way.
    hashed, deals = shards, 1 + 32 * (strings or 0) // shard_bytes

    def spans_of(part):
        ends, spans = lists(part.column("spans"))
        return ends, [spans.field(i).to_numpy(zero_copy_only=False) for i in range(spans.type.num_fields)]

    def deal(cells, doc, start):
        length = np.array([len(c) for c in cells])
        inner = np.maximum(0, length - size + 1)
        offset = np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner)
        prints = fingerprints(np.frombuffer(b"".join(cells), np.uint8), np.repeat(np.cumsum(length) - length, inner) + offset, size)
        doc, start = np.repeat(doc, inner), np.repeat(start, inner) + offset
        first, late = settled_strings(prints, doc, start)
        yield packed_rows(hashed + (prints[first].sum(1) % np.uint64(deals)).astype(np.int64),
                          {"docs": doc[first], "starts": start[first], "sizes": np.full(len(first), size, np.int32),
                           "data": prints[first].view("S16").ravel()})
        doc, start, length = spans(doc[late], start[late], size)
        yield packed_rows(hashed + deals + doc % deals, {"docs": doc, "starts": start, "sizes": length,
                                                         "data": np.zeros(len(doc), "S1")})

    def cut(batches):
        for part in text_blocks(batches):
            ends, (starts, sizes, anchors, common) = spans_of(part)
            doc = np.repeat(part.column("doc_id").to_numpy(), np.diff(ends))
            cells = []
            for text, a, b in zip(part.column("text").to_pylist(), ends, ends[1:]):
                cells += [text[x : x + n] for x, n in zip(starts[a:b].tolist(), sizes[a:b].tolist())]
            if common.any():
                yield from deal([c for c, x in zip(cells, common) if x], doc[common], starts[common])
                cells = [c for c, x in zip(cells, common) if not x]
                doc, starts, sizes, anchors = (x[~common] for x in (doc, starts, sizes, anchors))
            shard = (anchors.view(np.uint64) % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            data = [cells[i] for i in order]
            batch = packed_rows(shard, {"docs": doc, "starts": starts, "sizes": sizes})
            ends = np.cumsum([len(x) // 4 for x in batch.column("sizes").to_pylist()])
            joined = [b"".join(data[a:b]) for a, b in zip(np.append(0, ends[:-1]), ends)]
            yield batch.append_column("data", pa.array(joined, pa.binary()))

    def compare(table: pa.Table) -> pa.Table:
        doc, start = unpacked(table.column("docs"), np.int64), unpacked(table.column("starts"), np.int64)
        length = unpacked(table.column("sizes"), np.int32).astype(np.int64)
        data = unpacked(table.column("data"), np.uint8)
        group = table.column("group")[0].as_py()
        if group >= hashed:
            if group < hashed + deals:
                late = settled_strings(data.view(np.uint64).reshape(-1, 2), doc, start)[1]
                doc, start, length = spans(doc[late], start[late], size)
            return pa.table({"owner": doc, "start": start, "size": length.astype(np.int32)})
        heads = np.cumsum(length) - length
        order = np.lexsort((start, doc))
        order = order[(np.diff(doc[order], prepend=doc[order[:1]] - 1) != 0) | (np.diff(start[order], prepend=-1) != 0)]
        doc, start, length = doc[order], start[order], length[order]
        data = np.concatenate([data[a : a + n] for a, n in zip(heads[order].tolist(), length.tolist())])
        heads = np.cumsum(length) - length
        inner = length - size + 1  # strings that start in each stretch
        piece = np.repeat(np.arange(len(doc)), inner)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(inner) - inner, inner)
        cuts = np.flatnonzero(np.diff(heads // (2 * shard_bytes), prepend=-1))
        shards = []
        for a, b in zip(cuts, np.append(cuts[1:], len(doc))):
            mine = slice(*np.searchsorted(piece, [a, b]))
            shards.append((data[heads[a] : heads[b - 1] + length[b - 1]], heads[piece[mine]] + offset[mine] - heads[a]))
        late = np.concatenate(repeated_starts(shards, size))
        spots = np.flatnonzero(late)  # neighbours in one stretch join into one span
        first = np.ones(len(spots), bool)
        first[1:] = (np.diff(spots) != 1) | (np.diff(piece[spots]) != 0)
        heads = np.flatnonzero(first)
        wide = np.diff(np.append(heads, len(spots))) + size - 1
        spots = spots[heads]
        return pa.table({"owner": doc[piece[spots]], "start": start[piece[spots]] + offset[spots],
                         "size": wide.astype(np.int32)})

    compared = stored(
        known.join(unsure, "doc_id")
        .mapInArrow(cut, "group long, docs binary, starts binary, sizes binary, data binary")
        .groupBy("group").applyInArrow(compare, "owner long, start long, size int"),
        "suffixes",
    )

    def remove(batches):
        for part in text_blocks(batches):
            out = []
            ends, (starts, sizes) = spans_of(part)
            for text, a, b in zip(part.column("text").to_pylist(), ends, ends[1:]):
                spans_here = 0
                n_bytes = len(text)
                if a < b:
                    gone = covered(n_bytes, starts[a:b], starts[a:b] + sizes[a:b])
                    spans_here = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append((text, n_bytes, n_bytes - len(text), spans_here))
            content, *counts = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(content, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)],
                ["doc_id", "content", "n_bytes", "n_removed", "n_spans"])

    found = (
        marks.filter("settled").select("owner", "start", "size").unionByName(compared)
        .groupBy(F.col("owner").alias("doc_id")).agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    )
    return rows.join(found, "doc_id", "left").mapInArrow(
        remove, "doc_id long, content binary, n_bytes long, n_removed long, n_spans long")
