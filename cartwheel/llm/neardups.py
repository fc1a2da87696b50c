"""Near-duplicate documents by SetSketch registers over word shingles.

A register keeps the smallest exponential value any shingle takes under one
hash, rounded down on a logarithmic scale. Registers of a union are the minima
of its parts, and two sets agree in a register about as often as they overlap.
Groups of registers make bands that bring similar documents together; a
likelihood over all registers estimates the overlap of a pair; and pairs that
may reach the threshold are verified on their full shingle sets.
"""

from __future__ import annotations

import math
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.frames import stored, text_blocks, texts
from cartwheel.llm.passages import window_hashes

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Registers of a band, and the base of their logarithmic scale.
BAND = 6
SCALE = 1.02


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` lower-cased words; of all words if there are fewer."""
    words = text.translate(LOWER).split()
    return np.unique(window_hashes(words, min(size, len(words)))[:, 0]) if words else np.zeros(0, np.uint64)


def band_count(similarity: float, missed: float = 1e-6) -> int:
    """Bands needed so that a pair at ``similarity`` shares none with a chance below ``missed``."""
    return math.ceil(math.log(missed) / math.log1p(-similarity**BAND))


def registers(hashes: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes; sketches merge by their maxima."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 1024):
        least = np.minimum(least, (hashes[at : at + 1024, None] * factors + shifts).min(axis=0))
    values = -np.log1p(-np.clip((least.astype(np.float64) + 1) / 2.0**64, 0, 1 - 1e-16))
    return np.clip(1024 - np.log(values) / math.log(SCALE), 0, 65535).astype(np.uint16)


def estimated_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair, from how many registers are larger on either side."""
    above, below = (left > right).sum(axis=1), (left < right).sum(axis=1)
    equal = left.shape[1] - above - below
    u = n_left / (n_left + n_right)
    v = 1 - u
    grid = np.linspace(0, 1, 101)[:, None]
    j = grid * np.minimum(u / v, v / u)

    def larger(x):
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (SCALE - 1) / SCALE) / math.log(SCALE), 1e-12, 1)

    p, q = larger(u - v * j), larger(v - u * j)
    likelihood = above * np.log(p) + below * np.log(q) + equal * np.log(np.clip(1 - p - q, 1e-12, 1))
    return np.take_along_axis(j, likelihood.argmax(axis=0)[None], 0)[0]


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    Labels spread along links and then jump to their own label's label, so long
    chains close in few rounds. Every round is written to the shared folder.
    """
    edges = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        spread = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("further"))
        new = stored(spread.join(roots, spread["component"] == roots["root"], "left").select(
            "node", "old", F.least("component", "further").alias("component")), "labels")
        labels = new.select("node", "component")
        if new.filter("old <> component").isEmpty():
            return labels


def common_shingles(members: DataFrame) -> DataFrame:
    """(family, members, common): shingles that over an eighth of a family's sets have, each with its number of sets.

    ``members`` has (family, node, hashes).
    """
    def count(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                block = batch.slice(at, 256)
                families, sets = block.column("family").to_numpy(), block.column("hashes").to_pylist()
                for family in np.unique(families):
                    own = b"".join(sets[i] for i in np.flatnonzero(families == family))
                    found, numbers = np.unique(np.frombuffer(own, np.int64), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"family": np.full(len(found), family), "shingle": found, "number": numbers})

    sizes = members.groupBy("family").agg(F.count("*").alias("members"))
    numbers = members.mapInArrow(count, "family long, shingle long, number long").groupBy("family", "shingle").agg(F.sum("number").alias("number"))
    return numbers.join(sizes, "family").filter("8 * number > members").groupBy("family").agg(
        F.first("members").alias("members"), F.collect_list(F.struct("shingle", "number")).alias("common"))


def differences(members: DataFrame, percent: int) -> DataFrame:
    """(family, node, n, excess, apart): the shingles in which each set differs from its family's centre.

    The centre has the shingles that over half of the family's sets have, so
    differences are mostly a set's own edits. Those that fewest sets of the
    family show come first. With a and b the excesses of two sets, which are
    negative near the centre, the sets are similar if and only if they share
    (a + b) / (200 + 2 * percent) or more of their differences.
    """
    def differ(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                block = batch.slice(at, 256)
                families, sets, common = block.column("family").to_numpy(), block.column("hashes").to_pylist(), block.column("common")
                sizes, apart = np.zeros(len(sets), np.int64), [None] * len(sets)
                for family in np.unique(families):
                    rows = np.flatnonzero(families == family)
                    known, total = common[int(rows[0])].values, block.column("members")[int(rows[0])].as_py()
                    # A family without common shingles has an empty centre.
                    shingle, number = (np.zeros(0, np.int64),) * 2 if known is None else (known.field(i).to_numpy() for i in (0, 1))
                    central = 2 * number > total
                    for i in rows:
                        own = np.frombuffer(sets[i], np.int64)
                        has = np.isin(shingle, own)
                        shown = has != central
                        rare = np.sort(np.setdiff1d(own, shingle[has], assume_unique=True))
                        seldom = np.lexsort((shingle[shown], np.where(central, total - number, number)[shown]))
                        sizes[i], apart[i] = len(own), np.concatenate([rare, shingle[shown][seldom]])
                far = np.array([len(x) for x in apart])
                yield pa.RecordBatch.from_pydict({
                    "family": families, "node": block.column("node"), "n": sizes,
                    "excess": (100 + percent) * far - (100 - percent) * sizes, "apart": pa.array(apart, pa.list_(pa.int64()))})

    return members.join(common_shingles(members), "family", "left").mapInArrow(
        differ, "family long, node long, n long, excess long, apart array<long>")


def sharing_differences(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may share enough of their differences to be similar.

    ``apart`` also has each set's ``component``, the smallest excess in its
    family as ``least``, and ``inner``: is it in one component with the set
    that has it? All sets similar to that one are. So of a pair, one set is
    not, and its excess is above -least. That tells how many differences the
    pair must share, and by how many these are, one of the first
    size(apart) - shared + 1 is shared too.
    """
    def first(least):
        return F.size("apart") - F.ceil((F.col("excess") + least) / F.lit(200 + 2 * percent)) + 1

    # Two outer sets share one of the early differences; an outer and an inner set, an early one of the inner set.
    early, any_ = first(F.greatest("least", 1 - F.col("least"))), first(F.col("least"))
    rows = apart.withColumn("early", early).withColumn("reach", F.when(F.col("inner"), early).otherwise(any_)).filter("reach > 0").select(
        "family", "node", "component", "inner", "n", "excess", F.size("apart").alias("far"), "early",
        F.posexplode(F.slice("apart", F.lit(1), F.col("reach").cast("int"))).alias("place", "shingle")).withColumn("early", F.expr("place < early"))
    rows = stored(rows, "differences")
    split = rows.groupBy("family", "shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.max("early").alias("any_early")).filter("low < high and any_early")
    one = rows.join(split.select("family", "shingle"), ["family", "shingle"])
    two = one.select("family", "shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "component", "n", "excess", "far", "place", "early")))
    left = F.least(F.col("far") - F.col("place"), F.col("other_far") - F.col("other_place"))
    return one.filter("early").join(two, ["family", "shingle"]).filter(
        F.when(F.col("other_early"), F.col("node") < F.col("other_node")).otherwise(F.col("inner"))
        & (F.col("component") != F.col("other_component"))
        & (100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n"))
        & ((200 + 2 * percent) * left >= F.col("excess") + F.col("other_excess"))
    ).select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): groups of near-duplicate documents.

    Documents whose sets of ``size``-word shingles share ``percent`` of their
    union or more are linked; a component is all that links connect, named by
    its smallest id, which is the one document ``kept``. Words are split at
    ASCII white space with A-Z lower-cased; a shorter text is one shingle. Null
    and empty texts have no shingles and no links. Rows with a null id are kept
    and linked with nothing; repeated rows get the same answer each, and rows
    sharing an id are one document. Other columns are not read.

    Documents with equal sets are one class from the start, so copies cost one
    row. In each band, members are compared with the smallest one; members that
    stay in different components are compared if they differ alike from what
    most of them share.
    """
    threshold = percent / 100
    bands = band_count(threshold)
    random = np.random.default_rng(11)
    factors = random.integers(0, 1 << 63, bands * BAND, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 1 << 63, bands * BAND, np.uint64)
    rows = texts(docs, id_col, text_col)

    def sketch(batches):
        for part in text_blocks(batches):
            known: dict[bytes, tuple] = {}
            out = []
            for text in part.column("text").to_pylist():
                hashes = shingles(text, size)
                digest = blake2b(hashes.tobytes(), digest_size=16).digest()
                if digest not in known:
                    known[digest] = (len(hashes), digest, registers(hashes, factors, shifts).tobytes() if len(hashes) else b"")
                out.append(known[digest])
            counts, digests, sketches = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "digest", "sketch"])

    sets = stored(rows.mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, sketch binary"), "sketches")
    classes = stored(
        sets.filter("doc_id is not null and n_shingles > 0").groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")), "classes")

    width = 2 * BAND
    keys = F.array(*(F.xxhash64(F.lit(i), F.substring("sketch", i * width + 1, width)) for i in range(bands)))
    members = classes.select("node", F.explode(keys).alias("band"))
    hubs = members.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("top")).filter("hub < top")
    shared = stored(members.join(hubs.select("band", "hub"), "band"), "bands")

    @F.pandas_udf("boolean")
    def plausible(left: pd.Series, right: pd.Series, n_left: pd.Series, n_right: pd.Series) -> pd.Series:
        if not len(left):
            return pd.Series([], dtype=bool)
        a, b = (np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (left, right))
        slack = 5 * math.sqrt(threshold * (1 - threshold) / a.shape[1]) + 0.01
        return pd.Series(estimated_similarity(a, b, n_left.to_numpy(), n_right.to_numpy()) >= threshold - slack)

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            both = np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True).size
            out.append(100 * both >= percent * ((len(a) + len(b)) // 8 - both))
        return pd.Series(out, dtype=bool)

    def full_sets(batches):
        for part in text_blocks(batches):
            cells = [shingles(t, size).tobytes() for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(cells, pa.binary())], ["node", "hashes"])

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full sets reach the threshold."""
        one = classes.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("sketch_a"))
        two = classes.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("sketch_b"))
        likely = stored(
            pairs.join(one, "a").join(two, "b")
            .filter((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                    & plausible("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b"), "pairs")
        left, right = (full.select(F.col("node").alias(c), F.col("hashes").alias(f"set_{c}")) for c in ("a", "b"))
        return stored(likely.join(left, "a").join(right, "b").filter(similar("set_a", "set_b")).select("a", "b"), "links")

    def placed(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """Pairs with the component of each end."""
        for c in ("a", "b"):
            group = groups.select(F.col("node").alias(c), F.col("component").alias(f"in_{c}"))
            pairs = pairs.join(group, c, "left").withColumn(f"in_{c}", F.coalesce(f"in_{c}", c))
        return pairs

    wanted = shared.select(F.col("node").alias("doc_id")).distinct()
    full = stored(rows.join(wanted, "doc_id", "left_semi").mapInArrow(full_sets, "node long, hashes binary"), "sets")

    # First each document with its smallest neighbour in any band, then with the others it is not yet joined to.
    pairs = shared.filter("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    first = pairs.groupBy("a").agg(F.min("b").alias("b"))
    links = verified(first)
    groups = components(links)
    links = links.unionByName(verified(placed(pairs.join(first, ["a", "b"], "left_anti"), groups).filter("in_a <> in_b").select("a", "b")))
    groups = components(links)
    # Bands that still hold several components form families, named by the first of these. All members are compared with
    # the one nearest to the family's centre; any other link between them needs shared differences from the centre.
    inside = placed(shared.select("band", F.col("node").alias("a"), F.col("hub").alias("b")), groups)
    families = inside.groupBy("band").agg(F.min("in_a").alias("family"), F.max("in_a").alias("high")).filter("family < high")
    still_open = stored(inside.join(families, "band").select("family", F.col("a").alias("node")).distinct(), "open")
    apart = stored(differences(still_open.join(full, "node"), percent), "apart")
    nearest = apart.groupBy("family").agg(F.min(F.struct("excess", "node")).alias("nearest")).select(
        "family", F.col("nearest.excess").alias("least"), F.col("nearest.node").alias("b"))
    apart = apart.withColumnRenamed("node", "a").join(nearest, "family")
    links = links.unionByName(verified(placed(apart.select("a", "b").distinct(), groups).filter("in_a <> in_b").select("a", "b")))
    groups = components(links)
    rest = sharing_differences(placed(apart, groups).withColumn("inner", F.expr("in_a = in_b")).withColumnsRenamed({"a": "node", "in_a": "component"}), percent)
    more = verified(rest)
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    named = classes.select("digest", "node").join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return sets.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce(own, "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce(own, "doc_id"), F.lit(True)).alias("kept"))
