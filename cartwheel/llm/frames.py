"""Helpers shared by the corpus operators: stored intermediates and packed columns.

Operators that look at every word or byte of a corpus move tens of values per
row of text. As rows of their own those values would triple the shuffle, so
tasks send them as *packed columns*: one binary cell holds the values of many
entries, and numpy reads the cell without a copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import work_folder

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps and lost executors read the files instead of computing again,
    so the shuffle files behind them are given up as soon as they are written.
    """
    spark = df.sparkSession
    path, before = work_folder(spark, name), spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, id_col: str, text_col: str, keep_row: bool = False) -> DataFrame:
    """(doc_id long, text binary): UTF-8 texts by document, null texts as empty.

    ``keep_row`` adds the whole row as the struct ``row``, so that other columns
    pass through an operator whatever their names.
    """
    row = [F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")] if keep_row else []
    return docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"),
        *row,
    )


def count_groups(docs: DataFrame, per_byte: float, group_size: int) -> int:
    """Groups needed so that each holds about ``group_size`` of the corpus's entries."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(size * per_byte / group_size))


def text_blocks(batches: Iterator[pa.RecordBatch], limit: int = 4 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into blocks of about ``limit`` bytes of text, one row at least.

    Python workers outlive their tasks, so freed Arrow memory is given back at the end.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def packed_rows(group: np.ndarray, columns: dict[str, np.ndarray], **constants) -> pa.RecordBatch:
    """One row per distinct value of ``group`` (column ``group``), its entries packed in order."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    cuts = np.flatnonzero(np.diff(group, prepend=group[:1] - 1)) if len(group) else np.zeros(0, int)
    ends = np.append(cuts[1:], len(group))
    out = {"group": pa.array(group[cuts].astype(np.int64))}
    for name, value in constants.items():
        out[name] = pa.array([value] * len(cuts), pa.bool_())
    for name, values in columns.items():
        values = np.ascontiguousarray(values[order])
        offsets = np.append(cuts, len(group)) * values.itemsize
        if offsets[-1] < 1 << 31:
            out[name] = pa.Array.from_buffers(
                pa.binary(), len(cuts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])
        else:
            out[name] = pa.array([values[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())
    return pa.RecordBatch.from_pydict(out)


def unpacked(cells: pa.ChunkedArray | list, dtype) -> np.ndarray:
    """All values of packed cells, in order."""
    cells = cells.to_pylist() if hasattr(cells, "to_pylist") else cells
    return np.frombuffer(b"".join(cells), dtype)


def lists(column: pa.Array) -> tuple[list[int], pa.Array]:
    """Offsets and values of a list column, so that row i owns values[offsets[i]:offsets[i + 1]]."""
    ends = np.cumsum([0, *(n or 0 for n in pc.list_value_length(column).to_pylist())])
    return ends.tolist(), column.flatten()


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` places lie in any [start, end)."""
    steps = np.bincount(starts, minlength=length + 1)[: length + 1].astype(np.int64)
    steps -= np.bincount(np.minimum(ends, length), minlength=length + 1)[: length + 1]
    return np.cumsum(steps[:length]) > 0
