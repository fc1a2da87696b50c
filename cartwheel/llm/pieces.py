"""Encoding texts to SentencePiece ids and decoding them again."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from cartwheel.llm.frames import text_blocks, texts
from cartwheel.llm.memory import Memory
from cartwheel.llm.prefixes import PrefixTable

MARK = "▁"


def weigh(text: str, ids: tuple[int, ...]) -> int:
    """About what an entry of a text and its ids takes."""
    return 200 + len(text) + 8 * len(ids)


class PieceCoder:
    """Ids of stretches of marked text, computed once each and then remembered.

    Covers BPE models with byte fallback, identity normalization and a leading
    space mark, whose pieces hold marks only at their start.
    """

    def __init__(self, model: bytes):
        spec = model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        kinds = model_pb2.ModelProto.SentencePiece
        scores = {p.piece: -p.score for p in spec.pieces if p.type == kinds.NORMAL}
        if (spec.trainer_spec.model_type != model_pb2.TrainerSpec.BPE or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or any(MARK in p.lstrip(MARK) for p in scores)):
            raise ValueError("only BPE models with identity normalization and leading space marks are covered")
        self.table = PrefixTable(list(scores), lambda a, b: scores.get(a + b), remembered=250_000)
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self.fallback = [i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE]
        byte_of = {i: bytes([b]) for b, i in enumerate(self.fallback)}
        self.written = [byte_of.get(i, b"" if p.type == kinds.CONTROL else p.piece.replace(MARK, " ").encode())
                        for i, p in enumerate(spec.pieces)]
        # Text falls apart at line breaks that no piece holds, and between a letter
        # and another character if no piece spans such a seam.
        alone = "" if any("\n" in p for p in scores) else "\n"
        letters = re.escape("".join(sorted({c for p in scores for c in p if c.isalpha()})))
        seam = re.compile(f"[{letters}][^{letters}]|[^{letters}{MARK}][{letters}]") if letters else re.compile("")
        apart = "" if any(map(seam.search, scores)) else f"{MARK}*[{letters}]+|"
        rest = f"{MARK}*[^{letters if apart else ''}{MARK}{alone}]+|{MARK}+"
        self.part = re.compile(apart + rest + (f"|{alone}" if alone else ""))
        self.parts = Memory(self.coded, weigh, limit=32 << 20)

    def coded(self, part: str) -> tuple[int, ...]:
        out: list[int] = []
        for piece in self.table.tokens(part):
            known = self.ids.get(piece)
            out += [known] if known is not None else [self.fallback[b] for b in piece.encode()]
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        marked = MARK + text.replace(" ", MARK) if text else ""
        return list(chain.from_iterable(map(self.parts.__getitem__, self.part.findall(marked))))

    def decode(self, ids: list[int]) -> bytes:
        """The text of ``ids`` in UTF-8, without the leading space mark."""
        return b"".join(map(self.written.__getitem__, ids)).removeprefix(b" ")


@lru_cache(maxsize=1)
def piece_coder(model: bytes) -> PieceCoder:
    """One coder for each Python worker, so that later tasks know the words of earlier ones."""
    return PieceCoder(model)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, decoded): every text as SentencePiece ids, and the text those ids give.

    Ids are those of the ``sentencepiece`` library without begin and end ids.
    ``decoded`` is made from the ids alone. Null and empty texts have no ids and
    decode to empty text. Every row gives one row; other columns are not read.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        coder = piece_coder(model.value)
        for part in text_blocks(batches, 1 << 20):
            ids = [coder.encode(t.decode("utf-8", "replace")) for t in part.column("text").to_pylist()]
            decoded = [coder.decode(i).decode("utf-8", "replace") for i in ids]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(decoded, pa.string())],
                ["doc_id", "ids", "decoded"])

    return texts(docs, id_col, text_col).mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
