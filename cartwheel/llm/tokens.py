"""Exact token counts of texts and of every prefix, for a byte-level tokenizer file."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.frames import text_blocks, texts
from cartwheel.llm.memory import Memory
from cartwheel.llm.prefixes import PrefixTable

#: How byte-level tokenizers cut text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Unicode white space. Text falls apart before every run of it, whatever follows.
SPACE = r"\t-\r \x85\xa0  -     　"
STRETCH = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def weigh(text: str, _) -> int:
    """About what an entry of a text and a number takes."""
    return 150 + len(text)


class TokenCounter:
    """Token counts of stretches of text, computed once each and then remembered."""

    def __init__(self, model: str):
        spec = json.loads(model)
        ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(spec["model"]["merges"])}
        self.table = PrefixTable(list(spec["model"]["vocab"]), lambda a, b: ranks.get((a, b)))
        self.letters = dict(enumerate(byte_letters()))
        self.pieces = Memory(lambda piece: len(self.table.tokens(self.spelled(piece))), weigh)
        self.stretches = Memory(lambda stretch: sum(map(self.pieces.__getitem__, SPLIT.findall(stretch))), weigh)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")

    def spelled(self, piece: str) -> str:
        return piece.encode().decode("latin-1").translate(self.letters)

    def parts(self, text: str) -> list[str]:
        """Plain text between special tokens, which count one each."""
        return self.special.split(text) if self.special.search(text) else [text]

    def count(self, text: str) -> int:
        parts = self.parts(text)
        return sum(sum(map(self.stretches.__getitem__, STRETCH.findall(p))) for p in parts) + len(parts) - 1

    def fitting(self, text: str, budget: int) -> int:
        """Characters of the longest stable prefix of ``text`` with at most ``budget`` tokens.

        A prefix is stable if the tokenizer cuts it as it cuts the whole text:
        it ends after a character other than white space, outside special
        tokens and the endings that follow an apostrophe.
        """
        at = best = used = 0
        for i, part in enumerate(self.parts(text)):
            if i:
                at += len(self.special.match(text, at)[0])
                used += 1
                if used > budget:
                    return best
                best = at
            stretches = STRETCH.findall(part)
            totals = used + np.cumsum([0, *map(self.stretches.__getitem__, stretches)])
            whole = int(np.searchsorted(totals, budget, "right")) - 1
            done = "".join(stretches[:whole])
            if done.strip():
                best = at + len(done.rstrip())
            if whole < len(stretches):
                at, used = at + len(done), int(totals[whole])
                for piece in SPLIT.findall(stretches[whole]):
                    counts = self.table.counts(self.spelled(piece))
                    ends = np.cumsum([len(c.encode()) for c in piece])
                    for n, end in enumerate(ends.tolist(), 1):
                        partial = piece[0] == "'" and n < len(piece)
                        if used + counts[end] <= budget and not piece[n - 1].isspace() and not partial:
                            best = at + n
                    at, used = at + len(piece), used + counts[-1]
                    if used > budget:
                        break
                return best
            at, used = at + len(part), int(totals[-1])
        return len(text)


@lru_cache(maxsize=1)
def token_counter(model: str) -> TokenCounter:
    """One counter for each Python worker, so that later tasks know the words of earlier ones."""
    return TokenCounter(model)


def count_tokens(docs: DataFrame, tokenizer_file: str, budget: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, n_fitting): exact token counts of whole texts.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library;
    counts are its own without added special tokens, and the strings of special
    tokens inside a text count one each. The counts come from prefix tables, so
    ``n_fitting``, the characters of the longest prefix that keeps within
    ``budget`` tokens, needs no second encoding. Null and empty texts have no
    tokens. Every row gives one row; other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches):
        counter = token_counter(model.value)
        for part in text_blocks(batches):
            cells = part.column("text").to_pylist()
            whole = [c.decode("utf-8", "replace") for c in cells]
            counts = [counter.count(t) for t in whole]
            fits = [len(t) if n <= budget else counter.fitting(t, budget) for t, n in zip(whole, counts)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(x, pa.int64()) for x in ([len(c) for c in cells], counts, fits))],
                ["doc_id", "n_bytes", "n_tokens", "n_fitting"])

    return texts(docs, id_col, text_col).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, n_fitting long")


def over_limit(counts: DataFrame, limit: int = 1024) -> DataFrame:
    """Counts with a flag for texts of more than ``limit`` tokens."""
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "n_fitting")
