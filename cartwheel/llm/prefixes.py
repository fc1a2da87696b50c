"""Byte-pair tokenization by prefixes instead of by merging.

The tokens of a text are fixed by one entry per prefix: the last token of that
prefix's own tokenization. A token that ends a prefix is the right one exactly
when it is compatible with the last token of what stands before it, that is,
when merging the two side by side leaves both as they are. One pass over the
vocabulary matches therefore fills the table, and reading it backwards gives
the tokens.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick

INFINITE = float("inf")
Edge = list[tuple[str, float]]


class PrefixTable:
    """Prefix tables for one vocabulary.

    ``rank(left, right)`` is the priority of merging two neighbouring tokens,
    smallest first, or None if they never merge. Characters outside the
    vocabulary stay single and merge with nothing.
    """

    def __init__(self, pieces: list[str], rank: Callable[[str, str], float | None], remembered: int = 1_000_000):
        self.rank, self.remembered = rank, remembered
        self.pairs: dict[tuple[str, str], bool] = {}
        self.tokens_grown: dict[str, tuple[list[str], Edge, Edge, bool]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in pieces:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()

    def merged(self, text: str) -> tuple[list[str], Edge, Edge, bool]:
        """A short text merged leftmost best pair first, and how its two ends grew.

        Each end is a list of (token, rank of the merge that takes it in). The
        flag says whether merges came in the order of their ranks.
        """
        parts, left, right, ordered, latest = list(text), [], [], True, -INFINITE
        ranks = [self.rank(a, b) for a, b in zip(parts, parts[1:])]
        while (best := min((r for r in ranks if r is not None), default=None)) is not None:
            i = ranks.index(best)
            ordered, latest = ordered and best > latest or best == latest and parts[i] != parts[i + 1], best
            if i == 0:
                left.append((parts[0], best))
            if i == len(parts) - 2:
                right.append((parts[-1], best))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.rank(parts[i - 1], parts[i])
            if i < len(ranks):
                ranks[i] = self.rank(parts[i], parts[i + 1])
        return parts, [*left, (parts[0], INFINITE)], [*right, (parts[-1], INFINITE)], ordered

    def grown(self, token: str) -> tuple[list[str], Edge, Edge, bool]:
        known = self.tokens_grown.get(token)
        if known is None:
            known = self.tokens_grown[token] = self.merged(token)
        return known

    def compatible(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left``, which is empty at the start.

        The two are incompatible if a merge across their seam comes before the
        merges that take in the tokens on its two sides.
        """
        parts, ahead, _, ordered = self.grown(right)
        if len(parts) > 1 or not left:
            return len(parts) == 1
        parts, _, behind, also = self.grown(left)
        if len(parts) > 1:
            return False
        if not (ordered and also):
            return self.merged(left + right)[0] == [left, right]
        i = j = 0
        while True:
            (a, until_a), (b, until_b) = behind[i], ahead[j]
            across = self.rank(a, b)
            if across is not None and across < until_a and across <= until_b:
                return False
            if until_a == until_b == INFINITE:
                return True
            if until_a <= until_b:
                i += 1
            else:
                j += 1

    def last_tokens(self, text: str) -> list[str]:
        """The last token of every prefix; empty for the empty one and after unknown characters."""
        last, pairs = [""] * (len(text) + 1), self.pairs
        for end, (piece, size) in self.automaton.iter(text):
            end += 1
            if last[end]:
                continue
            pair = last[end - size], piece
            fits = pairs.get(pair)
            if fits is None:
                if len(pairs) >= self.remembered:
                    pairs.clear()
                fits = pairs[pair] = self.compatible(*pair)
            if fits:
                last[end] = piece
        return last

    def tokens(self, text: str) -> list[str]:
        last, out, at = self.last_tokens(text), [], len(text)
        while at:
            out.append(last[at] or text[at - 1])
            at -= len(out[-1])
        return out[::-1]

    def counts(self, text: str) -> list[int]:
        """How many tokens each prefix of ``text`` has, from the empty one on."""
        last = self.last_tokens(text)
        out = [0]
        for at in range(1, len(text) + 1):
            out.append(out[at - (len(last[at]) or 1)] + 1)
        return out
