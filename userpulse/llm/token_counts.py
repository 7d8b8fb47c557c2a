"""Token counts under a merge vocabulary, without producing the tokens.

A word starts as a linked list of characters. A heap yields the best-ranked adjacent pair
again and again; each merge takes one symbol away, so the count is the number of initial
symbols less the merges. No piece of the vocabulary reaches into the next word, so words
are counted one by one and each distinct word is merged once per worker.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_MARK = "▁"
# A word with the marks of the spaces before it.
WORD = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")
# Words up to this length are remembered, so many of them per worker.
REMEMBERED_CHARS, REMEMBERED_WORDS = 64, 500_000


def merge_count(word: str, rank: dict[str, float]) -> int:
    """How many tokens ``word`` has when the best-ranked neighbours are merged until none can be.

    A character that the vocabulary lacks counts as its UTF-8 bytes. Equal ranks merge
    from left to right.
    """
    symbols: list[str] = list(word)
    end = left_over = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(rank[pair], i, pair) for i, pair in enumerate(map(add, word, word[1:])) if pair in rank]
    heapify(heap)
    while heap:
        _, left, pair = heappop(heap)
        right = after[left]
        # Entries about symbols that have merged since are stale.
        if not symbols[left] or right >= end or symbols[left] + symbols[right] != pair:
            continue
        left_over -= 1
        symbols[left], symbols[right] = pair, ""
        after[left] = follows = after[right]
        if follows < end:
            before[follows] = left
            longer = pair + symbols[follows]
            if longer in rank:
                heappush(heap, (rank[longer], left, longer))
        precedes = before[left]
        if precedes >= 0:
            longer = symbols[precedes] + pair
            if longer in rank:
                heappush(heap, (rank[longer], precedes, longer))
    if all(map(rank.__contains__, word)):
        return left_over
    return left_over + sum(len(s.encode()) - 1 for s in symbols if s and s not in rank)


class Counter:
    """Counts the tokens of texts under one vocabulary file."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        plain = [i for i in ids if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        # Scores fall with the rank; the heap pops the smallest first.
        self.rank = {self.model.id_to_piece(i): -self.model.get_score(i) for i in plain}
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.rank):
            raise ValueError(f"{path} has pieces that reach across words; their words can't be counted one by one")
        self.remembered: dict[str, int] = {}

    def count(self, text: str) -> int:
        total, known = 0, self.remembered
        for word in WORD.findall(self.model.normalize(text)):
            tokens = known.get(word)
            if tokens is None:
                tokens = merge_count(word, self.rank)
                if len(word) <= REMEMBERED_CHARS:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[word] = tokens
            total += tokens
        return total


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    return Counter(path)


def token_count(text: Column | str, model_path: str) -> Column:
    """The number of tokens of a text column, without begin or end tokens (null or empty: 0).

    ``model_path`` is a sentencepiece model file of the merging kind that every node can read.
    """

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([counter(model_path).count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)
