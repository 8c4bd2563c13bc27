"""Token counts by greedy longest match, in one pass over each word."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from moodlens.llm.columns import Own

HELD_WORDS = 1 << 20


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a rank file: a line each, in base 64, then its rank."""
    with open(path, "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


class Matcher:
    """Counts the pieces that greedy longest match cuts a word into, without cutting.

    The pieces form a trie. Where a word leaves it, the failure link of the state reached leads to the state of what
    remains after the longest pieces have been taken off the front, and `taken` says how many those are. So each
    byte is looked at once, however often a long match has to be given up.
    """

    def __init__(self, pieces: list[bytes]):
        self.next: list[dict[int, int]] = [{}]
        ends = set()
        for piece in pieces:
            at = 0
            for byte in piece:
                if byte not in self.next[at]:
                    self.next[at][byte] = len(self.next)
                    self.next.append({})
                at = self.next[at][byte]
            ends.add(at)
        self.fail = [-1] * len(self.next)
        self.taken = [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, at in self.next[parent].items():
                    below.append(at)
                    if at in ends:
                        self.fail[at], self.taken[at] = 0, 1
                    else:
                        self.fail[at], self.taken[at] = self.follow(self.fail[parent], byte, self.taken[parent])
            level = below

    def follow(self, at: int, byte: int, count: int) -> tuple[int, int]:
        """The state after one more byte and the pieces taken so far; state -1 if no piece fits."""
        while at >= 0 and byte not in self.next[at]:
            count += self.taken[at]
            at = self.fail[at]
        return (self.next[at][byte], count) if at >= 0 else (-1, count)

    def count(self, word: bytes) -> int:
        """Pieces of a word; 1, for an unknown word, if some part of it fits no piece."""
        at = count = 0
        for byte in word:
            at, count = self.follow(at, byte, count)
            if at < 0:
                return 1
        while at > 0:
            count += self.taken[at]
            at = self.fail[at]
        return count if at == 0 else 1


class Counts(dict):
    """Pieces of each word met so far; the text before a word counts as one space."""

    def __init__(self, matcher: Matcher):
        self.matcher = matcher

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD_WORDS:
            self.clear()
        self[word] = found = self.matcher.count(b" " + word)
        return found


def count_tokens(docs: DataFrame, pieces: list[bytes], text: str = "text", keep: tuple | None = None) -> DataFrame:
    """Adds n_words and n_tokens of the whole text to each row; an existing column of these names is replaced.

    A word is matched together with a space before it, so pieces that begin with a space are those that begin a
    word. Null counts as an empty text, with no words. keep names the columns to return, all by default.
    """
    own = Own(docs)
    names = [c for c in keep or docs.columns if c not in ("n_words", "n_tokens")]
    table = own.df.select(own[text].cast("binary").alias("data"), *[own.at(c) for c in names])
    matcher = Matcher(pieces)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts(matcher)
        for batch in batches:
            words = [(x.as_py() or b"").split() for x in batch.column(0)]
            tokens = [sum(map(counts.__getitem__, w)) for w in words]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(map(len, words), pa.int64()), pa.array(tokens, pa.int64())],
                [*batch.schema.names[1:], "n_words", "n_tokens"],
            )

    long = [T.StructField(n, T.LongType()) for n in ("n_words", "n_tokens")]
    found = table.mapInArrow(counted, T.StructType([*table.schema.fields[1:], *long]))
    return found.select(*[own[c].alias(c) for c in names], "n_words", "n_tokens")
