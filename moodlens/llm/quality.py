"""Quality rules on whole texts: length, and how much of a text repeats itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.llm.columns import Own

#: Largest share of a text's word characters that may lie in repeated n-grams, by n, and in repeated lines.
NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_SHARE = 0.20
MIN_WORDS = 20
BASE_NGRAM, BASE_SHARE = 8, 0.30

SPACE = b"\t\n\x0b\x0c\r "
NOT_COUNTED = SPACE + bytes(range(0x80, 0xC0))  # white space, and the later bytes of a character
SYMBOLS = b"#*$%&|<>"
FACTOR = np.uint64(0x9E3779B97F4A7C15)

MEASURES = T.StructType(
    [T.StructField(n, T.LongType()) for n in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars")]
    + [T.StructField("dup_ngram_chars", T.ArrayType(T.LongType()))]
)


def characters(data: bytes) -> int:
    """Characters of UTF-8 bytes that are not white space."""
    return len(data.translate(None, NOT_COUNTED))


def covered(hashes: np.ndarray, starts: np.ndarray, n: int, n_words: int, first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in n-grams found twice or more, and the starts of those n-grams.

    hashes: of the n-grams at starts. first: whether an n-gram's first occurrence counts as well.
    """
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    later, any_of = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[1:] = same
    any_of[1:] = same
    any_of[:-1] |= same
    edge = np.zeros(n_words + 1, np.int64)
    found = starts[order[any_of if first else later]]
    np.add.at(edge, found, 1)
    np.add.at(edge, found + n, -1)
    return np.cumsum(edge[:-1]) > 0, np.sort(starts[order[any_of]])


def measure(data: bytes) -> dict:
    """The measures of one UTF-8 text."""
    words = data.split()
    n = len(words)
    out = {"n_words": n, "word_chars": characters(data), "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
           "n_dup_lines": 0, "n_repeat_words": 0, "dup_line_chars": 0, "dup_ngram_chars": [0] * len(NGRAM_SHARE)}
    lines = [x for x in data.split(b"\n") if x.strip(SPACE)]
    if len(set(lines)) < len(lines):
        seen: set[bytes] = set()
        again = [x for x in lines if x in seen or seen.add(x)]
        out["n_dup_lines"], out["dup_line_chars"] = len(again), sum(map(characters, again))
    shortest = min(NGRAM_SHARE)
    if n <= shortest:
        return out
    word = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    starts, rolled, chars = np.arange(n), word, None
    for k in range(2, max(*NGRAM_SHARE, BASE_NGRAM) + 1):
        # Hash of k words from the hash of k - 1: multiply, then add the next word.
        starts = starts[: np.searchsorted(starts, n - k, side="right")]
        rolled = rolled[: len(starts)] * FACTOR + word[starts + k - 1]
        if k < shortest:
            continue
        if len(starts) < 2:
            break
        inside, again = covered(rolled, starts, k, n, first=False)
        if not len(again):
            break  # longer n-grams repeat only where shorter ones do
        if chars is None:
            chars = np.fromiter(map(characters, words), np.int64, n)
        if k in NGRAM_SHARE:
            out["dup_ngram_chars"][k - shortest] = int(chars[inside].sum())
        if k == BASE_NGRAM:
            out["n_repeat_words"] = int(covered(rolled, starts, k, n, first=True)[0].sum())
        keep = np.isin(starts, again, assume_unique=True)
        starts, rolled = starts[keep], rolled[keep]
    return out


def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the measures of the first column, a text as bytes, in its place."""
    for batch in batches:
        rows = [measure(x.as_py() or b"") for x in batch.column(0)]
        kind = pa.struct([(k, pa.list_(pa.int64()) if k == "dup_ngram_chars" else pa.int64()) for k in measure(b"")])
        yield pa.RecordBatch.from_arrays([pa.array(rows, kind), *batch.columns[1:]], ["quality", *batch.schema.names[1:]])


def quality(docs: DataFrame, text: str = "text", keep: tuple | None = None) -> DataFrame:
    """Judge each document by its whole text; one row per document, repeated rows included.

    Returns the columns in keep (all by default) and a struct `quality`: the counts, base_failed (too few words, or
    over 30% of the words in 8-word windows that occur twice or more) and kept. A document is kept unless base_failed,
    or unless repetition coverage is too high: characters in later occurrences of repeated n-grams of 5 to 10 words
    (rolling hashes), or in lines equal to an earlier one, above the shares set above. Symbols are counted but not
    judged: clean tables and code have as many as junk. Null counts as an empty text, which fails for its length. An
    existing column `quality` is replaced.
    """
    own = Own(docs)
    names = [c for c in keep or docs.columns if c != "quality"]
    table = own.df.select(own[text].cast("binary").alias("data"), *[own.at(c) for c in names])
    found = table.mapInArrow(measured, T.StructType([T.StructField("quality", MEASURES), *table.schema.fields[1:]]))
    q = F.col("quality")
    base = (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > int(100 * BASE_SHARE) * q.n_words)
    unfit = q.dup_line_chars > LINE_SHARE * q.word_chars
    for i, share in enumerate(NGRAM_SHARE.values()):
        unfit = unfit | (q.dup_ngram_chars[i] > share * q.word_chars)
    judged = found.withColumn("quality", q.withField("base_failed", base).withField("kept", ~base & ~unfit))
    return judged.select(*[own[c].alias(c) for c in names], "quality")
