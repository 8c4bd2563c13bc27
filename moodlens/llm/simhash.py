"""Near-duplicate texts by SimHash fingerprints, compared as bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from moodlens.llm.columns import Own
from moodlens.llm.tiles import dealt, tiled
from moodlens.operators.graph import components
from moodlens.operators.util import materialize

SEED = 42
TILE = 4096
CHUNK = 1 << 16


def fingerprint(data: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text: bit b is 1 if it is set in over half of the shingles' hashes; 0 without words."""
    words = data.lower().split()  # of bytes: lowers A-Z only and splits at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[min(shingle, len(words)) - 1 :]
    starts, n, ones = starts[: len(ends)], len(ends), np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view("<i8")[0])


def fingerprinted(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = pa.array([fingerprint(x.as_py() or b"", shingle) for x in batch.column(0)], pa.int64())
        yield pa.RecordBatch.from_arrays([prints, *batch.columns[1:]], ["fingerprint", *batch.schema.names[1:]])


def planes(prints: np.ndarray) -> np.ndarray:
    """64 rows of bits: row b holds bit b of every fingerprint, eight fingerprints to a byte."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1)


def within(own: np.ndarray, other: np.ndarray, radius: int) -> np.ndarray:
    """Bits of the pairs (own, other) that differ in at most `radius` planes.

    The distances of all pairs are counted at once, in bitwise counters that carry-save adders fill two planes at a
    time. They start so that they overflow beyond the radius. Bytes whose eight pairs have all overflowed drop out.
    """
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    at = np.arange(own.shape[1])
    over = np.zeros(len(at), np.uint8)
    counts = [np.full(len(at), 255 * (start >> k & 1), np.uint8) for k in range(width)]
    for b in range(0, 64, 2):
        x, y = own[b, at] ^ other[b, at], own[b + 1, at] ^ other[b + 1, at]
        if width:
            half = counts[0] ^ x
            carry = counts[0] & x | half & y
            counts[0] = half ^ y
        else:
            carry = x | y
        for k in range(1, width):
            counts[k], carry = counts[k] ^ carry, counts[k] & carry
        over |= carry
        if b % 8 == 6:
            alive = over != 255
            if not alive.any():
                return np.zeros(own.shape[1], np.uint8)
            if alive.mean() < 0.7:
                at, over, counts = at[alive], over[alive], [c[alive] for c in counts]
    out = np.zeros(own.shape[1], np.uint8)
    out[at] = ~over
    return out


def shifted(rows: np.ndarray, by: int) -> np.ndarray:
    """The planes of the fingerprints `by` places further on."""
    whole, part = divmod(by, 8)
    moved = np.zeros_like(rows)
    moved[:, : rows.shape[1] - whole] = rows[:, whole:] << part
    if part:
        moved[:, : rows.shape[1] - whole - 1] |= rows[:, whole + 1 :] >> (8 - part)
    return moved


def links(prints: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Pairs of positions that connect all fingerprints of a group within the radius: a forest, not every pair.

    prints and groups are sorted by group. Each pass compares every fingerprint with the one `by` places on.
    """
    root = np.arange(len(prints))
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.repeat(np.diff(np.r_[first, len(groups)]), np.diff(np.r_[first, len(groups)]))
    rows, bits, by = np.arange(len(prints)), None, 1
    while True:
        alive = sizes[rows] > by
        if bits is None or alive.mean() < 0.5:
            rows = rows[alive]
            if not len(rows):
                return
            bits = planes(prints[rows])
        near = np.unpackbits(within(bits, shifted(bits, by), radius))[: len(rows) - by].astype(bool)
        near &= groups[rows[:-by]] == groups[rows[by:]]
        a, b = rows[:-by][near], rows[by:][near]
        apart = root[a] != root[b]
        for i, j in zip(a[apart].tolist(), b[apart].tolist()):
            while root[i] != i:
                i = root[i]
            while root[j] != j:
                j = root[j]
            if i != j:
                root[max(i, j)] = min(i, j)
                yield int(i), int(j)
        while (root != root[root]).any():
            root = root[root]
        by += 1


def linked(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links inside the groups of a partition sorted by group. Only whole groups are compared, some thousand at a time."""
    held: list[pa.RecordBatch] = []

    def found(table: pa.Table) -> pa.RecordBatch:
        prints = table.column("fingerprint").to_numpy()
        keys = np.stack([table.column(k).to_numpy() for k in ("mask", "key", "tile")])
        groups = np.cumsum(np.r_[0, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
        pairs = np.array(list(links(prints, groups, radius)), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(prints[pairs[:, 0]]), pa.array(prints[pairs[:, 1]])], ["a", "b"])

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < CHUNK:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = np.stack([table.column(k).to_numpy() for k in ("mask", "key", "tile")])
        edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
        if len(edges):
            yield found(table.slice(0, edges[-1] + 1))
            held = table.slice(edges[-1] + 1).to_batches()
    if held and sum(map(len, held)):
        yield found(pa.Table.from_batches(held).combine_chunks())


def keys(radius: int) -> list[int]:
    """Bit masks of which any two fingerprints within the radius agree on at least one.

    The 64 bits are cut into radius + 2 pieces. At most `radius` of them can differ, so two always agree.
    """
    cuts = np.linspace(0, 64, radius + 3).astype(int)
    pieces = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts, cuts[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [signed(a | b) for a, b in combinations(pieces, 2)]


def near_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id", shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most `radius` differing bits.

    One row per row of docs: its id, tie (hash of id and text), fingerprint (64 bits as a long), cluster (smallest
    fingerprint of the group) and component_id (smallest id of the group, null if it has none). Null texts and texts
    without words have fingerprint 0 and link like any other.

    Equal fingerprints become one first, so exact copies cost nothing. Distinct ones meet where they agree on one of
    the masks; groups are compared in tiles of bounded size, and only a spanning forest of links leaves a task.
    """
    own = Own(docs)
    table = own.df.select(own[text].cast("binary").alias("data"), own[id].alias("id"), F.xxhash64(own[id], own[text]).alias("tie"))
    schema = T.StructType([T.StructField("fingerprint", T.LongType()), *table.schema.fields[1:]])
    prints = materialize(table.mapInArrow(partial(fingerprinted, shingle=shingle), schema))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("low")))
    masked = F.explode(F.array(*[F.lit(m).cast("long") for m in keys(radius)])).alias("mask")
    met = classes.select("fingerprint", masked).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    met = dealt(tiled(met, ["mask", "key"], "fingerprint", TILE), ["mask", "key", "tile"])
    found = components(met.mapInArrow(partial(linked, radius=radius), "a long, b long"))
    cluster = F.coalesce("component", "fingerprint").alias("cluster")
    classes = materialize(classes.join(found, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", cluster, "low"))
    lowest = classes.groupBy("cluster").agg(F.min("low").alias("component_id"))
    named = classes.join(lowest, "cluster").select("fingerprint", "cluster", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id), "tie", "fingerprint", "cluster", "component_id")


def one_of_each(docs: DataFrame, text: str = "text", id: str = "doc_id", shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of docs, one of each group of near-duplicates: that with the smallest id (a null id comes last)."""
    found = near_duplicates(docs, text, id, shingle, radius)
    order = F.struct(F.col(id).isNull(), id, "tie")
    kept = found.groupBy("cluster").agg(F.min(order).alias("best")).select(F.col("best.tie").alias("kept"))
    own = Own(docs)
    rows = own.df.withColumn("tie", F.xxhash64(own[id], own[text]))
    return rows.join(kept, F.col("tie") == F.col("kept"), "left_semi").dropDuplicates(["tie"]).select(*own.back())
