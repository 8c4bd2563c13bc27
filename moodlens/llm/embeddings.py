"""Near-duplicate vectors: binary codes by iterative quantisation, Hamming tables, and an exact check."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.columns import Own
from moodlens.llm.tiles import dealt, tiled
from moodlens.operators.graph import components
from moodlens.operators.util import materialize

TILE = 2048
ROWS = 512
#: Share of pairs at the lowest cosine that may miss each other.
MISSED = 0.001
#: Share of bits in which pairs at cosine 0.93 differ in a large sample without a shared direction; a small sample may show less.
APART = 0.12
#: Code bits and pairs from which the share of differing bits is measured.
TRIED_BITS, TRIED_PAIRS = 256, 2000


def tables_for(n: int, apart: np.ndarray) -> tuple[int, int]:
    """Number of Hamming tables for n vectors, and the bits of a table's key.

    Keys of 8 bits at least grow with the logarithm of n, so that a key has about TILE vectors at most and the work doesn't
    grow with the square of n. Longer keys agree less often, which more tables make up for: as many as it takes for all
    but MISSED of the pairs whose shares of differing bits are given.
    """
    bits = max(8, math.ceil(math.log2(max(n, 1) / TILE)))
    apart_in_key = 1 - (1 - np.clip(apart, APART, 0.5)) ** bits
    low, high = 0, 1
    while (apart_in_key**high).mean() > MISSED:
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if (apart_in_key**middle).mean() > MISSED else (low, middle)
    return high, bits


def differing(sample: np.ndarray, least: float, seed: int = 0) -> np.ndarray:
    """Shares of code bits in which made-up pairs at cosine `least` differ.

    Each pair is a vector of the sample and the same vector turned towards a random direction, or towards the difference of
    two others. Where vectors share a direction, codes tell apart what is left without it, and so more bits differ.
    """
    rng = np.random.default_rng(seed)
    mean, turned = rotations(sample, TRIED_BITS, seed)
    one, other, third = (sample[rng.integers(len(sample), size=TRIED_PAIRS)] for _ in range(3))
    aside = rng.standard_normal(one.shape)
    aside[::2] = (other - third)[::2] + 1e-9 * aside[::2]
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    near = least * one + math.sqrt(max(0.0, 1 - least**2)) * aside
    return (((one - mean) @ turned >= 0) != ((near - mean) @ turned >= 0)).mean(axis=1)


def rotations(sample: np.ndarray, bits: int, seed: int = 0, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection that turn vectors into `bits` balanced bits, the signs of the projected vector.

    Iterative quantisation: principal components, then a rotation that moves the vectors as close to the corners of
    a cube as it can, by turns of taking signs and of fitting the rotation to them. One rotation gives at most one
    bit for each dimension; further ones start from other random rotations.
    """
    rng, mean = np.random.default_rng(seed), sample.mean(axis=0)
    _, _, axes = np.linalg.svd(sample - mean, full_matrices=False)
    flat = (sample - mean) @ axes.T
    found: list[np.ndarray] = []
    while sum(x.shape[1] for x in found) < bits:
        turn, _ = np.linalg.qr(rng.standard_normal((len(axes), len(axes))))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turn >= 0, 1.0, -1.0))
            turn = left @ right
        found.append(axes.T @ turn)
    return mean, np.hstack(found)[:, :bits]


def unit(vectors: list, width: int) -> np.ndarray:
    """Vectors of length 1, in double precision, with zeros up to a common width."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def compared(table: pa.Table, least: float, width: int) -> pa.Table:
    """Links in one tile: to each vector the number of links it adds, and pairs that connect what is linked.

    A pair may share keys in several tables and tiles; it counts in the first table, and in its home tile. A code holds
    the keys of all tables, `width` bytes each.
    """
    out: dict[str, list] = {"a": [], "b": [], "links": []}
    n = table.num_rows
    if n > 1:
        keys, copies = table.column("own").to_pylist(), table.column("copies").to_numpy()
        pieces = np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint8).reshape(n, -1, width)
        codes = np.pad(pieces, ((0, 0), (0, 0), (0, 8 - width))).view(np.uint64)[:, :, 0]  # one number for each key
        part, home, at = (table.column(c).to_numpy() for c in ("part", "home", "at"))
        vectors = table.column("vector").to_pylist()
        vectors = unit(vectors, len(vectors[0]))
        links, label = np.zeros(n, np.int64), np.arange(n)
        for start in range(0, n, ROWS):
            near = vectors[start : start + ROWS] @ vectors.T >= least
            near &= np.arange(n) > np.arange(start, start + len(near))[:, None]
            i, j = np.nonzero(near)
            i += start
            new = (part[i] != part[j]) | home[i]
            for t in range(at[0]):
                new &= codes[i, t] != codes[j, t]
            i, j = i[new], j[new]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            for a, b in ((a, j[i == a]) for a in np.unique(i)):
                groups, first = np.unique(label[b], return_index=True)
                other = groups != label[a]
                out["a"] += [keys[a]] * int(other.sum())
                out["b"] += [keys[k] for k in b[first[other]]]
                label[np.isin(label, groups[other])] = label[a]
        out["links"] = [0] * len(out["a"]) + links[links > 0].tolist()
        out["a"] += [keys[k] for k in np.flatnonzero(links)]
        out["b"] += [None] * int((links > 0).sum())
    return pa.table({"a": pa.array(out["a"], pa.string()), "b": pa.array(out["b"], pa.string()), "links": pa.array(out["links"], pa.int64())})


def linked_vectors(rows: DataFrame, vector: str = "embedding", id: str = "vec_id", within: str = "label",
                   least: float = 0.93, sample: int = 20_000) -> DataFrame:
    """Link vectors of the same `within` whose cosine is at least `least`.

    One row per row: id, n_links (other rows linked to it), component_id (smallest id reachable by links) and kept
    (whether that is its own). Vectors that are null, zero or hold a null, NaN or infinity link with nothing, nor
    does a null `within`; vectors of different lengths aren't compared. Repeated rows are vectors of their own.

    Equal vectors become one first. Each gets a binary code by iterative quantisation, fitted on at most `sample`
    vectors, and enters Hamming tables by a piece of the code each: pieces of 8 bits up to half a million vectors, longer
    ones beyond. Vectors that meet in a table are compared by their true cosine. The sample also tells in how many bits
    vectors at the lowest cosine differ, about 12% where they share no direction and more where they do; there are as many
    tables as it takes for 99.9% of such pairs to meet: 16 to 20 in the first case, about 70 at a mean cosine of 0.8. Closer pairs meet more surely. Counts and a
    spanning forest of links leave a task, not all pairs.
    """
    own = Own(rows)
    values = own[vector].cast("array<double>")
    fine = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    text = F.concat_ws(",", values.cast("array<string>"))
    key = F.when(fine & own[within].isNotNull(), F.md5(F.concat_ws(";", own[within].cast("string"), text)))
    keyed = own.df.select(own[id].alias("id"), own[within].alias("group"), own[vector].alias("vector"), key.alias("key"))
    classes = materialize(keyed.where("key is not null").groupBy("key").agg(
        F.first("vector").alias("vector"), F.first("group").alias("group"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("low")
    ))
    fit = [r[0] for r in classes.orderBy("key").limit(sample).select("vector").collect()]
    if len(fit) > 1:
        width = classes.agg(F.max(F.size("vector"))).first()[0]
        known = unit(fit, width)
        tables, bits = tables_for(classes.count(), differing(known, least))
        size = -(-bits // 8)
        mean, turned = rotations(known, tables * bits)

        def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    signs = (unit(batch.column("vector").to_pylist(), width) - mean) @ turned >= 0
                    codes = [x.tobytes() for x in np.packbits(signs.reshape(len(batch), tables, bits), axis=2)]
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary())], [*batch.schema.names, "code"])

        kind, numbers = (classes.schema[c].dataType.simpleString() for c in ("group", "vector"))
        codes = classes.select("key", "group", "copies", "vector").mapInArrow(
            coded, f"own string, group {kind}, copies long, vector {numbers}, code binary"
        )
        places = F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("at")
        met = codes.select("*", F.size("vector").alias("width"), places).withColumn("piece", F.substring("code", F.col("at") * size + 1, F.lit(size)))
        groups = ["group", "width", "at", "piece"]
        found = materialize(tiled(met, groups, "own", TILE).groupBy(*groups, "tile").applyInArrow(
            lambda tile: compared(tile, least, size), "a string, b string, links long"
        ))
    else:
        found = rows.sparkSession.createDataFrame([], "a string, b string, links long")
    linked = components(found.where("b is not null"))
    counts = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    named = materialize(
        classes.join(linked, F.col("key") == F.col("node"), "left").join(counts, F.col("key") == F.col("a"), "left")
        .select("key", "low", F.coalesce("component", "key").alias("component"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    named = named.join(lowest, "component").select(F.col("key").alias("of"), "links", "component_id")
    whole = F.when(F.col("of").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return keyed.join(named, F.col("key") == F.col("of"), "left").select(
        F.col("id").alias(id), F.coalesce("links", F.lit(0)).alias("n_links"), whole.alias("component_id"),
        F.col("id").eqNullSafe(whole).alias("kept"),
    )
