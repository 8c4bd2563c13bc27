"""Aligning the tokens of two tokenizers over the same texts, and how usual each link between their ids is."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.llm.coders import byte_coder, flat, piece_coder
from moodlens.llm.columns import Own
from moodlens.operators.util import materialize

#: Bytes of text aligned at a time, and bytes whose id pairs share one list.
STEP_BYTES, BLOCK_BYTES = 1 << 19, 4 << 20
#: Entries that a matrix product holds at a time, before equal ones are added up.
PRODUCT = 1 << 21
#: Of zstandard: blocks are written twice, so a smaller block is worth the time.
LEVEL = 6


class Csr(NamedTuple):
    """A sparse matrix by rows: the entries of row i are cols and vals from starts[i] to starts[i + 1]."""

    starts: np.ndarray
    cols: np.ndarray
    vals: np.ndarray


def csr(rows: np.ndarray, cols: np.ndarray, vals: np.ndarray, n_rows: int) -> Csr:
    """From entries in the order of their rows."""
    return Csr(np.searchsorted(rows, np.arange(n_rows + 1)), cols, vals)


def merged(keys: np.ndarray, vals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal keys added up, in ascending order."""
    if np.any(keys[1:] < keys[:-1]):
        order = np.argsort(keys, kind="stable")
        keys, vals = keys[order], vals[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(vals, first) if len(first) else vals


def product(a: Csr, b: Csr, n_cols: int, most: int = PRODUCT) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The matrix product a * b by Gustavson's rule, as (rows, cols, vals), some rows at a time.

    Row i of the result is the sum of the rows of b that row i of a names, each times a's value there.
    """
    size = b.starts[a.cols + 1] - b.starts[a.cols]
    before = np.concatenate([[0], np.cumsum(size)])
    by_row, start = before[a.starts], 0
    while start < len(a.starts) - 1:
        stop = max(np.searchsorted(by_row, by_row[start] + most, side="right") - 1, start + 1)
        own = slice(a.starts[start], a.starts[stop])
        each, begins = size[own], b.starts[a.cols[own]]
        taken = np.arange(each.sum()) + np.repeat(begins - (np.cumsum(each) - each), each)
        row = np.repeat(np.arange(start, stop), np.diff(by_row[start : stop + 1]))
        keys, vals = merged(row * n_cols + b.cols[taken], np.repeat(a.vals[own], each) * b.vals[taken])
        yield keys // n_cols, keys % n_cols, vals
        start = stop


def groups(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The group of each token of a and of b, and how many tokens of b each token of a overlaps.

    Sizes are the tokens' bytes; both sides cover the same bytes. The incidence of tokens and bytes times that of the
    other side gives the pairs that overlap. In their order, a group ends where both tokens change at once.
    """
    n = int(a_sizes.sum())
    ones = np.ones(n, np.int64)
    a = Csr(np.concatenate([[0], np.cumsum(a_sizes)]), np.arange(n), ones)
    b = Csr(np.arange(n + 1), np.repeat(np.arange(len(b_sizes)), b_sizes), ones)
    parts = list(product(a, b, len(b_sizes)))
    i, j = (np.concatenate([ones[:0], *[p[k] for p in parts]]) for k in (0, 1))
    group = np.cumsum(np.concatenate([[0], (np.diff(i) > 0) & (np.diff(j) > 0)])) if len(i) else i
    of_a, of_b = np.zeros(len(a_sizes), np.int64), np.zeros(len(b_sizes), np.int64)
    of_a[i], of_b[j] = group, group
    return of_a, of_b, np.bincount(i, minlength=len(a_sizes))


def linked(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, n_ids: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Links between ids: (group, id of a, id of b, number of token pairs), for tokens that share a group.

    Equal ids of a group are one row or column of the group incidences, so a group of many equal tokens stays small.
    """
    n_groups = int(of_a[-1]) + 1 if len(of_a) else 0
    rows, row_n = merged(of_a * n_ids + a, np.ones(len(a), np.int64))
    cols, col_n = merged(of_b * n_ids + b, np.ones(len(b), np.int64))
    left = Csr(np.arange(len(rows) + 1), rows // n_ids, row_n)
    right = csr(cols // n_ids, cols % n_ids, col_n, n_groups)
    for row, col, n in product(left, right, n_ids):
        yield rows[row] // n_ids, rows[row] % n_ids, col, n


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed, in the smallest type that holds them all; zeros and ones take a bit each."""
    if numbers.max(initial=0) < 2:
        return b"?" + len(numbers).to_bytes(8) + zstandard.compress(np.packbits(numbers).tobytes(), LEVEL)
    kind = np.min_scalar_type(int(numbers.max()))
    return kind.char.encode() + zstandard.compress(numbers.astype(kind).tobytes(), LEVEL)


def unpack(data: bytes) -> np.ndarray:
    if data[:1] == b"?":
        bits = np.frombuffer(zstandard.decompress(data[9:]), np.uint8)
        return np.unpackbits(bits, count=int.from_bytes(data[1:9])).astype(np.int64)
    return np.frombuffer(zstandard.decompress(data[1:]), data[:1].decode()).astype(np.int64)


#: What a block keeps of its documents, as packed numbers: sizes of each document; its tokens, and where their groups
#: begin; the different id pairs of each document as places in the block's list, and how many links each stands for.
KEPT = ("n_a", "n_b", "n_groups", "n_overlaps", "a", "b", "of_a", "of_b", "n_pairs", "place", "links")


def ids_of(byte_file: str, piece_file: bytes) -> int:
    """A number above all ids of both tokenizers; a pair of ids is one number to this base."""
    return max(len(byte_coder(byte_file).pieces), len(piece_coder(piece_file).pieces))


def aligned(batches: Iterator[pa.RecordBatch], byte_file: str, piece_file: bytes, schema: pa.Schema,
            block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Align the texts of the second column, block by block; the first column names the document."""
    one, two = byte_coder(byte_file), piece_coder(piece_file)
    n_ids = ids_of(byte_file, piece_file)
    size_a, size_b = (np.array([len(p) for p in c.pieces], np.int64) for c in (one, two))
    part, done = TaskContext.get().partitionId(), 0
    ids, steps, held, waiting, step_bytes = [], [], 0, [], 0

    def step(texts: list[str]) -> dict:
        """Align some documents, laid one after the other."""
        a, b = [one.ids(" " + t) if t else [] for t in texts], two.ids(texts)
        for i, t in enumerate(texts):  # byte-level tokens always give their text back
            if not t or b"".join(map(two.pieces.__getitem__, b[i])) != (" " + t).encode():
                a[i], b[i] = [], []
        n_a, n_b = (np.array(list(map(len, x)), np.int64) for x in (a, b))
        a, b = flat(a), flat(b)
        of_a, of_b, overlaps = groups(size_a[a], size_b[b])
        doc_of = np.repeat(np.arange(len(texts)), n_a)  # of each token of a
        firsts = np.flatnonzero(np.concatenate([[True], np.diff(of_a) > 0])) if len(a) else a
        n_groups = np.bincount(doc_of[firsts], minlength=len(texts))
        keys, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for group, x, y, links in linked(a, b, of_a, of_b, n_ids):
            k, v = merged((doc_of[firsts[group]] * n_ids + x) * n_ids + y, links)
            keys.append(k), n.append(v)
        keys, n = merged(np.concatenate(keys), np.concatenate(n))
        doc, pair = np.divmod(keys, n_ids * n_ids)
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "a": a, "b": b, "of_a": np.diff(of_a, prepend=-1),
                "of_b": np.diff(of_b, prepend=-1), "n_overlaps": np.bincount(doc_of, overlaps, len(texts)).astype(np.int64), "n_pairs": np.bincount(doc, minlength=len(texts)), "pair": pair, "links": n}

    def block() -> pa.RecordBatch:
        all = {k: np.concatenate([s[k] for s in steps]) for k in steps[0]}
        pairs, place, holders = np.unique(all.pop("pair"), return_inverse=True, return_counts=True)
        row = {k: pack(v) for k, v in (all | {"place": place}).items()}
        return pa.RecordBatch.from_pylist(
            [row | {"block": (part << 32) + done, "ids": ids, "pairs": pairs, "holders": holders}], schema)

    for batch in batches:
        for id, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py() or ""
            ids.append(id.as_py())
            waiting.append(text)
            step_bytes += len(text)
            if step_bytes >= min(STEP_BYTES, block_bytes):
                steps.append(step(waiting))
                held, waiting, step_bytes = held + step_bytes, [], 0
            if held >= block_bytes:
                yield block()
                ids, steps, held, done = [], [], 0, done + 1
    if waiting:
        steps.append(step(waiting))
    if ids:
        yield block()


@lru_cache(2)
def written(n_ids: int) -> np.ndarray:
    """Each id in decimals, followed by a comma, by a bar and by a semicolon."""
    return np.array([f"{i}{end}" for end in ",|;" for i in range(n_ids)], object)


def texts_of(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray) -> np.ndarray:
    """The tokens of both sides as text, group by group, in their order."""
    n_groups, n_ids = int(of_a[-1]) + 1 if len(a) else 0, int(max(a.max(initial=0), b.max(initial=0))) + 1
    n_ids = 1 << n_ids.bit_length()
    upto_a, upto_b = (np.cumsum(np.bincount(x, minlength=n_groups)) for x in (of_a, of_b))
    out = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    last_a[upto_a - 1], last_b[upto_b - 1] = True, True
    out[np.arange(len(a)) + np.concatenate([[0], upto_b])[of_a]] = a + last_a * n_ids
    out[np.arange(len(b)) + upto_a[of_b]] = b + last_b * 2 * n_ids
    return written(n_ids)[out]


def added(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of so many values."""
    total, ends = np.concatenate([[0], np.cumsum(values)]), np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def weighed(block: pa.Table, found: pa.Table, schema: pa.Schema) -> pa.Table:
    """The documents of a block, with how many documents of the corpus hold their links."""
    if not len(block):
        return schema.empty_table()
    row = block.to_pylist()[0]
    k = {name: unpack(row[name]) for name in KEPT}
    order = np.argsort(found.column("place").to_numpy())
    count, best = (found.column(c).to_numpy()[order].astype(np.int64)[k["place"]] for c in ("count", "best"))
    of_a, of_b = np.cumsum(k["of_a"]) - 1, np.cumsum(k["of_b"]) - 1
    pieces = texts_of(k["a"], k["b"], of_a, of_b).tolist()
    ends = np.cumsum(k["n_a"] + k["n_b"]).tolist()
    columns = {n: k[n] for n in ("n_a", "n_b", "n_groups", "n_overlaps")} | {
        "n_links": added(k["links"], k["n_pairs"]), "n_best": added(k["links"] * best, k["n_pairs"]),
        "count_sum": added(k["links"] * count, k["n_pairs"]),
        "groups": ["".join(pieces[x:y])[:-1] for x, y in zip([0, *ends], ends)],
    }
    return pa.Table.from_arrays([pa.array(row["ids"], schema.field(0).type), *map(pa.array, columns.values())], schema=schema)


def align(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text", id: str = "doc_id",
          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Align a byte-level tokenizer (a) with a sentence-piece one (b) on every whole text; one row per row of docs.

    Both encode the text after one space, without special tokens. Offsets at which tokens of both end cut the text
    into groups; all tokens of a and b in one group are linked. Returns the id and

    - n_a, n_b, n_groups: tokens of each side, and groups;
    - n_overlaps: pairs of tokens that share a byte; n_links: pairs that share a group;
    - count_sum: for each link, how many documents hold its pair of ids linked, summed up;
    - n_best: links whose pair is held by as many documents as any pair of its a id;
    - groups: the ids themselves, `a1,a2|b1;a3|b2,b3`.

    A text that is null or empty, or that one side doesn't give back byte by byte, has no tokens: zeros and an empty
    string. Repeated rows are documents of their own. An empty table gives an empty result.

    Tasks align texts in blocks of a few megabytes. A block lists each different pair once, with the number of its
    documents that hold it, so a usual pair is sent once a block, not once a link. The pairs are counted over all
    blocks, and the counts go back to the blocks by place.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    with open(byte_file, encoding="utf-8") as one, open(piece_file, "rb") as two:
        files = one.read(), two.read()
    own = Own(docs)
    table = own.df.select(own[id].alias("id"), own[text].cast("string").alias("text"))
    kind = table.schema["id"].dataType
    kept = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("ids", T.ArrayType(kind)), T.StructField("pairs", T.ArrayType(T.LongType())),
        T.StructField("holders", T.ArrayType(T.LongType())), *[T.StructField(n, T.BinaryType()) for n in KEPT]])
    blocks = materialize(table.mapInArrow(
        partial(aligned, byte_file=files[0], piece_file=files[1], schema=to_arrow_schema(kept), block_bytes=block_bytes), kept))
    listed = blocks.select("block", "holders", F.posexplode("pairs").alias("place", "pair")).select(
        "block", "place", "pair", F.get("holders", F.col("place")).alias("n"))
    counts = materialize(listed.groupBy("pair").agg(F.sum("n").alias("count")))
    a_id = F.floor(F.col("pair") / F.lit(ids_of(*files))).alias("a")
    most = counts.groupBy(a_id).agg(F.max("count").alias("most"))
    judged = counts.withColumn("a", a_id).join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    found = listed.select("block", "place", "pair").join(judged, "pair").select("block", "place", "count", F.col("best").cast("int").alias("best"))
    out = T.StructType([T.StructField(id, kind), *[T.StructField(n, T.LongType()) for n in (
        "n_a", "n_b", "n_groups", "n_overlaps", "n_links", "n_best", "count_sum")], T.StructField("groups", T.StringType())])
    schema = to_arrow_schema(out)
    return blocks.select(F.col("block").alias("of"), "ids", *KEPT).groupBy("of").cogroup(found.groupBy("block")).applyInArrow(
        lambda block, pairs: weighed(block, pairs, schema), out)
