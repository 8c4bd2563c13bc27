"""Packing documents into token sequences of a fixed length, with as little room left as possible."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.llm.coders import byte_coder
from moodlens.llm.columns import Own
from moodlens.operators.util import materialize

CAPACITY = 2048
#: Tokens that go out in one batch.
BATCH_TOKENS = 1 << 20


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths that fills the room best: length to number of pieces.

    Subset sums as bits of one number: bit s is set if some pieces add up to s. Lengths join by the tokens they hold in
    all, and of equally full combinations the one that needs only the first of them wins: rare lengths stay for later,
    when they fill what others leave.
    """
    sums, steps = 1, []
    for length in sorted((x for x in counts if x <= room), key=lambda x: (x * counts[x], x), reverse=True):
        steps.append((length, sums))
        left, many = min(counts[length], room // length), 1
        while left > 0:
            part = min(many, left)
            sums |= sums << (part * length)
            left, many = left - part, many * 2
        sums &= (2 << room) - 1
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """How to fill sequences from so many pieces of each length: (number of sequences, pieces of each length in one).

    Minimum bin slack: each sequence takes one piece of the length that would need most sequences by itself, and the
    combination that fills the rest best, which is then removed. A combination is taken as often as its pieces last.
    The work and the plan thus depend on the capacity, not on the number of pieces.
    """
    counts, out = {k: v for k, v in counts.items() if v > 0}, []
    while counts:
        first = max(counts, key=lambda x: (counts[x] // (capacity // x), x))
        rest = counts | {first: counts[first] - 1}
        chosen = fullest({k: v for k, v in rest.items() if v}, capacity - first)
        chosen[first] = chosen.get(first, 0) + 1
        times = min(counts[k] // n for k, n in chosen.items())
        out.append((times, chosen))
        for k, n in chosen.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
    return out


def places(planned: list[tuple[int, dict[int, int]]], capacity: int) -> tuple[np.ndarray, ...]:
    """The plan from the side of the pieces, laid out by length and then by number within it.

    Returns the first place of each length, and for each run of places: its start, first sequence, pieces a sequence
    and offset of the first one.
    """
    runs, sequence = [], 0
    for times, chosen in planned:
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            runs.append((length, times * n, sequence, n, offset))
            offset += length * n
        sequence += times
    length, size, sequences, n, offsets = np.array(sorted(runs, key=lambda r: r[0]), np.int64).reshape(-1, 5).T
    starts = np.cumsum(size) - size
    firsts = np.append(starts, 0)[np.minimum(np.searchsorted(length, np.arange(capacity + 1)), len(starts))]
    return firsts, starts, sequences, n, offsets


def usable(column: pa.Array, capacity: int) -> np.ndarray:
    """Lengths, with 0 for those that can't be packed."""
    length = column.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
    return np.where((length < 1) | (length > capacity), 0, length)


def numbered(batches: Iterator[pa.RecordBatch], at: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each length within a partition."""
    seen = np.zeros(capacity + 1, np.int64)
    part = TaskContext.get().partitionId()
    for batch in batches:
        length = usable(batch.column(at), capacity)
        order, found = np.argsort(length, kind="stable"), np.bincount(length, minlength=capacity + 1)
        nth = np.empty(len(length), np.int64)
        nth[order] = np.arange(len(length)) - np.repeat(np.cumsum(found) - found, found) + np.repeat(seen, found)
        seen += found
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(length), part, np.int32)), pa.array(length), pa.array(nth)],
            [*batch.schema.names, "part", "size", "nth"])


def placed(batches: Iterator[pa.RecordBatch], layout: tuple, keep: int) -> Iterator[pa.RecordBatch]:
    """Look up the place of each piece from its length and its number (the last two columns)."""
    firsts, starts, sequences, n, offsets = layout
    for batch in batches:
        length, nth = (c.to_numpy() for c in batch.columns[-2:])
        none = length == 0
        at = firsts[length] + nth
        run = np.maximum(np.searchsorted(starts, at, side="right") - 1, 0)
        if len(starts):
            q, r = np.divmod(at - starts[run], n[run])
            sequence, offset = sequences[run] + q, offsets[run] + r * length
        else:
            sequence = offset = at
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:keep], pa.array(sequence, pa.int64(), mask=none), pa.array(offset, pa.int64(), mask=none)],
            [*batch.schema.names[:keep], "sequence_id", "offset"])


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Place pieces in as few sequences as possible, none over the capacity; adds sequence_id and offset.

    Every row is a piece of its own, repeated rows too; its other columns stay, but for earlier ones of these two names.
    A length that is null, below 1 or above the capacity can't be placed and gets nulls. An empty table stays empty.

    Only the number of pieces of each length, at most `capacity` numbers, goes to the driver, where the plan is made.
    Pieces are numbered within their partition, partitions start where the ones before them end, and the
    number tells each piece its place in the plan. So no piece is moved, and no length gathers in one task.
    """
    own = Own(pieces)
    keep = len(own.names)
    kind = T.StructType([*own.df.schema.fields, T.StructField("part", T.IntegerType()), T.StructField("size", T.LongType()),
                         T.StructField("nth", T.LongType())])
    rows = materialize(own.df.mapInArrow(partial(numbered, at=own.names.index(length), capacity=capacity), kind))
    counts = rows.where("size > 0").groupBy("size", "part").agg(F.count(F.lit(1)).alias("n"))
    found = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("size").alias("_size"), F.col("part").alias("_part"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    rows = rows.join(starts, (F.col("size") == F.col("_size")) & (F.col("part") == F.col("_part")), "left").select(
        *own.df.columns, "size", (F.coalesce("first", F.lit(0)) + F.col("nth")).alias("nth"))
    out = T.StructType([*own.df.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    layout = places(plan(found, capacity), capacity)
    return rows.mapInArrow(partial(placed, layout=layout, keep=keep), out).select(
        *own.back("sequence_id", "offset"), "sequence_id", "offset")


def cut(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end: int) -> Iterator[pa.RecordBatch]:
    """Encode the first column, a text, and cut long documents; the other columns go along."""
    coder = byte_coder(tokenizer)
    for batch in batches:
        rows: tuple[list, ...] = ([], [], [], [], [])
        held = 0

        def ready() -> pa.RecordBatch:
            kept = [c.take(pa.array(rows[0], pa.int64())) for c in batch.columns[1:]]
            made = [pa.array(x, t) for x, t in zip(rows[1:], (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
            return pa.RecordBatch.from_arrays([*kept, *made], [*batch.schema.names[1:], "piece", "start", "length", "ids"])

        for i, text in enumerate(batch.column(0)):
            ids = np.array([*coder.ids(text.as_py() or "", special=True), end], "<u4")
            first = len(ids) % capacity or capacity
            for piece, to in enumerate(range(first, len(ids) + 1, capacity)):
                start = max(to - capacity, 0) if piece else 0
                for column, value in zip(rows, (i, piece, start, to - start, ids[start:to].tobytes())):
                    column.append(value)
            held += len(ids)
            if held >= BATCH_TOKENS:
                yield ready()
                rows, held = ([], [], [], [], []), 0
        if rows[0]:
            yield ready()


def token_pieces(docs: DataFrame, tokenizer_file: str, text: str = "text", keep: tuple = ("doc_id",),
                 capacity: int = CAPACITY, end: int = 0) -> DataFrame:
    """Each document as token ids with an end token, in pieces of at most `capacity`.

    Returns the columns in keep and piece (from 0), start (tokens of the document before it), length, and ids as
    little-endian unsigned 32-bit numbers. Only documents over the capacity are cut; their first piece may be shorter, the others
    are full. Null text counts as empty and gives the end token alone; repeated rows are documents of their own. The
    tokenizer is a byte-level BPE; strings of its special tokens in a text become these tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    own = Own(docs)
    table = own.df.select(own[text].alias("text"), *[own[c].alias(f"k{i}") for i, c in enumerate(keep)])
    out = T.StructType([*table.schema.fields[1:], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])
    made = table.mapInArrow(partial(cut, tokenizer=tokenizer, capacity=capacity, end=end), out)
    return made.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], "piece", "start", "length", "ids")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, for training: sequence_id, n_tokens, ids (as in the pieces) and the piece starts.

    A sequence holds at most its capacity of tokens, so each group is small. Pieces without a place are left out.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.where("sequence_id is not null").groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    ).select("sequence_id", "n_tokens", F.unhex(F.array_join("parts.ids", "")).alias("ids"), F.col("parts.offset").alias("starts"))
