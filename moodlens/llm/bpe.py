"""Encoding whole texts with a byte-pair tokenizer, each distinct word once, and decoding them again."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from moodlens.llm.columns import Own
from moodlens.llm.tiles import dealt

#: Bytes of text whose words share one local word list, and hash shards of the global word table.
BLOCK_BYTES = 8 << 20
SHARDS = 256
#: Bytes of encoded words a task keeps at a time, about; beyond that, a word may be encoded again, to the same ids.
HELD_BYTES = 64 << 20
#: What a word takes in memory besides its letters.
WORD_BYTES = 250


def pack(numbers: np.ndarray) -> bytes:
    """Small numbers as four compressed byte planes."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def unpack(data: bytes) -> np.ndarray:
    found = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(found.T).view("<i4").ravel()


def split(batches: Iterator[pa.RecordBatch], schema: pa.Schema, places: bool) -> Iterator[pa.RecordBatch]:
    """Cut texts into words, by blocks of documents, and list the distinct words of each block.

    With places, a block gives one row: its ids, their numbers of words, every word as a place in the block's list,
    and the shard of each listed word. Without, it gives a row for each shard, with the listed words.
    Two runs over the same rows in the same order give the same blocks under the same names; a name also covers the
    words, so that different blocks never match.
    """
    ids: list = []
    texts: list[np.ndarray] = []
    place: dict[bytes, int] = defaultdict()
    place.default_factory = place.__len__
    held = done = 0

    def block() -> pa.RecordBatch:
        at = np.concatenate(texts)
        order = np.argsort(-np.bincount(at, minlength=len(place)), kind="stable")  # frequent words get small numbers
        listed = list(place)
        listed = [listed[i] for i in order.tolist()]
        shard = np.fromiter(map(zlib.crc32, listed), np.uint32, len(listed)) % SHARDS
        run = b"%d %d " % (TaskContext.get().partitionId(), done)
        name = xxh64_intdigest(run + b" ".join(listed) + at.tobytes()) >> 1
        if places:
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            rows = [{"block": name, "shard": -1, "ids": ids, "data": pack(rank[at]), "sizes": pack(np.array(list(map(len, texts)))),
                     "shards": pack(shard)}]
        else:
            by_shard = np.argsort(shard, kind="stable")
            ends = np.cumsum(np.bincount(shard, minlength=SHARDS)).tolist()
            by_shard = [listed[i] for i in by_shard.tolist()]
            rows = [{"block": name, "shard": s, "data": zstandard.compress(b" ".join(by_shard[a:b]))}
                    for s, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]
        return pa.RecordBatch.from_pylist(rows, schema)

    for batch in batches:
        for id, text in zip(batch.column(0), batch.column(1)):
            data = text.as_py() or b""
            words = data.split()
            ids.append(id.as_py())
            texts.append(np.fromiter(map(place.__getitem__, words), np.int32, len(words)))
            held += len(data)
            if held >= BLOCK_BYTES:
                yield block()
                ids, texts, held, done = [], [], 0, done + 1
                place.clear()
    if ids:
        yield block()


def encoded(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Replace the words of each row by their token ids, row after row of the same shard."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread a task; more would each keep memory of their own
    coder = Tokenizer.from_str(tokenizer)
    known: dict[bytes, list[int]] = {}
    shard, held = None, 0
    for batch in batches:
        columns = {"ids": [], "sizes": []}
        for s, data in zip(batch.column("shard").to_pylist(), batch.column("data")):
            if s != shard or held > HELD_BYTES:
                shard, known, held = s, {}, 0
            words = zstandard.decompress(data.as_py()).split()
            new = [w for w in words if w not in known]
            held += sum(map(len, new)) + WORD_BYTES * len(new)
            for at in range(0, len(new), 10_000):
                part = new[at : at + 10_000]
                found = coder.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
                known.update(zip(part, (x.ids for x in found)))
            ids = [known[w] for w in words]
            columns["sizes"].append(pack(np.fromiter(map(len, ids), np.int64, len(ids))))
            columns["ids"].append(pack(np.array([i for x in ids for i in x], np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("block"), batch.column("shard"), pa.array(columns["ids"], pa.binary()),
             pa.array(columns["sizes"], pa.binary())], ["block", "shard", "data", "sizes"])


def joined(table: pa.Table, pieces: list[str] | None, schema: pa.Schema) -> pa.Table:
    """Join the ids of a block's words back to its documents by position, and the pieces, if given, to the ids."""
    rows = sorted(table.to_pylist(), key=lambda r: r["shard"])
    if rows[0]["shard"] != -1:
        raise ValueError("documents changed their order while they were encoded: encode a stored table")
    shard, words, sizes = (unpack(rows[0][k]) for k in ("shards", "data", "sizes"))
    if len(np.unique(shard)) != len(rows) - 1:
        raise ValueError("documents changed their order while they were encoded: encode a stored table")
    starts, lengths, flat, done = np.zeros(len(shard), np.int32), np.zeros(len(shard), np.int32), [np.zeros(0, np.int32)], 0
    for row in rows[1:]:
        own, length = np.flatnonzero(shard == row["shard"]), unpack(row["sizes"])
        starts[own], lengths[own] = done + np.cumsum(length) - length, length
        flat.append(unpack(row["data"]))
        done += len(flat[-1])
    ids = np.concatenate(flat)
    each = lengths[words]
    ends = np.cumsum(each, dtype=np.int32)
    tokens = ids[np.repeat(starts[words] - ends + each, each) + np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)]
    last = np.cumsum(sizes)
    ends = np.concatenate([[0], ends])
    columns = [pa.array(rows[0]["ids"], schema.field(0).type),
               pa.ListArray.from_arrays(pa.array(ends[np.concatenate([[0], last])], pa.int32()), pa.array(tokens, pa.int32()))]
    if pieces:
        piece = np.array(pieces, object)[ids].tolist()
        text = np.array([" ".join(piece[a : a + n]) for a, n in zip(starts.tolist(), lengths.tolist())], object)
        columns.append(pa.array(
            [" ".join(filter(None, text[words[a:b]].tolist())) for a, b in zip((last - sizes).tolist(), last.tolist())], pa.string()))
    return pa.Table.from_arrays(columns, schema=schema)


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", id: str = "doc_id", decode: bool = True) -> DataFrame:
    """Token ids of every whole text and, with decode, the text they decode to: (id, tokens, decoded), one row per row of docs.

    The result is that of the tokenizers library on each whole text, without added special tokens, for tokenizers
    that never join characters across ASCII white space and have no decoder. Null is an empty text, which has no tokens.

    docs must be a stored table or a plain selection from one, as texts are cut into words twice, and a scan repeats
    its order while a shuffle may not: once for their words, once for the places of these. The distinct words of all documents meet in shards by hash, where each is encoded
    once; their ids go back to the block they came from and are joined by position. The vocabulary, bounded by its
    file, gives the piece of each id. Words and ids travel as compressed lists, so less is shuffled than is read.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    coder = Tokenizer.from_str(tokenizer)
    pieces = [coder.id_to_token(i) for i in range(coder.get_vocab_size(with_added_tokens=True))] if decode else None
    own = Own(docs)
    table = own.df.select(own[id].alias("id"), own[text].cast("binary").alias("data"))
    kind = table.schema["id"].dataType
    blocks = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("shard", T.IntegerType()), T.StructField("data", T.BinaryType()),
        T.StructField("sizes", T.BinaryType()), T.StructField("shards", T.BinaryType()), T.StructField("ids", T.ArrayType(kind)),
    ])
    places, words = (table.mapInArrow(partial(split, schema=to_arrow_schema(blocks), places=x), blocks) for x in (True, False))
    words = dealt(words.select("block", "shard", "data"), ["shard"])
    found = words.mapInArrow(partial(encoded, tokenizer=tokenizer), "block long, shard int, data binary, sizes binary")
    out = T.StructType([T.StructField(id, kind), T.StructField("tokens", T.ArrayType(T.IntegerType())),
                        *[T.StructField("decoded", T.StringType())] * decode])
    arrow = to_arrow_schema(out)
    return places.unionByName(found, allowMissingColumns=True).groupBy("block").applyInArrow(
        lambda block: joined(block, pieces, arrow), out
    )
