"""How well trusted text predicts a document: perplexity under a Kneser-Ney model of word pairs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from moodlens.llm.columns import Own
from moodlens.operators.util import settled, stored

FACTOR = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)
HELD_WORDS = 1 << 20
#: Symbols of a block; symbols of trusted text for each shard of the model, and the least number of shards.
BLOCK, SHARD, SHARDS = 1 << 21, 1 << 22, 12
#: Texts are taken in so many parts, one after the other, unless parts would have fewer bytes than this.
PARTS, PART_BYTES = 8, 1 << 24
#: Stands before the first and after the last word of a text, so that every symbol is predicted once and predicts once.
EDGE = 1
#: What the model knows of a word: different words before it; how often it occurs; words found once, twice and more often after it.
KNOWN = ("found", "total", "once", "twice", "more")


class Hashes(dict):
    """64-bit hash of each word met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD_WORDS:
            self.clear()
        self[word] = found = xxh64_intdigest(word)
        return found


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed; first all their lowest bytes, then all the next ones, as high ones are mostly equal."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Hashes in ascending order, as the steps between them."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def hashed(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """64-bit hash of each pair of word hashes."""
    return (before * FACTOR ^ (before >> np.uint64(29))) * FACTOR + word


def cuts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where the keys of each shard begin, and the end. Each shard has an equal range of hashes; keys are in ascending order."""
    return np.searchsorted((keys >> HALF) * np.uint64(shards) >> HALF, np.arange(shards + 1, dtype=np.uint64))


def blocks(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Texts (data as bytes, doc) as numbers, some million symbols at a time.

    A block has its documents, the number of symbols of each, its different words as hashes, usual ones first, and the
    place of each symbol among these.
    """
    hashes, docs, sizes, held, n = Hashes(), [], [], [], 0
    part, done = TaskContext.get().partitionId(), 0

    def block() -> pa.RecordBatch:
        words, place, count = np.unique(joined(held), return_inverse=True, return_counts=True)
        order = np.argsort(-count, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return pa.RecordBatch.from_arrays([
            pa.array([(part << 32) + done]), pa.array([n]), pa.array([docs], schema.field("docs").type), pa.array([pack(np.array(sizes))]),
            pa.array([pack(words[order])]), pa.array([pack(rank[place])])], schema=schema)

    for batch in batches:
        for data, doc in zip(batch.column(0), batch.column(1).to_pylist()):
            words = (data.as_py() or b"").lower().split()
            docs.append(doc)
            sizes.append(len(words) + 1 if words else 0)
            if words:
                held.append(np.fromiter(chain(map(hashes.__getitem__, words), (EDGE,)), np.uint64, len(words) + 1))
                n += len(words) + 1
            if n >= BLOCK:
                yield block()
                docs, sizes, held, n, done = [], [], [], 0, done + 1
    if docs:
        yield block()


def in_blocks(texts: DataFrame) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("n", T.LongType()), T.StructField("docs", T.ArrayType(texts.schema["doc"].dataType)),
        *[T.StructField(c, T.BinaryType()) for c in ("sizes", "words", "places")]])
    return texts.select("data", "doc").mapInArrow(partial(blocks, schema=to_arrow_schema(schema)), schema)


def in_parts(texts: DataFrame, n: int) -> list[DataFrame]:
    """Texts in n parts by hash. Taken one after the other, only one part's shuffles take disk at a time."""
    part = F.pmod(F.xxhash64("doc", "data"), F.lit(n))
    return [texts.where(part == k) for k in range(n)]


def counted(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """The different pairs of some blocks, with how often they occur, for each shard of the model."""
    held, n = [], 0

    def count() -> pa.RecordBatch:
        word, before = (joined(x) for x in zip(*held))
        pairs, first, times = np.unique(hashed(before, word), return_index=True, return_counts=True)
        rows, ends = [], cuts(pairs, shards)
        for shard, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
            if a < b:
                own = first[a:b]
                order = np.argsort(before[own])
                own = own[order]
                words, place = np.unique(word[own], return_inverse=True)
                rows.append((shard, pack_keys(before[own]), pack_keys(words), pack(place), pack(times[a:b][order])))
        own, *data = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), *map(pa.array, data)], ["shard", "before", "words", "places", "times"])

    for batch in batches:
        for words, places in zip(batch.column(0), batch.column(1)):
            word = unpack(words.as_py())[unpack(places.as_py()).astype(np.int64)]
            if len(word):
                held.append((word, np.roll(word, 1)))
                n += len(word)
            if n >= BLOCK:
                yield count()
                held, n = [], 0
    if held:
        yield count()


def added(rows: pa.Table) -> pa.Table:
    """The pairs of a shard with how often they occur in all blocks, and what they tell of their words."""
    before, times = (joined([f(x.as_py()) for x in rows.column(c)]) for c, f in (("before", unpack_keys), ("times", unpack)))
    word = joined([unpack_keys(x.as_py())[unpack(at.as_py()).astype(np.int64)] for x, at in zip(rows.column("words"), rows.column("places"))])
    pairs = hashed(before, word)
    order = np.argsort(pairs)
    pairs = pairs[order]
    starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    times, own = np.add.reduceat(times[order], starts), order[starts]
    words, at = np.unique(np.concatenate([word[own], before[own]]), return_inverse=True)
    found, after = at[: len(own)], at[len(own) :]
    known = [np.bincount(found, minlength=len(words)), np.bincount(after, times, len(words)),
             *[np.bincount(after, x, len(words)) for x in (times == 1, times == 2, times > 2)]]
    return pa.table({
        "shard": pa.array([rows.column("shard")[0].as_py()], pa.int32()), "pairs": [pack_keys(pairs[starts])], "times": [pack(times)],
        "words": [pack_keys(words)], "known": [pack(np.concatenate(known))], "seen": [np.bincount(np.minimum(times, 5).astype(int), minlength=6)[1:5]]})


def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each shard tells of words, a row for each."""
    for batch in batches:
        for words, known in zip(batch.column(0), batch.column(1)):
            keys = unpack_keys(words.as_py())
            columns = [keys, *unpack(known.as_py()).reshape(len(KNOWN), -1)]
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in columns], ["word", *KNOWN])


def gathered(rows: pa.Table) -> pa.Table:
    """All that is known of the words of a shard, as one row."""
    words = rows.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    known = [rows.column(c).to_numpy()[order] for c in KNOWN]
    return pa.table({
        "shard": pa.array([rows.column("shard")[0].as_py()], pa.int32()), "words": [pack_keys(words[order])], "known": [pack(np.concatenate(known))],
        "seen": [np.bincount(np.minimum(known[0], 5), minlength=6)[1:5]], "size": [len(words)], "found": [int(known[0].sum())]})


class Rates(NamedTuple):
    """What is taken off counts of 0, 1, 2 and more, for pairs and for words; different pairs; the chance of an unknown word."""

    pairs: list[float]
    words: list[float]
    total: int
    unknown: float


def discount(seen: list[int]) -> list[float]:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from how many counts of 1, 2, 3 and 4 there are."""
    n = [0, *seen]
    share = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
    off = [k - (k + 1) * share * n[k + 1] / n[k] if n[k] else 0.5 * k for k in (1, 2, 3)]
    return [0.0, *(min(max(x, 0.1), k - 0.05) for x, k in zip(off, (1, 2, 3)))]


def train(texts: DataFrame, parts: int = 1) -> tuple[DataFrame, int, Rates]:
    """Interpolated modified Kneser-Ney model of texts (data as bytes, doc): its counts in shards, their number, its rates.

    A word by itself counts the different words found before it, not how often it occurs. A shard has the pairs of a
    range of hashes and the words of the same range, as compressed lists.
    """
    with ExitStack() as later:
        with stored(map(in_blocks, in_parts(texts.toDF("data", "doc"), parts))) as held:
            shards = max(SHARDS, (held.agg(F.sum("n")).first()[0] or 0) // SHARD)
            rows = held.select("words", "places").mapInArrow(
                partial(counted, shards=shards), "shard int, before binary, words binary, places binary, times binary")
            pairs = later.enter_context(stored([rows.groupBy("shard").applyInArrow(
                added, "shard int, pairs binary, times binary, words binary, known binary, seen array<long>")]))
        each = pairs.select("words", "known").mapInArrow(listed, ", ".join(f"{c} long" for c in ("word", *KNOWN)))
        shard = F.shiftright(F.shiftrightunsigned("word", 32) * F.lit(shards), 32).cast("int")
        sums = each.groupBy("word").agg(*[F.sum(c).alias(c) for c in KNOWN]).withColumn("shard", shard)
        words = settled(sums.groupBy("shard").applyInArrow(
            gathered, "shard int, words binary, known binary, seen array<long>, size long, found long"))
        seen = [F.coalesce(F.sum(F.get("seen", F.lit(k))), F.lit(0)) for k in range(4)]
        off = discount(list(pairs.agg(*seen).first()))
        model = settled(pairs.select("shard", "pairs", "times")).unionByName(words.select("shard", "words", "known"), allowMissingColumns=True)
    *counts, size, total = words.agg(*seen, F.sum("size"), F.sum("found")).first()
    off_words = discount(counts)
    left = sum(n * d for n, d in zip([*counts[:2], (size or 0) - sum(counts[:2])], off_words[1:]))
    return model, shards, Rates(off, off_words, total or 1, left / total / (size + 1) if size else 1.0)


def asked(batches: Iterator[pa.RecordBatch], shards: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Each block itself, and the different pairs and words that it asks each shard for."""
    for batch in batches:
        for row in batch.to_pylist():
            words = unpack(row["words"])
            word = words[unpack(row["places"]).astype(np.int64)]
            pairs, words = np.unique(hashed(np.roll(word, 1), word)), np.sort(words)
            rows = [{"block": row["block"], "shard": row["block"] % shards, **{c: row[c] for c in ("docs", "sizes", "places")}, "own": row["words"]}]
            of_pairs, of_words = cuts(pairs, shards), cuts(words, shards)
            for k in range(shards):
                own, single = pairs[of_pairs[k] : of_pairs[k + 1]], words[of_words[k] : of_words[k + 1]]
                if len(own) or len(single):
                    rows.append({"block": row["block"], "shard": k, "pairs": pack_keys(own), "words": pack_keys(single)})
            yield pa.RecordBatch.from_pylist(rows, schema)


def looked_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The values (in the last dimension) of keys among the known ones, both in ascending order; 0 for others."""
    if not len(known):
        return np.zeros((*values.shape[:-1], len(keys)), np.uint64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return values[..., at] * (known[at] == keys)


def answered(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Counts of the pairs and words that blocks ask for, in their order. The rows of the model come first in each shard."""
    none = np.zeros(0, np.uint64)
    shard, pairs, times, words, known = None, none, none, none, none.reshape(len(KNOWN), 0)
    for batch in batches:
        rest, found = [], {"times": [], "known": []}
        lists = [batch.column(c) for c in ("shard", "block", "pairs", "times", "words", "known")]
        for i, row in enumerate(zip(*lists)):
            s, block, *data = (x.as_py() for x in row)
            if s != shard:
                shard, pairs, times, words, known = s, none, none, none, none.reshape(len(KNOWN), 0)
            if block is None and data[0] is not None:
                pairs, times = unpack_keys(data[0]), unpack(data[1])
            elif block is None:
                words, known = unpack_keys(data[2]), unpack(data[3]).reshape(len(KNOWN), -1)
            else:
                rest.append(i)
                ask = data[0] is not None
                found["times"].append(pack(looked_up(unpack_keys(data[0]), pairs, times)) if ask else None)
                found["known"].append(pack(looked_up(unpack_keys(data[2]), words, known).ravel()) if ask else None)
        kept = batch.take(pa.array(rest, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[f.name], f.type) if f.name in found else kept.column(f.name) for f in schema], schema=schema)


def judged(rows: pa.Table, rates: Rates, schema: pa.Schema) -> pa.Table:
    """Perplexity of the documents of a block; null without words."""
    own = rows.filter(pc.is_valid(rows.column("docs")))
    sizes, words, places = (unpack(own.column(c)[0].as_py()).astype(t) for c, t in (("sizes", np.int64), ("own", np.uint64), ("places", np.int64)))
    found = rows.filter(pc.is_null(rows.column("docs"))).sort_by("shard")
    times = joined([unpack(x.as_py()) for x in found.column("times")]).astype(np.int64)
    known = np.concatenate([np.zeros((len(KNOWN), 0)), *[unpack(x.as_py()).reshape(len(KNOWN), -1) for x in found.column("known")]], axis=1)
    of = np.empty_like(known)
    of[:, np.argsort(words)] = known
    before, total, *after = of
    chance = (before - np.array(rates.words)[np.minimum(before, 3).astype(np.int64)]) / rates.total + rates.unknown
    left = np.array(rates.pairs[1:]) @ np.array(after)
    word = words[places]
    _, first, pair = np.unique(hashed(np.roll(word, 1), word), return_index=True, return_inverse=True)
    a, b = np.roll(places, 1)[first], places[first]
    seen = (times - np.array(rates.pairs)[np.minimum(times, 3)] + left[a] * chance[b]) / np.maximum(total[a], 1)
    each = np.log(np.where(total[a] > 0, seen, chance[b]))[pair]
    some = sizes > 0
    out = np.full(len(sizes), np.nan)
    if some.any():
        out[some] = np.exp(-np.add.reduceat(each, (np.cumsum(sizes) - sizes)[some]) / sizes[some])
    return pa.Table.from_arrays([own.column("docs").combine_chunks().flatten(), pa.array(out, mask=~some)], schema=schema)


def score(texts: DataFrame, model: DataFrame, shards: int, rates: Rates, parts: int = 1, wordless: bool = False) -> DataFrame:
    """Perplexity of each text (data as bytes, doc), as (doc, perplexity); with wordless, also null for texts without words.

    Each block of texts asks the shards of the model once for each different pair and word, in the order of their
    hashes. The counts come back in the same order, so neither keys nor documents travel with them.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    texts = texts.toDF("data", "doc")
    kind = texts.schema["doc"].dataType
    rows = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("shard", T.IntegerType()), T.StructField("docs", T.ArrayType(kind)),
        *[T.StructField(c, T.BinaryType()) for c in ("sizes", "own", "places", "pairs", "words")]])
    back = T.StructType([*rows.fields[:6], *[T.StructField(c, T.BinaryType()) for c in ("times", "known")]])
    out = T.StructType([T.StructField("doc", kind), T.StructField("perplexity", T.DoubleType())])
    asks, answers, result = map(to_arrow_schema, (rows, back, out))

    def part(some: DataFrame) -> DataFrame:
        asking = in_blocks(some).mapInArrow(partial(asked, shards=shards, schema=asks), rows)
        both = asking.unionByName(model, allowMissingColumns=True).repartition("shard").sortWithinPartitions("shard", "block")
        return both.mapInArrow(partial(answered, schema=answers), back).groupBy("block").applyInArrow(
            lambda block: judged(block, rates, result), out)

    scores = reduce(DataFrame.unionAll, [settled(part(some)) for some in in_parts(texts, parts)])
    return scores if wordless else scores.where("perplexity is not null")


def judge(docs: DataFrame, trusted_ids: DataFrame, text: str = "text", id: str = "doc_id", lang: str = "lang",
          held_out: int = 10, quantile: float = 0.99, slack: float = 1.5) -> DataFrame:
    """Perplexity of each whole text under a model of trusted text, and whether it is low enough for its language.

    One row per row of docs: id, lang, perplexity (null without words) and kept. trusted_ids has one column, ids of
    documents known to be good. One in `held_out` of them, picked by hash, sets the limits; the model is trained on all
    others. The limit of a language is the `quantile` of its held-out documents, times `slack`; a language without any
    takes that of all languages, and without any at all every text with words is kept. Texts without words aren't kept;
    null is a language of its own.
    """
    own = Own(docs)
    texts = own.df.select(own[text].cast("binary").alias("data"), F.struct(own[id].alias("id"), own[lang].alias("lang")).alias("doc"))
    good = trusted_ids.toDF("good").where("good is not null").distinct()
    out = F.pmod(F.xxhash64("good"), F.lit(held_out)) == 0
    size = texts.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    parts = min(PARTS, size // PART_BYTES + 1)
    model = train(texts.join(good.where(~out), F.col("doc.id") == F.col("good"), "left_semi"), (parts + 1) // 2)
    scores = score(texts, *model, parts=parts, wordless=True).select("doc.id", "doc.lang", "perplexity")
    others = scores.join(good.where(out), F.col("id") == F.col("good"), "left_semi")
    limit = (F.percentile_approx("perplexity", quantile, 10_000) * slack).alias("most")
    limits = others.groupBy(F.col("lang").alias("of")).agg(limit)
    overall = others.agg(limit).first()[0]
    most = F.coalesce("most", F.lit(overall).cast("double"), F.lit(float("inf")))
    return scores.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id), F.col("lang").alias(lang), "perplexity", F.coalesce(F.col("perplexity") <= most, F.lit(False)).alias("kept")
    )
