import os
import random
import zlib
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodlens.llm import packing


def test_fullest_combination_of_small_sets():
    rng = random.Random(1)
    for _ in range(200):
        pieces, room = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))], rng.randint(0, 60)
        chosen = packing.fullest({x: pieces.count(x) for x in pieces}, room)
        sums = [sum(c) for k in range(len(pieces) + 1) for c in combinations(pieces, k)]
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)
        assert all(n <= pieces.count(k) for k, n in chosen.items())


@pytest.mark.parametrize("partitions, alike", [(1, 0), (7, 1500)])
def test_every_piece_has_a_place_of_its_own(spark, partitions, alike):
    rng = random.Random(2)
    lengths = [min(int(rng.lognormvariate(3, 1)) + 1, 100) for _ in range(3000)] + [17] * alike
    rows = [(i, n, "mine") for i, n in enumerate(lengths)] + [(-1, None, ""), (-2, 0, ""), (-3, 101, "")]
    table = spark.createDataFrame(rows, "id long, length int, offset string").repartition(partitions)
    got = packing.pack(table, capacity=100).collect()
    assert sorted(r.id for r in got) == sorted(r[0] for r in rows)
    assert {r.id for r in got if r.sequence_id is None} == {-1, -2, -3}
    filled = {}
    for r in sorted((r for r in got if r.id >= 0), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 100
    fewest = -(-sum(lengths) // 100)
    assert len(filled) == fewest if not alike else len(filled) <= 1.02 * fewest


def test_documents_come_back_from_the_sequences(spark, prose):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [prose(i, 10 * i) for i in range(30)] + ["", None, "x<|endoftext|>y", "é 漢字 🙂", prose(3, 3000), "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    coder = Tokenizer.from_file(path)
    coder.no_truncation(), coder.no_padding()
    packed = packing.pack(packing.token_pieces(docs, path, capacity=256), capacity=256).withColumn("crc", F.crc32("ids")).cache()
    whole = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    found = {}
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = whole[r.sequence_id].ids[4 * r.offset : 4 * (r.offset + r.length)]
        assert ids == r.ids and r.crc == zlib.crc32(ids) and r.offset in whole[r.sequence_id].starts
        before = found.setdefault(r.doc_id, b"")
        assert r.start == len(before) // 4 and (r.piece == 0 or r.length == 256)
        found[r.doc_id] = before + ids
    for i, t in enumerate(texts):
        want = coder.encode(t or "", add_special_tokens=False).ids + [0]
        assert found[i] == b"".join(x.to_bytes(4, "little") for x in want)
    assert all(w.n_tokens <= 256 and len(w.ids) == 4 * w.n_tokens for w in whole.values())


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "length long")).count() == 0
