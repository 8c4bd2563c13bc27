import re
from collections import defaultdict

import pytest

from moodlens.llm.mixing import emit, mix


def targets(sizes):
    """Share 150% of all sizes by weight; what exceeds twice a source is shared again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, free, out = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        over = {s for s in free if unit * weight[s] > 2 * sizes[s]}
        if not over:
            return out | {s: unit * weight[s] for s in free}
        for s in over:
            out[s] = 2.0 * sizes[s]
            left -= out[s]
        free -= over
    return out


def test_targets_and_copies(spark, prose):
    rows = []
    for i, (source, n) in enumerate([("a", 3000), ("B", 50), (None, 400), ("é", 700), ("z", 5), ("zz", 900)]):
        rows += [(10000 * i + k, prose(k, 5 + k * 7 % 90), source, 1) for k in range(n)]
    rows += [(1, None, "a", 1), (2, "", "nothing", 1), (None, "x y", "a", 1)] + [rows[5]] * 3
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, rate int")
    mixed = mix(table)
    got = mixed.collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r.mix.size == size and 0 <= r.mix.copies <= 2
        sizes[r.source] += size
        taken[r.source] += size * r.mix.copies
        target[r.source] = r.mix.target
        assert r.mix.source_size >= size
    want = targets(sizes)
    assert target == pytest.approx(want)
    for s in sizes:
        assert abs(taken[s] - want[s]) <= max(100, 0.02 * want[s]), s
    assert sorted(map(repr, mix(table.repartition(5)).collect())) == sorted(map(repr, got))
    copies = emit(mixed)
    assert copies.columns == table.columns and copies.count() == sum(r.mix.copies for r in got)


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
