import random

import numpy as np
import xxhash

from moodlens.llm import simhash


def brute(text, k):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    parts = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_links_connect_what_brute_force_links():
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(30)]
    prints = [b ^ sum(1 << x for x in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(12)]
    for radius in (0, 1, 3, 4):
        groups = np.sort(np.array([i % 7 for i in range(len(prints))]))
        root = list(range(len(prints)))
        def find(i):
            while root[i] != i:
                i = root[i]
            return i
        for i in range(len(prints)):
            for j in range(i):
                if groups[i] == groups[j] and (prints[i] ^ prints[j]).bit_count() <= radius:
                    root[find(i)] = find(j)
        want = {frozenset(j for j in range(len(prints)) if find(j) == find(i)) for i in range(len(prints))}
        root = list(range(len(prints)))
        found = list(simhash.links(np.array(prints, np.uint64), groups, radius))
        for i, j in found:
            root[find(i)] = find(j)
        assert {frozenset(j for j in range(len(prints)) if find(j) == find(i)) for i in range(len(prints))} == want
        assert len(found) == len(prints) - len(want)


def test_groups_match_brute_force(spark, prose, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 5)  # so that a small group is already split
    texts = [prose(i) for i in range(8)]
    texts += [texts[0]] * 3 + [texts[1].upper()] + [" ".join(["one"] * i + prose(99, 400).split()) for i in range(12)]
    texts += [None, "", " \t", "Ä b", "ä b", "a", "long " * 70000]
    rows = [(i if i != 9 else None, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "again")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, cluster string")).collect()
    prints = [brute(t, 3) for _, t, _ in rows]
    root = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(len(rows)):
                if (prints[i] ^ prints[j]).bit_count() <= 3 and root[j] < root[i]:
                    root[i], changed = root[j], True
    low = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None) for r in set(root)}
    key = lambda x: tuple(-1 if v is None else v for v in x)
    want = sorted([(rows[i][0], prints[i], low[root[i]]) for i in range(len(rows))], key=key)
    assert sorted([(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got], key=key) == want
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string, cluster string"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(low.values()) and kept.columns == ["doc_id", "text", "cluster"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
