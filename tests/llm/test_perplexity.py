import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodlens.llm import perplexity


def brute(texts):
    """Interpolated modified Kneser-Ney by its textbook formulas; returns the chance of a word after another."""
    grams = {2: Counter()}
    for t in texts:
        words = ["", *t.lower().split(), ""]
        grams[2].update(zip(words, words[1:]))
    grams[1] = Counter(gram[1:] for gram in grams[2])
    off, after = {}, {n: defaultdict(list) for n in grams}
    for n, counts in grams.items():
        seen = Counter(counts.values())
        y = seen[1] / (seen[1] + 2 * seen[2])
        off[n] = [0, *(min(max(k - (k + 1) * y * seen[k + 1] / seen[k] if seen[k] else k / 2, 0.1), k - 0.05) for k in (1, 2, 3))]
        for gram, c in counts.items():
            after[n][gram[:-1]].append(c)

    def chance(gram):
        n = len(gram)
        if not n:
            return 1 / (len(grams[1]) + 1)
        counts = after[n].get(gram[:-1])
        if not counts:
            return chance(gram[1:])
        c = grams[n][gram]
        return ((c - off[n][min(c, 3)]) + sum(off[n][min(x, 3)] for x in counts) * chance(gram[1:])) / sum(counts)

    return chance


def test_matches_the_formulas(spark, prose):
    texts = [" ".join(prose(i % 7, 30).split()[i % 5 :]) + " the end of it the end" for i in range(30)]
    table = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc long, text string").select(F.col("text").cast("binary"), "doc")
    asked = [texts[3], "the end of the end", "never seen words at all", "the", prose(3, 20) + " unseen the end", "", None]
    chance = brute(texts)
    got = dict(map(tuple, perplexity.score(table(asked), *perplexity.train(table(texts))).collect()))
    assert set(got) == set(range(5))
    for i, value in got.items():
        words = ["", *asked[i].split(), ""]
        want = math.exp(-sum(math.log(chance(pair)) for pair in zip(words, words[1:])) / (len(words) - 1))
        assert value == pytest.approx(want, rel=1e-6)


def test_keeps_good_text(spark, prose):
    other = lambda i: " ".join(w[::-1] + "xq" for w in prose(i).split())
    rows = [(i, prose(i), "a" if i % 2 else None, 1.0) for i in range(200)] + [(500 + i, other(i), "a", 1.0) for i in range(9)]
    rows += [(700, None, "a", 1.0), (701, " ", "b", 1.0), (702, prose(1), "b", 1.0), (702, prose(1), "b", 1.0), (None, "x " * 90000, "a", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, perplexity double")
    good = spark.createDataFrame([(i,) for i in [*range(150), 3, None]], "doc_id long")
    got = perplexity.judge(docs, good).collect()
    assert len(got) == len(rows)
    kept = {r.doc_id: r.kept for r in got}
    assert all(kept[i] for i in range(200)) and not any(kept[500 + i] for i in range(9)) and kept[702] and not kept[700] and not kept[701]
    assert perplexity.judge(docs, good.limit(0)).count() == len(rows) and perplexity.judge(docs.limit(0), good).count() == 0


def shuffled(spark):
    """Bytes that shuffles take on disk at this moment."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return sum(os.path.getsize(f) for f in files.split("\n") if "shuffle_" in f and os.path.exists(f))


def test_takes_little_disk_in_parts(spark, prose, monkeypatch):
    rows = [(i, prose(i % 290, 400), "ab"[i % 2]) for i in range(300)] + [(300, None, "a"), (301, "", None), (5, prose(5, 400), "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    good = spark.range(200)
    whole = sorted(map(str, perplexity.judge(docs, good).select("doc_id", "lang", F.round("perplexity", 6), "kept").collect()))
    monkeypatch.setattr(perplexity, "PART_BYTES", 1 << 17)
    before = shuffled(spark)
    parts = perplexity.judge(docs, good).select("doc_id", "lang", F.round("perplexity", 6), "kept").collect()
    assert shuffled(spark) - before < sum(len(r[1] or "") for r in rows) / 4
    assert sorted(map(str, parts)) == whole and len(whole) == len(rows)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("stored_")]
