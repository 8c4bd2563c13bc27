from moodlens.llm import archives


def test_finds_each_difference(spark, monkeypatch):
    monkeypatch.setattr(archives, "RANGE_BYTES", 100)
    good = [(f"f{f}", 37 * i, f"record {f} {i}".encode() * (i % 4), "x") for f in range(6) for i in range(300)]
    bad = {(r[0], r[1]): r for r in good}
    want = []
    # Damage made up for this test: a changed byte, a lost record, a record too many, a lost file.
    for i in (5, 700, 1501):
        f, at, data, x = good[i]
        bad[f, at] = (f, at, b"!" + data[1:], x)
        want.append((f, at, len(data), "changed"))
    for r in [good[33], *good[900:1200]]:
        del bad[r[0], r[1]]
        want.append((r[0], r[1], len(r[2]), "missing"))
    bad["f1", 50000] = ("f1", 50000, b"more", "x")
    want.append(("f1", 50000, 4, "extra"))
    odd = [(None, None, None, "x"), ("f1", 1, b"twice", "x"), ("f1", 1, b"twice", "x")]
    schema = "file string, offset long, record binary, hash string"
    found = archives.audit(spark.createDataFrame(good + odd, schema), spark.createDataFrame([*bad.values(), *odd], schema))
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    one_less = archives.audit(spark.createDataFrame(good + odd, schema), spark.createDataFrame(good + odd[:-1], schema))
    assert [tuple(r) for r in one_less.collect()] == [("f1", 1, 5, "changed")]
    same = spark.createDataFrame(good, schema)
    assert archives.audit(same, same).count() == 0
    assert archives.audit(same.limit(0), same.limit(0)).count() == 0
