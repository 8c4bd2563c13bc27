import re

from moodlens.llm.quality import quality


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def test_counts_match_brute_force(spark, prose):
    a, b, c = prose(1, 40), prose(2, 12), prose(3, 300)
    texts = [a, f"{a}\n{b}\n{c}", f"{a} {b} {a}", f"{b}\n{c}\n{b}\n \n \n{b} ", "x " * 30, "", None, "Ünï côdé # ** <é> x " * 9,
             "one two three four five six seven eight nine", f"{b} {b}", f"{b[:40]} {c} {b}", "\n".join([b] * 5) + "\n" + c]
    table = spark.createDataFrame([(i, t, "q") for i, t in enumerate(texts)] + [(0, a, "q")], "doc_id long, text string, quality string")
    got = quality(table).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        q, want = r.quality, brute(r.text)
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == want, r.doc_id
        assert q.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (q.kept and q.base_failed)
    kept = {r.doc_id: r.quality.kept for r in got}
    assert kept[0] and kept[1] and not kept[4] and not kept[11]


def test_ngram_coverage(spark, prose):
    a, b = prose(1, 6), prose(2, 50)
    measured = quality(spark.createDataFrame([(f"{a} {b} {a}",)], "text string")).first().quality
    once = len(a.replace(" ", ""))
    assert measured.dup_ngram_chars == [once, once, 0, 0, 0, 0]


def test_technical_text_is_kept(spark):
    """Tables, code and price lists are full of symbols and yet clean."""
    names = "bolt nut washer screw hinge nail hook bracket rivet clamp".split()
    table = "| part | size | price |\n| --- | --- | --- |\n" + "\n".join(f"| {x} | {k} mm | ${k + 3}.50 |" for k, x in enumerate(names))
    code = "\n".join(f"if (*{x} & {k}) {{ #{x} <{k}> }}" for k, x in enumerate(names))
    prices = "\n".join(f"* {x}: ${k}.20, {k + 5}% off" for k, x in enumerate(names))
    got = quality(spark.createDataFrame([(table,), (code,), (prices,)], "text string")).collect()
    assert [r.text for r in got if not r.quality.kept] == []


def test_empty_table(spark):
    assert quality(spark.createDataFrame([], "text string")).count() == 0
