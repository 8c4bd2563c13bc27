import random

from moodlens.llm.lines import drop_repeated_lines


def brute(rows, least=50):
    """Line by line: drop what lies in a run of at least `least` words that also occurs earlier."""
    docs = sorted({(i, t) for i, t in rows if t is not None})
    lines = [[(k, x, len(x.split())) for k, x in enumerate(t.split("\n")) if x.split()] for _, t in docs]
    gone = {}
    for b, late in enumerate(lines):
        cut = set()
        for a in range(b + 1):
            for shift in range(-len(lines[a]) + 1, len(late)):
                if a == b and shift <= 0:
                    continue
                run = []
                for at in [*range(max(0, shift), min(len(late), len(lines[a]) + shift)), None]:
                    if at is not None and late[at][1] == lines[a][at - shift][1]:
                        run.append(at)
                        continue
                    if sum(late[i][2] for i in run) >= least:
                        cut |= set(range(late[run[0]][0], late[run[-1]][0] + 1))
                    run = []
        gone[docs[b]] = cut
    return sorted((i, "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[i, t])) for i, t in rows if t is not None)


def test_matches_brute_force(spark, prose):
    a, b, c, d = prose(1, 60), prose(2, 30), prose(3, 30), prose(4, 10)
    e, f, g = prose(5, 20), prose(6, 70), prose(7, 5)
    texts = [
        f"{e}\n{a}\n{g}", f"{f}\n{a}\n{g}\n{d}", f"{b}\n{c}\n{d}", f"{g}\n{b}\n\n{c}\n{d}\n{e}", f"{b}\n{e}", f"{d}\n{g}",
        f"{a}", "", "\n\n", " ", f"{f} \n{f}\n{d}\n{f}", f"{d}\n" * 12, f"{d}\n{g}\n" * 3, "word " * 20000,
    ]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (3, "another text"), (50, None), (51, "word " * 20000)]
    table = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, hash int")
    got = drop_repeated_lines(table)
    assert got.columns == ["doc_id", "text", "hash", "removed_lines"]
    found = [(r.doc_id, r.text) for r in got.collect()]
    assert sorted(x for x in found if x[1] is not None) == brute(rows) and (50, None) in found


def test_copies_of_edited_copies(spark, prose):
    """A run repeats as a whole, though its first line also occurs earlier with another ending."""
    a, b, c = prose(1, 60), prose(2, 10), prose(3, 10)
    rows = [(1, f"{a}\n{b}"), (2, f"{a}\n{c}"), (3, f"{a}\n{c}")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [(1, f"{a}\n{b}"), (2, c), (3, "")]


def test_matches_brute_force_on_shuffled_lines(spark, prose):
    """Documents dealt from a few lines of all lengths, so that most runs have several partners."""
    rng = random.Random(5)
    pool = [prose(k, words) for k, words in enumerate([3, 8, 15, 24, 30, 49, 50, 60])]
    texts = [[rng.choice(pool) for _ in range(rng.randint(1, 7))] for _ in range(60)]
    texts += [[*rng.choice(texts)[: rng.randint(1, 7)], rng.choice(pool)] for _ in range(60)]
    rows = [(i, "\n".join(t)) for i, t in enumerate(texts)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == brute(rows)


def test_blank_lines_between_long_ones(spark, prose):
    """A blank line goes only where the lines around it repeat as one run."""
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(1, f"{a}\n{b}"), (2, c), (3, f"{a}\n\n{b}\n\n{c}\n")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == brute(rows)


def test_a_text_of_many_equal_lines(spark):
    """Work grows with the lines, not with their pairs."""
    text = "one | two | three\n" * 100_000
    row = drop_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.removed_lines == 99_999 and row.text == "one | two | three\n"


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
