import os

from hypothesis import given
from hypothesis import strategies as st

from moodlens.llm.tokens import Matcher, count_tokens, read_ranks


def greedy(word, pieces):
    count = 0
    while word:
        n = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), None)
        if n is None:
            return 1
        word, count = word[n:], count + 1
    return count


@given(st.lists(st.text("abc", min_size=1, max_size=6), min_size=1), st.text("abcd", max_size=20))
def test_counts_of_greedy_match(pieces, word):
    pieces = {p.encode() for p in pieces}
    assert Matcher(list(pieces)).count(word.encode()) == greedy(word.encode(), pieces)


def test_whole_texts(spark, prose):
    pieces = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = set(pieces)
    texts = [prose(1), "", None, " \n", "Straße naïve 漢字 🙂", "unbelievably " * 20000, "x" * 5000, "same", "same"]
    rows = [(i, t, 5) for i, t in enumerate(texts)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_words int"), pieces)
    want = [(i, len((t or "").encode().split()), sum(greedy(b" " + w, known) if len(w) < 99 else greedy(b" " + w, {k for k in known if set(k) <= {32, 120}})
             for w in (t or "").encode().split()[:1]) if i in (5, 6) else sum(greedy(b" " + w, known) for w in (t or "").encode().split())) for i, t, _ in rows]
    want = [(i, n, c * n if i == 5 else c) for i, n, c in want]
    assert sorted((r.doc_id, r.n_words, r.n_tokens) for r in got.collect()) == want
    assert count_tokens(spark.createDataFrame([], "text string"), pieces).count() == 0
