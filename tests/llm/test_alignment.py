import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from moodlens.llm import alignment
from moodlens.llm.coders import byte_of


def brute(texts, folder):
    """Every pair of tokens compared, one document after the other."""
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte, docs = byte_of(), []
    for t in texts:
        a = one.encode(" " + t, add_special_tokens=False).ids if t else []
        b = two.encode(t) if t else []
        x = [bytes(byte[c] for c in one.id_to_token(i)) for i in a]
        y = [bytes([int(two.id_to_piece(i)[1:-1], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not t or b"".join(x) != b"".join(y) or b"".join(x) != (" " + t).encode():
            docs.append(([], 0))
            continue
        ends = [np.cumsum([len(p) for p in side]).tolist() for side in (x, y)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        parts = [([i for i, e in zip(a, ends[0]) if lo < e <= hi], [i for i, e in zip(b, ends[1]) if lo < e <= hi])
                 for lo, hi in zip([0, *cuts], cuts)]
        starts = [[e - len(p) for e, p in zip(*side)] for side in zip(ends, (x, y))]
        over = sum(s < f and r < e for s, e in zip(starts[0], ends[0]) for r, f in zip(starts[1], ends[1])) if len(a) < 500 else None
        docs.append((parts, over))
    links = [Counter((i, j) for p, q in parts for i in p for j in q) for parts, _ in docs]
    held = Counter(pair for doc in links for pair in doc)
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return [(sum(len(p) for p, _ in parts), sum(len(q) for _, q in parts), len(parts), over, sum(doc.values()),
             sum(n for pair, n in doc.items() if held[pair] == most[pair[0]]), sum(n * held[pair] for pair, n in doc.items()),
             ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in parts))
            for (parts, over), doc in zip(docs, links)]


@pytest.mark.parametrize("most", [1, 10, 1 << 21])
def test_matrix_product(most):
    rng = np.random.default_rng(most)
    a, b = rng.integers(0, 3, (9, 7)), rng.integers(0, 3, (7, 5))
    got = np.zeros((9, 5), int)
    for rows, cols, vals in alignment.product(*(alignment.csr(*np.nonzero(m), m[np.nonzero(m)], len(m)) for m in (a, b)), 5, most):
        got[rows, cols] += vals
    assert (got == a @ b).all()


@pytest.mark.parametrize("block_bytes", [4 << 20, 200])
def test_same_as_comparing_all_tokens(spark, prose, block_bytes):
    texts = [prose(i, 30) for i in range(12)] + [
        "", None, " ", "  two  spaces ", "\n\n\tx", "It's naïve — 漢字 かな 🙂👩‍👩‍👧 İstanbul", "<|endoftext|> <s> </s> <unk>", "▁x ▁", "a\u0000b",
        "a" * 999, "xyz" * 400, " " * 333, "the cat sat on the mat", "the cat sat on the mat"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    folder = os.environ["TOKENIZER_DIR"]
    got = alignment.align(spark.createDataFrame(rows + [rows[0]], "doc_id long, text string, n_a string").repartition(3),
                          f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", block_bytes=block_bytes).collect()
    want = brute([t or "" for t in texts + [texts[0]]], folder)
    assert len(got) == len(want)
    for row in got:
        expected = want[row.doc_id]
        assert tuple(row)[1:4] + tuple(row)[5:] == expected[:3] + expected[4:], texts[row.doc_id]
        assert expected[3] in (None, row.n_overlaps)


def test_tokens_that_never_end_together():
    """One group of many equal tokens: their pairs are counted, not listed."""
    of_a, of_b, _ = alignment.groups(np.array([1] + [2] * 50_000), np.array([2] * 50_000 + [1]))
    assert of_a.max() == of_b.max() == 0
    ids_a, ids_b = np.full(50_001, 7), np.full(50_001, 9)
    assert [tuple(int(x[0]) for x in part) for part in alignment.linked(ids_a, ids_b, of_a, of_b, 10)] == [(0, 7, 9, 50_001**2)]


def test_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    got = alignment.align(spark.createDataFrame([], "doc_id long, text string"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert got.count() == 0


def test_packed_numbers_come_back_and_marks_take_less_than_a_bit():
    rng = np.random.default_rng(5)
    marks = (rng.random(80_003) < 0.95).astype(np.int64)  # most groups hold one token
    for numbers in (marks, marks[:0], marks[:1], np.zeros(9, np.int64), rng.integers(0, 50_000, 999), np.array([1 << 40, 3])):
        assert alignment.unpack(alignment.pack(numbers)).tolist() == numbers.tolist()
    assert len(alignment.pack(marks)) < len(marks) / 8 * 0.6
