import os

import pytest
from tokenizers import Tokenizer

from moodlens.llm import bpe


@pytest.mark.parametrize("block_bytes", [1 << 24, 100])
def test_same_as_the_library(spark, prose, monkeypatch, block_bytes):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [prose(i) for i in range(20)] + [
        "", None, " \n ", "It's  WE'LL see 12345 'S", "é ́x İSTANBUL ΣΑΣ ß ﬁ", "<|endoftext|> a<|startoftext|>b <|END|>",
        "a b​c   　 d", "漢字 かな 🙂👩‍👩‍👧 \u0000 \x1f\x1c x", "</w> a</w>", "x" * 3000, "many words " * 30000,
    ]
    coder = Tokenizer.from_file(path)
    coder.no_padding(), coder.no_truncation()
    want = []
    for i, t in enumerate(texts):
        ids = coder.encode(t or "", add_special_tokens=False).ids
        want.append((i, ids, coder.decode(ids, skip_special_tokens=False)))
    want += [want[3], want[3]]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1)] * 2
    monkeypatch.setattr(bpe, "BLOCK_BYTES", block_bytes)
    got = bpe.encode(spark.createDataFrame(rows, "doc_id long, text string, tokens int"), path)
    assert sorted((r.doc_id, r.tokens, r.decoded) for r in got.collect()) == sorted(want)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
