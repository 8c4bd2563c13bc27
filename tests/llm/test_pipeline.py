import os
from collections import Counter

import corpus_pipeline
from tokenizers import Tokenizer

from moodlens.llm import mixing


def test_from_documents_to_tokens(spark, prose, scratch):
    a, b, c, shared = prose(1, 200), prose(2, 200), prose(3, 200), prose(4, 80)
    rows = [
        (1, f"{a}\n{shared}", "en", "x", 0), (2, f"{b}\n{shared}", "en", "x", 0), (3, f"{a}\n{shared}\n\n", "en", "y", 0), (4, c, "de", None, 0),
        (5, None, "en", "x", 0), (6, "", None, "y", 0), (7, " \n\n", "en", "y", 0), (8, "too short", "en", "x", 0), (9, "again " * 90, "en", "x", 0),
        (4, c, "de", None, 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality rules"](spark, docs, scratch)
    assert Counter(r.doc_id for r in good.collect()) == {1: 1, 2: 1, 3: 1, 4: 2}
    once = stages["line dedup"](spark, good, scratch)
    assert {(r.doc_id, r.text, r.n_chars) for r in once.collect()} == {(1, f"{a}\n{shared}", len(a) + 1 + len(shared)), (2, b, len(b)), (4, c, len(c))}
    single = stages["near duplicates"](spark, once, scratch)
    assert sorted(r.doc_id for r in single.collect()) == [1, 2, 4] and single.columns == docs.columns
    docs.write.parquet(f"{scratch}/documents.parquet")
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coder.no_truncation(), coder.no_padding()
    text = {1: f"{a}\n{shared}", 2: b, 4: c}
    copies = {r.doc_id: r.mix.copies for r in mixing.mix(single).collect()}
    got = corpus_pipeline.run(spark, scratch).collect()
    assert Counter(r.doc_id for r in got) == {k: v for k, v in copies.items() if v}
    assert all(r.tokens == coder.encode(text[r.doc_id], add_special_tokens=False).ids and r.n_tokens == len(r.tokens) for r in got)
