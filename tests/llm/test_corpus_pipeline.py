"""The whole way from documents to packed token ids."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from odd_rows import odd_docs, sentence


def test_texts_come_back_from_their_sequences(spark, odd_docs, tmp_path):
    docs = odd_docs.select("doc_id", "text", "lang", "source", "n_chars")
    secret = "password = zX9kQ2mWv7Lp " + sentence(99)  # made up for this test
    docs.union(spark.createDataFrame([(99, secret, "en", "web", len(secret))], docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    sequences = defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans in sequences.values():
        spans.sort()
        assert [a for a, _ in spans] == np.cumsum([0, *(n for _, n in spans[:-1])]).tolist() and sum(n for _, n in spans) <= 1024
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rebuilt = {r.doc_id: tokenizer.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()) for r in packed if r.length < 1024}
    assert rebuilt[20] == sentence(20)
    assert rebuilt[99] == secret.replace("password = zX9kQ2mWv7Lp", "[assign]")
    assert not {1, 2, 3, 4} & {r.doc_id for r in packed}  # nothing to read in these
