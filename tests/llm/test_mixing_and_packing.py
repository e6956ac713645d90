"""Source weights, mixtures, tokens and packed sequences."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellarsync.llm.mixing import mix_sources, temperature_weights
from cellarsync.llm.packing import pack_pieces, plan_patterns, token_pieces
from cellarsync.llm.tokens import Encoder
from odd_rows import no_docs, odd_docs

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_weights_meet_their_targets():
    tokens = np.array([1000.0, 100, 10, 1])
    w = temperature_weights(tokens, repetition=4)
    times = w / tokens
    assert w.sum() == pytest.approx(1) and times.max() / times.min() == pytest.approx(4)
    w = temperature_weights(tokens, entropy=0.8)
    assert -(w * np.log(w)).sum() / np.log(4) == pytest.approx(0.8)
    assert temperature_weights(tokens, repetition=1e9) == pytest.approx([0.25] * 4)
    assert temperature_weights(tokens, entropy=0.01) == pytest.approx(tokens / tokens.sum())


def test_mixture_keeps_all_documents_and_budgets_hold(spark):
    rows = [(i, "a b c d e", "big" if i % 10 else "small" if i % 20 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, repetition=2.0).collect()
    times = Counter(r.doc_id for r in mixed)
    assert set(times) == set(range(4000)) and set(times.values()) == {1, 2}
    share = Counter(r.source for r in mixed)
    assert all(share[r.source] / len(mixed) == pytest.approx(r.mix_weight, abs=0.01) for r in mixed)
    part = mix_sources(docs, repetition=2.0, budget=5000).collect()
    assert len(part) * 5 == pytest.approx(5000, abs=15)


def test_mixture_of_odd_rows(odd_docs, no_docs):
    mixed = mix_sources(odd_docs)
    assert mixed.select(*odd_docs.columns).distinct().count() == odd_docs.distinct().count()
    assert mix_sources(no_docs).count() == 0


def test_columns_with_names_of_working_columns_stay(odd_docs):
    docs = odd_docs.withColumns({c: F.lit(7) for c in ("_block", "_place", "_whole", "tokens", "_group", "_before", "number", "row")})
    mixed = mix_sources(mix_sources(docs))  # the second run replaces the first one's columns
    assert mixed.columns == [*docs.columns, "mix_source", "mix_weight", "mix_pass", "mix_block", "mix_order"]
    assert mixed.where("_block = 7 AND _place = 7 AND _whole = 7 AND tokens = 7").count() == mixed.count() > 0
    pieces = docs.select("_group", "_before", "number", "row", F.lit(5).alias("length"), F.lit("x").alias("offset"))
    packed = pack_pieces(pieces, 16)
    assert packed.columns == ["_group", "_before", "number", "row", "length", "sequence_id", "offset"]
    assert packed.where("_group = 7 AND _before = 7 AND number = 7 AND row = 7 AND offset % 5 = 0").count() == docs.count()


def test_ids_equal_the_tokenizers():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    draw = random.Random(1)
    signs = [*" \n\t'sdtmrevl'a1é.,!中٣ 　😀\0", "'s", "'re", "'ll", "  ", "\0\0\0\0", "<|endoftext|>", "the"]
    texts = [None, "", *("".join(draw.choices(signs, k=draw.randrange(30))) for _ in range(3000))]
    ids, bounds = Encoder(open(TOKENIZER).read()).encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("seed", range(4))
def test_plan_holds_every_piece(seed):
    draw = np.random.default_rng(seed)
    lengths = np.clip(draw.lognormal(4 + seed / 2, 1, 5000).astype(int), 1, 255)
    counts = np.bincount(lengths, minlength=257)
    used, sequences = np.zeros(257, int), 0
    for times, parts in plan_patterns(counts, 256):
        assert sum(parts) <= 256
        np.add.at(used, list(parts), times)
        sequences += times
    assert (used[1:] == counts[1:]).all()
    assert sequences <= 1.02 * max(lengths.sum() / 256, (lengths > 128).sum()) + 1


def test_packed_documents(odd_docs, no_docs):
    found = pack_pieces(token_pieces(odd_docs, TOKENIZER, capacity=256), 256).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    whole, places = defaultdict(list), defaultdict(list)
    for r in found:
        assert len(r.ids) == 4 * r.length and (r.length == 256 or r.piece == 0)
        whole[r.doc_id].append((r.piece, r.start, r.ids))
        places[r.sequence_id].append((r.offset, r.length))
    for spans in places.values():
        spans.sort()
        assert [a for a, _ in spans] == np.cumsum([0, *(n for _, n in spans[:-1])]).tolist() and sum(n for _, n in spans) <= 256
    for r in odd_docs.where("doc_id NOT IN (6, 7)").collect():
        ids = np.frombuffer(b"".join(x for *_, x in sorted(whole[r.doc_id])), "<u4")
        assert ids.tolist() == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
    assert pack_pieces(token_pieces(no_docs, TOKENIZER)).count() == 0
