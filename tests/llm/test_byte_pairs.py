"""Byte-pair ids against the tiktoken library, and back."""

import random

import tiktoken

from gaugeline.llm.byte_pairs import WORDS, BytePairs, decode_ids, default_ranks, encode_texts


def _library(pairs: BytePairs) -> tiktoken.Encoding:
    return tiktoken.Encoding("same", pat_str=WORDS, special_tokens={},
                             mergeable_ranks={raw: rank for rank, raw in enumerate(pairs.raw)})


def test_equals_the_library_on_joined_tokens_and_long_runs():
    pairs, rng = BytePairs(default_ranks()), random.Random(5)
    library = _library(pairs)
    texts = [b"".join(rng.choices(pairs.raw, k=rng.randrange(1, 7))).decode("utf-8", "ignore") for _ in range(5000)]
    texts += ["".join(rng.choices("abehint' -=\n", k=rng.randrange(60))) for _ in range(5000)]
    texts += ["x" * 30_000, "-" * 30_000, "ab" * 15_000, "word " * 40_000, " " * 70_000 + "end", "<|endoftext|>"]
    for text in texts:
        assert pairs.encode(text).tolist() == library.encode_ordinary(text), repr(text[:80])


def test_columns_round_trip_with_nulls_and_clashing_names(spark):
    texts = ["A text, isn't it?", "", None, "  two\n\nlines ", "Füße 漢字 😀", "A text, isn't it?"]
    docs = spark.createDataFrame([(i, t, "old", "old") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string, decoded string")
    encoded = encode_texts(docs, default_ranks())
    library = _library(BytePairs(default_ranks()))
    for row in decode_ids(encoded, default_ranks()).collect():
        assert row.ids == library.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded).decode() == (texts[row.doc_id] or "")
    assert decode_ids(encode_texts(docs.limit(0), default_ranks()), default_ranks()).count() == 0
