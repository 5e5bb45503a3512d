"""The word-wise tokenizer against the tokenizers library on whole texts."""

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gaugeline.llm.tokens import WordTokenizer, default_tokenizer


def test_equals_the_library_on_random_texts():
    rng = random.Random(3)
    alphabet = ["a", "s", "t", "re", "ll", "é", "ß", "1", "²", "٣", "'", "'s", "'re", "!", "_", " ", "  ", "\n",
                "\t", " ", "　", "​", "\x1c", "\x85", "ж", "漢", "é", "the", " of", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(3000)]
    texts += [None, "", " ", "\n\n", "😀 smile", "x" * 50_000]
    library = Tokenizer.from_file(default_tokenizer())
    library.encode_special_tokens = True
    encode = WordTokenizer(default_tokenizer())
    for _ in range(2):  # the second time from the table of known words
        ids, offsets = encode(pa.array(texts))
        for i, text in enumerate(texts):
            expected = library.encode(text or "", add_special_tokens=False).ids
            assert np.array_equal(ids[offsets[i]:offsets[i + 1]], expected), repr(text)
