"""Byte-level BPE ids of whole texts by a file of ranks, and texts from ids.

A text is cut into words by a pattern, and each word is encoded on its own. Its bytes are
read as Latin-1 text, in which an Aho-Corasick automaton finds the longest token at every
place. Encoding takes the longest token, as long as it may stand next to the one before:
merging the bytes of both must give just these two. Where none fits, it takes back the last
token and tries a shorter one. A place that failed is not tried again, so time follows the
length of the word, and the result is exactly that of merging pairs by rank.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from gaugeline.llm.columns import add_columns

#: Words of byte-level BPE vocabularies: endings, letters, numbers, other signs, white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORDS = regex.compile(WORDS)
#: A place where a word always ends: before white space that follows something else.
_BORDER = regex.compile(r"\S(?=\s)")
_PIECE = 1 << 16
_LONGEST, _MOST = 40, 1 << 18  # letters and number of remembered words


def default_ranks() -> str:
    """Path of the rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class BytePairs(dict):
    """Encode words to 32-bit ids in bytes. Short words are remembered; the dict holds them."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.path = path
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        self.tokens = [""] * (max(self.ranks.values()) + 1)
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            self.automaton.add_word(token, rank)
        self.widest = max(map(len, self.ranks))
        self.raw = [token.encode("latin-1") for token in self.tokens]
        self.beside: dict[tuple[int, int], bool] = {}
        self.shorter = array("i", [self._prefix(token) for token in self.tokens])

    def __reduce__(self):
        return _shared, (self.path,)

    def _prefix(self, token: str) -> int:
        """The longest token that ``token`` begins with, but for itself, or -1."""
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), -1)

    def _merged(self, word: str) -> list[str]:
        """The word's tokens by merging neighbours, least rank first, leftmost of equals."""
        parts = list(word)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, len(self.tokens)) for a, b in zip(parts[:-1], parts[1:], strict=True)]
            least = min(ranks)
            if least == len(self.tokens):
                break
            at = ranks.index(least)
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, left: int, right: int) -> bool:
        """Find out whether merging the bytes of two tokens gives the same two."""
        if len(self.beside) >= _MOST:
            self.beside.clear()
        a, b = self.tokens[left], self.tokens[right]
        fits = self.beside[left, right] = self._merged(a + b) == [a, b]
        return fits

    def _longest(self, text: str, at: int) -> int:
        """The longest token at a place of the text."""
        head = text[at: at + self.widest]
        size = self.automaton.longest_prefix(head)  # of a token, but maybe none itself
        while head[:size] not in self.ranks:
            size -= 1
        return self.ranks[head[:size]]

    def encode_word(self, word: str) -> array:
        """Ids of a word."""
        text = word.encode().decode("latin-1")
        whole = self.ranks.get(text)
        if whole is not None:
            return array("i", [whole])
        tokens, shorter, beside = self.tokens, self.shorter, self.beside
        failed, ids, at, size = bytearray(len(text) + 1), array("i"), 0, len(text)
        token, last = self._longest(text, 0), -1
        while at < size:
            while token >= 0:
                end = at + len(tokens[token])
                if not failed[end]:
                    fits = last < 0 or beside.get((last, token))
                    if fits or fits is None and self._fits(last, token):
                        break
                token = shorter[token]
            if token >= 0:
                ids.append(token)
                at, last = end, token
                token = self._longest(text, at) if at < size else -1
            else:
                failed[at] = 1
                token = ids.pop()
                at -= len(tokens[token])
                token, last = shorter[token], ids[-1] if ids else -1
        return ids

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_word(word).tobytes()
        if len(word) <= _LONGEST:
            if len(self) >= _MOST:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text."""
        return np.frombuffer(b"".join(
            b"".join(map(self.__getitem__, _WORDS.findall(text, a, b))) for a, b in _pieces(text)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a text's ids."""
        return b"".join(map(self.raw.__getitem__, ids.tolist()))


def _pieces(text: str) -> Iterator[tuple[int, int]]:
    """Cut a long text between words, so that only a part of them is in memory."""
    at = 0
    while at < len(text):
        border = _BORDER.search(text, at + _PIECE) if len(text) - at > _PIECE else None
        end = border.end() if border else len(text)
        yield at, end
        at = end


_LOADED: dict[str, BytePairs] = {}


def _shared(path: str) -> BytePairs:
    """One vocabulary for each worker process, so that its words last."""
    if path not in _LOADED:
        _LOADED[path] = BytePairs(path)
    return _LOADED[path]


class _Encoder:
    def __init__(self, pairs: BytePairs) -> None:
        self.pairs = pairs

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        ids = [self.pairs.encode(text or "") for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]


class _Decoder:
    def __init__(self, pairs: BytePairs) -> None:
        self.pairs = pairs

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids.values is None else self.pairs.decode(ids.values.to_numpy())
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with the ``ids`` of each ``text`` by the rank file at ``ranks``.

    Null texts are empty and have no ids. Strings of special tokens are ordinary text. A
    column ``ids`` is replaced; all others stay.
    """
    return add_columns(docs, _Encoder(BytePairs(ranks)), "ids array<int>", 1 << 20)


def decode_ids(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with the bytes that ``ids`` stand for in ``decoded``; null stays null."""
    docs = docs.drop("decoded")
    fields = StructType([*docs.schema.fields, StructField("decoded", BinaryType())])
    return docs.mapInArrow(_Decoder(BytePairs(ranks)), fields)
