"""Token ids of whole text columns by a byte-level BPE file of the tokenizers library.

Such tokenizers cut a text into words and encode each word on its own, so the ids of
frequent words are kept in a table of fixed size. Words are cut and looked up for whole
blocks of text at once; only words that are not in the table go through the library.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gaugeline.llm import spans

_SPACE, _LETTER, _NUMBER, _OTHER, _UNKNOWN = range(5)
_SLOTS, _SHIFT, _WIDTH = 1 << 21, np.uint64(43), 6


def default_tokenizer() -> str:
    """Path of the byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordTokenizer:
    """Encode columns of texts to 16-bit ids; special tokens in a text are ordinary text."""

    def __init__(self, path: str) -> None:
        self.path = path
        self.tokenizer = None

    def __reduce__(self):
        return _shared, (self.path,)

    def _load(self) -> None:
        self.tokenizer = Tokenizer.from_file(self.path)
        self.tokenizer.encode_special_tokens = True
        self.classes, self.learned = np.full(1 << 16, _UNKNOWN, np.uint8), set()
        self.keys = np.zeros(_SLOTS, np.uint64)
        self.ids = np.zeros((_SLOTS, _WIDTH), np.uint16)
        self.lengths = np.zeros(_SLOTS, np.uint8)
        # A token is written with one letter for each of its bytes.
        self.widths = np.array([len(self.tokenizer.id_to_token(i)) for i in range(self.tokenizer.get_vocab_size())])
        self.symbols = spans.mix(np.arange(1, 1 << 16 | 1, dtype=np.uint64))

    def _learn_classes(self, first: int) -> None:
        """Ask the tokenizer which of 4096 characters join letters, numbers and other signs."""
        points = [c for c in range(first, first + 4096) if not 0xD800 <= c < 0xE000]
        self.classes[points] = _SPACE
        for kind, sign in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            # Each character follows the sign and a blank line; joined ones make one word.
            text = "".join(f"\n\n{sign}{chr(c)}" for c in points)
            words = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            joined = {a + 1 for _, (a, b) in words if b - a >= 2 and text[a] == sign}
            self.classes[[c for i, c in enumerate(points) if 4 * i + 3 in joined]] = kind
        self.learned.add(first)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in order, and each row's offsets in them; null is empty."""
        if self.tokenizer is None:
            self._load()
        texts = column.cast(pa.large_string()).fill_null("").to_pylist()
        ids, counts, at = [np.zeros(0, np.uint16)], [np.zeros(0, np.int64)], 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size + len(texts[end]) < spans.BLOCK):
                size += len(texts[end])
                end += 1
            block, n = self._encode(texts[at:end])
            ids.append(block)
            counts.append(n)
            at = end
        return np.concatenate(ids), np.concatenate(([0], np.cumsum(np.concatenate(counts))))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.array([len(t) for t in texts])
        for block in np.flatnonzero(np.bincount(points >> 12)) if len(points) else []:
            if block < 16 and block << 12 not in self.learned:
                self._learn_classes(int(block) << 12)
        if len(points) and points.max() >= 1 << 16:
            found = [np.array(e.ids, np.uint16) for e in
                     self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.concatenate(found), np.array([len(f) for f in found])
        if not len(points):
            return np.zeros(0, np.uint16), sizes
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        starts = self._word_starts(points, offsets[:-1][sizes > 0])
        ends = np.append(starts[1:], len(points))
        keys, = spans.HASH(self.symbols[points], (starts, ends))
        slots = (keys >> _SHIFT).astype(np.int64)
        known = self.keys[slots] == keys
        lengths = np.where(known, self.lengths[slots], 0).astype(np.int64)
        at = np.flatnonzero(~known)
        missed, first, place = np.unique(keys[at], return_index=True, return_inverse=True)
        flat, new = self._encode_words(points, starts[at][first], ends[at][first])
        lengths[at] = new[place]
        to = np.cumsum(lengths) - lengths
        out = np.empty(int(lengths.sum()), np.uint16)
        for i in range(_WIDTH):
            longer = np.flatnonzero(known & (lengths > i))
            out[to[longer] + i] = self.ids[slots[longer], i]
        out[_ragged(to[at], lengths[at])] = flat[_ragged((np.cumsum(new) - new)[place], lengths[at])]
        self._keep(missed, flat, new)
        rows = np.searchsorted(offsets, starts, "right") - 1
        return out, np.bincount(rows, lengths, len(texts)).astype(np.int64)

    def _encode_words(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                      ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of single words, and how many each has.

        Words go through the library many at a time. A line break before each word that has
        no blank of its own keeps it apart from the one before.
        """
        if not len(starts):
            return np.zeros(0, np.uint16), np.zeros(0, np.int64)
        kind, size = self.classes[points], ends - starts
        white = kind[ends - 1] == _SPACE
        apart = (points[starts] != 32) | white
        total = size + apart
        text = np.full(int(total.sum()), 10, np.uint32)
        at = np.cumsum(total) - total
        text[_ragged(at + apart, size)] = points[_ragged(starts, size)]
        letters = text.tobytes().decode("utf-32-le")
        cuts = [*range(0, len(starts), 200), len(starts)]
        places = np.append(at, len(text))[cuts]
        found = self.tokenizer.encode_batch_fast(
            [letters[a:b] for a, b in zip(places[:-1], places[1:], strict=True)], add_special_tokens=False)
        ids = np.array([i for e in found for i in e.ids], np.uint16)
        width = np.concatenate(([0], np.cumsum(1 + (text > 0x7F) + (text > 0x7FF))))
        done = np.concatenate(([0], np.cumsum(self.widths[ids])))
        low = np.searchsorted(done, width[at + apart])
        counts = np.searchsorted(done, width[at + total]) - low
        flat = ids[_ragged(low, counts)]
        if white.any():  # runs of white space would join the line breaks around them
            parts = np.split(flat, np.cumsum(counts)[:-1])
            for i in np.flatnonzero(white):
                word = points[starts[i]: ends[i]].tobytes().decode("utf-32-le")
                parts[i] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint16)
                counts[i] = len(parts[i])
            flat = np.concatenate(parts)
        return flat, counts

    def _keep(self, keys: np.ndarray, flat: np.ndarray, lengths: np.ndarray) -> None:
        """Remember short words whose place in the table is free; frequent ones come first."""
        slots, begin = (keys >> _SHIFT).astype(np.int64), np.cumsum(lengths) - lengths
        free = np.flatnonzero((lengths <= _WIDTH) & (self.lengths[slots] == 0))
        slots, first = np.unique(slots[free], return_index=True)
        free = free[first]
        self.keys[slots], self.lengths[slots] = keys[free], lengths[free]
        padded = np.append(flat, np.zeros(_WIDTH, np.uint16))
        for i in range(_WIDTH):
            self.ids[slots, i] = padded[begin[free] + i]

    def _word_starts(self, points: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Where words begin: runs of one class, led by at most one blank."""
        kind = self.classes[points]
        n = len(points)
        new = np.zeros(n + 1, bool)  # a text begins
        new[borders] = new[n] = True
        start = np.ones(n, bool)
        start[1:] = kind[1:] != kind[:-1]
        start |= new[:-1]
        space, blank = kind == _SPACE, points == 32
        # The last blank of a run goes to the word after it; other white space stands alone.
        after = np.zeros(n, bool)
        after[:-1] = space[:-1] & ~space[1:] & ~new[1:-1]
        start |= after
        joined = np.flatnonzero(after & blank) + 1
        start[joined] = False
        quote = np.flatnonzero((points == 39) & start)
        if len(quote):
            self._split_endings(points, new, start, quote)
        return np.flatnonzero(start)

    @staticmethod
    def _split_endings(points: np.ndarray, new: np.ndarray, start: np.ndarray, quote: np.ndarray) -> None:
        """English endings after an apostrophe are words: 's 't 'm 'd 're 've 'll."""
        padded = np.append(points, [0, 0, 0])
        one, two = padded[quote + 1], padded[quote + 2]
        inside = ~new[np.minimum(quote + 1, len(points))]
        short = inside & np.isin(one, [ord(c) for c in "stmd"])
        long = inside & ~new[np.minimum(quote + 2, len(points))] & (
            ((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e")))
            | ((one == ord("l")) & (two == ord("l"))))
        start[quote[short | long] + 1] = False
        ends = np.concatenate((quote[short] + 2, quote[long] + 3))
        ends = ends[ends < len(points)]
        start[ends] = True


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of ranges that begin at ``starts``."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


_LOADED: dict[str, WordTokenizer] = {}


def _shared(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, so that its table of words lasts."""
    return _LOADED.setdefault(path, WordTokenizer(path))
