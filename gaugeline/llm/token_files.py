"""Compressed files of token ids that split into independent, checksummed blocks.

Ids are predicted from the two ids before (order 2), the one before (order 1) and the most
frequent one so far (order 0). The predictions are mixed with weights that adapt to their
success, and a range coder (in its last-in, first-out form) spends few bits on ids that the
mixture expects. All other ids share the rest of the range by their frequency in the segment,
whose header holds the table. Every block starts afresh, so any block can be read with the
header alone. The blocks of a segment are coded side by side, one array lane for each.

A segment holds whole documents in order. Segments are rows of a Parquet table, which makes
writing atomic and works on any storage that Spark reaches.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import spans
from gaugeline.llm.numbering import running_total
from gaugeline.llm.tokens import WordTokenizer
from gaugeline.session import new_workspace

MAGIC = b"TIDS2\0"
BLOCK, SEGMENT = 1024, 4 << 20
_BITS = 20
_TOTAL, _MIXED = 1 << _BITS, (1 << _BITS) * 15 // 16
_CONTEXTS = 9  # bits of the place of a context


def shares_of(ids: np.ndarray) -> np.ndarray:
    """Shares of 65,536 for all ids by frequency; each id that occurs has one at least."""
    counts = np.bincount(ids, minlength=1 << 16)
    used = np.count_nonzero(counts)
    shares = counts * ((1 << 16) - used) // max(1, len(ids)) + (counts > 0)
    shares[counts.argmax()] += (1 << 16) - shares.sum()
    return shares


class Mixture:
    """Order-0 to order-2 predictions of the next id for many blocks at once.

    ``common`` holds the shares that ids get where no prediction fits.
    """

    def __init__(self, lanes: int, common: np.ndarray) -> None:
        self.common, self.first = common, np.cumsum(common) - common
        self.owner = np.repeat(np.arange(1 << 16), common)
        self.lane = np.arange(lanes) << _CONTEXTS
        self.seen = [np.zeros(lanes << _CONTEXTS, np.uint16) for _ in range(2)]
        self.counts = np.zeros(lanes << _CONTEXTS, np.uint16)
        self.most, self.top = np.zeros(lanes, np.uint16), np.zeros(lanes, np.int64)
        self.trust = [np.full(lanes, 1 << 14, np.int64) for _ in range(3)]
        self.one, self.two = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)

    def predict(self) -> None:
        """Set the candidates and the share of the range that each of them gets."""
        self.places = [self.lane + (((self.one * 40503 + self.two * 30011) >> 5) & 511),
                       self.lane + ((self.one * 40503 >> 5) & 511)]
        second, first, most = self.seen[0][self.places[0]], self.seen[1][self.places[1]], self.top
        a = _MIXED * self.trust[0] >> 16
        b = (_MIXED - a) * self.trust[1] >> 16
        c = (_MIXED - a - b) * self.trust[2] >> 16
        # Orders that agree add their weights.
        same = first == second
        a, b = a + b * same, b * ~same
        same, other = most == second, (most == first) & (most != second)
        a, b, c = a + c * same, b + c * other, c * ~(same | other)
        self.candidates, self.shares = (second, first, most), (a, b, c)
        self.each = (_TOTAL - a - b - c) >> 16

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the range of each lane's id."""
        a, b, c = self.shares
        second, first, most = self.candidates
        start, size = a + b + c + self.first[ids] * self.each, self.common[ids] * self.each
        start, size = np.where((ids == most) & (c > 0), a + b, start), np.where((ids == most) & (c > 0), c, size)
        start, size = np.where((ids == first) & (b > 0), a, start), np.where((ids == first) & (b > 0), b, size)
        hit = (ids == second) & (a > 0)
        return np.where(hit, 0, start), np.where(hit, a, size)

    def resolve(self, value: np.ndarray) -> np.ndarray:
        """The id whose range holds each lane's value."""
        a, b, c = self.shares
        second, first, most = self.candidates
        ids = self.owner[np.clip((value - a - b - c) // self.each, 0, 65535)]
        ids = np.where(value < a + b + c, most, ids)
        ids = np.where(value < a + b, first, ids)
        return np.where(value < a, second, ids)

    def learn(self, ids: np.ndarray) -> None:
        """Adapt to the ids that came."""
        missed = np.ones(len(ids), bool)
        for trust, candidate in zip(self.trust, self.candidates, strict=True):
            hit = ids == candidate
            trust += np.where(missed, ((hit * 64000 + 500) - trust) >> 4, 0)
            missed &= ~hit
        short = ids.astype(np.uint16)
        for seen, place in zip(self.seen, self.places, strict=True):
            seen[place] = short
        place = self.lane + (ids & 511)
        count = self.counts[place] + np.uint16(1)
        self.counts[place] = count
        better = count >= self.most
        self.most, self.top = np.where(better, count, self.most), np.where(better, ids, self.top)
        self.two, self.one = self.one, ids


def encode(ids: np.ndarray) -> bytes:
    """Ids below 65,536 as a segment: a header, an entry for each block, and their codes."""
    lanes = -(-len(ids) // BLOCK)
    common = shares_of(ids)
    padded = np.full(lanes * BLOCK, common.argmax())
    padded[: len(ids)] = ids
    steps = np.ascontiguousarray(padded.reshape(lanes, BLOCK).T)[: min(len(ids), BLOCK)]
    model = Mixture(lanes, common)
    starts, sizes = np.empty(steps.shape, np.uint32), np.empty(steps.shape, np.uint32)
    for i, now in enumerate(steps):
        model.predict()
        starts[i], sizes[i] = model.interval(now)
        model.learn(now)
    state = np.full(lanes, 1 << 32, np.uint64)
    words, used = np.zeros((lanes, len(steps) + 2), "<u4"), np.zeros(lanes, np.int64)
    for start, size in zip(starts[::-1].astype(np.uint64), sizes[::-1].astype(np.uint64), strict=True):
        full = np.flatnonzero(state >> np.uint64(64 - _BITS) >= size)
        words[full, used[full]] = state[full] & np.uint64(0xFFFFFFFF)
        used[full] += 1
        state[full] >>= np.uint64(32)
        whole = state // size
        state = (whole << np.uint64(_BITS)) + (state - whole * size) + start
    for half in (state & np.uint64(0xFFFFFFFF), state >> np.uint64(32)):
        words[np.arange(lanes), used] = half
        used += 1
    table = zlib.compress(common.astype("<u4").tobytes())
    out = [MAGIC, struct.pack("<III", len(ids), lanes, len(table)), table]
    codes = [words[i, :n][::-1].tobytes() for i, n in enumerate(used)]
    for i, code in enumerate(codes):
        own = np.asarray(ids[i * BLOCK: (i + 1) * BLOCK])
        out.append(struct.pack("<II", len(code) // 4, zlib.crc32(own.astype("<u4"))))
    return b"".join(out + codes)


def decode(data: bytes) -> np.ndarray:
    """Ids of a segment; raises ``ValueError`` if any block does not match its checksum."""
    if data[: len(MAGIC)] != MAGIC:
        raise ValueError("not a segment of token ids")
    total, lanes, size = struct.unpack_from("<III", data, len(MAGIC))
    head = len(MAGIC) + 12 + size
    common = np.frombuffer(zlib.decompress(data[head - size: head]), "<u4").astype(np.int64)
    entries = np.frombuffer(data, "<u4", 2 * lanes, head).reshape(lanes, 2)
    words = np.append(np.frombuffer(data, "<u4", offset=head + 8 * lanes), np.uint32(0)).astype(np.uint64)
    at = np.cumsum(entries[:, 0], dtype=np.int64) - entries[:, 0]
    last = len(words) - 1
    state = words[np.minimum(at, last)] << np.uint64(32) | words[np.minimum(at + 1, last)]
    at += 2
    model, out = Mixture(lanes, common), np.empty((min(total, BLOCK), lanes), np.uint16)
    mask = np.uint64(_TOTAL - 1)
    for row in out:
        model.predict()
        value = (state & mask).astype(np.int64)
        now = model.resolve(value) & 0xFFFF
        start, size = model.interval(now)
        state = size.astype(np.uint64) * (state >> np.uint64(_BITS)) + (value - start).astype(np.uint64)
        low = np.flatnonzero(state < 1 << 32)
        state[low] = state[low] << np.uint64(32) | words[np.minimum(at[low], last)]
        at[low] += 1
        model.learn(now)
        row[:] = now
    ids = np.ascontiguousarray(out.T).ravel()[:total]
    for i, expected in enumerate(entries[:, 1]):
        if zlib.crc32(ids[i * BLOCK: (i + 1) * BLOCK].astype("<u4")) != expected:
            raise ValueError(f"block {i} does not match its checksum")
    return ids


class _Writer:
    SCHEMA = "part long, segment long, doc_ids array<long>, lengths array<long>, ids binary"

    def __init__(self, tokenizer: WordTokenizer, end_id: int) -> None:
        self.tokenizer, self.end_id = tokenizer, end_id

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        docs, lengths, ids, size = [], [], [], 0
        for batch in spans.slices(batches, "text"):
            found, offsets = self.tokenizer(batch.column("text"))
            ends = np.insert(found, offsets[1:], np.uint16(self.end_id))
            counts = np.diff(offsets) + 1
            at = np.concatenate(([0], np.cumsum(counts)))
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                docs.append(doc_id)
                lengths.append(int(counts[i]))
                ids.append(ends[at[i]: at[i + 1]])
                size += counts[i]
                if size >= SEGMENT:
                    yield self._segment(part, segment, docs, lengths, ids)
                    docs, lengths, ids, size, segment = [], [], [], 0, segment + 1
        if docs:
            yield self._segment(part, segment, docs, lengths, ids)

    @staticmethod
    def _segment(part: int, segment: int, docs: list, lengths: list, ids: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int64()), pa.array([segment], pa.int64()), pa.array([docs], pa.list_(pa.int64())),
             pa.array([lengths], pa.list_(pa.int64())), pa.array([encode(np.concatenate(ids))], pa.binary())],
            ["part", "segment", "doc_ids", "lengths", "ids"])


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Write the ids of all texts to ``path`` in ascending ``doc_id`` order (nulls first).

    ``tokenizer`` is the path of a byte-level BPE file. Each document ends with ``end_id``;
    null texts have that id alone.
    """
    writer = _Writer(WordTokenizer(tokenizer), end_id)
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(writer, writer.SCHEMA).write.parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, n = decode(row["ids"]), len(row["lengths"])
            at = np.concatenate(([0], np.cumsum(row["lengths"])))
            place = (row["segment"] << 32) + np.arange(n)
            for low in range(0, n, 10_000):
                high = min(n, low + 10_000)
                own = [ids[at[i]: at[i + 1]].astype("<u4").tobytes() for i in range(low, high)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(high - low, row["part"])), pa.array(place[low:high]),
                     pa.array(row["doc_ids"][low:high], pa.int64()), pa.array(row["lengths"][low:high], pa.int64()),
                     pa.array([zlib.crc32(x) for x in own], pa.int64()), pa.array(own, pa.binary())],
                    ["part", "place", "doc_id", "n_tokens", "ids_crc32", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``part`` and ``place`` (their order), ``doc_id``,
    ``n_tokens``, ``ids_crc32`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    return spark.read.parquet(path).mapInArrow(
        _read, "part long, place long, doc_id long, n_tokens long, ids_crc32 long, ids binary")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies among all ids of token files, from decoding them all."""
    folder = new_workspace(spark, "token-index")
    read_tokens(spark, path).drop("ids").write.parquet(folder)
    return running_total(spark.read.parquet(folder), "part", "place", "n_tokens", "start").select(
        "doc_id", "start", "n_tokens", "ids_crc32")
