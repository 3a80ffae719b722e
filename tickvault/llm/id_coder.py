"""A range coder for token ids that mixes predictions of three contexts.

Ids are cut into blocks of BLOCK ids. Each block starts with an empty model and
has its own checksum, so damage stays within a block. Within a block an id is
predicted by how often it occurs in the whole payload (order 0), by what
followed the last id (order 1) and by what followed the last two (order 2). The
weights of the latter two follow their success so far. All blocks of a payload
are coded in step, one id of each at a time, with numpy.

Payload, little-endian: magic, number of ids (u64), bytes of the packed frequency
table (u32); the table; for each block its length in 32-bit words (u32) and the
CRC-32 of its ids as 32-bit integers (u32); the words of all blocks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDRC0001"
HEAD = struct.Struct("<8sQI")
BLOCK = 2048
#: Sum of the order-0 frequencies; also the largest number of different ids.
TOTAL = 1 << 18
#: Slots for contexts in each block, and the most that a prediction weighs.
SLOTS = 512
MOST = 16 * TOTAL

U = np.uint64
#: The coded range is kept at or above this size, and moves on by words of 32 bits.
WORD, SHORT = U(32), U(1 << 32)
FULL = (1 << 64) - 1


def _frequencies(ids: np.ndarray) -> np.ndarray:
    counts = np.bincount(ids)
    present = counts > 0
    if present.sum() > TOTAL:
        raise ValueError(f"more than {TOTAL} different ids")
    scaled = counts * (TOTAL - int(present.sum())) // len(ids) + present
    scaled[np.argmax(scaled)] += TOTAL - scaled.sum()
    return scaled


class _Mixer:
    """The model of all blocks: one lane for each."""

    def __init__(self, lanes: int, frequency: np.ndarray):
        self.frequency = frequency.astype(np.int32)
        self.start = (np.cumsum(frequency) - frequency).astype(np.int32)
        self.base = np.arange(lanes) * SLOTS
        self.tables = [np.full(lanes * SLOTS, -1, np.int32) for _ in range(2)]
        self.trust = [np.full(lanes, TOTAL >> 6, np.int32) for _ in range(2)]
        self.last = self.before = np.zeros(lanes, np.int32)

    def predict(self) -> np.ndarray:
        """Look up what followed each context; returns the sum of all weights."""
        self.slots = [self.base + (self.last & SLOTS - 1), self.base + (self.last * 5 + self.before & SLOTS - 1)]
        self.guess = [table[slots] for table, slots in zip(self.tables, self.slots)]
        self.weight = [trust * (guess >= 0) for trust, guess in zip(self.trust, self.guess)]
        return self.weight[0] + self.weight[1] + TOTAL

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids in the mixed distribution."""
        start, width = self.start.take(ids), self.frequency.take(ids)
        self.right = [np.flatnonzero(guess == ids) for guess in self.guess]
        for guess, right, weight in zip(self.guess, self.right, self.weight):
            start += weight * (guess < ids)
            width[right] += weight[right]
        return start, width

    def find(self, at: np.ndarray, inverse: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the positions ``at``."""
        (one, two), (weight, other) = self.guess, self.weight
        for start, extra in ((self.start[one] + other * (two < one), weight), (self.start[two], other)):
            at = np.minimum(at, np.maximum(at - extra, start))
        return inverse.take(at)

    def learn(self, ids: np.ndarray) -> None:
        """Note what followed, and trust a context more if it was right and less if it was wrong."""
        for table, slots, right, trust, weight in zip(self.tables, self.slots, self.right, self.trust, self.weight):
            more = trust[right]
            more += MOST - more >> 3
            trust -= weight >> 2
            trust[right] = more
            np.maximum(trust, TOTAL >> 10, out=trust)
            table[slots] = ids
        self.before, self.last = self.last, ids


def encode(ids: np.ndarray) -> bytes:
    """Pack an array of non-negative ids."""
    ids = np.asarray(ids, np.int32)
    if not len(ids):
        return HEAD.pack(MAGIC, 0, 0)
    frequency = _frequencies(ids)
    table = zlib.compress(frequency.astype("<u4").tobytes(), 6)
    lanes = -(-len(ids) // BLOCK)
    sums = [zlib.crc32(ids[i:i + BLOCK].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK)]
    steps = np.ascontiguousarray(np.r_[ids, np.full(lanes * BLOCK - len(ids), ids[-1], np.int32)].reshape(lanes, BLOCK).T)
    model = _Mixer(lanes, frequency)
    low, span = np.zeros(lanes, U), np.full(lanes, FULL, U)
    # An id takes a word at most. A word can still get a carry, so it has room for more than 32 bits.
    # The blocks' words of one number lie together, since they are written at about the same time.
    words, place = np.zeros((BLOCK + 3) * lanes, U), np.arange(lanes) + lanes
    for now in steps:
        total = model.predict()
        start, size = model.interval(now)
        model.learn(now)
        step = span // total.astype(U)
        moved = low + step * start.astype(U)
        carry = np.flatnonzero(moved < low)
        if len(carry):
            words[place[carry] - lanes] += U(1)
        low, span = moved, step * size.astype(U)
        due = np.flatnonzero(span < SHORT)
        if len(due):
            out = low[due]
            words[place[due]] = out >> WORD
            place[due] += lanes
            low[due] = out << WORD
            span[due] <<= WORD
    for _ in range(2):
        words[place] = low >> WORD
        place += lanes
        low = low << WORD
    length = place // lanes
    words = np.ascontiguousarray(words.reshape(-1, lanes)[:length.max()].T)
    while len(over := np.argwhere(words >= SHORT)):
        words[over[:, 0], over[:, 1]] -= SHORT
        np.add.at(words, (over[:, 0], over[:, 1] - 1), U(1))
    used = np.arange(words.shape[1]) < length[:, None]
    used[:, 0] = False  # carries never reach past the first word
    return b"".join([HEAD.pack(MAGIC, len(ids), len(table)), table, (length - 1).astype("<u4").tobytes(),
                     np.array(sums, "<u4").tobytes(), words[used].astype("<u4").tobytes()])


def decode(payload: bytes) -> np.ndarray:
    """The ids of a payload. Raises ValueError if a block's checksum doesn't fit."""
    magic, n, size = HEAD.unpack_from(payload)
    if magic != MAGIC:
        raise ValueError("not a payload of packed ids")
    if not n:
        return np.zeros(0, np.int32)
    at = HEAD.size + size
    frequency = np.frombuffer(zlib.decompress(payload[HEAD.size:at]), "<u4").astype(np.int64)
    lanes = -(-n // BLOCK)
    length, sums = np.frombuffer(payload, "<u4", 2 * lanes, at).reshape(2, lanes)
    words = np.r_[np.frombuffer(payload, "<u4", int(length.sum()), at + 8 * lanes), np.zeros(BLOCK, "<u4")].astype(U)
    inverse = np.repeat(np.arange(len(frequency), dtype=np.int32), frequency)
    model = _Mixer(lanes, frequency)
    place = np.cumsum(length.astype(np.int64)) - length + 2
    ahead, span = words[place - 2] << WORD | words[place - 1], np.full(lanes, FULL, U)
    steps = np.empty((BLOCK, lanes), np.int32)
    for i in range(BLOCK):
        total = model.predict()
        step = span // total.astype(U)
        at = np.minimum((ahead // step).astype(np.int64), total - 1).astype(np.int32)
        now = steps[i] = model.find(at, inverse)
        start, size = model.interval(now)
        model.learn(now)
        ahead -= step * start.astype(U)
        span = step * size.astype(U)
        due = np.flatnonzero(span < SHORT)
        if len(due):
            ahead[due] = ahead[due] << WORD | words.take(place[due], mode="clip")
            place[due] += 1
            span[due] <<= WORD
    ids = np.ascontiguousarray(steps.T).ravel()[:n]
    for block, expected in enumerate(sums):
        if zlib.crc32(ids[block * BLOCK:(block + 1) * BLOCK].astype("<u4").tobytes()) != expected:
            raise ValueError(f"block {block} is damaged")
    return ids
