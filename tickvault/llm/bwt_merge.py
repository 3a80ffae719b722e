"""Repeated strings in a set of texts, by merging Burrows-Wheeler transforms.

A text is read as strings of symbols that stand for STRIDE bytes each, one string
for every offset below STRIDE, so each byte position starts a suffix. Every shard
of texts is sorted on its own. Merging needs only the shards' transforms and an
interleave that says which shard the next suffix comes from: dealing it out by
the symbols before the suffixes, again and again, sorts it by one more symbol
each time. Positions that are dealt apart in round h share h-1 symbols with their
neighbour, so after enough rounds those never parted share a whole string.
"""

from __future__ import annotations

import numpy as np

STRIDE = 40
#: Bytes of text in a shard.
SHARD_BYTES = 1 << 16


def _order(values: np.ndarray) -> np.ndarray:
    """Stable order of non-negative integers below 2**32, by two passes over 16 bits."""
    low = np.argsort(values.astype(np.uint16), kind="stable")
    high = (values >> 16).astype(np.uint16)
    return low[np.argsort(high[low], kind="stable")] if high.any() else low


def _symbols(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the STRIDE bytes from each position on (the last ones are cut short by zeros)."""
    padded = np.r_[data, np.zeros(STRIDE + 4, np.uint8)]
    four = np.empty(len(data) + STRIDE, np.uint32)
    for k in range(4):
        part = four[k::4]
        part[:] = np.frombuffer(padded[k:k + 4 * len(part)].tobytes(), "<u4")
    mixed = np.zeros(len(data), np.uint64)
    for k in range(0, STRIDE, 4):
        mixed = (mixed ^ four[k:k + len(data)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _sorted_shard(symbol: np.ndarray, after: np.ndarray) -> np.ndarray:
    """All suffixes of a shard in order, by doubling the sorted length."""
    rank = symbol
    while True:
        follow = rank[after]
        order = _order(follow)
        order = order[_order(rank[order])]
        one, two = rank[order], follow[order]
        new = np.cumsum(np.r_[False, (one[1:] != one[:-1]) | (two[1:] != two[:-1])], dtype=np.int32)
        if new[-1] + 1 == len(new):
            return order
        rank = np.empty(len(new), np.int32)
        rank[order] = new
        after = after[after]


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the positions where a string of ``length`` bytes (a multiple
    of STRIDE) starts that also starts elsewhere in ``texts``."""
    if length % STRIDE:
        raise ValueError(f"length must be a multiple of {STRIDE}")
    # A byte behind each text gives every string an end of its own.
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    n = int(sizes.sum())
    if n <= length:
        return [np.zeros(0, np.int64) for _ in texts]
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    place = np.arange(n)
    text = np.repeat(np.arange(len(texts)), sizes)
    offset = place - starts[text]
    # The last, shorter piece of each string is its end and differs from every other symbol.
    is_end = offset + STRIDE >= sizes[text]
    n_ends = int(is_end.sum())
    symbol = np.empty(n, np.int32)
    symbol[is_end] = np.arange(n_ends)
    symbol[~is_end] = n_ends + np.unique(_symbols(data)[~is_end], return_inverse=True)[1]
    # Strings are rings: the end is followed by the start of its string.
    after = np.where(is_end, starts[text] + offset % STRIDE, place + STRIDE)
    before = np.empty(n, np.int64)
    before[after] = place

    cuts = [0]
    for s in starts[1:]:
        if s - cuts[-1] >= SHARD_BYTES:
            cuts.append(int(s))
    cuts.append(n)
    suffixes = np.concatenate([a + _sorted_shard(symbol[a:b], after[a:b] - a) for a, b in zip(cuts, cuts[1:])])
    transform = symbol[before[suffixes]]
    shard = np.repeat(np.arange(len(cuts) - 1, dtype=np.int32), np.diff(cuts))
    group = np.zeros(n, np.int32)
    for _ in range(length // STRIDE):
        preceding = np.empty(n, np.int32)
        preceding[_order(shard)] = transform
        dealt = _order(preceding)
        shard, group, preceding = shard[dealt], group[dealt], preceding[dealt]
        group = np.cumsum(np.r_[False, (preceding[1:] != preceding[:-1]) | (group[1:] != group[:-1])], dtype=np.int32)
    merged = np.empty(n, np.int64)
    merged[_order(shard)] = suffixes
    alike = group[1:] == group[:-1]
    found = merged[np.r_[False, alike] | np.r_[alike, False]]
    found = np.sort(found[offset[found] + length < sizes[text[found]]])
    return np.split(found - starts[text[found]], np.searchsorted(text[found], np.arange(1, len(texts))))
