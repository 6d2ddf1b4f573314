"""Simple-8b coding of non-negative integers in 64-bit words.

The top four bits of a word select how many values the other sixty hold: sixty
of one bit, thirty of two, and so on down to one of sixty.  A larger value is an
escape: its word holds a place in a list of raw values after the words.  For
every ``BLOCK_WORDS`` words the header has the number of values before them, so
any range can be decoded alone, and whole arrays of words at a time.
"""

from __future__ import annotations

import numpy as np

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1], dtype=np.int64)
BITS = 60 // COUNTS
ESCAPE = 14  # the last selector; its word holds an index of the raw values
BLOCK_WORDS = 1024
_MASK60 = np.uint64((1 << 60) - 1)


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits each value needs, at least 1.  A value just below a power of two beyond
    2^53 may count one bit more, which costs space only."""
    return np.maximum(np.frexp(values.astype(np.float64))[1], 1).astype(np.uint8)


def _selectors(widths: np.ndarray) -> np.ndarray:
    """The densest selector usable at each position, were a word to begin there."""
    widest = {1: widths}  # by window length, the largest width in the window
    for count in sorted({int(c) for c in COUNTS} - {1}):
        half = widest[(count + 1) // 2]
        if count > len(widths):
            break
        widest[count] = np.maximum(half[: len(widths) - count + 1], half[count // 2 :])
    best = np.full(len(widths), ESCAPE, dtype=np.uint8)
    for selector in range(ESCAPE - 1, -1, -1):
        window = widest.get(int(COUNTS[selector]))
        if window is not None:
            best[: len(window)][window <= BITS[selector]] = selector
    return best


def encode(values: np.ndarray) -> bytes:
    """Code ``values`` (unsigned, up to 64 bits) as one self-contained string."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    choice = _selectors(_widths(values))
    steps = COUNTS[choice].astype(np.uint8).tobytes()
    starts, at = [], 0
    while at < len(values):
        starts.append(at)
        at += steps[at]
    first = np.array(starts, dtype=np.int64)
    picked = choice[first].astype(np.int64)
    words = picked.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(picked):
        rows = np.flatnonzero(picked == selector)
        if selector == ESCAPE:
            words[rows] |= np.arange(len(rows), dtype=np.uint64)
            continue
        for slot in range(COUNTS[selector]):
            words[rows] |= values[first[rows] + slot] << np.uint64(slot * BITS[selector])
    raw = values[first[picked == ESCAPE]]
    header = np.array([len(values), len(words), len(raw)], dtype="<u8")
    return b"".join(a.astype("<u8").tobytes() for a in (header, first[::BLOCK_WORDS], words, raw))


def decode(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Values ``start`` to ``stop`` of an encoded string, reading only the blocks
    that hold them."""
    total, n_words, n_raw = (int(x) for x in np.frombuffer(data, "<u8", 3))
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, dtype=np.uint64)
    n_blocks = -(-n_words // BLOCK_WORDS)
    blocks = np.frombuffer(data, "<u8", n_blocks, 24).astype(np.int64)
    low, high = (int(np.searchsorted(blocks, x, "right")) for x in (start, stop - 1))
    words_at = 24 + 8 * n_blocks
    begin, end = (low - 1) * BLOCK_WORDS, min(n_words, high * BLOCK_WORDS)
    words = np.frombuffer(data, "<u8", end - begin, words_at + 8 * begin)
    raw = np.frombuffer(data, "<u8", n_raw, words_at + 8 * n_words)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    out = np.empty(int(ends[-1]), dtype=np.uint64)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        count, bits = int(COUNTS[selector]), int(BITS[selector])
        at = ends[rows] - count
        if selector == ESCAPE:
            out[at] = raw[(words[rows] & _MASK60).astype(np.int64)]
            continue
        mask = np.uint64((1 << bits) - 1)
        for slot in range(count):
            out[at + slot] = words[rows] >> np.uint64(slot * bits) & mask
    base = int(blocks[low - 1])
    return out[start - base : stop - base]
