"""Word shingles and MinHash sketches of texts, computed with numpy inside Spark tasks.

Words are the runs between ASCII white space, with A-Z lower-cased. A text's set holds the
distinct shingles of ``size`` consecutive words; a text with fewer words has its whole word
sequence as its one shingle, and a text without words (or a null text) has the empty set.
Shingles are 64-bit hashes of the exact bytes of their words.
"""

from __future__ import annotations

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0xD6E8FEB86659FD93)
_rng = np.random.Generator(np.random.PCG64(20240607))
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * ODD
    x = (x ^ (x >> np.uint64(29))) * BASE
    return x ^ (x >> np.uint64(32))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    p = np.full(n, base, dtype=np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


# Powers of the rolling hash's base and of its inverse modulo 2^64, extended when a longer text comes.
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
_tables = {"up": _powers(1 << 16, BASE), "down": _powers(1 << 16, INVERSE)}


def window_hashes(data: bytes, size: int) -> np.ndarray:
    """64-bit hashes of every run of ``size`` words in order, or of all words when there are fewer."""
    words = data.split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    joined = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    n = len(joined)
    if n >= len(_tables["up"]):
        _tables["up"], _tables["down"] = _powers(2 * n, BASE), _powers(2 * n, INVERSE)
    prefix = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[joined] * _tables["up"][:n], out=prefix[1:])
    starts = np.concatenate(([0], np.flatnonzero(joined == 32) + 1))
    size = min(size, len(words))
    first, last = starts[:-size], starts[size:]
    return mix((prefix[last] - prefix[first]) * _tables["down"][first])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text."""
    return np.unique(window_hashes((text or "").encode("utf-8", "surrogatepass").lower(), size))


def permutations(count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and offsets of ``count`` hash orders on 32-bit values."""
    rng = np.random.Generator(np.random.PCG64(seed))
    return (rng.integers(0, 2**32, count, dtype=np.uint32) | np.uint32(1),
            rng.integers(0, 2**32, count, dtype=np.uint32))


def minima(shingles: np.ndarray, orders: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Smallest value of the set under every hash order (32-bit)."""
    a, b = orders
    low = (shingles >> np.uint64(16)).astype(np.uint32)
    best = np.full(len(a), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 512):
        block = low[at:at + 512]
        np.minimum(best, (a[:, None] * block[None, :] + b[:, None]).min(axis=1), out=best)
    return best


def band_keys(low: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of minima; texts that share a key are candidates."""
    rows = low.reshape(bands, -1).astype(np.uint64)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for r in rows.T:
        key = mix(key * BASE + r)
    return key


def pack_low_bits(low: np.ndarray) -> np.ndarray:
    """The lowest 4 bits of every minimum (after mixing), sixteen to a 64-bit word."""
    bits = (mix(low.astype(np.uint64)) & np.uint64(15)).reshape(-1, 16)
    return np.bitwise_or.reduce(bits << np.arange(0, 64, 4, dtype=np.uint64), axis=1)


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one packed signature with many, corrected for chance matches.

    Different minima still agree in their 4 low bits once in 16 times, so a share ``m`` of
    matching cells stands for a similarity of ``(m - 1/16) / (1 - 1/16)``.
    """
    differ = many ^ one
    differ |= differ >> np.uint64(1)
    differ |= differ >> np.uint64(2)
    cells = np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)
    return (1 - cells / (16 * many.shape[1]) - 1 / 16) / (15 / 16)
