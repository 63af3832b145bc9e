"""Texts of a batch as flat numpy arrays of characters, words and word hashes, without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MIX1, MIX2, STEP = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(33)


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix (the finaliser of MurmurHash3)."""
    x = (x ^ (x >> SHIFT)) * MIX1
    x = (x ^ (x >> SHIFT)) * MIX2
    return x ^ (x >> SHIFT)


def chunks(texts: list[str], max_chars: int) -> Iterator[slice]:
    """Slices of `texts` of about `max_chars` characters, one text at least, to bound the memory of a task."""
    start = total = 0
    for i, text in enumerate(texts):
        if i > start and total + len(text) > max_chars:
            yield slice(start, i)
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, a line feed after each, and the position at which each text starts."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    return codes, np.cumsum(lengths) - lengths


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def hash_runs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of characters, from its characters and their places in the run."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum(), dtype=np.int64) - np.repeat(first, lengths)
    chars = codes[np.repeat(starts, lengths) + place].astype(np.uint64)
    mixed = scramble(chars * STEP + (place.astype(np.uint64) + np.uint64(1)) * MIX2)
    return scramble(np.add.reduceat(mixed, first) + lengths.astype(np.uint64))
