"""Hashes of word shingles, computed for many texts at once in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random number for each byte, and the base of the polynomial that tells positions apart.
BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = np.uint64(0xD6E8FEB86659FD93)


def joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, each followed by a line feed, and where each ends."""
    raw = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    return np.frombuffer(b"\n".join(raw) + b"\n", np.uint8), np.cumsum([len(r) + 1 for r in raw])


def hashed_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the start of each word (a run of anything but ASCII white space, A-Z lowered)."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(~blank & np.r_[True, blank[:-1]])
    if not len(starts):
        return np.empty(0, np.uint64), starts
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    lengths = np.diff(np.r_[starts, len(data)])
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), BASE))
    terms = BYTES[data[starts[0]:]] * powers[place]
    terms[blank[starts[0]:]] = 0
    return mix(np.add.reduceat(terms, starts - starts[0])), starts


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text the hashes of its runs of ``width`` words, repeats included.

    A text with fewer words has its whole sequence as the only one; a text without words has none.
    """
    data, ends = joined(texts)
    hashes, starts = hashed_words(data)
    owner = np.searchsorted(ends, starts, side="right")
    runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for i in range(width):
        runs = mix(runs + hashes[i:len(runs) + i])
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        if b - a >= width:
            yield runs[a:b - width + 1]
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole + h)
            yield whole
