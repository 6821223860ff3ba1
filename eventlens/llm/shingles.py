"""Hashes of words and word runs for many texts at once, with NumPy.

These helpers run inside Spark tasks on one Arrow batch.  They work on the
concatenated UTF-8 bytes of a few megabytes of text at a time, so memory does
not depend on the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text hashed together; a longer text is hashed alone.
CHUNK_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive groups of encoded texts of about ``CHUNK_BYTES``, with the index of their first; null is empty."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(data) > CHUNK_BYTES:
            yield first, group
            first, group, size = i, [], 0
        group.append(data)
        size += len(data)
    if group:
        yield first, group


def word_hashes(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, A-Z lower-cased, and the position of each text's first word.

    Words are runs of bytes other than ASCII white space.  The second array
    has one more entry than there are texts.
    """
    data = np.frombuffer(b" ".join(group) + b" ", np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    text_ends = np.cumsum([len(x) + 1 for x in group])
    bounds = np.concatenate(([0], np.searchsorted(starts, text_ends)))
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    values = _CODES[_LOWER[data]] * _powers(_BASE, len(data))
    values[space] = 0
    return mix(np.add.reduceat(values, starts) * _powers(_INVERSE, len(data))[starts]), bounds


def shingle_sets(texts: list[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of the runs of ``size`` words of each text.

    A text with fewer words has its whole word sequence as its only member,
    one without words has none.
    """
    factors = _powers(0xD6E8FEB86659FD93, size)
    for _, group in chunks(texts):
        hashed, bounds = word_hashes(group)
        runs = np.zeros(max(0, len(hashed) - size + 1), np.uint64)
        for k in range(size):
            runs += hashed[k : len(hashed) - size + 1 + k] * factors[k]
        runs = mix(runs)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                yield mix((hashed[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)
