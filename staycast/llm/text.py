"""Split and hash the words of whole texts, one Arrow array at a time.

A word rule is a table of 256 values: 0 for a byte that separates words, else
the byte as it counts (A-Z lower-cased) plus one. All separators are ASCII, so
working on UTF-8 bytes gives the same words as working on characters.
Everything runs over flat numpy arrays, in blocks that stay small whatever the
length of a text.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _rule(separators: set[int]) -> np.ndarray:
    fold = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
    return np.array([0 if b in separators else fold[b] + 1 for b in range(256)], np.uint64)


#: Words are runs of anything but ASCII white space.
SPACED = _rule({0x20, *range(0x09, 0x0E)})
#: Words are runs of letters and digits; every non-ASCII character counts as a letter.
ALNUM = _rule({b for b in range(128) if not chr(b).isalnum()})


class Words(NamedTuple):
    """Hashes of all words; text i has those from bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.ones(n, np.uint64)
        done = 1
        while done < n:
            p[done : 2 * done] = p[: min(done, n - done)] * np.uint64(pow(base, done, 1 << 64))
            done *= 2
        out.append(p)
    return out[0], out[1]


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an array of strings and where each text starts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(texts: pa.Array, rule: np.ndarray, head: int = 0) -> Words:
    """Hash every word of every text; with head, only the first bytes of each word."""
    if len(texts) == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(1, np.int64))
    data, offsets = buffers(texts)
    starts, hashes, at = [], [], 0
    while at < len(data):
        size = BLOCK
        while True:  # a block ends at a separator or with a text
            end = min(at + size, len(data))
            if end == len(data):
                break
            gaps = np.flatnonzero(rule[data[max(at, end - 4096) : end]] == 0)
            cut = max(at, end - 4096) + int(gaps[-1]) + 1 if len(gaps) else at
            cut = max(cut, int(offsets[np.searchsorted(offsets, end, "right") - 1]))
            if cut > at:
                end = cut
                break
            size *= 2
        value = rule[data[at:end]]
        inside = value != 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end)] - at
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        if head:
            last = np.minimum(last, first + head)
        power, inverse = _powers(max(size, BLOCK))
        total = np.zeros(end - at + 1, np.uint64)
        np.cumsum(value * power[: end - at], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * inverse[first]))
        starts.append(first + at)
        at = end
    if not starts:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets))


def hash_phrase(words: list[str], rule: np.ndarray = ALNUM) -> np.ndarray:
    """The hashes that the words of a phrase have in texts."""
    return split(pa.array([" ".join(words)]), rule).hashes


def windows(words: Words, width: int) -> Words:
    """One hash for every `width` consecutive words; a shorter text is one window."""
    h, bounds = words
    n = np.diff(bounds)
    counts = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    out = Words(np.zeros(int(counts.sum()), np.uint64), np.concatenate([[0], np.cumsum(counts)]))
    if len(h) >= width:
        whole = np.zeros(len(h) - width + 1, np.uint64)
        for j in range(width):
            whole += h[j : len(h) - width + 1 + j] * np.uint64(pow(_BASE, j + 1, 1 << 64))
        doc = np.repeat(np.arange(len(n)), np.where(n >= width, counts, 0))
        start = np.arange(len(doc)) - np.repeat(
            np.cumsum(np.where(n >= width, counts, 0)) - np.where(n >= width, counts, 0),
            np.where(n >= width, counts, 0),
        )
        out.hashes[out.bounds[doc] + start] = mix(whole[bounds[doc] + start])
    for i in np.flatnonzero((n > 0) & (n < width)):
        value = int(n[i])
        for x in h[bounds[i] : bounds[i + 1]]:
            value = (value * _BASE + int(x)) & _MASK
        out.hashes[out.bounds[i]] = value
    return out


def batches(data: pa.RecordBatch, column: str = "text", most: int = 8 << 20):
    """Cut a batch into slices of at most `most` bytes of text, a longer text alone."""
    n = len(data)
    if not n:
        return
    size = np.cumsum(pc.fill_null(pc.binary_length(data.column(column)), 0).to_numpy(False))
    at = 0
    while at < n:
        before = int(size[at - 1]) if at else 0
        end = max(at + 1, int(np.searchsorted(size, before + most, "right")))
        yield data.slice(at, end - at)
        at = end
