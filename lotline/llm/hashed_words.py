"""Words of Arrow text columns as 64-bit hashes, computed on the UTF-8 bytes with numpy.

A word's hash is a polynomial over its bytes, taken from one running sum per block,
so that no Python object is made for a word. Equal words have equal hashes in every
process; different words collide with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK_BYTES = 1 << 16
BATCH_BYTES = 8 << 20

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """A random 64-bit value for each byte of a word, 0 for separators."""
    table = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if lower:
        table[ord("A"): ord("Z") + 1] = table[ord("a"): ord("z") + 1]
    table[list(separators)] = 0
    return table


#: Words between white space, as written.
SPACED = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d", lower=False)
#: Words between white space, A-Z in lower case.
SPACED_LOWER = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d", lower=True)
#: Runs of letters, digits and non-ASCII characters, A-Z in lower case.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES * 2), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of a few texts: text i has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_slices(texts: pa.Array, limit: int = BATCH_BYTES, rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``rows`` texts and ``limit`` bytes (or one longer text)."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if i > start and (total + n > limit or i - start == rows):
            yield start, i
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield start, len(sizes)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All text bytes in one array and the offset of each text in it; null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]], bounds - bounds[0]


def hash_words(texts: pa.Array, table: np.ndarray) -> Words:
    """The hashed words of each text."""
    data, offsets = raw_bytes(texts)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        if end < len(data):  # a block ends after a separator, however long the word before it
            gaps = np.flatnonzero(table[data[at:end]] == 0)
            while not len(gaps) and end < len(data):
                more = min(end + BLOCK_BYTES, len(data))
                gaps = np.flatnonzero(table[data[end:more]] == 0) + (end - at)
                end = more
            if len(gaps) and end < len(data):
                end = at + int(gaps[-1]) + 1
        values = table[data[at:end].astype(np.intp)]
        inside = values != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = offsets[np.searchsorted(offsets, at): np.searchsorted(offsets, end)] - at
        first[cuts] = inside[cuts]
        last = np.ones_like(inside)
        last[:-1] = first[1:] | ~inside[1:]
        last &= inside
        s, e = np.flatnonzero(first), np.flatnonzero(last)
        total = np.cumsum(values * _power(BASE, len(values)), dtype=np.uint64)
        before = np.where(s > 0, total[s - 1], np.uint64(0))
        hashes.append(mix((total[e] - before) * _power(INVERSE, len(values))[s]))
        starts.append(s + at)
        at = end
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets))


def windows(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by doubling; its length is that of ``h`` less size - 1."""
    out, covered, part, width = None, 0, h, 1
    while True:
        if size & width:
            if out is None:
                out = part
            else:
                n = max(0, len(h) - covered - width + 1)
                out = mix(out[:n] * np.uint64(BASE)) + part[covered: covered + n]
            covered += width
        if covered == size:
            return out
        n = max(0, len(part) - width)
        part = mix(part[:n] * np.uint64(INVERSE)) + part[width: width + n]
        width *= 2


def within_text(words: Words, size: int) -> np.ndarray:
    """Whether the run of ``size`` words that starts at each word lies in one text; as long as ``windows``."""
    left = np.repeat(words.bounds[1:], words.counts) - np.arange(len(words.hashes))
    return (left >= size)[: max(0, len(words.hashes) - size + 1)]
