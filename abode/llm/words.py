"""Words of whole texts as NumPy arrays, a slice of an Arrow batch at a time.

A word is a run of characters other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
Its 64-bit hash is a polynomial over the word's bytes, taken from running sums
over the slice, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 2 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = int(_RANDOM.integers(1, 1 << 62)) * 2 + 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_FACTORS = _RANDOM.integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 … base**(n-1) modulo 2**64, kept for the next slice of a task."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of some texts: text i holds bytes from ``text[i]`` and words from ``first[i]`` on."""

    data: np.ndarray
    text: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def starts(self, k: int) -> np.ndarray:
        """The words at which k consecutive words of a text begin."""
        return np.flatnonzero(self.first[1:][self.owner] - np.arange(len(self.start)) >= k)

    def shingles(self, k: int, at: np.ndarray) -> np.ndarray:
        """Hashes of the k words from each word in ``at``."""
        return mixed(sum(self.hashes[at + j] * _SHINGLE_FACTORS[j] for j in range(k)))

    def runs(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the word sequences from ``begin`` up to, not including, ``end``."""
        running = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * powers(_BASE, len(self.hashes)), out=running[1:])
        whole = (running[end] - running[begin]) * powers(_INVERSE, len(running))[begin]
        return mixed(whole + (end - begin).astype(np.uint64))


def byte_runs(data: np.ndarray, begin: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of the byte strings from ``begin`` up to, not including, ``end``."""
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * powers(_BASE, len(data)), out=running[1:])
    return mixed((running[end] - running[begin]) * powers(_INVERSE, len(data) + 1)[begin])


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (none for a null), and where each text's begin."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _runs_of(part: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the runs of bytes marked in ``part``; no run crosses from one text into the next."""
    inside = np.zeros(len(part) + 2, bool)
    inside[1:-1] = part
    cut = np.zeros(len(part) + 1, bool)
    cut[offsets] = True
    return np.flatnonzero(inside[1:] & (~inside[:-1] | cut)), np.flatnonzero(inside[:-1] & (~inside[1:] | cut))


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text (none for a null); ``lower`` takes A-Z as a-z in the hashes."""
    data, offsets = _bytes_of(texts)
    start, end = _runs_of(~_WHITE[data], offsets)
    return Words(data, offsets, np.searchsorted(start, offsets), start, end, byte_runs(data, start, end, lower))


def word_class(also: str = "") -> np.ndarray:
    """Which bytes make up words of ASCII letters, all characters beyond ASCII and those in ``also``."""
    part = np.zeros(256, bool)
    part[[*range(65, 91), *range(97, 123), *range(128, 256), *also.encode()]] = True
    return part


def lower_words(texts: pa.Array, part: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts as one array of strings, A-Z in lower case, and the text that each is from."""
    data, offsets = _bytes_of(texts)
    start, end = _runs_of(part[data], offsets)
    letters = data[part[data]]
    letters = np.where((letters >= 65) & (letters <= 90), letters + np.uint8(32), letters)
    ends = np.append(0, np.cumsum(end - start))
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends), pa.py_buffer(letters))
    return words, np.searchsorted(offsets, start, "right") - 1


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts add up to about ``size`` bytes; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    reach = np.cumsum(lengths)
    at = 0
    while at < batch.num_rows:
        done = reach[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(reach, done + size, "right")))
        yield batch.slice(at, stop - at)
        at = stop
