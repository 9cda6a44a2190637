"""Hashes of words and word windows for whole slices of texts, computed with numpy.

A run of items x[a:b] hashes to the sum of h(x[i]) * B**(i - a) modulo 2**64,
which for every run follows from one running sum over the slice. Words are
runs of bytes, windows are runs of word hashes.
"""

from functools import cache

import numpy as np

_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_BYTE_VALUES = np.random.default_rng(20_011).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C13
_U32 = np.uint64(32)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit values over all bits."""
    x = values ^ np.uint64(seed)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> _U32)) * np.uint64(factor)
    return x ^ (x >> _U32)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every pair."""
    size = 1 << max(16, int(len(values)).bit_length())
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, size)[: len(values)], out=total[1:])
    return (total[ends] - total[starts]) * _powers(pow(_BASE, -1, 2**64), size)[starts]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in an array of bytes."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


class Words:
    """The words of a slice of texts: their hashes, and where each text's words begin."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join(texts), np.uint8)
        self.starts, self.ends = word_spans(data)
        self.hashes = mix(run_hashes(_BYTE_VALUES[data], self.starts, self.ends))
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        #: Words of text k are those from first[k] to first[k + 1].
        self.first = np.searchsorted(self.starts, begins)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, width: int) -> np.ndarray:
        """First word of every window of ``width`` words that lies in one text."""
        text = self.text_of_word()
        return np.flatnonzero(text[: max(0, len(text) - width + 1)] == text[width - 1:])

    def window_hashes(self, starts: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
        return mix(run_hashes(mix(self.hashes, seed), starts, starts + width))
