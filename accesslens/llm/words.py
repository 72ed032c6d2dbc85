"""Words of many texts at once, as numpy arrays.

Tokenising and hashing run over the joined bytes of a slice of texts, so a
task's memory is bounded by the slice (or by one text, if that is longer) and
no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time.
SLICE_BYTES = 4 << 20

# Bytes that belong to words: everything but ASCII white space ...
NON_SPACE = np.ones(256, bool)
NON_SPACE[[9, 10, 11, 12, 13, 32]] = False
# ... or digits, lower-case letters and all bytes of non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_LONG_STEP = np.uint64(0x9E3779B97F4A7C15)


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; a null is an empty text."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(first, last) index ranges of ``texts`` of about ``limit`` bytes each."""
    first = held = 0
    for at, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield first, at
            first, held = at, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def mix(values: np.ndarray) -> np.ndarray:
    """64-bit finaliser: every input bit changes about half the output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """Words of ``texts``, ASCII letters lower-cased unless ``fold`` is off.

    ``data`` joins the texts, each followed by a line feed; word i is
    ``data[starts[i]:ends[i]]`` and text t has the words ``first[t]`` up to
    ``first[t + 1]``.
    """

    def __init__(self, texts: list[bytes], letters: np.ndarray, fold: bool = True):
        self.data = b"\n".join([*texts, b""])
        if fold:
            self.data = self.data.lower()
        raw = np.frombuffer(self.data, np.uint8)
        inside = np.zeros(len(raw) + 1, bool)
        np.take(letters, raw, out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[0::2], edges[1::2]
        bounds = np.cumsum([0] + [len(text) + 1 for text in texts])
        self.first = np.searchsorted(self.starts, bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, read eight bytes at a time."""
        padded = np.frombuffer(self.data + bytes(8), np.uint8)
        eight = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64)
        left, at, rows = lengths, self.starts, slice(None)
        while len(left):
            keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
            part = eight[at] << (np.uint64(64) - keep)
            hashes[rows] = mix((hashes[rows] + _LONG_STEP) ^ part)
            more = np.flatnonzero(left > 8)
            rows = more if isinstance(rows, slice) else rows[more]
            left, at = left[more] - 8, at[more] + 8
        return hashes
