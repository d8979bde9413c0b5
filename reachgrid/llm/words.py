"""Words of whole texts as 64-bit hashes, computed a block of Arrow text at a time.

Works on the UTF-8 bytes with numpy, so there is no Python step per word. Word
classes are defined on ASCII; every byte of a multi-byte character counts as a
word byte, which is what the character classes below say.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _series(n: int, seed: int) -> np.ndarray:
    """n fixed pseudo-random odd 64-bit values."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def _bytes_where(test) -> np.ndarray:
    return np.array([test(b) for b in range(256)])


#: Words of letters and digits: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ after lower-casing A-Z.
ALPHANUMERIC = _bytes_where(lambda b: b >= 0x80 or chr(b).isalnum())
#: Words between white space: [^\x20\x09-\x0D]+.
NOT_SPACE = _bytes_where(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)

_BYTE_VALUE = _series(256, 11)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]  # A-Z count as a-z
_PERIOD = 1 << 12
_PLACE = _series(_PERIOD, 23)
_GRAM = _series(64, 37)
_BLOCK_BYTES = 1 << 18


@dataclass
class Words:
    """Words of a batch of texts. Text i has the words first[i] to first[i + 1] - 1."""

    first: np.ndarray  #: int64, one more than texts
    start: np.ndarray  #: int64, byte offset of each word in its text
    end: np.ndarray
    hash: np.ndarray  #: uint64
    stems: list[np.ndarray]  #: hashes of the words' first bytes, for each length asked for


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string array; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return offsets - offsets[0], data


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    length = end - start
    done = np.concatenate([[0], np.cumsum(length)])
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(done, done[i] + _BLOCK_BYTES, side="right")) - 1)
        own, at = length[i:j], done[i:j] - done[i]
        place = np.arange(done[j] - done[i]) - np.repeat(at, own)
        terms = _BYTE_VALUE[data[np.repeat(start[i:j], own) + place]]
        weight = _PLACE[place & (_PERIOD - 1)]
        if own.max() > _PERIOD:
            weight = weight * ((place // _PERIOD).astype(np.uint64) * np.uint64(2) + np.uint64(1))
        out[i:j] = np.add.reduceat(terms * weight, at)
        i = j
    return mixed(out + length.astype(np.uint64))


def words_of(texts: pa.Array, kind: np.ndarray, stems: tuple[int, ...] = ()) -> Words:
    """Find and hash all words of ``texts``; ``kind`` tells which bytes belong to words.

    A stem's hash differs from that of an equal word.
    """
    offsets, data = text_bytes(texts)
    inside = kind[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][full]
    begins[edge] = inside[edge]
    edge = offsets[1:][full] - 1
    ends[edge] = inside[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    base = np.repeat(offsets[:-1], np.diff(first))
    return Words(first, start - base, end - base, _hashes(data, start, end),
                 [_hashes(data, start, np.minimum(end, start + n)) ^ np.uint64(n) for n in stems])


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every k consecutive words; empty where there are fewer."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n] * _GRAM[0]
    for j in range(1, k):
        total = total + hashes[j: j + n] * _GRAM[j]
    return mixed(total)


def blocks(batch: pa.RecordBatch, column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``most`` bytes together.

    A single longer text is a block of its own, so memory follows the longest
    text and not the number of rows in a batch.
    """
    size = text_bytes(batch.column(column))[0]
    i = 0
    while i < len(batch):
        j = max(i + 1, int(np.searchsorted(size, size[i] + most, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j
