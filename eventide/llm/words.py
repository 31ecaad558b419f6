"""Vectorised word and shingle hashing over Arrow string columns.

Words are found and hashed on the raw UTF-8 bytes of a whole Arrow batch with
numpy, without making a Python object per word. A word is a maximal run of
bytes other than space, tab, LF, VT, FF and CR; A-Z count as a-z.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LONG_WORD = 256  # bytes; longer words are hashed one by one
SLICE_BYTES = 1_000_000  # texts are handled in runs of about so many bytes, which bounds the temporary arrays

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: a bijection whose output bits all depend on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * _M1
    h = (h ^ (h >> np.uint64(27))) * _M2
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, followed by 8 zeros, and the n + 1 offsets of the texts in them.

    A null is an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(8, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return np.concatenate([data, np.zeros(8, np.uint8)]), offsets - offsets[0]


def hash_segments(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each segment of ``data``, read eight bytes at a time; ``data`` ends in 8 spare bytes."""
    eights = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    h = mix(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    live = np.flatnonzero((lengths > 0) & (lengths <= LONG_WORD))
    at = 0
    while len(live):
        left = lengths[live] - at
        h[live] = mix(h[live] ^ (eights[starts[live] + at] & _LOW[np.minimum(left, 8)]))
        live = live[left > 8]
        at += 8
    for i in np.flatnonzero(lengths > LONG_WORD):
        word = data[starts[i] : starts[i] + lengths[i]].tobytes()
        h[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return h


def word_hashes(data: np.ndarray, offsets: np.ndarray, marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, in order, and the n + 1 offsets of the texts among the words.

    With ``marks``, ASCII characters other than letters and digits part words as white space does.
    """
    low = data + ((data - np.uint8(65) < 26).view(np.uint8) << np.uint8(5))
    ink = ~((data - np.uint8(9) < 5) | (data == 32))
    if marks:
        ink &= (low - np.uint8(97) < 26) | (low - np.uint8(48) < 10) | (low >= 128)
    ink[-8:] = False
    edge = np.zeros(len(data), bool)  # a text begins here, so a word cannot reach over this point
    edge[offsets[:-1]] = True
    starts = np.flatnonzero(ink & np.concatenate([[True], ~ink[:-1]]) | ink & edge)
    ends = np.flatnonzero(ink[:-1] & (~ink[1:] | edge[1:])) + 1
    return hash_segments(low, starts, ends - starts), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted within the text, and their n + 1 offsets.

    A text of fewer than ``width`` words has its whole sequence as its one shingle, a text without words none.
    """
    counts = np.diff(bounds)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), n)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + bounds[:-1][owner]
    size = np.minimum(counts, width)[owner]
    h = mix(size.astype(np.uint64))
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k in range(width):
        h = np.where(k < size, mix(h * np.uint64(3) ^ padded[first + k]), h)
    order = np.lexsort((h, owner))
    h, owner = h[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
    return h[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Runs of rows of a batch whose texts hold about SLICE_BYTES bytes; one longer text is a run of its own."""
    _, offsets = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + SLICE_BYTES, "right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end
    pa.default_memory_pool().release_unused()
