"""Byte-level BPE encoding of whole texts, fast enough for a corpus.

Encoding every text from its start repeats the same merges for every word of the corpus. ``Encoder`` cuts texts
at places where the tokenizer always begins a new piece, encodes each distinct segment once with the tokenizers
library, and keeps the ids in a table of fixed size. The ids are those of encoding the whole text.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from eventide.llm.words import hash_segments, slices, text_bytes

VOCABULARY = "byte_bpe_50k.json"
SLOT_BITS = 21  # the table remembers at most 2 ** SLOT_BITS segments
AT_ONCE = 1000  # segments given to the tokenizer in one call, whose results take far more memory than the ids
POOL_IDS = 8_000_000  # ids the table may hold before it starts afresh

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def default_vocabulary() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def segment_starts(data: np.ndarray, offsets: np.ndarray, whole: Sequence[bytes] = ()) -> np.ndarray:
    """Where the bytes of the texts can be cut without changing their ids.

    The tokenizer's pieces are runs of letters, of digits or of other marks with at most one space before them,
    or runs of white space. So one always ends between a visible character and white space, and between a letter
    and a mark. Characters that may be Unicode white space are not taken as visible: only ASCII ones and the
    two-byte ones from U+00C0 on are. Strings in ``whole``, those of special tokens, are never cut.
    """
    ends = len(data) - 8
    now, before = data[1:ends], data[: ends - 1] if ends else data[:0]
    lead = np.concatenate([[0], before[:-1]]) if len(before) else before
    visible = (before > 32) & (before < 127) | (before >= 128) & (lead >= 0xC3) & (lead <= 0xDF)
    cut = visible & _SPACE[now] | _LETTER[before] & _MARK[now]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:ends][cut] = True
    raw = data.tobytes() if whole else b""
    for text in whole:
        at = raw.find(text)
        while at >= 0:
            is_start[at + 1 : at + len(text)] = False
            at = raw.find(text, at + 1)
    is_start[offsets[:-1]] = True
    is_start[ends:] = False
    return np.flatnonzero(is_start)


class Encoder:
    """Encodes texts with one tokenizer file; the string of a special token in a text becomes that token's id."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self.at = np.zeros(1 << SLOT_BITS, np.int64)
        self.size = np.zeros(1 << SLOT_BITS, np.int32)
        self.pool, self.used = np.zeros(1_000_000, np.uint32), 0

    def _add(self, ids: np.ndarray) -> int:
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(len(ids) + 1_000_000, np.uint32)])
        self.pool[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return self.used - len(ids)

    def _look_up(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each segment of the texts begins, where its ids are in the pool, and how many it has."""
        if self.used > POOL_IDS:
            self.clear()
        starts = segment_starts(data, offsets, self.special)
        lengths = np.diff(np.append(starts, offsets[-1]))
        keys = hash_segments(data, starts, lengths)
        slots = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        at, size = self.at[slots], self.size[slots]
        if len(new := np.flatnonzero((self.keys[slots] != keys) | (size == 0))):
            _, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
            first = new[first]
            raw = data.tobytes()
            texts = [raw[s : s + n].decode() for s, n in zip(starts[first].tolist(), lengths[first].tolist(), strict=True)]
            ids = [x.ids for k in range(0, len(texts), AT_ONCE) for x in self.tokenizer.encode_batch_fast(texts[k : k + AT_ONCE], add_special_tokens=False)]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            begin = self._add(np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum())))
            begins = begin + np.cumsum(sizes) - sizes
            at[new], size[new] = begins[which], sizes[which]
            slot, kept = np.unique(slots[first], return_index=True)
            self.keys[slot], self.at[slot], self.size[slot] = keys[first][kept], begins[kept], sizes[kept]
        return starts, at, size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the n + 1 offsets of the texts among them."""
        data, offsets = text_bytes(texts)
        starts, at, size = self._look_up(data, offsets)
        ends = np.cumsum(size, dtype=np.int64)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.pool[np.arange(total) + np.repeat(at - (ends - size), size)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]

    def count(self, texts: pa.Array, leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The characters and ids of the texts by leaf, and the n + 1 offsets of the texts among the leaves.

        A leaf has about ``leaf`` bytes. All but the first of a text begin with white space after a visible character.
        """
        data, offsets = text_bytes(texts)
        starts, _, size = self._look_up(data, offsets)
        owner = np.searchsorted(offsets, starts, "right") - 1
        may = np.flatnonzero(_SPACE[data[starts]] | (starts == offsets[owner])) if len(starts) else starts
        block = (starts[may] - offsets[owner[may]]) // leaf
        new = np.ones(len(may), bool)
        new[1:] = (block[1:] != block[:-1]) | (owner[may][1:] != owner[may][:-1])
        first = may[new]
        if not len(first):
            return first, first, np.zeros(len(offsets), np.int64)
        chars = np.add.reduceat((data[: offsets[-1]] & 0xC0) != 0x80, starts[first], dtype=np.int64)
        return chars, np.add.reduceat(size, first, dtype=np.int64), np.searchsorted(owner[first], np.arange(len(offsets)))


@functools.cache
def encoder(path: str) -> Encoder:
    """The encoder of this Python process for a tokenizer file."""
    return Encoder(path)


def encoded(batch: pa.RecordBatch, path: str, end_id: int):
    """For runs of rows of a batch: the rows, the ids of their texts with ``end_id`` after each, and the offsets."""
    for rows in slices(batch):
        ids, offsets = encoder(path).encode(rows.column("text"))
        places = offsets[1:] + np.arange(len(offsets) - 1)  # of the end ids
        full = np.empty(len(ids) + len(places), np.uint32)
        is_end = np.zeros(len(full), bool)
        is_end[places] = True
        full[places], full[~is_end] = end_id, ids
        yield rows, full, offsets + np.arange(len(offsets))
