"""Token ids of whole texts from a tokenizer file, many texts at once.

Byte-pair encoders of this kind cut a text into chunks at white space before
they merge anything, so a text's ids are those of its chunks in turn. Each task
encodes a distinct chunk once and then finds it by hash, which is several times
faster on long texts than encoding them whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.text import IS_SPACE, bytes_of, prefix_hash, span_hash

SLOT_BITS = 21
_ASCII = np.array([chr(i).isalnum() and i < 128 for i in range(256)])
_PUNCT = np.array([32 < i < 127 and not chr(i).isalnum() for i in range(256)])


def chunk_starts(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Where each chunk begins; every chunk reaches to the next one's start.

    A chunk is a word with the one space before it, the punctuation that ends a
    word, or the white space that no word takes.
    """
    space = IS_SPACE[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[borders] = True
    opens = ~space
    opens[1:] &= space[:-1] | begins[1:-1]
    first = np.flatnonzero(opens)
    inner = first[~begins[first]]
    begins[inner - 1] = True
    begins[inner[data[inner - 1] != 32]] = True
    closes = space.copy()
    closes[1:] &= ~space[:-1]
    begins[:-1] |= closes
    # punctuation between an ASCII letter or digit and the end of the word
    solid = np.where(_PUNCT[data], 0, np.arange(len(data), dtype=np.int32))
    np.maximum.accumulate(solid, out=solid)
    ends = np.flatnonzero(_PUNCT[data] & np.append(space[1:] | begins[1:-1], True))
    cut = solid[ends]
    own = np.searchsorted(first, ends, side="right") - 1
    cut = cut[(cut >= first[own]) & _ASCII[data[cut]]] if len(first) else cut[:0]
    begins[cut + 1] = True
    return np.flatnonzero(begins[:-1])


def has_wide_space(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Which texts hold white space beyond ASCII, next to which chunks end differently."""
    at = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    a, b, c = data[at], data[np.minimum(at + 1, len(data) - 1)], data[np.minimum(at + 2, len(data) - 1)]
    code = np.where(a == 0xC2, b.astype(np.int32), ((a & 15).astype(np.int32) << 12) | ((b & 63).astype(np.int32) << 6) | (c & 63))
    wide = np.isin(code, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
    out = np.zeros(len(borders) - 1, dtype=bool)
    out[np.searchsorted(borders, at[wide], side="right") - 1] = True
    return out


class Encoder:
    """Encodes texts with a tokenizer file.

    A string like ``<|endoftext|>`` inside a text becomes the id of that special token, as the
    tokenizers library has it by default, or is plain text if ``special`` is false.
    """

    def __init__(self, path: str, special: bool = True) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.marks = [x.content for x in added if special or not x.special]
        self._clear()

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _clear(self) -> None:
        self.keys = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.places = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.ids = np.zeros(1 << 20, dtype=np.uint32)
        self.starts = np.zeros((1 << SLOT_BITS) + 1, dtype=np.int64)
        self.n = 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash among the known chunks, or -1."""
        out = np.full(len(hashes), -1, dtype=np.int32)
        left, slot = np.arange(len(hashes)), (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        while len(left):
            key = self.keys[slot]
            hit = key == hashes[left]
            out[left[hit]] = self.places[slot[hit]]
            on = ~hit & (key != 0)
            left, slot = left[on], (slot[on] + 1) & ((1 << SLOT_BITS) - 1)
        return out

    def _learn(self, hashes: np.ndarray, chunks: list[str]) -> None:
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        flat = np.array([x for ids in coded for x in ids], dtype=np.uint32)
        used = int(self.starts[self.n])
        while used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[used : used + len(flat)] = flat
        self.starts[self.n + 1 : self.n + 1 + len(coded)] = used + np.cumsum([len(x) for x in coded])
        left, slot = np.arange(len(hashes)), (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        while len(left):
            free = np.flatnonzero(self.keys[slot] == 0)
            _, once = np.unique(slot[free], return_index=True)
            put = free[once]
            self.keys[slot[put]], self.places[slot[put]] = hashes[left[put]], self.n + left[put]
            stay = np.ones(len(left), dtype=bool)
            stay[put] = False
            left, slot = left[stay], (slot[stay] + 1) & ((1 << SLOT_BITS) - 1)
        self.n += len(coded)

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one run, and each text's borders in it; null counts as empty."""
        data, borders = bytes_of(texts)
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(borders), dtype=np.int64)
        starts = chunk_starts(data, borders)
        ends = np.append(starts[1:], len(data))
        hashes = span_hash(prefix_hash(data), starts, ends)
        at = self._find(hashes)
        if (at < 0).any():
            new, first = np.unique(hashes[at < 0], return_index=True)
            if self.n + len(new) > 1 << (SLOT_BITS - 1):
                self._clear()
                new, first = np.unique(hashes, return_index=True)
                where = first
            else:
                where = np.flatnonzero(at < 0)[first]
            raw = data.tobytes()
            self._learn(new, [raw[a:b].decode() for a, b in zip(starts[where].tolist(), ends[where].tolist())])
            at = self._find(hashes)
        begin = self.starts[at]
        lengths = self.starts[at + 1] - begin
        stop = np.cumsum(lengths)
        ids = self.ids[np.arange(stop[-1]) + np.repeat(begin - stop + lengths, lengths)]
        edges = np.append(0, stop)[np.searchsorted(starts, borders)]
        apart = has_wide_space(data, borders)
        for mark in self.marks:
            apart |= pc.fill_null(pc.match_substring(texts, mark), False).to_numpy(zero_copy_only=False)
        if apart.any():
            parts = [ids[a:b] for a, b in zip(edges[:-1], edges[1:])]
            for i in np.flatnonzero(apart).tolist():
                parts[i] = np.array(self._whole(texts[i].as_py()), dtype=np.uint32)
            ids, edges = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return ids, edges


@lru_cache(maxsize=2)
def encoder(path: str, special: bool = True) -> Encoder:
    """The encoder for ``path``, kept with what it has learnt between a worker's tasks."""
    return Encoder(path, special)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
