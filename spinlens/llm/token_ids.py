"""Token ids of whole Arrow text columns, encoding each distinct word once.

Byte-level tokenizers never join two words across a space, so a text may be cut
before any single space that follows a printed character. Words repeat, and
their ids are remembered, which is several times faster than encoding every
text in full and gives the same ids.
"""

from __future__ import annotations

import sys
import types

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from spinlens.llm import words

_MOST_KNOWN = 1_500_000
#: An encoded word takes far more memory than its ids while the tokenizer's own record of it exists.
_AT_ONCE = 32768


class WordTokenizer:
    """A tokenizer given by the text of its JSON file, with a memory of words already encoded."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and where each text's ids begin (plus the total). NULL is empty."""
        data, offsets = words.text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cut = word_cuts(data, offsets)
        end = np.append(cut[1:], len(data))
        hashes = words.hash_spans(data, cut, end)
        order = np.argsort(hashes)
        ordered = hashes[order]
        new = np.append(True, ordered[1:] != ordered[:-1])
        distinct = ordered[new]
        self._learn(distinct, data, cut[order[new]], end[order[new]])
        at = np.searchsorted(self.known, distinct)
        place = np.empty(len(hashes), np.int64)
        place[order] = at[np.cumsum(new) - 1]
        n = self.count[place]
        before = np.append(0, np.cumsum(n))
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.start[place] - before[:-1], n)]
        return ids, before[np.searchsorted(cut, offsets)]

    def _learn(self, distinct: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        if len(self.known) > _MOST_KNOWN:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        missing = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.known)
        missing[inside] = self.known[at[inside]] != distinct[inside]
        if not missing.any():
            return
        spans = list(zip(start[missing].tolist(), end[missing].tolist()))
        counts, ids = [], []
        for k in range(0, len(spans), _AT_ONCE):
            found = self.tokenizer.encode_batch_fast(
                [data[a:b].tobytes().decode() for a, b in spans[k:k + _AT_ONCE]], add_special_tokens=False)
            lists = [x.ids for x in found]
            counts.append(np.fromiter(map(len, lists), np.int64, len(lists)))
            ids.append(np.fromiter((i for x in lists for i in x), np.uint32, int(counts[-1].sum())))
        count, added = np.concatenate(counts), np.concatenate(ids)
        total = len(added)
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(total + self.used // 2, np.uint32)])
        self.ids[self.used:self.used + total] = added
        self.known = np.insert(self.known, at[missing], distinct[missing])
        self.start = np.insert(self.start, at[missing], self.used + np.cumsum(count) - count)
        self.count = np.insert(self.count, at[missing], count)
        self.used += total


def word_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be cut: at their start, and before a space that follows no white space.

    White space outside ASCII ends in one of a few bytes after a lead byte from
    0xC2 or 0xE1 to 0xE3; where that can't be ruled out there is no cut.
    """
    printed = ~words._IS_SPACE[data]
    back = np.zeros((3, len(data)), np.uint8)
    for k in (1, 2, 3):
        back[k - 1, k:] = data[:-k]
    doubtful = (back[1] == 0xC2) | ((back[2] >= 0xE1) & (back[2] <= 0xE3)) | ((back[0] >= 0x1C) & (back[0] <= 0x1F))
    cut = (data == 32) & np.append(False, printed[:-1]) & ~doubtful
    starts = offsets[:-1][np.diff(offsets) > 0]
    cut[starts] = True
    return np.flatnonzero(cut)


def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this worker process, kept from task to task with the words it knows."""
    kept = sys.modules.setdefault("spinlens_kept_tokenizers", types.ModuleType("spinlens_kept_tokenizers")).__dict__
    name = f"tokenizer {hash(definition)}"
    if name not in kept:
        kept[name] = WordTokenizer(definition)
    return kept[name]
