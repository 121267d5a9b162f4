"""Token ids of whole text columns, encoding each distinct word once.

Both kinds of tokenizer used here split a text at white space before they merge
anything, so the ids of a text are the ids of its parts in order.  A worker
keeps the ids of words it has seen and gathers them with numpy; only new words
go through the tokenizer.  Texts with a string that the tokenizer has a
token of its own for, such as an end mark, are encoded whole.
"""

from __future__ import annotations

import os
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgermatch.llm.textbatch import IS_SPACE, MEMORIES, Fingerprints, gathered, mixed, slices, word_bounds

#: Words a worker remembers; it then starts afresh.
KEPT_WORDS = 1_000_000
#: White space beyond ASCII: tokenizers that keep white space see runs across it.
WIDE_SPACE = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
WIDE_START = np.isin(np.arange(256), [x[0] for x in WIDE_SPACE])
WIDE_CODES = np.array([int.from_bytes(x.ljust(3, b"\0"), "big") for x in WIDE_SPACE])

IDS = attrgetter("ids")

_loaded: dict[str, TextTokens] = {}


def text_tokens(path: str) -> TextTokens:
    """The worker's encoder for the tokenizer file at ``path``."""
    if path not in _loaded:
        # Spark runs one task on each core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _loaded[path] = TextTokens(Tokenizer.from_file(path))
        MEMORIES.append(_loaded[path])
    return _loaded[path]


class TextTokens:
    """Ids of texts as the tokenizer gives them with ``add_special_tokens=False``."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._added = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
        self._keeps_space = bool(tokenizer.encode(" ", add_special_tokens=False).ids)
        self._start_afresh()

    def forget(self) -> None:
        """Give back the memory of the words seen."""
        if len(self._marks):
            self._start_afresh()

    def _start_afresh(self) -> None:
        # Fingerprints of the words seen, sorted, and where their ids are listed.
        self._marks, self._slots = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._ids = np.zeros(1 << 20, np.uint32)
        self._start = np.zeros(KEPT_WORDS * 2, np.int64)
        self._size = np.zeros(KEPT_WORDS * 2, np.int64)
        self._used = 0

    def encode(self, column: pa.Array):
        """(first row, end row, ids, offsets of the rows in them) for runs of rows; null counts as an empty text."""
        for begin, stop, data, offsets in slices(column, memory=self):
            yield begin, stop, *self._encode(data, offsets)

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, end, row = self._parts(data, offsets)
        # The length tells apart parts whose fingerprints could only agree by a shift.
        mark = mixed(Fingerprints(data).of(start, end) + (end - start).astype(np.uint64))
        unique, first, which = np.unique(mark, return_index=True, return_inverse=True)
        if len(self._marks) + len(unique) > KEPT_WORDS:
            self._start_afresh()
        if len(unique) + len(self._marks) > len(self._start):
            self._start, self._size = (np.zeros(len(unique) * 2, np.int64) for _ in range(2))
        at, slot = np.searchsorted(self._marks, unique), np.full(len(unique), -1)
        known = np.flatnonzero(at < len(self._marks))
        known = known[self._marks[at[known]] == unique[known]]
        slot[known] = self._slots[at[known]]
        new = np.flatnonzero(slot < 0)
        if len(new):
            raw = data.tobytes()
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())]
            slot[new] = np.arange(len(self._marks), len(self._marks) + len(new))
            found = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
            size = np.fromiter(map(len, found), np.int64, len(found))
            total = int(size.sum())
            if self._used + total > len(self._ids):
                self._ids = np.concatenate((self._ids, np.zeros(max(len(self._ids), total), np.uint32)))
            self._ids[self._used : self._used + total] = np.fromiter(chain.from_iterable(map(IDS, found)), np.uint32, total)
            self._start[slot[new]], self._size[slot[new]] = self._used + np.cumsum(size) - size, size
            self._used += total
            self._marks = np.insert(self._marks, at[new], unique[new])
            self._slots = np.insert(self._slots, at[new], slot[new])
        slot = slot[which]
        size = self._size[slot]
        ids, _ = gathered(self._ids, self._start[slot], size)
        return ids, np.concatenate(([0], np.cumsum(np.bincount(row, size, len(offsets) - 1).astype(np.int64))))

    def _parts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parts of the texts that the tokenizer treats on their own."""
        start, end, row = word_bounds(data, offsets)
        whole = self._with_added_tokens(data, offsets)
        if not self._keeps_space:
            if len(whole):
                apart = ~np.isin(row, whole)
                row = np.concatenate((row[apart], whole))
                order = np.argsort(row, kind="stable")
                start = np.concatenate((start[apart], offsets[whole]))[order]
                end, row = np.concatenate((end[apart], offsets[whole + 1]))[order], row[order]
            return start, end, row
        # A word takes the blank before it along.  What is left of white space before a word is
        # one part, but for its last character if that is no blank: it stands alone.
        solid = ~IS_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        inner = start[~cut[start]]
        cut[start] = cut[end] = True
        inner = inner[~solid[inner - 1]]
        cut[inner - 1] = True
        cut[inner[data[inner - 1] == 0x20]] = False
        cut[offsets] = True
        for k in np.concatenate((whole, self._with_wide_space(data, offsets))):
            cut[offsets[k] + 1 : offsets[k + 1]] = False
        borders = np.flatnonzero(cut)
        start, end = borders[:-1], borders[1:]
        return start, end, np.searchsorted(offsets, start, "right") - 1

    def _with_added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows that hold the string of an added token."""
        raw, rows = data.tobytes(), set()
        for content in self._added:
            at = raw.find(content)
            while at >= 0:
                k = int(np.searchsorted(offsets, at, "right")) - 1
                if at + len(content) <= offsets[k + 1]:
                    rows.add(k)
                    at = int(offsets[k + 1]) - 1
                at = raw.find(content, at + 1)
        return np.array(sorted(rows), np.int64)

    @staticmethod
    def _with_wide_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows that hold white space beyond ASCII."""
        at = np.flatnonzero(WIDE_START[data])
        first, second, third = (data[np.minimum(at + k, len(data) - 1)].astype(np.int64) for k in range(3))
        code = (first << 16) + (second << 8) + np.where(first < 0xE0, 0, third)
        return np.unique(np.searchsorted(offsets, at[np.isin(code, WIDE_CODES)], "right") - 1)
