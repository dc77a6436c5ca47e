"""Token ids of whole documents from a word-level BPE vocabulary file.

The vocabulary splits text at white space before anything else, so a document's
ids are those of its words one after the other. Each task encodes a word once
and looks it up afterwards.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa

from aquastat.llm.text_arrays import spread, word_bounds, word_hashes

MAX_WORDS = 1_000_000
WORDS_AT_ONCE = 10_000


class WordEncoder:
    """Encodes documents and remembers the ids of up to `max_words` words."""

    _loaded: dict[str, "WordEncoder"] = {}

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        from tokenizers import Tokenizer

        self.tokenizer, self.max_words = Tokenizer.from_file(path), max_words
        self.forget()

    @classmethod
    def of(cls, path: str) -> "WordEncoder":
        """One encoder per file and worker process."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def forget(self) -> None:
        self.known, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # word hashes in order, and where their ids are listed
        self.ids, self.first, self.length = np.zeros(0, np.uint16), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> None:
        """Encodes new words; `hashes` are in order."""
        encoded = [
            e.ids
            for at in range(0, len(words), WORDS_AT_ONCE)
            for e in self.tokenizer.encode_batch_fast(words.slice(at, WORDS_AT_ONCE).to_pylist(), add_special_tokens=False)
        ]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum()))
        at = np.searchsorted(self.known, hashes)
        self.slot = np.insert(self.slot, at, np.arange(len(hashes)) + len(self.first))
        self.known = np.insert(self.known, at, hashes)
        self.first = np.append(self.first, len(self.ids) + np.cumsum(lengths) - lengths)
        self.length = np.append(self.length, lengths.astype(np.int32))
        self.ids = np.append(self.ids, ids if len(ids) and ids.max() > 65535 else ids.astype(self.ids.dtype))

    def encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in `data`, and the number of ids before each document."""
        starts, stops, words_before = word_bounds(data, ends)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
        hashes, at, which = np.unique(word_hashes(data, starts, stops), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > self.max_words:
            self.forget()
        place = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != hashes[inside]
        if new.any():
            a, b = starts[at[new]], stops[at[new]]
            bounds = np.concatenate([[0], np.cumsum(b - a)])
            text = pa.py_buffer(data[spread(a, b - a)])
            self._learn(hashes[new], pa.Array.from_buffers(pa.large_string(), len(a), [None, pa.py_buffer(bounds), text]))
            place = np.searchsorted(self.known, hashes)
        word = self.slot[place][which]
        lengths = self.length[word].astype(np.int64)
        before = np.concatenate([[0], np.cumsum(lengths)])[words_before]
        return self.ids[spread(self.first[word], lengths)].astype(np.uint32), before
