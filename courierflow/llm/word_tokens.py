"""Token ids of many texts, encoding each distinct word once.

Tokenizers that drop white space give a word the same ids wherever it stands, so
a text's ids are those of its words in order. Each Python worker remembers the
ids of the words it has met, up to a fixed number, by the hash of the word.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from courierflow.llm import hashing

#: Words remembered in a worker; beyond that it forgets all and starts anew.
MOST_WORDS = 3_000_000


class WordTokens:
    """Encodes batches of texts with the tokenizer in ``path``."""

    _loaded: dict[tuple[type, str], WordTokens] = {}

    @classmethod
    def of(cls, path: str) -> WordTokens:
        if (cls, path) not in cls._loaded:
            cls._loaded[cls, path] = cls(path)
        return cls._loaded[cls, path]

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        self.tokenizer = self._load(path)
        self._forget()

    def _load(self, path: str) -> Tokenizer:
        return Tokenizer.from_file(path)

    def _forget(self) -> None:
        self.words = np.zeros(0, dtype=np.uint64)
        self.at = np.zeros(0, dtype=np.int64)
        self.size = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, without special tokens, and each text's bounds."""
        data, offsets, starts, ends = self._split(column)
        distinct, first, word = np.unique(hashing.range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place = self._places(distinct, data, starts[first], ends[first])
        at, size = self.at[place][word], self.size[place][word]
        after = np.concatenate(([0], np.cumsum(size)))
        ids = self.ids[np.arange(after[-1]) - np.repeat(after[:-1], size) + np.repeat(at, size)]
        return ids, after[np.searchsorted(starts, offsets)]

    def _split(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all texts, each text's bounds, and each word's."""
        data, offsets = hashing.text_bytes(column)
        return data, offsets, *hashing.spans(hashing.WORD_BYTE[data], offsets)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _places(self, distinct, data, starts, ends) -> np.ndarray:
        if len(self.words) > MOST_WORDS:
            self._forget()
        place = np.searchsorted(self.words, distinct)
        new = np.ones(len(distinct), dtype=bool)
        if len(self.words):
            new = self.words[np.minimum(place, len(self.words) - 1)] != distinct
        if new.any():
            raw = data.tobytes()
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            found = [np.array(x, dtype=np.uint32) for x in self._encode_words(words)]
            size = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            at = len(self.ids) + np.concatenate(([0], np.cumsum(size)[:-1]))
            self.ids = np.concatenate([self.ids, *found])
            order = np.argsort(np.concatenate([self.words, distinct[new]]), kind="stable")
            self.words = np.concatenate([self.words, distinct[new]])[order]
            self.at = np.concatenate([self.at, at])[order]
            self.size = np.concatenate([self.size, size])[order]
            place = np.searchsorted(self.words, distinct)
        return place
