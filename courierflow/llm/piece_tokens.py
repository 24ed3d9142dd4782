"""SentencePiece models run by the tokenizers library.

The model file is parsed and its normaliser, white-space marker, scores and byte
fallback are rebuilt as a tokenizers model. No piece has a letter before a
marker, so each run of blanks with what follows it is encoded on its own, and
each distinct one only once. Every one of them is also given to the
SentencePiece library, and texts for which the two differ are marked.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer, models, normalizers

from courierflow.llm import hashing
from courierflow.llm.tables import annotate
from courierflow.llm.word_tokens import WordTokens

MARKER = "▁"
#: Threads that encode the new words of a batch, in each Python worker.
THREADS = 2

_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6


def read_model(path: str) -> sentencepiece_model_pb2.ModelProto:
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return model


def build_tokenizer(model: sentencepiece_model_pb2.ModelProto) -> Tokenizer:
    """The model as a tokenizers model. It expects the leading blank that
    SentencePiece puts before a text."""
    pieces = [p.piece for p in model.pieces]
    fallback = model.trainer_spec.byte_fallback
    unknown = model.trainer_spec.unk_id
    if model.trainer_spec.model_type == _UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in model.pieces], unk_id=unknown, byte_fallback=fallback)
    elif model.trainer_spec.model_type == _BPE:
        core = models.BPE(_ids(pieces), _merges(model), unk_token=pieces[unknown], fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Replace(" ", MARKER)]
    if model.normalizer_spec.precompiled_charsmap:
        steps.insert(0, normalizers.Precompiled(model.normalizer_spec.precompiled_charsmap))
    tokenizer.normalizer = normalizers.Sequence(steps)
    return tokenizer


def _ids(pieces: list[str]) -> dict[str, int]:
    return {piece: i for i, piece in enumerate(pieces)}


def _merges(model: sentencepiece_model_pb2.ModelProto) -> list[tuple[str, str]]:
    """Every way to join two pieces to a third, best score of the third first."""
    usable = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (_NORMAL, _USER_DEFINED)}
    found = []
    for piece, i in usable.items():
        for k in range(1, len(piece)):
            left, right = piece[:k], piece[k:]
            if left in usable and right in usable:
                found.append((-model.pieces[i].score, i, usable[left], usable[right], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


class PieceTokens(WordTokens):
    """Encodes and decodes batches of texts with the SentencePiece model in ``path``."""

    def _load(self, path: str) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        model = read_model(path)
        spec = model.normalizer_spec
        if spec.remove_extra_whitespaces or not spec.add_dummy_prefix or any(MARKER in p.piece.lstrip(MARKER) for p in model.pieces):
            raise ValueError("the model must keep white space, add a leading blank, and have markers only at the start of pieces")
        self.reference = sentencepiece.SentencePieceProcessor(model_file=path)
        self.differing = np.zeros(0, dtype=np.uint64)
        spoken = [
            bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else p.piece.replace(MARKER, " ").encode() if p.type in (_NORMAL, _USER_DEFINED) else b""
            for p in model.pieces
        ]
        self.spoken = np.frombuffer(b"".join(spoken), dtype=np.uint8)
        self.spoken_at = np.concatenate(([0], np.cumsum([len(x) for x in spoken])))
        return build_tokenizer(model)

    def _split(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = hashing.text_bytes(column)
        full = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][full], 0x20)
        offsets = offsets + np.concatenate(([0], np.cumsum(full)))
        blank = data == 0x20
        start = blank.copy()
        start[1:] &= ~blank[:-1]
        start[offsets[:-1][full]] = True
        starts = np.flatnonzero(start)
        return data, offsets, starts, np.append(starts[1:], len(data)) if len(starts) else starts

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        found = super()._encode_words(words)
        known = self.reference.encode([w[1:] for w in words], num_threads=1)
        # A lone blank is the end of a text with blanks there; it has no text of its own.
        other = [word for word, ours, theirs in zip(words, found, known, strict=True) if word != " " and list(ours) != theirs]
        if other:
            data, bounds = hashing.text_bytes(pa.array(other))
            self.differing = np.union1d(self.differing, hashing.range_hashes(data, bounds[:-1], bounds[1:]))
        return found

    def equal_to_library(self, column: pa.Array) -> np.ndarray:
        """Whether the library gives the same ids, for texts that were encoded."""
        if not len(self.differing):
            return np.ones(len(column), dtype=bool)
        data, offsets, starts, ends = self._split(column)
        other = np.isin(hashing.range_hashes(data, starts, ends), self.differing)
        before = np.concatenate(([0], np.cumsum(other)))[np.searchsorted(starts, offsets)]
        return np.diff(before) == 0

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts and their bounds, with the leading blank."""
        at, size = self.spoken_at[ids], self.spoken_at[ids + 1] - self.spoken_at[ids]
        after = np.concatenate(([0], np.cumsum(size)))
        return self.spoken[np.arange(after[-1]) - np.repeat(after[:-1], size) + np.repeat(at, size)], after[bounds]


def encode_pieces(docs: DataFrame, model: str, returned: list[str] | None = None) -> DataFrame:
    """Encode whole texts; adds ``n_tokens``, ``ids`` as little-endian 32-bit
    numbers, ``ids_crc32``, ``round_trip`` (decoding gives the text back) and
    ``parity`` (the SentencePiece library gives the same ids).
    A null or empty text has no ids."""

    def encode(batch: pa.RecordBatch) -> list:
        tokens = PieceTokens.of(model)
        ids, bounds = tokens.encode(batch.column("text"))
        data, at, *_ = tokens._split(batch.column("text"))
        back, to = tokens.decode(ids, bounds)
        if np.array_equal(at, to) and np.array_equal(data, back):
            same = np.ones(batch.num_rows, dtype=bool)
        else:
            same = np.array([np.array_equal(data[a:b], back[c:d]) for a, b, c, d in zip(at, at[1:], to, to[1:], strict=False)])
        raw = [ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        crc = np.array([zlib.crc32(x) for x in raw], dtype=np.int64)
        return [np.diff(bounds), pa.array(raw, type=pa.binary()), crc, same, tokens.equal_to_library(batch.column("text"))]

    return annotate(docs, encode, "n_tokens long, ids binary, ids_crc32 long, round_trip boolean, parity boolean", returned)
