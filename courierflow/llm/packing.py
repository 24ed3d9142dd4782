"""Packing documents into training sequences of a fixed number of tokens.

Documents are cut into full windows and a rest; pieces are then packed by
best-fit decreasing. Packing runs in groups of a few thousand pieces, dealt by a
hash: each group leaves at most a few windows half full, so the padding stays
as small as with one group, and any number of groups runs side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm import hashing
from courierflow.llm.tables import kept
from courierflow.llm.word_tokens import WordTokens

WINDOW = 2048
END_ID = 1
GROUP_PIECES = 2_000


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """Tokenise whole texts, end each with END_ID and cut it into windows.

    Returns per piece ``doc_id, start, length, ids_crc32, doc_tokens`` and, with
    ``with_ids``, its ids as little-endian 32-bit numbers. A null or empty text
    is one piece that holds only the end.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens.of(tokenizer)
        for batch in hashing.slices(batches, "text"):
            ids, bounds = tokens.encode(batch.column("text"))
            rows = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = np.append(ids[a:b], END_ID).astype("<u4")
                for start in range(0, len(own), window):
                    part = own[start : start + window].tobytes()
                    rows.append((doc, start, len(part) // 4, zlib.crc32(part), len(own), part if with_ids else None))
            columns = [pa.array(x, type=t) for x, t in zip(zip(*rows, strict=True), [pa.int64()] * 5 + [pa.binary()], strict=True)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
            yield pa.RecordBatch.from_arrays(columns[: 5 + with_ids], names=names[: 5 + with_ids])

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, schema)


class OpenWindows:
    """Open windows by the room left in them. A segment tree over the room counts
    them, so the tightest fit is found in log2(window) steps."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, window: int) -> None:
        if room:
            self.open[room].append(window)
            self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the open window with the least room that is enough."""
        count, node = self.count, self.leaves + length
        while not count[node]:  # climb until a subtree to the right holds one
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Window and offset of each piece, for lengths in decreasing order."""
    windows, places, offsets, used = OpenWindows(window), [], [], 0
    for length in lengths:
        room, place = windows.take(length) or (window, used)
        used += place == used
        places.append(place)
        offsets.append(window - room)
        windows.add(room - length, place)
    return places, offsets


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``window`` tokens.
    Other columns, such as the ids, go along."""
    groups = 1 + pieces.count() // GROUP_PIECES
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True]).drop(columns="group")
        places, offsets = best_fit(group.length.tolist(), window)
        return group.assign(sequence_id=np.array(places, dtype=np.int64) + (int(key[0]) << 32), offset=offsets)

    return (
        pieces.withColumn("group", F.expr(f"pmod(xxhash64(doc_id, start), {groups})"))
        .groupBy("group")
        .applyInPandas(place, schema)
    )


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Pack the token ids of all documents; see ``token_pieces`` and ``pack``."""
    return pack(kept(token_pieces(docs, tokenizer, window, with_ids), "pieces"), window)
