"""Removing long passages that occur more than once, exactly.

Texts are strings of bytes or of words. A unit goes if a string of a given length
around it also starts anywhere else. Comparing all such strings would move many
times the corpus, so they are sifted:

1. Each string is represented by its *anchor*, the short string in it with the
   smallest hash. Equal strings have equal anchors, and neighbouring strings
   mostly share one, so there is one row for about 180 bytes or 22 words of text.
2. Anchors that occur once settle their strings: none is repeated. If the whole
   *stretch* of text that an anchor stands for occurs again, all are.
3. Only strings at the edges of repeated passages are left. Their hashes are
   sent to the part of the hash range that they fall in, each once for a block of
   documents, and those that come from several places are sent back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm import hashing
from courierflow.llm.tables import kept, text_megabytes


class Passage(NamedTuple):
    """What counts as a long passage: so many bytes, or words, in a row. Words are
    compared without the white space between them."""

    length: int
    anchor: int
    words: bool = False

    def units(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The bytes, or hashes of the words, of all texts, and each text's bounds."""
        return hashing.word_hashes(column, lower=False) if self.words else hashing.text_bytes(column)


BYTES_400 = Passage(400, 50)
WORDS_51 = Passage(51, 8, words=True)

_PIECE = 1 << 20
_PLACE_BITS = np.uint64(24)
#: Megabytes of text in a block of documents.
BLOCK_MB = 16


def _prefix_sums(part: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = hashing.power_tables(_PIECE + 2 * length)
    sums = np.zeros(len(part) + 1, dtype=np.uint64)
    codes = hashing.BYTE_CODES[part] if part.dtype == np.uint8 else part
    np.cumsum(codes * up[: len(part)], out=sums[1:])
    return sums, down


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the string of ``length`` units that starts at each unit."""
    out = []
    for at in range(0, len(data) - length + 1, _PIECE):
        sums, down = _prefix_sums(data[at : at + _PIECE + length - 1], length)
        n = len(sums) - length
        out.append(hashing.mix((sums[length:] - sums[:n]) * down[:n]))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def _smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """Minimum of each value and the ``reach - 1`` after it."""
    width = 1
    while 2 * width <= reach:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = reach - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, offsets: np.ndarray, passage: Passage) -> tuple[np.ndarray, ...]:
    """The stretches of all texts: first and last start of the strings that share
    an anchor, the hash of the anchor, and that of the whole stretch."""
    length, short_length, found = passage.length, passage.anchor, []
    for at in range(0, len(data) - length + 1, _PIECE):
        part = data[at : at + _PIECE + length - 1]
        sums, down = _prefix_sums(part, length)
        n = len(part) - short_length + 1
        short = hashing.mix((sums[short_length:] - sums[:n]) * down[:n])
        placed = (short >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=np.uint64)
        anchor = (_smallest_in_reach(placed, length - short_length + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
        ends = offsets[(offsets > at) & (offsets < at + len(part))] - at
        inside = np.ones(len(anchor), dtype=bool)
        crossing = (ends[:, None] - np.arange(1, length)).ravel()
        inside[crossing[(crossing >= 0) & (crossing < len(anchor))]] = False
        first = inside.copy()
        first[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
        last = inside.copy()
        last[:-1] &= (anchor[1:] != anchor[:-1]) | ~inside[1:]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        whole = (sums[last + length] - sums[first]) * down[first] + (last - first).astype(np.uint64) * np.uint64(length)
        found.append((first + at, last + at, short[anchor[first]], hashing.combine(whole, (anchor[first] - first).astype(np.uint64))))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2


def _anchors(batches: Iterator[pa.RecordBatch], passage: Passage) -> Iterator[pa.RecordBatch]:
    for batch in hashing.slices(batches, "text"):
        data, offsets = passage.units(batch.column("text"))
        first, last, anchor, whole = stretches(data, offsets, passage)
        doc = np.searchsorted(offsets, first, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(doc)),
                batch.column("text_key").take(pa.array(doc)),
                pa.array(first - offsets[doc]),
                pa.array(last - offsets[doc]),
                pa.array(anchor.view(np.int64)),
                pa.array(whole.view(np.int64)),
            ],
            names=["doc_id", "text_key", "first", "last", "anchor", "stretch"],
        )


def _open_strings(group: pd.DataFrame, passage: Passage) -> tuple[np.ndarray, list[tuple]]:
    """Hashes of the strings that a block has to ask about, and for each of them
    its row, first start and number."""
    hashes, places = [], []
    for row, (text, spans) in enumerate(zip(group.text, group.spans, strict=True)):
        asking = [s for s in spans if s["asks"]]
        data = passage.units(pa.array([text]))[0] if asking else None
        for s in asking:
            hashes.append(string_hashes(data[s["first"] : s["last"] + passage.length], passage.length))
            places.append((row, s["first"], len(hashes[-1])))
    return np.concatenate([np.zeros(0, dtype=np.uint64), *hashes]), places


def _remove(text: str, repeated: np.ndarray, passage: Passage) -> tuple[int, int, bytes]:
    """Bytes removed, runs of them, and the bytes that stay, given the starts
    of repeated strings. White space between removed words goes with them."""
    raw, bounds = hashing.text_bytes(pa.array([text]))
    if passage.words:
        starts, ends = hashing.spans(hashing.WORD_BYTE[raw], bounds)
        first, after = starts[repeated], ends[repeated + passage.length - 1]
    else:
        first, after = repeated, repeated + passage.length
    gone = np.zeros(len(raw) + 1, dtype=np.int64)
    np.add.at(gone, first, 1)
    np.add.at(gone, after, -1)
    gone = np.cumsum(gone[:-1]) > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), runs, raw[~gone].tobytes()


def repeated_parts(docs: DataFrame, passage: Passage = BYTES_400) -> DataFrame:
    """``doc_id, text_key, n_removed, n_spans, rest`` (bytes that stay) of each
    document with a repeated string. Needs ``doc_id, text_key, text``."""
    anchors = kept(docs.select("doc_id", "text_key", "text").mapInArrow(
        lambda batches: _anchors(batches, passage), "doc_id long, text_key long, first long, last long, anchor long, stretch long"
    ), "anchors")
    again = anchors.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("stretch") != F.max("stretch")).alias("differ")).where("n > 1")
    shared = kept(anchors.join(again.drop("n"), "anchor"), "shared-anchors")
    # Where stretches differ, each different one asks about its strings once.
    asking = shared.where("differ").groupBy("anchor", "stretch").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "text_key", "first")).alias("speaker")
    )
    spans = (
        shared.join(asking, ["anchor", "stretch"], "left")
        .withColumn("known", F.coalesce(F.col("times") > 1, F.lit(True)))
        .withColumn("asks", F.coalesce(F.col("speaker") == F.struct("doc_id", "text_key", "first"), F.lit(False)))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("first", "last", "known", "asks")).alias("spans"))
    )
    megabytes = text_megabytes(docs)
    blocks = 1 + megabytes // BLOCK_MB
    involved = docs.select("doc_id", "text_key", "text").join(spans, ["doc_id", "text_key"])
    involved = kept(involved.withColumn("block", F.expr(f"pmod(xxhash64(doc_id, 5), {blocks})")), "involved")

    def ask(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        hashes = np.unique(_open_strings(group, passage)[0])
        cuts = np.searchsorted(hashes >> np.uint64(32), np.arange(blocks + 1, dtype=np.uint64) * np.uint64(2**32) // np.uint64(blocks))
        parts = [(key[0], p, hashes[a:b].tobytes()) for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
        return pd.DataFrame(parts, columns=["block", "part", "hashes"])

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        sent = [np.frombuffer(x, dtype=np.uint64) for x in group.hashes]
        every = np.sort(np.concatenate(sent))
        several = np.unique(every[1:][every[1:] == every[:-1]])
        return pd.DataFrame({"block": group.block, "hashes": [np.intersect1d(x, several, assume_unique=True).tobytes() for x in sent]})

    asked = involved.groupBy("block").applyInPandas(ask, "block long, part long, hashes binary")
    answers = kept(asked.groupBy("part").applyInPandas(answer, "block long, hashes binary"), "answers")

    def finish(group: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        hashes, places = _open_strings(group, passage)
        known, times = np.unique(hashes, return_counts=True)
        several = np.concatenate([known[times > 1], *(np.frombuffer(x, dtype=np.uint64) for x in told.hashes)])
        repeated = np.isin(hashes, several)
        starts: list[list[np.ndarray]] = [[np.zeros(0, dtype=np.int64)] for _ in range(len(group))]
        at = 0
        for row, first, n in places:
            starts[row].append(first + np.flatnonzero(repeated[at : at + n]))
            at += n
        for row, spans in enumerate(group.spans):
            starts[row] += [np.arange(s["first"], s["last"] + 1) for s in spans if s["known"]]
        rows = [_remove(text, np.unique(np.concatenate(s)), passage) for text, s in zip(group.text, starts, strict=True)]
        out = pd.DataFrame(rows, columns=["n_removed", "n_spans", "rest"])
        return group[["doc_id", "text_key"]].reset_index(drop=True).join(out)[lambda x: x.n_removed > 0]

    return (
        involved.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(finish, "doc_id long, text_key long, n_removed long, n_spans long, rest binary")
        .dropDuplicates(["doc_id", "text_key"])
    )


def remove_repeats(docs: DataFrame, passage: Passage = BYTES_400) -> DataFrame:
    """All rows of ``docs`` with repeated passages cut out of ``text``, and
    ``n_bytes`` (before), ``n_removed``, ``n_spans`` and ``kept_sha256`` added.

    Texts count as UTF-8 bytes; a cut inside a character leaves bytes that can't
    be text, which become replacement marks in ``text`` but count as they are in
    ``kept_sha256``. A null text counts as empty and stays null. Rows that repeat
    an id and text are copies of each other, so their long texts go.
    """
    names = [c for c in docs.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "text_key", "rest")]
    docs = docs.select(*names).withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("text_key", F.xxhash64("text"))
    parts = repeated_parts(docs, passage)
    raw = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    # Measured before the join, which then moves texts only if the caller wants them.
    whole = docs.withColumn("n_bytes", F.octet_length(raw).cast("long")).withColumn("whole_sha256", F.sha2(raw, 256))
    joined = whole.join(parts, ["doc_id", "text_key"], "left").withColumns(
        {
            "n_removed": F.coalesce("n_removed", F.lit(0)),
            "n_spans": F.coalesce("n_spans", F.lit(0)),
            "kept_sha256": F.when(F.col("rest").isNotNull(), F.sha2("rest", 256)).otherwise(F.col("whole_sha256")),
        }
    )
    text = F.when(F.col("rest").isNotNull(), F.make_valid_utf8(F.col("rest").cast("string"))).otherwise(F.col("text"))
    return joined.withColumn("text", text).select(*names, "n_bytes", "n_removed", "n_spans", "kept_sha256")
