"""Removing lines that many documents share, with one bit per line as the result.

Lines are compared by two 64-bit hashes of their trimmed, lower-case form. The
hashes are dealt out in ranges and sorted by hash, document and position, so a
task streams over them and knows the first occurrence of each line when it comes.
Ranges also cut between the documents of one line: a line that a third of all
documents hold is spread over many tasks. Such a line, and any other at the edge
of a range, is settled by adding up what its tasks saw.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm import hashing
from courierflow.llm.tables import annotate, kept

#: Code points that a line needs to be compared, and documents that must hold it.
LEAST_LENGTH = 40
LEAST_DOCUMENTS = 5

_NO_ID = -(2**63)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_SHUFFLED_BYTES = np.random.default_rng(7).permutation(256).astype(np.uint8)[_LOWER]


def line_hashes(column: pa.Array, least_length: int) -> tuple[np.ndarray, ...]:
    """Text, line number and two hashes of each line that is long enough."""
    data, bounds = hashing.text_bytes(column)
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate((bounds[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((breaks, bounds[1:])))
    per_text = np.diff(np.searchsorted(breaks, bounds)) + 1
    text = np.repeat(np.arange(len(per_text)), per_text)
    line = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)

    solid = np.flatnonzero(hashing.WORD_BYTE[data])
    first, after = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    some = np.flatnonzero(first < after)
    starts, ends = solid[first[some]], solid[after[some] - 1] + 1
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    long = points[ends] - points[starts] >= least_length
    some, starts, ends = some[long], starts[long], ends[long]
    one = hashing.range_hashes(data, starts, ends, lower=True)
    two = hashing.range_hashes(_SHUFFLED_BYTES[data], starts, ends)
    return text[some], line[some], one.view(np.int64), two.view(np.int64)


class _Run(NamedTuple):
    """A line whose occurrences are still coming: documents so far, the latest and
    the largest of them, and whether it may have begun in the range before."""

    key: tuple[int, int]
    documents: int
    latest: int
    largest: int
    open: bool


_SETTLED = "doc_id long, text_key long, line int, one long, two long, documents long, largest long"


def _settle(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Read sorted occurrences and return those to drop.

    Occurrences of a line at an edge of the range come back with its hashes, and
    with one more row without a line number that tells what this task saw of it.
    At most the lines of ``least`` documents are held back at a time.
    """

    def rows(cols: list[np.ndarray], where: np.ndarray, is_open: bool) -> pa.RecordBatch:
        one, two, doc, text, line = (c[where] for c in cols)
        none = pa.nulls(len(doc), pa.int64())
        return _batch(doc, text, pa.array(line, pa.int32()), one if is_open else none, two if is_open else none, none, none)

    def seen(run: _Run) -> pa.RecordBatch:
        none = pa.nulls(1, pa.int64())
        return _batch(none, none, pa.nulls(1, pa.int32()), [run.key[0]], [run.key[1]], [run.documents], [run.largest])

    run: _Run | None = None
    held: list[np.ndarray] | None = None
    started = False
    for batch in chain(batches, [None]):
        if batch is None or not batch.num_rows:
            continue
        cols = [batch.column(c).to_numpy() for c in ("one", "two", "doc_id", "text_key", "line")]
        if held is not None:
            cols = [np.concatenate(c) for c in zip(held, cols, strict=True)]
            held = None
        one, two, doc = cols[:3]
        new = np.ones(len(one), dtype=bool)
        new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        new_doc = new.copy()
        new_doc[1:] |= doc[1:] != doc[:-1]
        starts = np.flatnonzero(new)
        owner = np.cumsum(new) - 1
        rank = np.cumsum(new_doc)
        rank -= (rank[starts] - 1)[owner]
        largest = doc[starts]
        is_open = np.zeros(len(starts), dtype=bool)
        is_open[0] = not started
        if run and run.key == (one[0], two[0]):
            rank[owner == 0] += run.documents - int(doc[0] == run.latest)
            largest[0], is_open[0] = run.largest, run.open
        elif run and run.open:
            yield seen(run)
        started = True
        documents = rank[np.append(starts[1:], len(one)) - 1]
        if is_open[0] and len(starts) > 1:
            yield seen(_Run((int(one[0]), int(two[0])), int(documents[0]), 0, int(largest[0]), True))
        if not is_open[-1] and documents[-1] < least:
            run, held = None, [c[starts[-1] :] for c in cols]
        else:
            run = _Run((int(one[-1]), int(two[-1])), int(documents[-1]), int(doc[-1]), int(largest[-1]), bool(is_open[-1]))
        yield rows(cols, is_open[owner], True)
        yield rows(cols, ~is_open[owner] & (rank > 1) & (documents[owner] >= least), False)
    if held is not None:
        one, two, doc = held[:3]
        run = _Run((int(one[0]), int(two[0])), len(np.unique(doc)), 0, int(doc[0]), True)
        yield rows(held, np.ones(len(doc), dtype=bool), True)
    if run:
        yield seen(run)


def _batch(*columns) -> pa.RecordBatch:
    names = [c.split()[0] for c in _SETTLED.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names=names)


def _bitmap(dropped: np.ndarray) -> bytes:
    bits = np.ones((int(dropped.max()) // 8 + 1) * 8, dtype=np.uint8)
    bits[dropped] = 0
    return zlib.compress(np.packbits(bits).tobytes())


def dropped_lines(keep: bytes | None) -> np.ndarray:
    """Numbers of the lines that a bitmap drops."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8)) == 0) if keep else np.zeros(0, dtype=np.int64)


def line_bitmaps(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``doc_id, text_key, keep`` of each document that loses lines.

    ``keep`` is a compressed bitmap with a set bit for each line that stays; lines
    beyond its end stay too. ``text_key`` is the xxhash64 of the text. A line of at
    least 40 code points (trimmed, A to Z as a to z) that at least 5 documents hold
    stays only in the largest ``doc_id``. Rows with one ``doc_id`` are one document;
    rows without an id are one document too, smaller than the others.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, "text"):
            text, line, one, two = line_hashes(batch.column("text"), least_length)
            at = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(one), pa.array(two), batch.column("doc_id").take(at), batch.column("text_key").take(at), pa.array(line.astype(np.int32))],
                names=["one", "two", "doc_id", "text_key", "line"],
            )

    texts = docs.select(_id(), F.xxhash64("text").alias("text_key"), "text").where("text is not null")
    lines = kept(texts.mapInArrow(hashed, "one long, two long, doc_id long, text_key long, line int"), "line-hashes")
    order = ["one", "two", F.col("doc_id").desc()]
    sorted_lines = lines.repartitionByRange(*order).sortWithinPartitions(*order, "text_key", "line")
    settled = kept(sorted_lines.mapInArrow(lambda batches: _settle(batches, least_documents), _SETTLED), "settled-lines")
    # At most two lines for each range that was sorted.
    edges = settled.where("line is null").groupBy("one", "two").agg(F.sum("documents").alias("documents"), F.max("largest").alias("largest"))
    at_edges = (
        settled.where("line is not null and one is not null")
        .drop("documents", "largest")
        .join(F.broadcast(edges.where(F.col("documents") >= least_documents)), ["one", "two"])
        .where("doc_id < largest")
    )
    dropped = settled.where("one is null").select("doc_id", "text_key", "line").union(at_edges.select("doc_id", "text_key", "line"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_bitmap(lines.values.to_numpy()) for lines in batch.column("lines")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(keep, pa.binary())], names=["doc_id", "text_key", "keep"])

    per_text = dropped.groupBy("doc_id", "text_key").agg(F.collect_list("line").alias("lines"))
    return per_text.mapInArrow(packed, "doc_id long, text_key long, keep binary")


def _id():
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id")


def drop_repeated_lines(docs: DataFrame, returned: list[str] | None = None) -> DataFrame:
    """All rows of ``docs`` without the lines that many documents share.

    Adds ``n_lines`` (before), ``n_dropped``, ``kept_sha256`` and ``kept_text``;
    columns of these names are replaced. A null or empty text is one empty line
    and becomes an empty text. ``returned`` names the columns of ``docs`` to return.
    """
    keys = [_id().alias("_line_doc"), F.xxhash64("text").alias("_line_text")]
    bitmaps = line_bitmaps(docs).withColumnsRenamed({"doc_id": "_line_doc", "text_key": "_line_text", "keep": "_line_keep"})
    found = docs.select("*", *keys).join(bitmaps, ["_line_doc", "_line_text"], "left")

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        lines, gone, digests, texts = [], [], [], []
        for text, keep in zip(batch.column("text").to_pylist(), batch.column("_line_keep").to_pylist(), strict=True):
            text = text or ""
            lines.append(text.count("\n") + 1)
            drop = set(dropped_lines(keep).tolist())
            gone.append(len(drop))
            if drop:
                text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in drop)
            texts.append(text)
            digests.append(hashlib.sha256(text.encode()).hexdigest())
        return [pa.array(lines, pa.int64()), pa.array(gone, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())]

    names = returned or docs.columns
    return annotate(found, cut, "n_lines long, n_dropped long, kept_sha256 string, kept_text string", returned=names)
