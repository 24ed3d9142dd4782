"""Document rules: fixed limits on document statistics, and boosted trees over
those statistics, trained on labelled documents.

A document is rejected when it breaks a fixed limit or when the trees find it
more likely bad (low quality or toxic) than good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm import boosted_trees, hashing
from courierflow.llm.tables import annotate, kept

#: Labelled documents used for training, at most; they are drawn by a hash of
#: their id. The driver holds only their statistics, a dozen numbers each.
TRAINING_DOCUMENTS = 20_000
#: Words of bad documents: seen in so many toxic ones, and hardly in others.
MARKER_DOCUMENTS = 4
MARKER_WORDS = 5_000

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("words", "word_length", "symbols", "repeated_lines", "repeated_words", "capitals", "exclamations", "digits", "marker_words", "marker_share")
#: More of these never makes a document look better.
RISING = tuple(FEATURES.index(x) for x in ("symbols", "repeated_lines", "repeated_words", "exclamations", "marker_words"))

_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), dtype=np.uint8))
_CAPITAL = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)
_DIGIT = (np.arange(256) >= 0x30) & (np.arange(256) <= 0x39)
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def statistics(column: pa.Array, markers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counts and the features of each text, a row each. ``markers`` holds
    the sorted hashes of marker words."""
    data, offsets = hashing.text_bytes(column)
    n = len(column)
    inside = hashing.WORD_BYTE[data]
    starts, ends = hashing.spans(inside, offsets)
    words = hashing.range_hashes(data, starts, ends)
    bounds = np.searchsorted(starts, offsets)
    size = np.diff(bounds)

    def count(table: np.ndarray) -> np.ndarray:
        before = np.concatenate(([0], np.cumsum(table[data])))
        return before[offsets[1:]] - before[offsets[:-1]]

    chars = count(hashing.WORD_BYTE & _FIRST_BYTE)
    symbols = count(_SYMBOL)

    from_, to = hashing.spans(data != 0x0A, offsets)
    before = np.concatenate(([0], np.cumsum(inside)))
    full = before[to] > before[from_]
    from_, to = from_[full], to[full]
    text = np.searchsorted(offsets, from_, side="right") - 1
    lines = hashing.combine(hashing.range_hashes(data, from_, to), text.astype(np.uint64))
    first = np.unique(lines, return_index=True)[1]
    n_lines = np.bincount(text, minlength=n)
    repeated_lines = n_lines - np.bincount(text[first], minlength=n)

    runs, at = hashing.windows(words, bounds, 3)
    text = hashing.owners(at)
    _, same, times = np.unique(hashing.combine(runs, text.astype(np.uint64)), return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[same] > 1)
    place = again - at[text[again]] + bounds[text[again]]
    covered = np.zeros(len(words) + 2, dtype=bool)
    for k in range(3):
        covered[place + k] = True
    owner = hashing.owners(bounds)
    repeated_words = np.bincount(owner[covered[: len(words)]], minlength=n)

    found = np.zeros(n, dtype=np.int64)
    if len(markers):
        lowered = hashing.range_hashes(data, starts, ends, lower=True)
        near = np.minimum(np.searchsorted(markers, lowered), len(markers) - 1)
        found = np.bincount(owner[markers[near] == lowered], minlength=n)

    per_word, per_char = 1 / np.maximum(size, 1), 1 / np.maximum(chars, 1)
    counts = np.stack([size, chars, symbols, repeated_lines, repeated_words], axis=1).astype(np.int64)
    features = np.stack(
        [
            size, chars * per_word, symbols * per_char, repeated_lines / np.maximum(n_lines, 1), repeated_words * per_word,
            count(_CAPITAL) * per_char, count(np.arange(256) == 0x21) * per_char, count(_DIGIT) * per_char, found, found * per_word,
        ],
        axis=1,
    )
    return counts, features


def _word_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in hashing.slices(batches, "text"):
        words, bounds = hashing.word_hashes(batch.column("text"))
        pairs = np.unique(np.stack([hashing.owners(bounds).astype(np.uint64), words], axis=1), axis=0) if len(words) else np.zeros((0, 2), np.uint64)
        word, n = np.unique(pairs[:, 1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])


def marker_words(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of words that mark toxic documents, at most MARKER_WORDS."""
    toxic = labelled.where("toxic = 1").select("text").mapInArrow(_word_documents, "word long, n long")
    toxic = toxic.groupBy("word").agg(F.sum("n").alias("n_toxic")).where(F.col("n_toxic") >= MARKER_DOCUMENTS)
    others = labelled.where("toxic = 0").select("text").mapInArrow(_word_documents, "word long, n long")
    others = others.join(toxic, "word", "left_semi").groupBy("word").agg(F.sum("n").alias("n_other"))
    rows = (
        toxic.join(others, "word", "left")
        .where("n_toxic > 4 * coalesce(n_other, 0)")
        .orderBy(F.desc("n_toxic"), "word")
        .limit(MARKER_WORDS)
        .select("word")
        .collect()
    )
    return np.sort(np.array([r.word for r in rows], dtype=np.int64).view(np.uint64))


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, boosted_trees.Trees]:
    """Marker words and trees, from at most TRAINING_DOCUMENTS labelled rows.
    A label with a null in ``quality`` or ``toxic`` is not used."""
    chosen = (
        labels.where("doc_id is not null and quality is not null and toxic is not null")
        .select("doc_id", "quality", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCUMENTS)
    )
    labelled = kept(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id"), "labelled")
    markers = marker_words(labelled)

    def measured(batch: pa.RecordBatch) -> list:
        features = statistics(batch.column("text"), markers)[1]
        return [pa.FixedSizeListArray.from_arrays(pa.array(features.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))]

    rows = annotate(labelled, measured, "features array<double>", ["quality", "toxic"]).toPandas()
    x = np.array(rows.features.tolist()).reshape(-1, len(FEATURES))
    bad = ((rows.quality == 0) | (rows.toxic == 1)).to_numpy(dtype=float)
    return markers, boosted_trees.fit(x, bad, rising=RISING)


def apply_rules(docs: DataFrame, labels: DataFrame, returned: list[str] | None = None) -> DataFrame:
    """Judge every document by its whole text.

    Adds the counts in ``COUNTS``, ``base_failed`` (too few words, or over half
    of them in repeated runs of three), ``bad_probability`` and ``kept``. A null
    text counts as empty, which fails. Without usable labels only the fixed
    limits hold. ``returned`` names the columns of ``docs`` to return.
    """
    markers, trees = train(docs, labels)

    def judge(batch: pa.RecordBatch) -> list:
        counts, features = statistics(batch.column("text"), markers)
        failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED_PERCENT * counts[:, 0])
        bad = trees.probability(features)
        return [*counts.T.copy(), failed, bad, ~failed & (bad <= 0.5)]

    columns = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, bad_probability double, kept boolean"
    return annotate(docs, judge, columns, returned)
