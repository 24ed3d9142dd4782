"""Quality classifier: perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of runs of up to three
tokens: words, and runs of marks. It learns from half of all trusted documents; the
other half sets the thresholds. A document is rejected when its perplexity lies above
a high quantile of trusted documents of its language.

The model grows with the trusted text, so no task ever holds it. Runs are counted in
parts by the hash of their context, where all that their probability needs comes
together. To score, a block of documents asks each part of the model about the
different runs that it met, each once, and mixes what it is told.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courierflow.llm import hashing
from courierflow.llm.tables import kept, text_megabytes

#: Tokens in the longest runs.
ORDER = 3
#: Megabytes of text in a block of documents, and for each part of the model.
BLOCK_MB = 8
PART_MB = 8
#: Bits of a run's hash that are compared. Two given runs share them by a chance of 4e-15.
KEY = np.uint64(2**64 - 2**16)
#: Stands for what comes before the first token of a text.
START = np.uint64(0x5DEECE66D1CE4E5B)
#: Quantile of trusted documents' perplexity that is still accepted, and the
#: margin on top of it.
QUANTILE = 0.99
MARGIN = 1.1
#: Trusted documents that a language needs for a threshold of its own. The others
#: share the threshold of all.
LANGUAGE_DOCUMENTS = 30

#: Kind of each byte: 0 blank, 1 part of a word, 2 mark.
_KIND = np.where(hashing.WORD_BYTE, 2, 0)
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


class Model(NamedTuple):
    """Runs by sorted hash. ``own`` is the share that a run's last token has for itself
    after the others; ``taken`` is the sum of these shares over all that follows the run.
    The rest is left to shorter contexts. ``unknown`` is the probability of a token
    never met."""

    runs: np.ndarray
    own: np.ndarray
    taken: np.ndarray
    unknown: float


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words and runs of marks, and the bounds of each text's."""
    data, offsets = hashing.text_bytes(column)
    kind = _KIND[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    solid = kind[starts] > 0
    starts, ends = starts[solid], ends[solid]
    return hashing.range_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def earlier(words: np.ndarray, bounds: np.ndarray, back: int) -> np.ndarray:
    """The token ``back`` places before each one; START before the first of its text."""
    found = np.zeros_like(words)
    found[back:] = words[: max(0, len(words) - back)]
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    found[place < back] = START
    return found


def chained(words: list[np.ndarray]) -> np.ndarray:
    """Hash of runs from the hashes of their tokens."""
    run = words[0]
    for word in words[1:]:
        run = hashing.combine(run, word)
    return run


def _discounts(found: list[int]) -> np.ndarray:
    """What to take off counts 0, 1, 2 and from 3 on, from how many are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = np.maximum(found, 1)
    y = n1 / (n1 + 2 * n2)
    return np.append(0, np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.9, 1.9, 2.9]))


def _to_parts(words: list[np.ndarray], n: np.ndarray, parts: int) -> pd.DataFrame:
    """Different runs with their counts, dealt to parts by context. A row lists its
    different tokens once; runs hold their places."""
    context = chained(words[:-1]) if len(words) > 1 else hashing.mix(words[0])
    part = ((context >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.lexsort((*words[::-1], part))
    part, found = part[order], []
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(part)]))
    for a, b in zip(cuts, cuts[1:], strict=False):
        if a < b:
            own = order[a:b]
            tokens, places = np.unique(np.concatenate([w[own] for w in words]), return_inverse=True)
            found.append((int(part[a]), *(hashing.squeezed(x) for x in (tokens, places.ravel().astype(np.int64), n[own]))))
    return pd.DataFrame(found, columns=["part", "tokens", "places", "n"])


def _received(rows: pd.DataFrame, length: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The runs and counts of rows made by ``_to_parts``; equal runs are added up."""
    sent = [hashing.unsqueezed(t, np.uint64)[hashing.unsqueezed(p, np.int64)].reshape(length, -1) for t, p in zip(rows.tokens, rows.places, strict=True)]
    words = np.concatenate(sent, axis=1)
    _, first, at = np.unique(chained(list(words)), return_index=True, return_inverse=True)
    n = np.bincount(at, np.concatenate([hashing.unsqueezed(x, np.int64) for x in rows.n]), len(first))
    return list(words[:, first]), n.astype(np.int64)


RUNS = "part long, tokens binary, places binary, n binary"
_RUNS_ARROW = pa.schema([("part", pa.int64()), ("tokens", pa.binary()), ("places", pa.binary()), ("n", pa.binary())])


def _text_runs(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in hashing.slices(batches, "text"):
        words, bounds = tokens(batch.column("text"))
        run = [earlier(words, bounds, k) for k in range(ORDER - 1, 0, -1)] + [words]
        _, first, n = np.unique(chained(run), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_pandas(_to_parts([w[first] for w in run], n, parts), _RUNS_ARROW, preserve_index=False)


def _counted(runs: DataFrame, length: int) -> tuple[DataFrame, list[int]]:
    """Total counts of all runs of a length, one row for each part; and of all parts
    together the number of runs, the sum of their counts, and how many are 1, 2, 3 and 4."""

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        words, n = _received(rows, length)
        places, different = np.arange(length * len(n)), np.concatenate(words)
        stats = [len(n), int(n.sum()), *np.bincount(np.minimum(n, 5), minlength=6)[1:5].tolist()]
        return pd.DataFrame([(rows.part.iloc[0], *map(hashing.squeezed, (different, places, n)), stats)], columns=["part", "tokens", "places", "n", "stats"])

    counted = kept(runs.groupBy("part").applyInPandas(add_up, f"{RUNS}, stats array<long>"), "runs")
    sums = counted.agg(*[F.sum(F.col("stats")[i]) for i in range(6)]).first()
    return counted.drop("stats"), [x or 0 for x in sums]


WEIGHTS = "block long, part long, name string, hashes binary, own binary, taken binary"


def _weights(counted: DataFrame, length: int, stats: list[int], parts: int) -> DataFrame:
    """What each run's last token has for itself, and what is taken from each context,
    sent to the parts of the model. Longest runs that occur once have nothing."""
    discount = _discounts(stats[2:])
    if length == ORDER:
        discount[1] = 1

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(len(batch)):
                words, n = _received(batch.iloc[i : i + 1], length)
                own = n - discount[np.minimum(n, 3)]
                rows = []
                if length > 1:
                    contexts, at = np.unique(chained(words[:-1]), return_inverse=True)
                    own /= np.bincount(at, n)[at]
                    taken = np.bincount(at, own)
                    rows += _sent(contexts, np.zeros(len(contexts)), taken, parts)
                else:
                    own /= stats[1]
                rows += _sent(chained(words), own, np.zeros(len(own)), parts)
                yield pd.DataFrame(rows, columns=["block", "part", "name", "hashes", "own", "taken"])

    return counted.mapInPandas(weigh, WEIGHTS)


def _sent(runs: np.ndarray, own: np.ndarray, taken: np.ndarray, parts: int) -> list[tuple]:
    some = np.flatnonzero((own > 0) | (taken > 0))
    some = some[np.argsort(runs[some])]
    return hashing.by_part(0, "", parts, runs[some] & KEY, *(x[some].astype(np.float32).astype(np.float64) for x in (own, taken)))


def train(trusted: DataFrame, parts: int = 1) -> tuple[DataFrame, float]:
    """The model of all ``text``: rows that ``assembled`` reads, dealt to parts by the
    hash of runs, and the probability of a token never met."""
    own_parts = 1 + text_megabytes(trusted) // PART_MB
    runs = trusted.select("text").mapInArrow(lambda batches: _text_runs(batches, own_parts), RUNS)
    model = None
    for length in range(ORDER, 0, -1):
        counted, stats = _counted(runs, length)
        weights = _weights(counted, length, stats, parts)
        model = weights if model is None else model.union(weights)

        def shorter(batches: Iterator[pd.DataFrame], length: int = length) -> Iterator[pd.DataFrame]:
            # Shorter runs count the different tokens before them.
            for batch in batches:
                for i in range(len(batch)):
                    words = _received(batch.iloc[i : i + 1], length)[0][1:]
                    _, first, n = np.unique(chained(words), return_index=True, return_counts=True)
                    yield _to_parts([w[first] for w in words], n, own_parts)

        runs = counted.mapInPandas(shorter, RUNS)
    different, total, *few = stats
    often = different - sum(few[:2])
    left = float(np.dot(_discounts(few)[1:], [*few[:2], often])) / total if total else 1.0
    return model, left / (different + 1)


def assembled(rows: pd.DataFrame, unknown: float) -> Model:
    """The model of the runs in some rows of its table."""
    none = np.zeros(0)
    sent = np.concatenate([none.astype(np.uint64), *(np.cumsum(hashing.unsqueezed(x, np.uint64), dtype=np.uint64) for x in rows.hashes)])
    runs, at = np.unique(sent, return_inverse=True)
    own, taken = (np.bincount(at, np.concatenate([none, *(hashing.unsqueezed(x, np.float64) for x in rows[c])]), len(runs)) for c in ("own", "taken"))
    return Model(runs, own, taken, unknown)


def _runs(words: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Hashes of the runs of each length that end at each token. Behind them stands the
    run of as many START before a text."""
    found = []
    for length in range(1, ORDER + 1):
        run = [earlier(words, bounds, back) for back in range(length - 1, 0, -1)] + [words]
        found.append(chained([np.append(w, START) for w in run]) & KEY)
    return found


def _places(runs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted hash among sorted ones, or the place behind them all."""
    at = np.searchsorted(runs, wanted)
    return np.where(np.append(runs, np.uint64(0))[at] == wanted, at, len(runs))


def log_probabilities(words: np.ndarray, bounds: np.ndarray, model: Model) -> np.ndarray:
    """Log probability of each token after those before it in its text."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    own, taken = np.append(model.own, 0), np.append(model.taken, 0)
    p, before = np.full(len(words), model.unknown), np.zeros(len(words))
    for runs in _runs(words, bounds):
        at = _places(model.runs, runs)
        p = own[at[:-1]] + (1 - before) * p
        before = np.roll(taken[at[:-1]], 1)  # of the run that ends before each token
        before[starts] = taken[at[-1]]
    return np.log(p)


def perplexities(column: pa.Array, model: Model) -> np.ndarray:
    """Perplexity of each text by token; infinite for an empty one. A text of
    blanks counts as one unknown token."""
    words, bounds = tokens(column)
    before = np.concatenate(([0], np.cumsum(log_probabilities(words, bounds, model))))
    size = np.diff(bounds)
    total = np.where(size > 0, before[bounds[1:]] - before[bounds[:-1]], np.log(model.unknown))
    return np.where(np.diff(hashing.text_bytes(column)[1]) > 0, np.exp(-total / np.maximum(size, 1)), np.inf)


def _asked(column: pa.Array) -> np.ndarray:
    """The different runs of all lengths in some texts."""
    runs = np.sort(np.concatenate(_runs(*tokens(column))))
    return runs[np.append(True, runs[1:] != runs[:-1])]


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks, each one compressed row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in hashing.slices(batches, "text", BLOCK_MB << 20):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().int >> 65]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "documents"])

    return kept(docs.mapInArrow(pack, "block long, documents binary"), "blocks")


def with_perplexity(docs: DataFrame, model: DataFrame, unknown: float, parts: int, returned: list[str]) -> DataFrame:
    """The ``returned`` columns of all documents and their ``perplexity``."""
    blocks = _blocks(docs.select(*dict.fromkeys([*returned, "text"])))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, documents in zip(batch.column("block").to_pylist(), batch.column("documents"), strict=True):
                text = pa.ipc.open_stream(documents.as_buffer()).read_all()["text"]
                rows = pd.DataFrame(hashing.by_part(block, "", parts, _asked(text)), columns=["block", "part", "name", "hashes"])
                yield pa.RecordBatch.from_pandas(rows.drop(columns="name"), preserve_index=False)

    def answer(asked: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
        known, found = assembled(weights, unknown), []
        for block, hashes in zip(asked.block, asked.hashes, strict=True):
            runs = np.cumsum(hashing.unsqueezed(hashes, np.uint64), dtype=np.uint64)
            at = _places(known.runs, runs)
            at = at[at < len(known.runs)]
            values = (np.diff(known.runs[at], prepend=np.uint64(0)), known.own[at], known.taken[at])
            found.append((block, *map(hashing.squeezed, values)))
        return pd.DataFrame(found, columns=["block", "hashes", "own", "taken"])

    schema = StructType([*docs.select(*returned).schema.fields]).add("perplexity", "double")

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        known = assembled(answers.to_pandas(), unknown)
        tables = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in block["documents"]]
        found = [t.select(returned).append_column("perplexity", pa.array(perplexities(t["text"], known))) for t in tables]
        return pa.concat_tables(found)

    asked = blocks.mapInArrow(ask, "block long, part long, hashes binary")
    answers = asked.groupBy("part").cogroup(model.groupBy("part")).applyInPandas(answer, "block long, hashes binary, own binary, taken binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def classify_quality(docs: DataFrame, labels: DataFrame, returned: list[str] | None = None) -> DataFrame:
    """Add ``perplexity``, ``threshold`` and ``kept`` to every document.

    ``labels`` names the trusted documents: quality 1 and not toxic. Half of them, drawn
    by a hash of their id, train the model; all others set the thresholds. A null or empty
    text is rejected. Without trusted documents everything else is kept. Repeated
    rows are judged alike; columns of the new names are replaced.
    """
    trusted = labels.where("doc_id is not null and quality = 1 and toxic = 0").select("doc_id").distinct()
    learns = "pmod(xxhash64(cast(doc_id as long), 1), 2) = 0"
    learning = docs.where(learns).where("length(text) > 0").select("doc_id", "text")
    parts = 1 + text_megabytes(docs) // PART_MB
    model, unknown = train(kept(learning.join(trusted.where(learns), "doc_id", "left_semi"), "trusted-texts"), parts)

    new = ["perplexity", "threshold", "kept"]
    returned = [c for c in returned or docs.columns if c not in new]
    needed = list(dict.fromkeys([*returned, "doc_id", "lang"]))
    scored = kept(with_perplexity(docs.drop(*new), model, unknown, parts, needed), "perplexities")
    held_out = scored.where("perplexity < double('infinity')").join(trusted.where(f"not {learns}"), "doc_id", "left_semi")
    quantile = F.percentile_approx("perplexity", QUANTILE, 10_000) * MARGIN
    overall = held_out.agg(quantile).first()[0] or float(np.finfo(float).max)
    own = held_out.where("lang is not null").groupBy("lang").agg(F.count("*").alias("n"), quantile.alias("threshold"))
    own = kept(own.where(F.col("n") >= LANGUAGE_DOCUMENTS).drop("n"), "thresholds")
    judged = scored.join(own, "lang", "left").withColumn("threshold", F.coalesce("threshold", F.lit(overall)))
    return judged.select(*returned, "perplexity", "threshold", (F.col("perplexity") <= F.col("threshold")).alias("kept"))
