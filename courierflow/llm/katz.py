"""Scoring texts with a Katz back-off model of words, pairs and triples.

Counts are discounted by Good-Turing. What that frees after one or two words is
shared out over the words not seen there, by their probability after one word less,
and so on down to single words; so the probabilities after every context add up to 1.

The model grows with the corpus, so no task ever holds it. Documents are dealt to
blocks and the hashes of n-grams to parts. A block sends each part the different
hashes that it met, with their counts, in one row; the part adds up the counts of
all blocks, which is the stored table of the model, and tells each block the totals
it asked about. What contexts leave free is summed up the same way, shortest
contexts first. What a frequent word costs is one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm import hashing
from courierflow.llm.hashing import by_part as _by_part
from courierflow.llm.hashing import squeezed as _squeezed
from courierflow.llm.hashing import unsqueezed as _unsqueezed
from courierflow.llm.tables import kept, text_megabytes

#: Megabytes of text in a block of documents.
BLOCK_MB = 8
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0x5DEECE66D1CE4E5B)

#: Words in the longest n-grams.
ORDER = 3


def _packed(docs: DataFrame, blocks: int) -> DataFrame:
    """Documents by block, compressed: one row for a block and slice of the input."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in hashing.slices(batches, "text", most=32 << 20):
            block = batch.column("block").to_numpy()
            numbers, found = np.unique(block), []
            for b in numbers:
                sink = pa.BufferOutputStream()
                own = batch.take(pa.array(np.flatnonzero(block == b))).select(["doc_id", "held_out", "text"])
                with pa.ipc.new_stream(sink, own.schema, options=options) as writer:
                    writer.write_batch(own)
                found.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(found, pa.binary())], names=["block", "documents"])

    rows = docs.select("doc_id", "held_out", "text", F.expr(f"pmod(xxhash64(doc_id, 5), {blocks})").alias("block"))
    return rows.mapInArrow(pack, "block long, documents binary")


class Block:
    """The tokens of a block: which different n-gram of each length each one ends.

    The first word of a text follows the end mark; n-grams reach back no further."""

    def __init__(self, rows: pd.DataFrame):
        tables = [pa.ipc.open_stream(x).read_all() for x in sorted(rows.documents)]
        self.documents = pa.concat_tables(tables)
        tokens, bounds = hashing.word_hashes(self.documents["text"])
        tokens = np.insert(tokens, bounds[1:], END)
        self.bounds = bounds + np.arange(len(bounds))
        trained = np.repeat(~self.documents["held_out"].to_numpy(), np.diff(self.bounds))
        nth = np.arange(len(tokens)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))
        self.hashes, self.at, self.ends, self.first, self.counts = {}, {}, {}, {}, {}
        values = tokens
        for n in range(1, ORDER + 1):
            if n > 1:
                values = hashing.combine(np.roll(values, 1), tokens)
            ends = self.ends[n] = np.flatnonzero(nth >= n - 2)
            self.hashes[n], first, at = np.unique(values[ends], return_index=True, return_inverse=True)
            self.first[n] = ends[first]
            self.at[n] = np.full(len(tokens), -1)
            self.at[n][ends] = at
            self.counts[n] = np.bincount(at, weights=trained[ends], minlength=len(first)).astype(np.int64)


def _different(rows: pd.DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """How many different hashes all rows have, where each first occurs, which of
    them each entry is, and where the entries of each row but the last end."""
    sent = [np.cumsum(_unsqueezed(x, np.uint64), dtype=np.uint64) for x in rows.hashes]
    different, first, at = np.unique(np.concatenate(sent), return_index=True, return_inverse=True)
    return len(different), first, at, np.cumsum([len(x) for x in sent])[:-1]


def _total_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up one part of a count table. Each n-gram has one owner among the blocks."""
    rows = rows.sort_values("block")
    size, first, at, ends = _different(rows)
    counts = np.concatenate([_unsqueezed(x, np.int64) for x in rows.counts])
    total = np.bincount(at, weights=counts, minlength=size).astype(np.int64)
    own = np.zeros(len(at), dtype=np.int64)
    own[first] = 1
    answers = [_squeezed(x) for x in np.split(2 * total[at] + own, ends)]
    seen = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
    stats = [int(total.sum()), int((total > 0).sum()), *seen[1 : DISCOUNTED + 2].tolist()]
    return pd.DataFrame(
        {"block": rows.block, "part": rows.part, "name": rows["name"], "answers": answers, "stats": [stats] + [None] * (len(rows) - 1)}
    )


def _total_contexts(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up one part of the sums over what follows each context."""
    rows = rows.sort_values("block")
    size, _, at, ends = _different(rows)
    sums = [np.bincount(at, np.concatenate([_unsqueezed(x, np.float64) for x in rows[c]]), size)[at] for c in ("counted", "covered")]
    answers = [_squeezed(np.concatenate(x)) for x in zip(*(np.split(x, ends) for x in sums), strict=True)]
    return pd.DataFrame({"block": rows.block, "part": rows.part, "name": rows["name"], "answers": answers})


def good_turing(seen: list[int]) -> np.ndarray:
    """Factor for counts 0, 1, ... up to DISCOUNTED and above, from the numbers
    of entries counted once, twice, and so on. Where these are too irregular to
    give a factor between 0 and 1, half a count is taken off instead."""
    factors = np.ones(DISCOUNTED + 2)
    last = (DISCOUNTED + 1) * seen[DISCOUNTED] / max(seen[0], 1)
    for r in range(1, DISCOUNTED + 1):
        d = ((r + 1) * seen[r] / max(r * seen[r - 1], 1) - last) / (1 - last) if last < 1 else 0
        factors[r] = d if 0 < d < 1 else 1 - 0.5 / r
    return factors


class Katz:
    """Probability ``p`` of each token of a block after up to ``length - 1`` words,
    from the totals of its n-grams and of the contexts shorter than ``length``."""

    def __init__(self, block: Block, answers: pd.DataFrame, stats: dict[str, list[int]], length: int):
        self.block, self.length = block, length
        told = {name: rows.sort_values("part").answers for name, rows in answers.groupby("name")}
        self.totals, self.owned, self.discounted = {}, {}, {}
        for n in range(1, ORDER + 1):
            both = np.concatenate([np.zeros(0, dtype=np.int64), *(_unsqueezed(x, np.int64) for x in told.get(f"{n}", []))])
            self.totals[n], self.owned[n] = both >> 1, both & 1 > 0
            factor = good_turing(stats[f"{n}"][2:]) if f"{n}" in stats else np.ones(DISCOUNTED + 2)
            self.discounted[n] = factor[np.minimum(self.totals[n], DISCOUNTED + 1)] * self.totals[n]
        self.n, seen = stats["1"][0], stats["1"][2:]
        factor = good_turing(seen)
        taken = sum((1 - factor[r]) * r * seen[r - 1] for r in range(1, DISCOUNTED + 1))
        unseen = max(taken, 0.5) / (self.n + 1)  # probability of all words not met in training
        word = np.where(self.totals[1] > 0, self.discounted[1] / max(self.n - taken, 1) * (1 - unseen), unseen)
        self.p = word[block.at[1]]
        for n in range(1, length):
            sums = [_unsqueezed(x, np.float64).reshape(2, -1) for x in told.get(f"after {n}", [])]
            self._look_back(n, *np.concatenate([np.zeros((2, 0)), *sums], axis=1))

    def contexts(self, n: int) -> np.ndarray:
        """The n-grams of the block that training met, which is all that can matter as contexts."""
        return np.flatnonzero(self.totals[n] > 0)

    def context_sums(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the contexts of ``length`` words and, over the longer n-grams
        that the block owns and they begin: the discounted counts, and the
        probability that the last words have after one word less."""
        n, block = self.length, self.block
        own = np.flatnonzero(self.owned[n + 1] & (self.totals[n + 1] > 0))
        place = block.first[n + 1][own]
        before, size, asked = block.at[n][place - 1], len(self.totals[n]), self.contexts(n)
        counted, covered = np.bincount(before, self.discounted[n + 1][own], size), np.bincount(before, self.p[place], size)
        return block.hashes[n][asked], counted[asked], covered[asked]

    def _look_back(self, n: int, counted: np.ndarray, covered: np.ndarray) -> None:
        """Make ``p`` depend on ``n`` words before each token. ``counted`` and
        ``covered`` are the sums above over all blocks."""
        asked, size = self.contexts(n), len(self.totals[n])
        context = self.totals[n][asked]
        free = np.maximum(1 - counted / context, 1 / (context + 1))
        scale, back_off = np.zeros(size), np.ones(size)
        scale[asked] = np.where(counted > 0, (1 - free) / np.maximum(counted, 1e-300), 0)
        back_off[asked] = np.where(counted > 0, free / np.maximum(1 - covered, 1e-12), 1)
        ends = self.block.ends[n + 1]
        gram, before = self.block.at[n + 1][ends], self.block.at[n][ends - 1]
        self.p[ends] = np.where(self.totals[n + 1][gram] > 0, self.discounted[n + 1][gram] * scale[before], back_off[before] * self.p[ends])


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text with a model of the texts that are not held out.

    Takes ``doc_id, text, held_out``. Returns per row ``doc_id, held_out,
    n_tokens`` (words and one end), ``n_known`` (tokens met in training),
    ``train_tokens``, ``base_score`` (add-one word model) and ``score``, both log10
    probabilities of the text. A null text is empty: it has the end only. All words
    that training never met count as one.
    """
    blocks = 1 + text_megabytes(docs) // BLOCK_MB
    packed = _packed(docs, blocks)

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows)
        out = [r for n in block.hashes for r in _by_part(key[0], f"{n}", blocks, block.hashes[n], block.counts[n])]
        return pd.DataFrame(out, columns=["block", "part", "name", "hashes", "counts"])

    counts = packed.groupBy("block").applyInPandas(count, "block long, part long, name string, hashes binary, counts binary")
    tables = kept(
        counts.groupBy("part", "name").applyInPandas(_total_counts, "block long, part long, name string, answers binary, stats array<long>"), "ngram-counts"
    )
    columns = range(DISCOUNTED + 3)
    sums = tables.where("stats is not null").groupBy("name").agg(*[F.sum(F.col("stats")[i]).alias(str(i)) for i in columns]).collect()
    stats = {r["name"]: [r[str(i)] for i in columns] for r in sums}

    def contexts(length: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
        def ask(key: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            out = _by_part(key[0], f"after {length}", blocks, *Katz(Block(rows), answers, stats, length).context_sums())
            return pd.DataFrame(out, columns=["block", "part", "name", "hashes", "counted", "covered"])

        return ask

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        model = Katz(Block(rows), answers, stats, ORDER)
        block, known = model.block, model.totals[1][model.block.at[1]]
        base = np.log10((known + 1) / (model.n + stats["1"][1] + 1))
        starts = block.bounds[:-1]
        return pd.DataFrame(
            {
                "doc_id": block.documents["doc_id"].to_numpy(),
                "held_out": block.documents["held_out"].to_numpy(),
                "n_tokens": np.diff(block.bounds),
                "n_known": np.add.reduceat((known > 0).astype(np.int64), starts),
                "train_tokens": model.n,
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(np.log10(model.p), starts),
            }
        )

    answers = tables.select("block", "part", "name", "answers")
    for n in range(1, ORDER):
        asked = packed.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
            contexts(n), "block long, part long, name string, hashes binary, counted binary, covered binary"
        )
        told = asked.groupBy("part").applyInPandas(_total_contexts, answers.schema)
        answers = answers.union(kept(told, "contexts") if n + 1 < ORDER else told)
    return packed.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
