"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A text's set holds the hashes of its runs of five words. Its signature is a row
of b-bit symbols, each the low bits of one minimum over the set, so two
signatures differ in about (1 - similarity) of their symbols. The join finds
pairs by their signature distance: signatures are split into chunks, and since
the errors of a pair spread over all chunks, one chunk holds at most
``CHUNK_ERRORS`` of them (pigeonhole) whenever the distance is at most
``GUARANTEED``. Enumerating which symbols of a chunk may be wrong turns that
chunk into keys that both sides share. Texts found that way are then compared
on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm import hashing
from courierflow.llm.components import connected_components
from courierflow.llm.tables import kept

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

CHUNKS = 8
CHUNK_SYMBOLS = 4
CHUNK_ERRORS = 1
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Pairs whose signatures differ in at most so many of the 32 symbols share a key.
#: A pair at the lowest similarity differs in 8 on average and shares no key
#: with a probability of 0.00002.
GUARANTEED = CHUNKS * (CHUNK_ERRORS + 1) - 1
SYMBOL_BITS = 16
#: Texts of a group that are compared at once, and shingles looked at together.
BLOCK = 256
COMPARED_SHINGLES = 8_192

_FACTORS = np.random.default_rng(75).integers(1, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and their bounds. A text
    with fewer than five words has one shingle, its whole sequence; one
    without words has none."""
    words, bounds = hashing.word_hashes(column)
    runs, at = hashing.windows(words, bounds, SHINGLE_WORDS)
    sets = []
    for i, size in enumerate(np.diff(bounds)):
        if 0 < size < SHINGLE_WORDS:
            whole = words[bounds[i] : bounds[i] + 1]
            for k in range(bounds[i] + 1, bounds[i + 1]):
                whole = hashing.combine(whole, words[k : k + 1])
            sets.append(hashing.mix(whole + np.uint64(size)))
        else:
            sets.append(np.unique(runs[at[i] : at[i + 1]]))
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    return np.concatenate([np.zeros(0, dtype=np.uint64), *sets]), np.concatenate(([0], np.cumsum(sizes)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in hashing.slices(batches, "text", most=1 << 20):
        items, bounds = shingle_sets(batch.column("text"))
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        signature = np.zeros((batch.num_rows, SYMBOLS), dtype="<u2")
        prints = np.zeros((2, batch.num_rows), dtype=np.uint64)
        if len(full):
            starts = bounds[:-1][full]
            for k, factor in enumerate(_FACTORS):
                least = np.minimum.reduceat(items * factor, starts)
                signature[full, k] = (hashing.mix(least) & np.uint64(2**SYMBOL_BITS - 1)).astype("<u2")
            for k in range(2):
                prints[k, full] = np.add.reduceat(hashing.mix(items ^ _FACTORS[k]), starts)
        raw = pa.py_buffer(signature.tobytes())
        width = signature.shape[1] * 2
        at = pa.py_buffer((np.arange(batch.num_rows + 1) * width).astype(np.int32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes),
                pa.array(prints[0].view(np.int64)),
                pa.array(prints[1].view(np.int64)),
                pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, at, raw]),
            ],
            names=["doc_id", "n_shingles", "print_a", "print_b", "signature"],
        )


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit fingerprint of the set, and the signature."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, print_a long, print_b long, signature binary"
    )


def _chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        raw, _ = hashing.text_bytes(batch.column("signature"))
        symbols = raw.view("<u2").reshape(batch.num_rows, CHUNKS, CHUNK_SYMBOLS).astype(np.uint64)
        ids = batch.column("id")
        for chunk in range(CHUNKS):
            for wrong in range(CHUNK_SYMBOLS):
                key = np.full(batch.num_rows, chunk * CHUNK_SYMBOLS + wrong, dtype=np.uint64)
                for k in range(CHUNK_SYMBOLS):
                    if k != wrong:
                        key = (key << np.uint64(SYMBOL_BITS)) | symbols[:, chunk, k]
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), ids], names=["key", "id"])


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the texts of a group, compared on their full sets. A link
    between texts that others already connect is left out. In a group dealt out
    in blocks, only texts of different blocks are compared, or of the one."""
    items, bounds = shingle_sets(pa.array(rows.text))
    sizes, owner = np.diff(bounds), hashing.owners(bounds)
    # Only shingles that several texts hold count; most are in one text alone.
    _, at, times = np.unique(items, return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    several = times[at] > 1
    width = int(column[-1]) + 1 if len(column) else 0
    owner, at = owner[several], column[at[several]]
    common = np.zeros((len(rows), len(rows)), dtype=np.float32)
    for low in range(0, width, COMPARED_SHINGLES):
        own = (at >= low) & (at < low + COMPARED_SHINGLES)
        holds = np.zeros((len(rows), min(COMPARED_SHINGLES, width - low)), dtype=np.float32)
        holds[owner[own], at[own] - low] = 1
        common += holds @ holds.T
    linked = 100 * common >= SIMILAR_PERCENT * (sizes[:, None] + sizes[None, :] - common)
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        block = rows["own"].to_numpy()
        linked &= block[:, None] != block[None, :]
    part = np.arange(len(rows))
    found = []
    for i, j in zip(*np.nonzero(np.triu(linked, 1)), strict=True):
        if part[i] != part[j]:
            part[part == part[j]] = part[i]
            found.append((i, j))
    a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"a": ids[a], "b": ids[b]})


def confirmed_links(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar texts of each group.

    ``candidates`` has ``id, component``, ``texts`` has ``id, text``. A large group
    is dealt out as pairs of blocks, so that no task gets more than two blocks
    and no pair of texts is ever a row.
    """
    blocks = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (
        candidates.join(blocks, "component")
        .withColumn("own", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
        .join(texts.hint("merge"), "id")  # candidates grow with the corpus
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("id", "text", "component", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    return dealt.groupBy("component", "low", "high").applyInPandas(_links, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents linked by 75% similarity of their five-word shingle sets.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns per row
    ``doc_id, n_shingles, component_id`` (smallest linked id) and ``kept``.
    Null and wordless texts have an empty set and stay alone. Rows with a
    repeated ``doc_id`` each get a row.

    Equal sets are one class from the start, so thousands of copies cost one
    signature. Classes that share a key, directly or through others, form a group of
    candidates, whose texts then meet.
    """
    signed = kept(signatures(docs), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("print_a", "print_b").agg(
        F.min("doc_id").alias("id"), F.min("signature").alias("signature")
    )
    classes = kept(classes, "classes")
    members = classes.select("id", "signature").mapInArrow(_chunk_keys, "key long, id long")
    hubs = members.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    shared = members.join(hubs.drop("last"), "key").where("id > hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    candidates = kept(connected_components(kept(shared.distinct(), "shared-keys")), "candidates")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    found = kept(connected_components(kept(confirmed_links(candidates, texts), "links")), "components")

    grouped = classes.join(found, "id", "left").select("print_a", "print_b", F.coalesce("component", "id").alias("component_id"))
    return (
        signed.drop("signature")
        .join(grouped, ["print_a", "print_b"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
