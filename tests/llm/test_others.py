import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from courierflow.llm.embedding_neighbours import near_duplicate_vectors, retrieved
from courierflow.llm.perspectives import rotate_perspectives
from courierflow.llm.piece_tokens import PieceTokens, encode_pieces
from courierflow.llm.sharding import balanced_shards

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_shards_are_even_and_keep_copies_together(documents, no_documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    slots, shards = defaultdict(list), defaultdict(set)
    for r in balanced_shards(documents, shards=4).collect():
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "rows", None)
        slots[r.shard].append(r.slot)
        shards[texts[r.doc_id]].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    copies = [t for t, n in Counter(texts.values()).items() if n > 1 and t is not None]
    assert copies and all(len(shards[t]) == 1 for t in copies)
    assert balanced_shards(no_documents).count() == 0


@pytest.mark.parametrize("large", [0, 800])
def test_only_groups_that_fit_in_no_shard_are_split(spark, large):
    texts = ["large"] * large + [f"four {i // 4}" for i in range(1200 if large else 2160)] + [f"single {i}" for i in range(400 if large else 240)]
    found = defaultdict(set)
    rows = balanced_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        found[texts[r.doc_id]].add(r.shard)
    assert len(rows) == len(texts) and set(Counter(r.shard for r in rows).values()) == {len(texts) // 8}
    assert len(found.pop("large", range(3))) == 3  # the fewest that hold a third of the rows
    assert all(len(shards) == 1 for shards in found.values())


def test_piece_ids_equal_the_sentencepiece_library(documents):
    odd = [None, "", " ", "a  b   c", "\n\n x \t", "<s> hi </s>", "漢字 😀", "▁a ▁▁b", *[r.text for r in documents.collect()]]
    tokens = PieceTokens(MODEL)
    ours = super(PieceTokens, tokens)._encode_words([" never", "  twice", " 漢字", " é\n"])
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert ours == library.encode(["never", " twice", "漢字", "é\n"])
    ids, bounds = tokens.encode(pa.array(odd))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == library.encode([t or "" for t in odd])
    assert all(r.round_trip and r.parity for r in encode_pieces(documents, MODEL).collect())


def test_ids_that_differ_from_the_library_are_reported():
    tokens = PieceTokens(MODEL)
    library = tokens.reference

    class Other:  # made up: a library that knows another id for one word
        def encode(self, words, num_threads):
            return [[7] if w == "never" else ids for w, ids in zip(words, library.encode(words))]

    tokens.reference = Other()
    texts = pa.array(["now or never", None, "now", "", "never"])
    ids, bounds = tokens.encode(texts)
    assert ids[bounds[4] :].tolist() == library.encode("never")
    assert tokens.equal_to_library(texts).tolist() == [False, True, True, True, False]


def test_each_participant_is_the_assistant_once(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello é"), (1, 3, "ann", None), (2, 0, "system", "x"), (None, 0, "ann", "y"), (3, None, None, "z"), (3, 300, "ann", "late")]
    rows = {(r.conv_id, r.segment, r.assistant): r for r in rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(rows) == {(1, 0, "ann"), (1, 0, "bob"), (3, 0, "unknown"), (3, 0, "ann"), (3, 1, "unknown"), (3, 1, "ann")}
    ann = rows[1, 0, "ann"]
    assert ann.text == "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi<|end|>\n<|user name=bob|>\nHello é<|end|>\n<|assistant|>\n<|end|>\n"
    assert [ann.text[s.first : s.end] for s in ann.learned] == ["Hi<|end|>", "<|end|>"]
    bob = rows[1, 0, "bob"]
    assert [bob.text[s.first : s.end] for s in bob.learned] == ["Hello é<|end|>"] and bob.n_learned == 1


@pytest.mark.parametrize("spread", [0.03, 0.3])
def test_similar_vectors_equal_brute_force(spark, spread):
    rng = np.random.default_rng(11)
    centres = rng.standard_normal((40, 32))
    rows = []
    for i in range(600):
        x = centres[i % 40] + spread * rng.standard_normal(32)
        rows.append((i, (x * (1 + i % 3)).tolist(), None if i % 50 == 49 else i % 4))
    rows += [(600 + i, rows[0][1], 0) for i in range(30)]
    rows += [(700, None, 1), (701, [0.0] * 32, 1), (702, [math.nan] * 32, 1), (703, [None] + [1.0] * 31, 1), (704, [], 1)]
    usable = [r for r in rows if r[2] is not None and r[0] < 700]
    units = np.array([r[1] for r in usable])
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels, ids = np.array([r[2] for r in usable]), [r[0] for r in usable]
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels[None, :]) & ~np.eye(len(ids), dtype=bool)
    want = dict.fromkeys((r[0] for r in rows), 0) | dict(zip(ids, linked.sum(axis=1).tolist()))
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert set(got) == set(want) and all(got[i].n_links <= want[i] for i in want)
    assert sum(r.n_links for r in got.values()) >= 0.98 * sum(want.values()) > 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_repeated_rows_and_rows_without_label_or_id(spark):
    east, north, near_east = [1.0, 0.0, 0.0], [0.0, 2.0, 0.0], [1.0, 0.1, 0.0]
    rows = [(7, east, 1)] * 3 + [(8, north, 1), (8, near_east, 1), (9, north, 1), (5, east, None), (None, east, 1), (6, [1.0], 1), (4, [2.0], 1)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("n_links", F.lit("mine")))
    want = [(7, 3, 7)] * 3 + [(8, 3, 7), (8, 1, 8), (9, 1, 8), (5, 0, 5), (None, 0, None), (6, 1, 4), (4, 1, 4)]
    assert sorted((tuple(r)[:3] for r in found.collect()), key=str) == sorted(want, key=str)


def test_retrieved_pairs_share_enough_pivots_and_come_from_one_list():
    rng = np.random.default_rng(5)
    near = np.sort(np.array([rng.choice(30, 12, replace=False) for _ in range(80)]), axis=1)
    times = np.zeros((80, 80), dtype=int)
    for pivot in range(30):
        members = np.flatnonzero((near[:, :8] == pivot).any(axis=1))  # the lists that a vector is in
        times[np.ix_(members, members)] += retrieved(near[members], pivot)
    shared = np.array([[len(set(a) & set(b)) for b in near] for a in near])
    assert ((shared >= 5).astype(int) == times).all()
