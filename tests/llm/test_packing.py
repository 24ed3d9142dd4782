import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courierflow.llm.packing import best_fit, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_is_packed_once(documents):
    tokenizer = Tokenizer.from_file(FILE)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(documents, FILE, window=128, with_ids=True).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for row in documents.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own = sorted(pieces.pop(row.doc_id), key=lambda r: r.start)
        assert b"".join(r.ids for r in own) == ids.tobytes()
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.doc_tokens == len(ids) for r in own)
    assert not pieces
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=80))
def test_tightest_window_is_taken(lengths):
    lengths.sort(reverse=True)
    room = []
    for length, place, offset in zip(lengths, *best_fit(lengths, 64)):
        fits = [r for r in room if r >= length]
        if place == len(room):
            assert not fits and offset == 0
            room.append(64)
        else:
            assert room[place] == min(fits) and offset == 64 - room[place]
        room[place] -= length


def test_no_documents(no_documents):
    assert pack_documents(no_documents, FILE).count() == 0
