import hashlib
import re
from collections import Counter

from courierflow.llm.repeated_passages import WORDS_51, remove_repeats

N = 400


def test_removed_bytes_equal_brute_force(documents):
    texts = {r.doc_id: (r.text or "").encode() for r in documents.collect()}
    seen = Counter(t[i : i + N] for t in texts.values() for i in range(len(t) - N + 1))
    want = {}
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - N + 1):
            if seen[text[i : i + N]] > 1:
                gone[i : i + N] = b"\1" * N
        rest = bytes(b for b, g in zip(text, gone) if not g)
        runs = len([x for x in bytes(gone).split(b"\0") if x])
        want[doc] = (len(text), sum(gone), runs, hashlib.sha256(rest).hexdigest())
    rows = remove_repeats(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == want
    assert sum(x[1] for x in want.values()) > 5_000
    for r in rows:
        if r.n_removed == 0:
            assert (r.text or "").encode() == texts[r.doc_id]
        assert r.n_words == "mine"


def test_no_documents(no_documents):
    assert remove_repeats(no_documents).count() == 0


def test_repeated_runs_of_words_equal_brute_force(documents):
    word = re.compile(rb"[^\x20\x09-\x0D]+")
    texts = {r.doc_id: (r.text or "").encode() for r in documents.collect()}
    words = {i: list(word.finditer(t)) for i, t in texts.items()}
    runs = {i: [tuple(m[0] for m in w[k : k + 51]) for k in range(len(w) - 50)] for i, w in words.items()}
    seen = Counter(run for found in runs.values() for run in found)
    want = {}
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for k, run in enumerate(runs[doc]):
            if seen[run] > 1:
                a, b = words[doc][k].start(), words[doc][k + 50].end()
                gone[a:b] = b"\1" * (b - a)
        want[doc] = (sum(gone), hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest())
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in remove_repeats(documents, WORDS_51).collect()} == want
    assert sum(x[0] for x in want.values()) > 5_000
