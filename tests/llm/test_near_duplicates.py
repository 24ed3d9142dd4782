import itertools
import re

from courierflow.llm.components import connected_components
from courierflow.llm.near_duplicates import near_duplicate_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def groups(links, ids):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_groups_equal_brute_force(documents):
    sets = {}
    for row in documents.collect():
        w = WORD.findall(lowered(row.text))
        sets[row.doc_id] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = groups(links, sets)
    assert any(sets[a] != sets[b] for a, b in links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(documents).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_no_documents(no_documents):
    assert near_duplicate_groups(no_documents).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (None, 3), (200, 201)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == dict.fromkeys(range(61), 0) | {100: 100, 200: 200, 201: 200}
