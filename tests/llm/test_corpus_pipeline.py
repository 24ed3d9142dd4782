import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, n_chars long"


def prose(seed, n):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(500)], k=n))


def test_short_worded_passages_and_long_words_are_cut(spark):
    passage, unspaced = prose(1, 55), prose(2, 150).replace(" ", "")
    assert len(passage) < 400 < len(unspaced)
    texts = [f"{prose(10 + i, 60)} {x} {prose(20 + i, 60)}" for i, x in enumerate([passage, passage, unspaced, unspaced])]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], COLUMNS)
    rest = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert len(rest) == 4
    for i, text in rest.items():
        assert passage not in text and unspaced not in text
        # A cut may take a few bytes more where the texts around it happen to agree.
        assert prose(10 + i, 60)[:-9] in text and prose(20 + i, 60)[9:] in text


def test_a_row_that_came_twice_keeps_its_text_once(spark):
    text = prose(3, 200)
    docs = spark.createDataFrame([(1, text, None), (1, text, None), (2, prose(4, 200), None)], COLUMNS)
    for stage in (corpus_pipeline.one_of_each_group, corpus_pipeline.without_repeated_passages):
        docs = stage(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == [(1, text), (2, prose(4, 200))]
