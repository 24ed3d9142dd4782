import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from courierflow.llm import boosted_trees, quality_classifier, quality_rules
from courierflow.llm.tables import read

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_counts_equal_plain_python(documents, spark):
    no_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality_rules.apply_rules(documents, no_labels).collect()}
    for row in documents.collect():
        text = row.text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        r = got[row.doc_id]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert r.kept == (not r.base_failed)  # nothing else is known without labels


@pytest.mark.parametrize("method", ["rules", "classifier"])
def test_accuracy_on_documents_not_trained_on(spark, data_root, method):
    docs, labels = (read(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels"))
    trained, others = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    judge = quality_rules.apply_rules if method == "rules" else quality_classifier.classify_quality
    rows = judge(docs, trained, ["doc_id"]).join(others, "doc_id").collect()
    clean = [r.kept for r in rows if r.quality == 1 and r.toxic == 0 and not (method == "rules" and r.base_failed)]
    junk = [not r.kept for r in rows if r.quality == 0]
    toxic = [not r.kept for r in rows if r.toxic == 1]
    assert np.mean(clean) > 0.98 and np.mean(junk) > 0.8
    assert method == "classifier" or np.mean(toxic) > 0.9


def test_rare_language_has_its_own_threshold(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(["the", "road", "is", "long"] if i % 20 else ["ŷq", "ĝĥx", "zŭ", "9ĵ"], 60)) for i in range(1_600)]
    docs = spark.createDataFrame([(i, "rare" if i % 20 == 0 else "en", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    rows = quality_classifier.classify_quality(docs, docs.selectExpr("doc_id", "1 as quality", "0 as toxic")).collect()
    thresholds = {r.lang: r.threshold for r in rows}
    assert len({(r.lang, r.threshold) for r in rows}) == 2 and thresholds["rare"] != thresholds["en"]
    assert np.mean([r.kept for r in rows if r.lang == "rare"]) > 0.9


def test_rising_feature_never_lowers_the_probability():
    rng = np.random.default_rng(3)
    x = rng.random((2_000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + 0.2 * rng.standard_normal(2_000) > 0.5).astype(float)
    trees = boosted_trees.fit(x, y, rising=(0,))
    grid = np.stack([np.linspace(0, 1, 200), np.full(200, 0.4), np.full(200, 0.7)], axis=1)
    assert (np.diff(trees.probability(grid)) >= -1e-12).all()
    assert ((trees.probability(x) > 0.5) == y).mean() > 0.8
    assert np.allclose(boosted_trees.fit(x, np.zeros(2_000)).probability(x), 0, atol=1e-3)


def test_language_model_equals_plain_python(spark):
    """Interpolated modified Kneser-Ney written with dictionaries, over every next word."""
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{min(k, 30)}" for k in rng.zipf(1.5, rng.integers(1, 40))) for _ in range(60)]
    rows, unknown = quality_classifier.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), parts=4)
    model = quality_classifier.assembled(rows.toPandas(), unknown)
    runs = Counter()
    for text in texts:
        words = ["", "", *text.split()]
        runs.update(zip(words, words[1:], words[2:]))
    pairs = Counter(run[1:] for run in runs)
    levels = [Counter(pair[1:] for pair in pairs), pairs, runs]
    vocabulary = [w for w, in levels[0]] + ["never"]

    def discounts(n):
        n1, n2, n3, n4 = (max(1, sum(c == k for c in n.values())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        return [min(max(d, 0.1), k + 0.9) for k, d in enumerate(found)]

    taken = [discounts(n) for n in levels]
    taken[2][0] = 1  # the longest runs that occur once count as unseen

    def p(run):
        if not run:
            return 1 / len(vocabulary)
        n, d = levels[len(run) - 1], taken[len(run) - 1]
        after = [c for r, c in n.items() if r[:-1] == run[:-1]]
        if not after:
            return p(run[1:])
        own = n[run] - d[min(n[run], 3) - 1] if n[run] else 0
        return (own + sum(d[min(c, 3) - 1] for c in after) * p(run[1:])) / sum(after)

    for context in (["w1", "w2"], ["w30", "w1"], ["never", "w3"], ["w1", "never"], []):
        ends = [" ".join([*context, w]) for w in vocabulary]
        words, bounds = quality_classifier.tokens(pa.array(ends))
        got = np.exp(quality_classifier.log_probabilities(words, bounds, model)[bounds[1:] - 1])
        assert np.allclose(got, [p(tuple((["", ""] + context)[-2:] + [w])) for w in vocabulary], rtol=1e-4)
        assert abs(got.sum() - 1) < 1e-4


def test_all_trusted_text_is_learned(spark, monkeypatch):
    """Each trusted document has a word of its own; the model knows those of half of them."""
    seen = {}
    train = quality_classifier.train
    monkeypatch.setattr(quality_classifier, "train", lambda trusted, parts: seen.setdefault("model", (trusted, train(trusted, parts)))[1])
    docs = spark.range(30_000).selectExpr("id as doc_id", "'en' as lang", "concat('the road w', id) as text")
    quality_classifier.classify_quality(docs, docs.selectExpr("doc_id", "1 as quality", "0 as toxic"))
    trusted, (rows, unknown) = seen["model"]
    texts = trusted.toPandas().text
    words, bounds = quality_classifier.tokens(pa.array(texts))
    model = quality_classifier.assembled(rows.toPandas(), unknown)
    assert len(texts) > 14_000
    assert np.isin(words & quality_classifier.KEY, model.runs).all()


def test_shuffled_words_are_less_probable(spark):
    rng = np.random.default_rng(5)
    phrases = ["the road is long", "a dog ran home", "we eat warm bread", "rain fell all night"]
    texts = [". ".join(rng.choice(phrases, 20)) for _ in range(300)]
    senseless = [" ".join(rng.permutation(t.split())) for t in texts[:20]]
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts + senseless)], "doc_id long, lang string, text string")
    labels = spark.range(300).selectExpr("id as doc_id", "1 as quality", "0 as toxic")
    rows = quality_classifier.classify_quality(docs, labels).collect()
    assert not any(r.kept for r in rows if r.doc_id >= 300)
    assert np.mean([r.kept for r in rows if r.doc_id < 300]) > 0.95


def test_empty_texts_and_tables(documents, no_documents, spark):
    no_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = quality_classifier.classify_quality(documents, no_labels).collect()
    assert all(r.kept == bool(r.text) for r in rows)
    assert quality_classifier.classify_quality(no_documents, no_labels).count() == 0
    assert quality_rules.apply_rules(no_documents, no_labels).count() == 0
