import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from courierflow.llm import katz

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_counts_and_scores(documents, monkeypatch):
    monkeypatch.setattr(katz, "text_megabytes", lambda docs: 5 * katz.BLOCK_MB)  # several blocks
    docs = documents.withColumn("held_out", F.col("doc_id") % 7 == 2)
    rows = docs.collect()
    tokens = {r.doc_id: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(r.text or "")] + [None] for r in rows}
    count = Counter(t for r in rows if not r.held_out for t in tokens[r.doc_id])
    n = sum(count.values())
    got = {r.doc_id: r for r in katz.score_texts(docs).collect()}
    assert len(got) == len(rows)
    for r in rows:
        g, own = got[r.doc_id], tokens[r.doc_id]
        assert (g.n_tokens, g.n_known, g.train_tokens) == (len(own), sum(t in count for t in own), n)
        assert math.isclose(g.base_score, sum(math.log10((count[t] + 1) / (n + len(count) + 1)) for t in own), rel_tol=1e-9)
        assert g.score < 0


def test_probabilities_after_each_context_add_up_to_one():
    trained = ["a b a b a c", "a b", "c c d a b", "b a b e"] * 3 + ["f a g", "h", ""]
    words = [*"abcdefgh", "never"]
    contexts = [[h] for h in words] + [[g, h] for g in words for h in words]
    asked = [" ".join([*c, *w]) for c in contexts for w in [*words, ""]]  # the last has the end there
    texts = trained + asked
    table = pa.table({"doc_id": range(len(texts)), "held_out": [i >= len(trained) for i in range(len(texts))], "text": texts})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    block = katz.Block(pd.DataFrame({"documents": [sink.getvalue().to_pybytes()]}))
    answers, stats = [], {}
    for n in block.hashes:
        rows = pd.DataFrame(katz._by_part(0, f"{n}", 1, block.hashes[n], block.counts[n]), columns=["block", "part", "name", "hashes", "counts"])
        answers.append(katz._total_counts(rows))
        stats[f"{n}"] = answers[-1]["stats"][0]
    for n in range(1, katz.ORDER):
        rows = katz._by_part(0, f"after {n}", 1, *katz.Katz(block, pd.concat(answers), stats, n).context_sums())
        answers.append(katz._total_contexts(pd.DataFrame(rows, columns=["block", "part", "name", "hashes", "counted", "covered"])))
    p = katz.Katz(block, pd.concat(answers), stats, katz.ORDER).p
    starts = block.bounds[len(trained) :]
    each = len(words) + 1
    for i, context in enumerate(contexts):
        after = [p[starts[i * each + j] + len(context)] for j in range(each)]
        assert np.isclose(sum(after), 1, atol=1e-9)
    b_after = {" ".join(c): p[starts[i * each + 1] + len(c)] for i, c in enumerate(contexts)}
    assert b_after["b a"] != b_after["d a"]  # the word before the last counts


def test_no_documents(no_documents):
    assert katz.score_texts(no_documents.withColumn("held_out", F.lit(False))).count() == 0
