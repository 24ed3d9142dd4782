import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courierflow.llm.repeated_lines import _settle, drop_repeated_lines, dropped_lines, line_bitmaps

SPACE = " \t\n\x0b\x0c\r"


def line_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def brute_force(rows, least=5):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if not (len(line_key(x)) >= 40 and len(holders[line_key(x)]) >= least and max(holders[line_key(x)]) > doc)]
        out.append((doc, len(lines), len(lines) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest()))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: shared lines in other case and spacing, one in most texts."""
    rng = random.Random(3)
    shared = [f"Line {i} of a footer é that stands in many places" for i in range(20)] + ["exactly forty code points long, é counts", "thirty-nine code points long, é counts1"]
    hot = "This one line stands in nearly every document of the table"
    texts = [None, "", "\n", "\n\n \n", hot + "\n" + hot]
    for i in range(300):
        lines = rng.choices(shared, k=rng.randint(0, 6)) + [f"own line {i} with enough characters to be compared"]
        lines += [hot] * (i % 3)
        rng.shuffle(lines)
        texts.append("\n".join(rng.choice(["", " ", "\t"]) + rng.choice([x, x.upper().replace("É", "é")]) + rng.choice(["", "\r"]) for x in lines))
    texts.append("\n".join(shared * 500))
    return [(i * 7 % 1000, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("partitions", [3, 40])
def test_lines_equal_brute_force(spark, rows, partitions):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    docs = docs.withColumn("n_lines", F.lit("mine")).withColumn("line", F.lit(None).cast("string"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "kept_sha256", "kept_text").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(tuple(r)[:4] for r in got) == brute_force(rows)
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in got)


def test_ranges_may_end_anywhere():
    """However sorted occurrences are dealt to tasks and batches, each is settled
    alike. Documents of a line stay together, as ranges are cut between them."""
    rng = np.random.default_rng(1)
    occurrences = [(k, k, d, 0, p) for k in range(12) for d in range(int(rng.integers(1, 14)), 0, -1) for p in range(int(rng.integers(1, 4)))]
    names = ["one", "two", "doc_id", "text_key", "line"]
    documents = {k: {o[2] for o in occurrences if o[0] == k} for k in range(12)}
    want = sorted((o[2], o[4], o[0]) for o in occurrences if len(documents[o[0]]) >= 5 and o[2] < max(documents[o[0]]))
    groups = [[o for o in occurrences if o[:3] == key] for key in dict.fromkeys(o[:3] for o in occurrences)]
    for _ in range(200):
        cuts = sorted(rng.integers(0, len(groups) + 1, int(rng.integers(0, 9))))
        settled = []
        for a, b in zip([0, *cuts], [*cuts, len(groups)], strict=True):
            part = [o for g in groups[a:b] for o in g]
            size = int(rng.integers(1, 12))
            batches = [pa.RecordBatch.from_pylist([dict(zip(names, o, strict=True)) for o in part[i : i + size]]) for i in range(0, len(part), size)]
            settled += [r for x in _settle(iter(batches), 5) for r in x.to_pylist()]
        seen = defaultdict(lambda: [0, 0])
        for r in settled:
            if r["line"] is None:
                seen[r["one"]] = [seen[r["one"]][0] + r["documents"], max(seen[r["one"]][1], r["largest"])]
        sure = [(r["doc_id"], r["line"]) for r in settled if r["one"] is None]
        late = [(r["doc_id"], r["line"]) for r in settled if r["one"] is not None and r["line"] is not None and seen[r["one"]][0] >= 5 and r["doc_id"] < seen[r["one"]][1]]
        assert sorted(sure + late) == sorted(w[:2] for w in want)


def test_repeated_rows_rows_without_id_and_empty_tables(spark):
    line = "a line that is long enough to be compared at all"
    docs = spark.createDataFrame([(None, line)] * 3 + [(5, line)] * 3 + [(i, line) for i in range(1, 3)], "doc_id long, text string")
    assert line_bitmaps(docs).count() == 0  # ids 1, 2, 5 and none: four documents
    docs = docs.union(spark.createDataFrame([(9, "x\n" + line + "\ny")], docs.schema))
    bitmaps = {r.doc_id: dropped_lines(r.keep).tolist() for r in line_bitmaps(docs).collect()}
    assert bitmaps == {-(2**63): [0], 1: [0], 2: [0], 5: [0]}
    found = drop_repeated_lines(docs)
    assert found.where("n_dropped = 1").count() == 8 and found.where("doc_id = 9").first().kept_text == "x\n" + line + "\ny"
    assert drop_repeated_lines(docs.limit(0)).count() == 0
