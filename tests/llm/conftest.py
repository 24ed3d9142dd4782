import random

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up texts for the tests: prose from a small vocabulary, with copies,
    near copies, a shared passage, odd spacing, and nulls. ``n_words`` is an
    extra column whose name operators use too."""
    rng = random.Random(5)
    words = [f"w{chr(97 + i % 26)}{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passage = prose(120)
    texts = [None, None, "", " \n\t ", "one", "one", "a b c d", "A b  c\nd", "a b a b a b a b"]
    texts += [prose(rng.randint(30, 300)) for _ in range(30)]
    texts += [texts[12]] * 4 + [prose(40) + " " + passage + "\n" + prose(30) for _ in range(6)] + [passage + " " + passage]
    for k in range(1, 12):  # near copies: every so many words are changed
        near = texts[15].split(" ")
        near[:: 8 + 4 * k] = [f"x{k}"] * len(near[:: 8 + 4 * k])
        texts.append(" ".join(near))
    texts.append(prose(20_000))
    return spark.createDataFrame([(i * 3, t, "en" if i % 3 else None, None, None, "mine") for i, t in enumerate(texts)], DOC_SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
