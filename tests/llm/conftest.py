"""Small made-up corpora with odd rows."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id long, bucket string, word string"


def make_texts(seed=1, n=40):
    r = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ten", "sur", "é", "bra", "vo"]
    vocabulary = ["".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(300)]
    return ["\n".join(" ".join(r.choices(vocabulary, k=r.randint(5, 40))) + "." for _ in range(r.randint(1, 8))) for _ in range(n)]


@pytest.fixture(scope="session")
def corpus_rows():
    """Made-up texts, near copies, exact copies, one repeated row, nulls, blanks, a long text."""
    texts, r = make_texts(), random.Random(2)
    near = []
    for t in texts[:8]:
        words = t.split(" ")
        words[len(words) // 2] = "changed"
        near.append(" ".join(words))
    texts += near + texts[:6] + [None, "", " \n\t ", "one", "two words", "İstanbul ſtraße ΑΣ x y", "<|endoftext|> a<|startoftext|>b", "aaaa " * 3000]
    rows = [(k, t, "en", ["a", "b", "Z", None][k % 4], len(t or ""), k, "b", "w") for k, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[1], None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def corpus(spark, corpus_rows):
    return spark.createDataFrame(corpus_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)
