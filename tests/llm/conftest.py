import random

import pytest
from corpus_rows import table

@pytest.fixture(scope="session")
def texts():
    """Made-up texts: related ones, copies, odd spacing, letters outside ASCII, empty and long ones."""
    draw = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "Ru", "été", "δέ") for b in ("n", "r", "sta", "9", "x.")]
    rows = [" ".join(draw.choices(words, k=draw.choice([1, 4, 30, 200]))) for _ in range(30)]
    rows += [rows[3], rows[4] + " end", "A  \t b\nc", "", " ", None, "one line\n\nanother 😀 line\n", " ".join(draw.choices(words, k=20_000))]
    return rows


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with unique ids, from five sources and none."""
    return table(spark, [(i * 3, t, [None, "a", "b", "c", "d", "e"][i % 6]) for i, t in enumerate(texts)]).repartition(3)


@pytest.fixture(scope="session")
def odd_documents(spark, documents):
    """The same with a row repeated, an id used for two texts, and rows without an id."""
    more = table(spark, [(0, "another text under a used id", "a"), (None, "text without an id", "a"), (None, None, None)])
    return documents.unionByName(documents.where("doc_id = 3")).unionByName(more)
