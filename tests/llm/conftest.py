import random

import pytest

SCHEMA = "doc_id long, text string, lang string, node string, count int, row_key string"


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: copies, near copies, shared passages, repeated rows, nulls, blanks and long texts."""
    rng = random.Random(7)
    words = ["the", "of", "river", "stone", "Émile", "light", "under", "seven", "cold", "glass", "road", "tree", "a", "b"]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "s", "ly", "."]) for _ in range(n))
    shared, base = prose(45), prose(120)
    found = [prose(rng.randint(0, 150)) for _ in range(30)]
    found += [base, base, base.upper(), base.replace("river", "lake", 1), base.replace("stone", "rock", 2), f"{base}\nend"]
    found += [f"{prose(20)}\n{shared} {prose(30)}" for _ in range(5)]
    found += [f"{shared} {shared}", "x " * 300, "aaaa" * 200, "", " \n\t ", None, "one", "one two", prose(5000), shared]
    rows = list(enumerate(found, 100))
    return rows + [rows[0], rows[31], (None, base), (None, prose(60))]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with further columns whose names operators use for themselves."""
    return spark.createDataFrame([(i, t, "en", "n", 1, "k") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
