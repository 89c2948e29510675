import pytest

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, spans STRING, label STRING"
WORDS = "the river runs past old stone mills where children fish for trout and herons wait in quiet reeds at dawn".split()


def sentence(start: int, n: int) -> str:
    return " ".join(f"{WORDS[(start * 7 + i * (start % 5 + 1)) % len(WORDS)]}{(start * 31 + i * i) % 23}" for i in range(n))


@pytest.fixture(scope="session")
def documents(spark):
    """Small made-up texts: plain, copied, nearly copied, long, empty and null ones, and columns named like results."""
    long = sentence(1, 40)
    near = long.split()
    near[39] = "changed"
    texts = [(1, long), (2, long.replace(" ", "  \t")), (3, " ".join(near)), (4, sentence(2, 60)), (5, ""), (6, None), (7, " \n "),
             (8, "one two"), (9, "ONE  two"), (10, sentence(3, 3000)), (11, sentence(4, 30) + " " + long), (12, sentence(2, 60)),
             (12, sentence(2, 60)), (None, "no id é 日本 🎉"), (13, "ééé" * 40), (14, "x" + "ééé" * 40)]
    rows = [(i, t, "en" if (i or 0) % 2 else None, "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
