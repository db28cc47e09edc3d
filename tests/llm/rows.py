"""Small made-up documents with odd rows among them."""

import random

WORDS = "the stone river carries quiet light over old bridges while nine small boats wait near green doors".split()


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n))


def odd_documents() -> list[tuple[int | None, str | None]]:
    long = sentence(1, 9000)
    return [
        (1, sentence(2, 40)), (2, None), (3, ""), (4, " \t\n "), (5, long), (6, long), (7, sentence(2, 40)), (7, sentence(2, 40)),
        (None, "a row without an id"), (8, "x"), (9, "Ünïcode  doors and 漢字 \U0001f600 with  two spaces "), (10, "a" * 3000), (11, "<0x41> <s> </s> ▁ don't"),
    ]


def documents(spark, rows=None):
    """With a column whose name an operator may use itself."""
    rows = odd_documents() if rows is None else rows
    return spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, range string")
