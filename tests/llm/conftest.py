import random

import pytest

#: Odd texts, made up for the tests: nulls, blanks, short, repeated and very long ones.
ODD = [None, "", " \n\t ", "one", "one two three", "A b c d e f", "a b c d e f", "x" * 5000, "word " * 3000, "é ü 漢字 👍🏽\x00", "a\n\nb\n\na\n\nb"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """documents of (id, text) pairs, with columns whose names operators use themselves."""

    def make(texts):
        rows = [(i, t, "en", "web", len(t or ""), 1, 2) for i, t in texts]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component_id int, n int").repartition(3)

    return make


@pytest.fixture(scope="session")
def corpus():
    """(id, text) of made-up prose with edited copies, exact copies and odd texts."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(300)]
    texts = []
    for _ in range(25):
        words = draw.choices(vocabulary, k=draw.randint(5, 120))
        for edits in (0, 0, 1, 2, 6):
            own = list(words)
            for _ in range(edits):
                own[draw.randrange(len(own))] = draw.choice(vocabulary)
            texts.append("".join(w + draw.choice("    \n") for w in own))
    return list(enumerate([*texts, *ODD], 100))
