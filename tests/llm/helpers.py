"""Small made-up documents, odd ones included."""

import random

WORDS = "river stone garden window paper music winter bridge market silver forest candle letter mirror orange".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_words long, hash long, rows string"


def sentence(seed: int, n: int = 80) -> str:
    """Words in an order that no other seed gives."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ing", "ly"]) for _ in range(n))


def documents(spark, texts):
    """``texts`` as documents with extra columns whose names operators use themselves."""
    rows = [(i, t, "en", f"owner{i % 5}/repo{i % 7}", -1, -2, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


#: Null, empty and blank texts, signs alone, one word, a very long word and a very long text.
ODD = [None, "", " \n\t ", "!!! ...", "word", "z" * 5000, "long text " * 30000]
