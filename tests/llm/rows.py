"""Small made-up texts for the tests, odd ones included."""

import random
import re

WORD = re.compile(r"[^ \t-\r]+")
SYLLABLES = "an be cor du el fi gro hu is ka lem mo nu".split()
ODD_TEXTS = [None, "", " \t\n", "one", "a b\nc\n\na b\nc\na b", "é ü – 日本語 text 🙂 end", "x" * 300_000]


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def documents(spark, texts, **extra):
    """A table of documents with ids from 1 on; ``extra`` names more columns of one value."""
    rows = [(i + 1, t, "en", "src", len(t or ""), *extra.values()) for i, t in enumerate(texts)]
    more = "".join(f", {name} string" for name in extra)
    return spark.createDataFrame(
        rows, f"doc_id bigint, text string, lang string, source string, n_chars bigint{more}"
    )
