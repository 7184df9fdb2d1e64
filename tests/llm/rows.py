"""Small made-up documents for the tests, odd ones included."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string, row string"
SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti to it st io le is ou ar as de rt ve".split()


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


def documents(spark, texts, first_id=1):
    """A documents table with extra columns whose names clash with ones the operators use inside."""
    rows = [(i, t, None if i % 3 else "en", f"src{i % 2}", None, "x", "y") for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, DOCS)


def odd_texts():
    shared = prose(60, 7)
    return [
        prose(80, 1), None, "", " \n\t ", prose(300, 2) + " " + shared, shared + "\n" + prose(90, 3), prose(80, 1),
        "a" * 700, "é" * 300 + " ü x", prose(3, 4), prose(5000, 5), "tic toc " * 400, shared + " " + shared,
    ]
