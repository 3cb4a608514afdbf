"""Rows that every corpus operator must take, made up for the tests."""

WORDS = [f"word{i}" for i in range(400)]


def sentence(start, count):
    return " ".join(WORDS[start : start + count])


def documents(spark, texts, first_id=0):
    """Documents with columns whose names the operators use themselves, plus nulls, repeats and a very long text."""
    rows = [(first_id + i, t) for i, t in enumerate(texts)]
    rows += [(900, None), (901, ""), (902, " \n \n"), (903, "é" * 7), (904, "tail " * 30_000), (904, "tail " * 30_000), (None, texts[0])]
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, start string, count int, row int")
