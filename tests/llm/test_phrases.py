import random
import re
from collections import Counter

import pytest

from fxmart.llm import phrases, runs


def expected(docs, longest=3, least=10, top=2000):
    """The report by its definition, for (lang, text)."""
    counts, n = {}, Counter()
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        rows = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            covers = [b for p, b in f.items() if b >= least and len(p) > len(phrase) and any(p[i : i + len(phrase)] == phrase for i in range(len(p)))]
            if any(100 * b >= 50 * a for b in covers):
                continue
            score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        rows.sort()
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(rows[:top])]
    return sorted(out)


def corpus(seed, docs, words):
    """Texts made up for the test: few words, many repeats, odd spacing, passages that texts share."""
    rnd = random.Random(seed)
    vocabulary = ["The", "of", "É", "naïve", "x-ray", "a\x01b", "data", "日本", "New", "York", "city", "it's"]
    shared = " ".join(rnd.choices(vocabulary, k=80))
    for i in range(docs):
        text = "".join(rnd.choice(vocabulary) + rnd.choice([" ", " ", " ", " \t ", ", ", ".", "\r\n", " ! "]) for _ in range(rnd.randint(0, words)))
        yield rnd.choice(["en", "en", None, "und", "f\nr"]), text + shared if i % 3 == 0 else text


def found(spark, docs, **options):
    rows = phrases.collocations(spark.createDataFrame(docs, "lang string, text string"), **options).collect()
    return sorted(tuple(r) for r in rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_definition(spark, seed):
    docs = list(corpus(seed, 150, 60)) + [("en", None), ("en", ""), ("new", " .\n"), ("en", "word " * 5000), ("once", "only here")]
    assert found(spark, docs) == expected(docs)


def test_other_limits(spark):
    docs = list(corpus(3, 60, 40))
    assert found(spark, docs, longest=4, least=3, top=25) == expected(docs, 4, 3, 25)
    assert found(spark, docs, longest=2, least=3) == expected(docs, 2, 3)


def test_long_texts_in_parts(spark, monkeypatch):
    """Texts cut into parts of a few hundred bytes give the same counts."""
    docs = [("en", text) for _, text in corpus(4, 20, 2000)]
    parts = list(phrases._parts([], 2))
    assert parts == []
    monkeypatch.setattr(runs, "PIECE", 300)
    import pyarrow as pa

    batch = pa.record_batch({"lang": [d[0] for d in docs], "text": [d[1] + "\n" for d in docs]})
    chunks = [phrases._chunks(*part, 2) for part in phrases._parts([batch], 2)]
    assert any(part[3] for part in phrases._parts([batch], 2))
    table = pa.Table.from_batches(chunks).append_column("times", pa.array([1] * sum(map(len, chunks)), pa.int64()))
    counts = Counter()
    for rows in phrases._counts(table.combine_chunks(), [0, 1, 2, 3], 2, None):
        for row in rows.to_pylist():
            counts[row["phrase"]] += row["times"]
    brute = Counter()
    for _, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            brute[""] += len(words)
            brute.update(" ".join(words[i : i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
    assert counts == brute


def test_exact_scores_of_very_frequent_phrases(spark):
    """Products beyond 64 bits, and a quotient just below a whole number."""
    cases = [(3_000_000_001, 3_000_000_006, 3_000_000_008), (10**15, 10**15, 10**15 + 1), (10**15, 10**15, 10**15), (10, 3 * 10**15, 11)]
    rows = spark.createDataFrame(cases, "a long, l long, r long")
    got = [r.s for r in rows.select(phrases.association(rows.a, rows.l, rows.r).alias("s")).collect()]
    assert got == [1_000_000 * a * a // (left * right) for a, left, right in cases]


def test_empty_table_and_other_columns(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    docs = list(corpus(5, 50, 40))
    clash = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, a int, phrase string")
    assert sorted(map(tuple, phrases.collocations(clash).collect())) == expected(docs)
