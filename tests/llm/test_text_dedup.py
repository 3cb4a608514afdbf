"""Lines, passages and byte strings that repeat are removed as a search through all of them would do it."""

import random

import numpy as np
import pytest
from odd_rows import documents, sentence
from pyspark.sql import functions as F

from fxmart.llm import line_dedup, near_dedup, passage_dedup, runs, suffix_dedup

TEXTS = [
    f"{sentence(0, 80)}\nShared line of text\nshort\nown line one",
    f"{sentence(200, 20)} {sentence(5, 60)} {sentence(300, 30)}\n  shared LINE of text \t\nshort",
    f"{sentence(100, 90)}\nShared line of text",
    f"{sentence(100, 90)}\nShared line of text",
    f"{sentence(120, 49)} other {sentence(170, 5)} {sentence(120, 49)}",
    "ab" * 200,
]


def one_text(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return data, np.array([0, len(data)])


def by_id(df):
    return {r.doc_id: r for r in df.collect() if r.doc_id is not None}


def test_shared_lines_stay_in_the_first_document(spark):
    docs = documents(spark, TEXTS)
    found = line_dedup.drop_shared_lines(docs)
    assert found.count() == docs.count() and found.columns == [*docs.columns, "n_lines", "n_dropped"]
    got = by_id(found)
    assert [got[i].n_dropped for i in range(6)] == [0, 1, 0 + 1, 2, 0, 0]
    assert got[1].text == TEXTS[1].split("\n")[0] + "\nshort" and got[0].text == TEXTS[0]
    assert (got[900].text, got[900].n_lines, got[901].n_lines, got[902].n_lines) == (None, 1, 1, 3)


def brute_force(docs, symbols, width, same):
    """Covered symbols by document: a window goes if an earlier one is equal."""
    first, covered = {}, {}
    rows = sorted({(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None})
    for doc, text in rows:
        run = symbols(text or "")
        for i in range(len(run) - width + 1):
            first.setdefault(hash(run[i : i + width]), (doc, i))
    for doc, text in rows:
        run, gone = symbols(text or ""), set()
        for i in range(len(run) - width + 1):
            place = first[hash(run[i : i + width])]
            if place[0] < doc or same and place < (doc, i):
                gone.update(range(i, i + width))
        covered[doc] = len(gone)
    return covered


def test_repeated_passages(spark):
    docs = documents(spark, TEXTS)
    want = brute_force(docs, lambda t: tuple(t.split()), 50, same=False)
    cut = passage_dedup.drop_repeated_passages(docs)
    assert cut.count() == docs.count()
    assert {i: r.n_removed for i, r in by_id(cut).items()} == want and sum(map(bool, want.values())) == 2


@pytest.mark.parametrize("most_alike", [5_000, 1])
def test_repeated_bytes(spark, monkeypatch, most_alike):
    monkeypatch.setattr(suffix_dedup, "MOST_ALIKE", most_alike)
    docs = documents(spark, TEXTS).where("doc_id is null or doc_id != 904")
    want = brute_force(docs, str.encode, 100, same=True)
    cut = by_id(suffix_dedup.drop_repeated_bytes(docs))
    assert {i: r.n_removed for i, r in cut.items()} == want and want[5] > 0
    assert all(len(r.kept) == r.n_bytes - r.n_removed for r in cut.values())


def test_suffix_order_is_lexicographic():
    random.seed(5)
    for letters in (1, 2, 3, 20):
        for _ in range(200):
            text = [random.randint(1, letters) for _ in range(random.randint(0, 40))] + [0]
            assert suffix_dedup.suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_near_copies_share_a_class(spark):
    base = sentence(0, 200)
    chain = [base, base.replace("word100", "new"), base.replace("word100", "new").replace("word30 ", "n2 "), base.upper() + "!"]
    docs = documents(spark, [*chain, sentence(150, 100), sentence(210, 90), "two words", "two words"])
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert [got[i] for i in range(8)] == [0, 0, 0, 0, 4, 5, 6, 6]
    assert all(got[i] == i for i in (900, 901, 902, 903, 904))


def test_near_copies_edited_to_all_degrees(spark):
    """Copies of one text with few to many words changed: their classes are those that comparing all pairs gives."""
    rng = random.Random(3)
    texts = []
    for copy in range(90):
        words = sentence(0, 150).split()
        for _ in range(copy % 9):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice([[], [f"new{rng.randrange(5)}"], [words[at], "more"]])
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    weights = near_dedup.word_weights(docs)
    sets = [dict(zip(*near_dedup.weighted_shingles(near_dedup._words(*one_text(t))[0], weights))) for t in texts]
    want = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = sum(min(w, sets[b].get(s, 0)) for s, w in sets[a].items())
            if common >= 0.8 * (sum(sets[a].values()) + sum(sets[b].values()) - common):
                old, new = max(want[a], want[b]), min(want[a], want[b])
                want = [new if w == old else w for w in want]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want and len(set(want)) > 5


def test_rare_words_keep_their_frequency_among_many(spark):
    texts = [" ".join(["common", *(f"w{i}" for i in range(start, start + 2_000))]) for start in range(0, 400_000, 2_000)]
    weights = near_dedup.word_weights(spark.createDataFrame([(t,) for t in texts], "text string"))
    words = near_dedup._words(*one_text(" ".join(texts[:10])))[0]
    found = near_dedup.weighted_shingles(np.unique(words), weights, 1)[1]
    once = 1 + np.log(201 / 2) / np.log(202)
    assert np.isclose(found, once, atol=1e-4).mean() > 0.95 and np.isclose(found.min(), 1, atol=1e-4)


def test_samples_agree_as_often_as_unequal_weights_are_similar():
    shingles = runs.mixed(np.arange(120, dtype=np.uint64))
    weights = np.where(np.arange(120) < 80, 1.95, 1).astype(np.float32)
    a, b = np.arange(100), np.append(np.arange(80), np.arange(100, 120))
    agree = near_dedup.samples(shingles[a], weights[a], 10_000) == near_dedup.samples(shingles[b], weights[b], 10_000)
    assert abs(agree.mean() - weights[:80].sum() / weights.sum()) < 0.02


@pytest.mark.parametrize(
    "run",
    [line_dedup.drop_shared_lines, passage_dedup.drop_repeated_passages, suffix_dedup.drop_repeated_bytes, near_dedup.near_duplicates],
)
def test_empty_table(spark, run):
    assert run(documents(spark, ["x"]).where(F.lit(False))).isEmpty()
