"""Decontamination, quality, URL and secret filters."""

import hashlib
import random
import string

import pytest
from odd_rows import documents, sentence
from pyspark.sql import functions as F

from fxmart.llm import decontaminate, quality, secrets, urls


def test_benchmark_windows(spark):
    items = [("a", sentence(0, 25)), ("b", "Four words, no more"), ("c", None), ("d", "..."), (None, sentence(50, 20)), ("a", sentence(0, 25))]
    items = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id string, text string, size int")
    texts = [
        f"x {sentence(3, 12).upper()} y", f"x {sentence(3, 9)} y", "so: four WORDS no more. four words no", sentence(50, 20),
        f"{sentence(0, 10)} {sentence(15, 10)} four words no more",
    ]
    docs = documents(spark, texts)
    found = decontaminate.find_contamination(docs, items)
    assert found.count() == docs.count()
    got = {r.doc_id: (r.n_hit, r.items, r.contaminated) for r in found.collect()}
    assert [got[i] for i in range(5)] == [(12, ["a"], True), (0, [], False), (4, ["b"], True), (0, [], False), (24, ["a", "b"], True)]
    assert got[900] == got[901] == (0, [], False)
    assert not decontaminate.find_contamination(docs, items.where(F.lit(False))).where("contaminated").count()
    assert decontaminate.find_contamination(docs.where(F.lit(False)), items).isEmpty()


def test_quality_model_on_held_out_ratings(spark):
    # ordinary words, with insults or shouting mixed in; all made up for the test
    random.seed(1)
    rows = []
    for i in range(1200):
        words = random.choices(sentence(0, 300).split(), k=random.randint(20, 200))
        kind = i % 4
        if kind == 1:
            words[5:5] = ["fool", "nitwit"]
        if kind == 2:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), int(kind != 2), int(kind == 1)))
    rated = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    model = quality.train(rated.select("doc_id", "text"), rated.where("doc_id < 800").drop("text"))
    held_out = quality.grade(rated.where("doc_id >= 800"), model)
    wrong = held_out.where(F.col("keep") != ((F.col("quality") == 1) & (F.col("toxic") == 0))).count()
    assert wrong < 0.03 * 400
    odd = quality.grade(documents(spark, ["plain words"]), model)
    assert odd.where("p_good is null or expected_grade not between 0 and 2").isEmpty() and odd.count() == 8
    empty = quality.train(rated, rated.where(F.lit(False)).drop("text"))
    assert quality.grade(rated, empty).where("not keep").isEmpty()


def test_url_rules_and_held_out_urls(spark):
    model = urls.train(urls.labelled_urls(spark))
    blocked = ["https://casino-jackpot.invalid/en/7", "http://cheap-pills-now.invalid/fr/1", "http://adult-tube.invalid/de/4"]
    allowed = ["https://news.village.invalid/en/7", "http://library.invalid/fr/1", "https://garden-club.invalid/de/4"]
    ruled = ["http://www.Example.org/es/4?x", "http://example.org/en/12#a", "http://notexample.org/es/1", "ftp://a.com/de/", "http://a.com?/de/"]
    rows = spark.createDataFrame([(u, "x") for u in [*blocked, *allowed, *ruled, None, "no scheme", ""]], "url string, host string")
    got = [tuple(r) for r in urls.judge_urls(rows, model).select("host", "path", "rule", "verdict").collect()]
    assert [r[3] for r in got[:6]] == ["block"] * 3 + ["allow"] * 3
    assert [r[2:] for r in got[6:10]] == [("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("com/de/", "block")]
    assert got[6][:2] == ("www.example.org", "/es/4") and got[10][:3] == ("a.com", "", None)
    assert [r[:3] for r in got[11:]] == [("", "", None)] * 3


def test_secrets(spark):
    # credentials made up for the test
    texts = {
        'my Password = "abcdefgh1" é': [("assign", 3, 24)],
        "token: short, secret=longenough": [("assign", 14, 31)],
        "é AKIAABCDEFGHIJKL AKIASHORT": [("access", 2, 18)],
        "0123456789abcdef" * 2: [("hex", 0, 32)],
        "key Zx9Kq2Lm7Pv4Rt8Wy3Bn6 end": [("random_base64", 4, 25)],
        "key_q7x2m9k4w1z8r5t3v6b0 end": [("random_lower", 4, 24)],
        "q7x2m9k4w1z8r5t3v6b0-Zx9Kq2Lm7Pv4Rt8Wy3Bn6": [("random_lower", 0, 20), ("random_base64", 0, 42)],
        "the/quick/brown/foxes/jumping 12345678901234567890123": [],
        "550e8400-e29b-41d4-a716-446655440000": [],
    }
    docs = documents(spark, list(texts))
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())
    assert got[900] == got[901] == []


@pytest.mark.parametrize(
    "letters",
    [
        string.digits + "abcdef", string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase,
        "234567" + string.ascii_uppercase, string.digits + string.ascii_letters + "+/",
    ],
)
def test_few_random_strings_are_missed(spark, letters):
    # credentials made up for the test, of the shortest length; letters alone count as a word, so each has a digit
    rng = random.Random(6)
    drawn = ("".join(rng.choices(letters, k=secrets.WINDOW)) for _ in range(3_000))
    texts = [(f"key {s} end",) for s in drawn if set(s) & set(string.digits)][:2_000]
    found = secrets.find_secrets(spark.createDataFrame(texts, "text string"))
    assert found.where(F.size("secrets") == 0).count() <= 0.015 * len(texts)


def test_secrets_in_long_texts(spark):
    """A megabyte of joined words, and a long list of checksums; all made up for the test."""
    sums = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(10_000)]
    texts = ["word-" * 200_000 + "word", "\n".join(sums)]
    found = secrets.find_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).select("secrets").collect()
    assert [len(r.secrets) for r in found] == [0, len(sums)]
    assert [(s.start, s.end, s.kind) for s in found[1].secrets[-2:]] == [(41 * i, 41 * i + 40, "hex") for i in (9_998, 9_999)]


def test_random_parts_outside_other_spans(spark):
    """Spans made up for the test, against a direct count of the characters outside."""
    random.seed(6)
    rows = []
    for _ in range(200):
        at, new = 0, []
        for _ in range(random.randint(0, 5)):
            at += random.randint(0, 40)
            new.append((at, 6, at + random.randint(20, 60), "new"))
            at = new[-1][2]
        others = sorted((a, rank, a + random.randint(8, 50), "other") for rank in range(2) for a in range(random.randint(0, 60), 300, 60))
        rows.append((new, others))
    frame = spark.createDataFrame(rows, f"new array<{secrets.SPAN}>, others array<{secrets.SPAN}>")
    for r in frame.select("new", "others", secrets._outside(F.col("new"), F.col("others")).alias("got")).collect():
        free = [s for s in r.new if s.end - s.start - sum(max(0, min(s.end, o.end) - max(s.start, o.start)) for o in r.others) >= secrets.WINDOW]
        assert r.got == free
