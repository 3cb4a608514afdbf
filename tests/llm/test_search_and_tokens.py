"""Nearest neighbours against all inner products, and tokens against the tokenizers library."""

import random

import numpy as np
import pytest
from odd_rows import documents, sentence
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fxmart.llm import bpe, neighbours
from fxmart.llm.components import components


def test_recall_of_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", 1_500)
    vectors = np.random.default_rng(2).normal(size=(4_000, 32))
    vectors[10] = vectors[11] = vectors[12]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(5_000, None, "x"), (5_001, [0.0] * 32, "x"), (5_002, [float("nan")] * 32, "x"), (5_003, [None] * 32, "x"), (None, [1.0] * 32, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 10 or vec_id >= 5000"), k=10).collect()
    assert {r.query_id for r in found} == set(range(10, 4_000, 100))
    hits = 0
    for query in range(10, 4_000, 100):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(4_000), -scores)) if i != query][:10]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(best))
    assert hits >= 0.9 * 400
    twins = [r.vec_id for r in sorted((r for r in found if r.query_id == 10), key=lambda r: r["rank"])]
    assert twins[:2] == [11, 12]
    assert neighbours.nearest_neighbours(table.where(F.lit(False)), table).isEmpty()


def test_recall_within_a_large_group_of_near_copies():
    """A third of the vectors are near copies of one: their pivots hardly differ, so all of them have to be compared."""
    random_numbers = np.random.default_rng(3)
    vectors = random_numbers.normal(size=(3_000, 32))
    vectors[:1_000] = vectors[0] + 0.02 * random_numbers.normal(size=(1_000, 32))
    files = neighbours.InvertedFiles(vectors, vectors[-200:], 48)
    queries = np.arange(0, 1_000, 20)
    hits = 0
    for query, (found, _) in zip(queries, files.search(vectors[queries], queries, 20, 0.05)):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(found) & set(np.argsort(-scores)[:20]))
    assert hits >= 0.95 * 20 * len(queries)


def test_tokens_equal_the_library(spark):
    random.seed(4)
    letters = ["the", " ", "\n", "é", "ß", "'ll", "123", "--", "aaaaaaa", "<|endoftext|>", "日本", "\t", "Zq", "😀"]
    texts = ["".join(random.choices(letters, k=random.randint(1, 60))) for _ in range(300)] + [sentence(0, 200)]
    docs = documents(spark, texts)
    library = Tokenizer.from_file(bpe.default_tokenizer())
    got = bpe.decode(bpe.encode(docs)).collect()
    assert len(got) == docs.count()
    for r in got:
        assert r.tokens == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_control_characters_and_split_characters(spark):
    """ASCII texts with every character, and token lists that end inside a character."""
    random.seed(5)
    library = Tokenizer.from_file(bpe.default_tokenizer())
    texts = ["".join(chr(random.choice([*range(128), 32, 32, 39, 97, 115])) for _ in range(random.randint(1, 80))) for _ in range(300)]
    for r in bpe.encode(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        assert r.tokens == library.encode(r.text, add_special_tokens=False).ids
    whole = library.encode("日本 é 😀 x", add_special_tokens=False).ids
    lists = [whole[i:j] for i in range(len(whole)) for j in range(i, len(whole) + 1)] + [None]
    got = bpe.decode(spark.createDataFrame([(ids,) for ids in lists], "tokens array<int>").coalesce(1)).collect()
    assert [r.decoded for r in got] == [library.decode(ids or [], skip_special_tokens=False) for ids in lists]


@pytest.mark.parametrize("links", [[(1, 2), (3, 2), (3, 4), (9, 8), (5, 5)], [(i, i + 1) for i in range(40)], []])
def test_components(spark, links):
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in root.items() if n in got} and {n for a, b in links if a != b for n in (a, b)} == set(got)
