import math
import re

import pytest
from pyspark.sql import functions as F

from fxmart.llm import mixing


def shares(sizes, weights=(3, 1, 2), total=1.5, most=2):
    """Targets by the rule itself: share by weight, cut what is above the limit, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), total * sum(sizes.values()), set(order)
    while left > 1e-9 and open_:
        unit = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in list(open_):
            target[s] += unit * weight[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents made up for the test: a source with a third of all rows, most of one size, a tiny one and one without a name."""
    rows = [(i, f"s{i % 6}" if i % 3 else "hot", "a " * (7 if i % 2 else 1 + i * i % 211)) for i in range(3000)]
    rows += [(9000 + i, None, "x\ty\x0bz \n w" * (i % 9)) for i in range(100)]
    rows += [(9500, "tiny", "one two"), (9501, "tiny", None), (9502, "empty", ""), (9503, "empty", " \n"), (9504, "é", "nb sp " * 5)]
    path = str(tmp_path_factory.mktemp("mix") / "in")
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{path}/documents.parquet")
    return path, rows


def test_mix_meets_its_targets(spark, folder):
    path, rows = folder
    found = {r.doc_id: r for r in mixing.mixing_report(spark, path).collect()}
    assert len(found) == len(rows)
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t in rows}
    totals, taken = {}, {}
    for i, source, _ in rows:
        totals[source] = totals.get(source, 0) + sizes[i]
        taken[source] = taken.get(source, 0) + found[i].taken
    expected = shares(totals)
    for i, source, _ in rows:
        assert found[i].size == sizes[i] and found[i].source_size == totals[source]
        assert found[i].target == pytest.approx(expected[source])
        assert 0 <= found[i].taken <= 2 * sizes[i]
    for source, words in taken.items():
        longest = max(sizes[i] for i, s, _ in rows if s == source)
        assert abs(words - expected[source]) <= max(longest / 2, 0.005 * expected[source])


def test_reruns_agree(spark, folder):
    once = {(r.doc_id, r.taken) for r in mixing.mixing_report(spark, folder[0]).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert {(r.doc_id, r.taken) for r in mixing.mixing_report(spark, folder[0]).collect()} == once
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("share", [0.0, 0.03, 0.7, 1.0, 1.3, 1.95, 2.0])
def test_rates_are_the_nearest_to_one_copy(spark, share):
    """The slope solves the balance; other rates with the same number of words are further from one copy each."""
    sizes = [1, 1, 2, 5, 9, 40, 40, 300]
    target = share * sum(sizes)
    cells = spark.createDataFrame([("=a", n, sizes.count(n)) for n in set(sizes)], "key string, size long, docs long")
    slopes = mixing._slopes(cells, spark.createDataFrame([("=a", sum(sizes), target)], "key string, source_size long, target double"), 2)
    slope = slopes.first().slope
    rates = [min(2.0, math.exp(slope * n)) for n in sizes]
    assert sum(n * r for n, r in zip(sizes, rates)) == pytest.approx(target, rel=1e-6)

    def distance(rates):
        return sum(r * math.log(r) - r if r else 0 for r in rates)

    for i in range(len(sizes) - 1):
        step = 1e-3 * min(rates)
        other = list(rates)
        other[i], other[i + 1] = rates[i] - step / sizes[i], rates[i + 1] + step / sizes[i + 1]
        if max(other) <= 2:
            assert distance(other) >= distance(rates) - 1e-9


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "a", 5, "x"), (1, "a", 5, "y"), (None, "a", 5, "z"), (2, None, 0, "w")], "doc_id long, source string, size long, copies string"
    )
    targets = docs.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("target", F.col("source_size") * 1.0)
    found = mixing.mix_sources(docs, targets).collect()
    assert sorted((r.doc_id or 0, r.size, r.copies) for r in found) == [(0, 5, 1), (1, 5, 1), (1, 5, 1), (2, 0, 1)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size long")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    assert mixing.mix_sources(docs, mixing.share_targets(sizes)).collect() == []
