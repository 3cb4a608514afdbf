import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from fxmart.llm import manifest, places, tables


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def framed(*fields):
    return h(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def parents(nodes):
    return [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]


def siblings(nodes, at):
    """Joined siblings of the leaf at ``at`` up to the root."""
    out = ""
    while len(nodes) > 1:
        begin = at // 8 * 8
        out += "".join(nodes[begin:at] + nodes[at + 1 : begin + 8])
        nodes, at = parents(nodes), at // 8
    return nodes[0], out


def expected(docs):
    """The report by its definition, for rows (doc_id, source, lang, n_chars, text) with ids that differ."""
    groups = {}
    for doc in sorted(docs, key=lambda d: d[0]):
        groups.setdefault(doc[2], []).append((doc[0], framed(*doc)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: siblings([leaf for _, leaf in groups[g]], 0)[0] for g in order}
    rows = {}
    for n, g in enumerate(order):
        root, above = siblings([tops[x] for x in order], n)
        leaves = [leaf for _, leaf in groups[g]]
        for at, (doc_id, leaf) in enumerate(groups[g]):
            rows[doc_id] = (leaf, tops[g], root, h(siblings(leaves, at)[1] + above))
    return rows


def check(spark, docs, folder):
    spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{folder}/documents.parquet")
    found = manifest.manifest_report(spark, folder).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == expected(docs)
    assert len(found) == len(docs)
    for r in found:
        text = next(d[4] for d in docs if d[0] == r.doc_id)
        changed = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and text is not None and text != "".join(
            c.lower() if "A" <= c <= "Z" else c for c in text
        )
        assert r.verified == (not changed) == (r.folded_root == r.root)


@pytest.mark.parametrize("sizes", [[1], [8, 9], [513, 1, 0, 64], [4097, 700, 3, 2, 1, 1, 5, 6, 7, 8]])
def test_report_equals_definition(spark, tmp_path, sizes):
    langs = [None, "", "é", "en", "de", "日本", "a", "b", "c", "d"]
    docs, n = [], 0
    for lang, size in zip(langs, sizes):
        for _ in range(size):
            n += 1
            docs.append((n * 7 % 100_003, None if n % 5 == 0 else "s", lang, n, [None, "", "Text É", "plain é"][n % 4]))
    check(spark, docs, str(tmp_path / "in"))


def test_many_blocks_in_ragged_trees(spark, monkeypatch):
    """With blocks of eight leaves, small trees already need several rounds of exchange."""
    monkeypatch.setattr(manifest, "LEVELS", 1)
    for sizes in ([65, 64 * 8 + 1], [8 * 8 * 3 + 9, 7], [1000, 17, 4200]):
        docs = [(i, None, f"g{g}", None, None) for g, size in enumerate(sizes) for i in range(g * 10_000, g * 10_000 + size)]
        leaves = spark.createDataFrame([(d[0], d[2], framed(*d)) for d in docs], "doc_id long, lang string, leaf string")
        found = manifest.build_manifest(leaves).select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof"))).collect()
        assert {r[0]: tuple(r[1:]) for r in found} == expected(docs)


def test_repeated_and_missing_ids_and_clashing_columns(spark):
    rows = [(None, "a", "1" * 64, 5, "x"), (3, "a", "2" * 64, 6, "y"), (3, "a", "2" * 64, 7, "z"), (3, None, "3" * 64, 8, "w")]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, total int, root string")
    proven = manifest.build_manifest(leaves)
    found = proven.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(r.total for r in found) == [5, 6, 7, 8]
    assert all(r.folded == r.root and len(r.root) == 64 for r in found)
    subroot = h("1" * 64, "2" * 64, "2" * 64)
    assert {r.root for r in found} == {h("3" * 64, subroot)}


def test_empty_table(spark):
    leaves = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert manifest.build_manifest(leaves).collect() == []


def test_places_of_rows(spark):
    rows = spark.range(5000).select((F.col("id") % 3).cast("string").alias("g"), F.col("id").alias("place_before"), (-F.col("id")).alias("o"))
    found = places.numbered(rows, ["g"], [F.col("o")]).collect()
    for g in "012":
        ordered = sorted((r for r in found if r.g == g), key=lambda r: r.o)
        assert [r.place for r in ordered] == list(range(len(ordered)))
        assert {r.total for r in ordered} == {len(ordered)}
