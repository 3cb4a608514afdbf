"""XML document jobs against a brute-force reading of every document with Python's XML parser."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from fxmart.plans import load

FIELDS = ["NumCode", "CharCode", "Nominal", "Name", "Value"]


def _docs(root):
    return pq.read_table(f"{root}/rate_docs.parquet").to_pylist()


def classify(doc):
    """('http'|'malformed'|'empty'|None, [valute tuples], ValCurs Date attribute)."""
    if doc["http_status"] != 200:
        return "http", [], None
    if doc["xml"] is None:
        return "malformed", [], None
    try:
        tree = ET.fromstring(doc["xml"])
    except ET.ParseError:
        return "malformed", [], None
    if tree.tag != "ValCurs":
        return "empty", [], None
    rows = []
    for v in tree.findall("Valute"):
        row = []
        for f in FIELDS:
            el = v.find(f)
            row.append(el.text if el is not None and el.text else None)
        rows.append(tuple(row))
    if not rows:
        return "empty", [], tree.get("Date")
    return None, rows, tree.get("Date")


def latest_landable(root):
    chosen = {}
    for d in _docs(root):
        err, rows, _ = classify(d)
        if err is None:
            k = (d["feed_id"], d["date"])
            if k not in chosen or (d["fetched_at"], d["doc_id"]) > (chosen[k]["fetched_at"], chosen[k]["doc_id"]):
                chosen[k] = dict(d, rows=rows)
    return chosen


def rows_of(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_land_documents(spark, root):
    want = Counter()
    for (feed, day), d in latest_landable(root).items():
        for r in d["rows"]:
            want[(feed, day, *r)] += 1
    got = rows_of(load.land_documents_job(spark, root), ["feed_id", "date", *FIELDS])
    assert got == want


def test_raw_after_landing(spark, root):
    chosen = latest_landable(root)
    want = Counter()
    for r in pq.read_table(f"{root}/raw_quotes.parquet").to_pylist():
        if (r["feed_id"], r["date"]) not in chosen:
            want[(r["feed_id"], r["date"], *[r[f] for f in FIELDS])] += 1
    for (feed, day), d in chosen.items():
        for r in d["rows"]:
            want[(feed, day, *r)] += 1
    got = rows_of(load.raw_after_landing_job(spark, root), ["feed_id", "date", *FIELDS])
    assert got == want


def _side(rows):
    per = defaultdict(lambda: [None, None])
    for r in rows:
        code = r[1]
        if code is None:
            continue
        cur = per[code]
        value, nominal = r[4], r[2]
        if value is not None and (cur[0] is None or value < cur[0]):
            cur[0] = value
        if nominal is not None and (cur[1] is None or nominal < cur[1]):
            cur[1] = nominal
    return per


def _diff(key, old_rows, new_rows):
    old, new = _side(old_rows), _side(new_rows)
    out = set()
    for code in set(old) | set(new):
        if code not in old:
            out.add((*key, code, None, new[code][0], None, new[code][1], "added"))
        elif code not in new:
            out.add((*key, code, old[code][0], None, old[code][1], None, "removed"))
        elif old[code] != new[code]:
            out.add((*key, code, old[code][0], new[code][0], old[code][1], new[code][1], "changed"))
    return out


COLS = ["feed_id", "date", "char_code", "old_value", "new_value", "old_nominal", "new_nominal", "change"]
