"""Find credentials in texts with SQL functions alone.

Known shapes (assignments, access keys, long hexadecimal strings) come from
patterns. Unknown ones come from their randomness: a window slides over every
long unbroken string, and where the Shannon entropy of its characters is high
for their class, the string is reported too, unless an allow list explains it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm import tables

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"

# Kinds in the order in which spans with one start are listed: name, pattern, group to measure, its least length.
KINDS = (("assign", ASSIGNMENT, 2, 8), ("access", ACCESS_KEY, 0, 16), ("hex", HEX, 0, 32))

WINDOW = 20

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _unbroken(letters: str) -> str:
    """Pattern of a long enough string of these characters that no other letter or digit touches."""
    return rf"(?<![A-Za-z0-9])[{letters}]{{{WINDOW},}}+(?![A-Za-z0-9])"


# Character classes for the entropy scan, narrow ones first: name, pattern of a candidate, alphabet, bits that a
# window must reach. The fewer characters a class has, the fewer bits its random strings reach. Each limit is one that
# at most 1 % of 200,000 random strings of 20 characters missed: 1.0 % of hexadecimal ones, 0.3 % of letters of one
# case with digits (0.6 % in base 32), 0.8 % of letters of both cases with digits.
CLASSES = (
    ("random_hex", _unbroken("0-9A-Fa-f"), DIGITS + "abcdefABCDEF", 2.9),
    ("random_lower", _unbroken("0-9a-z"), DIGITS + LOWER, 3.3),
    ("random_upper", _unbroken("0-9A-Z"), DIGITS + UPPER, 3.3),
    ("random_base64", rf"[A-Za-z0-9+/_-]{{{WINDOW},}}", UPPER + LOWER + DIGITS + "+/_-", 3.64),
)

# Strings that look random but are not secret: numbers, identifiers in the 8-4-4-4-12 form,
# plain words joined by separators, and placeholders.
ALLOWED = (
    r"^[0-9]+$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^([A-Z]?[a-z]+|[A-Z]+)([/_+-]+([A-Z]?[a-z]+|[A-Z]+))*+$",
    r"(?i)example|placeholder|dummy|changeme|xxxx",
)


# Elements of a growing array that are copied together when one is added.
PIECE = 64

SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def _grown(pieces: Column, piece: Column, item: Column, add: Column | None = None) -> list[Column]:
    """The fields ``pieces`` and ``piece`` of a long list with one more item, if ``add`` holds."""
    full = F.size(piece) >= PIECE
    more = F.when(full, F.array_append(pieces, piece)).otherwise(pieces)
    last = F.when(full, F.array(item)).otherwise(F.array_append(piece, item))
    if add is not None:
        more, last = F.when(add, more).otherwise(pieces), F.when(add, last).otherwise(piece)
    return [more.alias("pieces"), last.alias("piece")]


def _empty(kind: str) -> list[Column]:
    return [F.array().cast(f"array<array<{kind}>>").alias("pieces"), F.array().cast(f"array<{kind}>").alias("piece")]


def _listed(acc: Column) -> Column:
    return F.flatten(F.array_append(acc["pieces"], acc["piece"]))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches, left to right, as structs (start, end, value); code points, end exclusive.

    The text between the matches gives their starts. A text without a match is
    scanned once only.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))
    lengths = F.zip_with(between, whole, lambda b, w: F.struct(F.char_length(b).alias("gap"), F.char_length(w).alias("len")))
    placed = F.aggregate(
        lengths,
        F.struct(F.lit(0).alias("at"), *_empty("struct<start:int,end:int>")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + x["len"]).alias("at"),
            *_grown(
                acc["pieces"], acc["piece"],
                F.struct((acc["at"] + x["gap"]).alias("start"), (acc["at"] + x["gap"] + x["len"]).alias("end")),
            ),
        ),
        _listed,
    )
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = F.zip_with(placed, values, lambda s, v: F.struct(s["start"].alias("start"), s["end"].alias("end"), v.alias("value")))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _bits(count: Column) -> Column:
    """count * log2(count), and 0 for 0."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def random_part(value: Column, alphabet: str, least_bits: float, window: int = WINDOW) -> Column:
    """The part of ``value`` that high-entropy windows cover, as a struct (first, last), null where there is none.

    The window keeps one count for each character of the alphabet. A step adds
    the character that enters, removes the one that leaves, and corrects the sum
    of count * log2(count) by those two counts; the entropy is
    log2(window) - sum / window.
    """
    codes = F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(alphabet)))
    left = F.concat(F.array_repeat(F.lit(-1), window), codes)
    steps = F.zip_with(codes, F.slice(left, F.lit(1), F.size(codes)), lambda a, b: F.struct(a.alias("enters"), b.alias("leaves")))
    start = F.struct(
        F.lit(0).alias("at"),
        F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"),
        F.lit(0.0).alias("sum"),
        F.lit(None).cast("int").alias("first"),
        F.lit(None).cast("int").alias("last"),
    )

    def step(acc, x):
        c_in, c_out = F.get(acc["counts"], x["enters"]), F.get(acc["counts"], x["leaves"])
        lost = F.when(x["leaves"] >= 0, _bits(c_out - 1) - _bits(c_out)).otherwise(F.lit(0.0))
        change = F.when(x["enters"] == x["leaves"], F.lit(0.0)).otherwise(_bits(c_in + 1) - _bits(c_in) + lost)
        total = acc["sum"] + change
        high = (acc["at"] >= window - 1) & (F.lit(math.log2(window)) - total / window >= least_bits)
        return F.struct(
            (acc["at"] + 1).alias("at"),
            F.transform(
                acc["counts"], lambda c, k: c + (k == x["enters"]).cast("int") - (k == x["leaves"]).cast("int")
            ).alias("counts"),
            total.alias("sum"),
            F.when(high & acc["first"].isNull(), acc["at"] - window + 1).otherwise(acc["first"]).alias("first"),
            F.when(high, acc["at"] + 1).otherwise(acc["last"]).alias("last"),
        )

    return F.aggregate(
        steps, start, step,
        lambda acc: F.when(acc["first"].isNotNull(), F.struct(acc["first"].alias("first"), acc["last"].alias("last"))),
    )


def _outside(new: Column, others: Column) -> Column:
    """The spans of ``new``, which don't overlap, that have a whole window of characters outside ``others``.

    One pass over all spans by start: it keeps the few others that are still open, and
    the latest new span with the characters that no other one has taken from it.
    """
    nothing = F.lit(None).cast(SPAN)

    def event(is_new):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(is_new).alias("new"), s.alias("span"))

    events = F.array_sort(F.concat(F.transform(others, event(False)), F.transform(new, event(True))))
    start = F.struct(F.array().cast(f"array<{SPAN}>").alias("open"), nothing.alias("last"), F.lit(0).alias("left"), *_empty(SPAN))

    def step(acc, e):
        s, last = e["span"], acc["last"]
        still = F.filter(acc["open"], lambda o: o["end"] > s["start"])
        taken = F.aggregate(still, F.lit(0), lambda n, o: n + F.least(o["end"], s["end"]) - s["start"])
        from_last = F.greatest(F.lit(0), F.coalesce(F.least(last["end"], s["end"]) - s["start"], F.lit(0)))
        return F.struct(
            F.when(e["new"], still).otherwise(F.array_append(still, s)).alias("open"),
            F.when(e["new"], s).otherwise(last).alias("last"),
            F.when(e["new"], s["end"] - s["start"] - taken).otherwise(acc["left"] - from_last).alias("left"),
            *_grown(acc["pieces"], acc["piece"], last, e["new"] & (acc["left"] >= WINDOW)),
        )

    ended = F.struct(F.lit(0).alias("start"), F.lit(True).alias("new"), F.lit(None).cast(SPAN).alias("span"))
    return F.when(F.size(new) > 0, F.aggregate(F.array_append(events, ended), start, step, _listed)).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``, an array of (start, rank, end, kind) in text order.

    docs: text and any other columns, which stay (one called secrets is
    replaced). Positions are code points, ends exclusive. ``rank`` is the
    place of the kind in the listing order. A null or empty text has an empty
    array, and repeated rows each get their own. A random part is listed only
    if a whole window of it lies outside what patterns and narrower classes found.
    """
    text = F.coalesce("text", F.lit(""))

    def span(rank, kind, start, end):
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))

    shaped = [
        F.transform(
            F.filter(matches(text, pattern, group), lambda m: F.char_length(m["value"]) >= least),
            lambda m: span(rank, kind, m["start"], m["end"]),
        )
        for rank, (kind, pattern, group, least) in enumerate(KINDS)
    ]
    random = {}
    for rank, (kind, pattern, alphabet, bits) in enumerate(CLASSES, len(KINDS)):
        explained = "|".join([*allowed, f"^{HEX}$"])  # a whole string of the shape hex is listed already
        unexplained = F.filter(matches(text, pattern), lambda m: ~F.coalesce(m["value"].rlike(explained), F.lit(False)))
        parts = F.transform(
            unexplained, lambda m: F.struct(m["start"].alias("start"), random_part(m["value"], alphabet, bits).alias("part"))
        )
        random[tables.unused(docs, kind)] = F.transform(
            F.filter(parts, lambda p: p["part"].isNotNull()),
            lambda p: span(rank, kind, p["start"] + p["part"]["first"], p["start"] + p["part"]["last"]),
        )

    found = docs.drop("secrets").withColumns({"secrets": F.concat(*shaped), **random})
    for column in random:
        found = found.withColumn("secrets", F.concat("secrets", _outside(F.col(column), F.col("secrets"))))
    return found.withColumn("secrets", F.array_sort("secrets")).drop(*random)


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: secrets of each known shape, a digest of their places, and all spans found."""
    docs = find_secrets(tables.read(spark, root, "documents").select("doc_id", "text")).drop("text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [
        F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")
        for rank, (kind, *_) in enumerate(KINDS)
    ]
    return docs.select(
        "doc_id", *counts,
        F.sha2(listed(F.filter("secrets", lambda s: s["rank"] < len(KINDS))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
