"""Byte-pair encoding through a deterministic automaton, and decoding by its arc labels.

The automaton reads tokens; its language is exactly the token sequences that
byte-pair merging can produce. It begins with one arc for each byte, from one
state to itself. Every merge (a, b) -> c, in order, then adds one gadget:

1. after a, the arc for b is removed;
2. wherever an arc for a leaves, one for c is added beside it;
3. the state after c is a copy of the state after b, as it was before step 1.

The state after a token depends on that token alone, so the automaton is
deterministic, and each text has one path through it. With fifty thousand
merges, the states' arcs would be billions of table entries. A gadget is
therefore kept as three numbers (left part, right part, its place in the
order), and an arc is looked up by undoing gadgets, latest first.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm import tables

# Words are split off before merging: contractions, letters, digits, other signs, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# The same for texts in ASCII, which need no Unicode tables.
SPLIT_ASCII = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)

# Texts to encode or decode at a time.
ROWS = 500

# Encoded words that a task keeps at hand, and the longest of them.
KEPT_WORDS, KEPT_LENGTH = 150_000, 40


def split(text: str) -> list[str]:
    """The words of a text; together they are the text."""
    return (SPLIT_ASCII if text.isascii() else SPLIT).findall(text)


def byte_names() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files.

    Printable bytes stand for themselves; the others are numbered from code point 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeAutomaton:
    """The automaton for one vocabulary file of a byte-level tokenizer, given as its JSON text."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        names, vocab = byte_names(), parsed["model"]["vocab"]
        self.ids = {bytes(map(names.__getitem__, token)): i for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.labels = dict.fromkeys(range(max([*vocab.values(), *self.special.values()]) + 1), b"")
        self.labels |= {i: label for label, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.reach: dict[bytes, int] = {}  # the longest token that begins with four given bytes
        for token in self.ids:
            if len(token) >= 4:
                self.reach[token[:4]] = max(len(token), self.reach.get(token[:4], 0))
        self.removed: dict[tuple[int, int], int] = {}  # arc b after a -> the gadget that removed it
        self.made: dict[int, tuple[int, int, int]] = {}  # c -> gadget, a, b
        for gadget, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, c = vocab[left], vocab[right], vocab[left + right]
            self.removed.setdefault((a, b), gadget)
            self.made.setdefault(c, (gadget, a, b))
        self.has_arc = lru_cache(1 << 17)(self._has_arc)

    def _has_arc(self, last: int, token: int) -> bool:
        """Whether ``token`` may follow ``last``."""
        before = len(self.removed) + len(self.made)
        byte = (-1, 0, 0)
        while True:
            if self.removed.get((last, token), before) < before:
                return False
            made_last, made_token = self.made.get(last, byte), self.made.get(token, byte)
            if made_token[0] >= max(made_last[0], 0):  # added beside the arc for its left part, after the removal
                before, token = made_token[0] + 1, made_token[1]
            elif made_last[0] >= 0:  # copied from the state after its right part, before the removal
                before, last = made_last[0], made_last[2]
            else:
                return True

    def path(self, word: bytes) -> list[int]:
        """The tokens on the one path that spells ``word``, longest arcs tried first.

        A prefix of the word has one path too, so the state at a byte is always
        the same, and a byte from which the search had to turn back stays closed.
        """
        tokens: list[int] = []
        closed: set[int] = set()
        length, ids, reach = len(word), self.ids, self.reach
        start, end = 0, min(length, reach.get(word[:4], 3))
        while start < length:
            token = None if end in closed else ids.get(word[start:end])
            if token is not None and (not tokens or self.has_arc(tokens[-1], token)):
                tokens.append(token)
                start = end
                end = min(length, start + reach.get(word[start : start + 4], 3))
            elif end > start + 1:
                end -= 1
            else:  # no arc leads on from here: take back the last token and try a shorter one
                end = start
                while end == start:
                    closed.add(start)
                    start, end = start - len(self.labels[tokens.pop()]), start - 1
        return tokens


class Encoder(dict):
    """Words with their tokens as packed 32-bit numbers; a missing word is encoded when asked for.

    When it is full, its words make room, but those asked for again soon are kept.
    """

    def __init__(self, automaton: MergeAutomaton):
        self.automaton = automaton
        self.earlier: dict[str, bytes] = {}
        self.label_array = pa.array([automaton.labels[i] for i in range(len(automaton.labels))], pa.binary())
        special = sorted(automaton.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def __missing__(self, word: str) -> bytes:
        packed = self.earlier.get(word) or array("i", self.automaton.path(word.encode())).tobytes()
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.earlier = dict(self)
                self.clear()
            self[word] = packed
        return packed

    def packed(self, text: str) -> bytes:
        parts = self.special.split(text) if self.special else [text]
        return b"".join(
            np.int32(self.automaton.special[part]).tobytes() if i % 2 else b"".join(map(self.__getitem__, split(part)))
            for i, part in enumerate(parts)
        )


@lru_cache(2)
def _encoder(definition: str) -> Encoder:
    """One for each Python worker, which runs many tasks."""
    return Encoder(MergeAutomaton(definition))


def _encode(texts: pa.Array, encoder: Encoder) -> pa.Array:
    packed = [encoder.packed(text or "") for text in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _decode(tokens: pa.Array, labels: pa.Array) -> pa.Array:
    """The texts that lists of tokens spell; ``labels`` holds each token's bytes at its number."""
    lengths = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy()
    ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    joined = pc.binary_join(pa.ListArray.from_arrays(ends, labels.take(tokens.flatten())), b"")
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:  # some tokens split a character that the others don't complete
        return pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.string())


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _definition(docs: DataFrame, tokenizer: str | None):
    """The vocabulary file, read by the driver (one or two MB) and sent to each executor once."""
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``tokens``, the token ids of each whole text.

    docs: text and any other columns, which stay (one called tokens is
    replaced). Null and empty texts have no tokens. Strings of special tokens
    in a text become those tokens.
    """
    definition = _definition(docs, tokenizer)

    @F.arrow_udf("array<int>")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(definition.value)
        for texts in batches:
            for start in range(0, len(texts), ROWS):
                yield _encode(texts.slice(start, ROWS), encoder)

    return docs.withColumn("tokens", tokens("text"))


def decode(encoded: DataFrame, tokenizer: str | None = None, column: str = "decoded") -> DataFrame:
    """``encoded`` with the text that each row's ``tokens`` spell, in ``column``.

    Null and empty lists spell the empty text. Bytes that form no valid UTF-8
    become replacement characters.
    """
    definition = _definition(encoded, tokenizer)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = _encoder(definition.value).label_array
        for tokens in batches:
            for start in range(0, len(tokens), ROWS):
                yield _decode(tokens.slice(start, ROWS), labels)

    return encoded.withColumn(column, text("tokens"))


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its number of tokens, a digest of them, and one of the text decoded from them."""
    docs = decode(encode(tables.read(spark, root, "documents").select("doc_id", "text")).drop("text"))
    return docs.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
