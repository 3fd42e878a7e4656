"""Count the tokens of texts under a byte-level byte-pair vocabulary.

Only the count is wanted, so no identifiers are produced: a piece of text has
as many tokens as bytes, less one for every merge.  The merges of a piece are
found with a heap of adjacent pairs over a linked list of symbols, which takes
n log n steps however long the piece is.

Natural text repeats its words, so each Python worker remembers the counts of
up to ``MEMORY_PIECES`` pieces.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.tables import read_table

MEMORY_PIECES = 1_200_000


# How byte-level vocabularies cut text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _latin_pieces() -> re.Pattern[str]:
    """``PIECES`` for texts of the first 256 code points, where ``re`` is several times as fast."""
    letter, number, space = (regex.escape("".join(regex.findall(kind, "".join(map(chr, range(256))))))
                             for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+")


LATIN_PIECES = _latin_pieces()


def cut(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return PIECES.findall(text)
    return LATIN_PIECES.findall(text)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, as letter -> byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenCounter(dict):
    """Counts tokens; as a dict, it maps the pieces met so far to their tokens."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        model, cutter = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or cutter.get("type") != "ByteLevel" or spec["normalizer"]
                or cutter.get("add_prefix_space") or not cutter.get("use_regex", True)):
            raise ValueError("a byte-level byte-pair vocabulary without normalizer or prefix space is needed")
        vocabulary = model["vocab"]
        self._byte_symbols = [0] * 256
        for letter, byte in _byte_letters().items():
            self._byte_symbols[byte] = vocabulary[letter]
        self._ranks: dict[tuple[int, int], int] = {}
        self._merged: list[int] = []
        for pair in model["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks[vocabulary[left], vocabulary[right]] = len(self._merged)
            self._merged.append(vocabulary[left + right])
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def piece(self, piece: bytes) -> int:
        """Tokens of one piece: merge the lowest-ranked adjacent pair, the leftmost first, until none is left."""
        rank_of, merged = self._ranks.get, self._merged
        symbols = list(map(self._byte_symbols.__getitem__, piece))
        n = tokens = len(symbols)
        heap = [rank << 32 | i for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (rank := rank_of(pair)) is not None]
        if not heap:
            return n
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        symbols.append(-1)
        while heap:
            top = heappop(heap)
            rank, i = top >> 32, top & 0xFFFFFFFF
            j = after[i]
            if rank_of((symbols[i], symbols[j])) != rank:
                continue  # one of the pair has been merged meanwhile
            symbol = symbols[i] = merged[rank]
            k, h = after[j], before[i]
            symbols[j] = -1
            after[i], after[j] = k, n
            before[k] = i
            tokens -= 1
            if (rank := rank_of((symbol, symbols[k]))) is not None:
                heappush(heap, rank << 32 | i)
            if h >= 0 and (rank := rank_of((symbols[h], symbol))) is not None:
                heappush(heap, rank << 32 | h)
        return tokens

    def __missing__(self, piece: str) -> int:
        if len(self) >= MEMORY_PIECES:
            self.clear()
        count = self[piece] = self.piece(piece.encode())
        return count

    def _plain(self, text: str) -> int:
        return sum(map(self.__getitem__, cut(text)))

    def text(self, text: str) -> int:
        """Tokens of a whole text; each special string inside it is one token."""
        if self._special is None or not self._special.search(text):
            return self._plain(text)
        parts = self._special.split(text)
        return len(parts) - 1 + sum(map(self._plain, parts))


_COUNTERS: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, column: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long) to ``docs``: the tokens of the whole text, 0 for null or empty.

    ``tokenizer_path`` names the vocabulary's .json file on the driver. A
    column called ``n_tokens`` that ``docs`` has already is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if tokenizer.value not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[tokenizer.value] = TokenCounter(tokenizer.value)
        counter = _COUNTERS[tokenizer.value]
        for texts in batches:
            yield pa.array((counter.text(t.as_py() or "") for t in texts), pa.int64())

    return docs.withColumn("n_tokens", count(column))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                 context_tokens: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it overruns a context of ``context_tokens``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (count_tokens(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    "n_tokens", (F.col("n_tokens") > context_tokens).alias("over_limit")))
