"""Fingerprint documents with a Merkle tree over their sections and paragraphs.

Sections are separated by blank lines, paragraphs by line ends, and a
paragraph is cut into leaves.  Its first leaves have fixed lengths, so that short
texts have several; the others end where a word ends in certain letters, so that
words put in or taken out change the leaves around them and no more.  Every
node's digest covers its children's, so equal roots mean equal texts, and a
search for the differences goes down only where two trees differ.

A fingerprint is written as the root's digest followed by its sections,
``root:section/section``.  A section is its shortened digest and its paragraphs,
``digest=paragraph.paragraph``, and a paragraph is its own and its leaves,
``digest-leaves``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.tables import read_table

FIRST_CUTS = (8, 16, 32)
# The end of a leaf: a space after one of six letters, which end about every fifth word, or 128 characters.
_LEAF = re.compile(r"(?s).{1,128}?(?:(?<=[dhlptx]) |\Z)|.{128}")
LEAF_DIGITS, NODE_DIGITS = 6, 8


def _digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def fingerprint(text: str) -> str:
    """The fingerprint of a whole text."""
    sections, shown = [], []
    for section in text.split("\n\n"):
        paragraphs, below = [], []
        for paragraph in section.split("\n"):
            size, last = len(paragraph), FIRST_CUTS[-1]
            cuts = [0, *[c for c in FIRST_CUTS if c < size], min(size, last)]
            parts = [paragraph[a:b] for a, b in zip(cuts, cuts[1:]) if a < b or not size]
            leaves = [_digest(part.encode()) for part in parts + _LEAF.findall(paragraph, last)]
            paragraphs.append(_digest(b"".join(leaves)))
            below.append(f"{_short(paragraphs[-1])}-{''.join([x[:LEAF_DIGITS // 2].hex() for x in leaves])}")
        sections.append(_digest(b"".join(paragraphs)))
        shown.append(f"{_short(sections[-1])}={'.'.join(below)}")
    return f"{_digest(b''.join(sections)).hex()}:{'/'.join(shown)}"


def _short(digest: bytes) -> str:
    return digest[:NODE_DIGITS // 2].hex()


def _branches(mark: str) -> list[tuple[str, str]]:
    """Digest and content of each section of a fingerprint."""
    return [tuple(section.split("=")) for section in mark.partition(":")[2].split("/")]


def _leaves(mark: str) -> set[str]:
    found = set()
    for _, section in _branches(mark):
        for paragraph in section.split("."):
            found.update([paragraph[i:i + LEAF_DIGITS] for i in range(NODE_DIGITS + 1, len(paragraph), LEAF_DIGITS)])
    return found


def _share(a: set[str], b: set[str]) -> float:
    return 2 * len(a & b) / (len(a) + len(b)) if a and b else 0.0


def likeness(a: str, b: str) -> float:
    """How alike two fingerprinted texts are: 1 if equal, else the share of leaves they have in common."""
    return 1.0 if a == b else _share(_leaves(a), _leaves(b))


def differing_branches(a: str, b: str) -> list[tuple[int, int]]:
    """Section and paragraph numbers (from 0) at which two fingerprinted texts differ.

    Sections with equal digests are passed over, whatever they hold.
    """
    if a.partition(":")[0] == b.partition(":")[0]:
        return []
    found = []
    for i, (mine, other) in enumerate(zip_longest(_branches(a), _branches(b), fillvalue=("", ""))):
        if mine[0] != other[0]:
            sides = ([p[:NODE_DIGITS] for p in content.split(".") if p] for _, content in (mine, other))
            found += [(i, j) for j, (p, q) in enumerate(zip_longest(*sides)) if p != q]
    return found


def _blocks(docs: DataFrame) -> DataFrame:
    """Send each document to the block of its id range, and each block's first one also to the block before.

    Blocks in turn hold all documents in id order, so every document meets
    its successor, the last one the first, and texts are moved only once.
    """
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce("doc_id", F.lit(-2**63)).alias("order"), "doc_id", "text")
    cuts = docs.select(F.percentile_approx("order", [i / count for i in range(1, count)] or [0.5], 10_000)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    @F.arrow_udf("int")
    def block(order: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, order.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    # One row per block, whose number is fixed.
    heads = docs.select("order", block("order").alias("block")).groupBy("block").agg(F.min("order")).orderBy("block").collect()
    ids = np.array([head for _, head in heads], np.int64)
    numbers = np.array([number for number, _ in heads], np.int32)

    @F.arrow_udf("int")
    def block_before(order: pa.Array) -> pa.Array:
        order = order.to_numpy(zero_copy_only=False)
        place = np.searchsorted(ids, order, side="right") - 1
        return pa.array(numbers[place - 1], mask=ids[place] != order)

    return (docs.withColumn("to", F.array(F.struct(block("order").alias("block"), F.lit(0).alias("follows")),
                                          F.struct(block_before("order").alias("block"), F.lit(1).alias("follows"))))
            .select("order", "doc_id", "text", F.inline("to")).where("block is not null")
            .repartition(count, "block")
            .sortWithinPartitions("block", "follows", "order", F.xxhash64("text")))


_EDITS = ("doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None  # block, id, text, fingerprint and leaves of the row before
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = []
            for row in batch.slice(at, 256).select(["block", "follows", "doc_id", "text"]).to_pylist():
                text = row["text"] or ""
                if row["follows"] and (last is None or last[0] != row["block"]):
                    continue
                mark = fingerprint(text)
                leaves = _leaves(mark)
                if last is not None and last[0] == row["block"]:
                    _, doc, own, own_mark, own_leaves = last
                    half = len(own) // 2
                    edited = own[:len(own) - half] + text[:half]
                    new = own_mark if edited == own else fingerprint(edited)
                    rows.append((doc, len(own), edited, own_mark, new,
                                 1.0 if new == own_mark else _share(own_leaves, _leaves(new)),
                                 1.0 if mark == own_mark else _share(own_leaves, leaves)))
                last = None if row["follows"] else (row["block"], row["doc_id"], text, mark, leaves)
            if rows:
                kinds = (pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "n_chars", "edited_text", "fingerprint",
                                                        "edited_fingerprint", "near_edited", "near_next"])


def edit_trials(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited version of it, and compare both with the next document.

    The edited text has its last half (rounded down) replaced by as many of
    the first characters of the document with the next larger id; the last
    document takes them from the first. Null texts are empty, and equal ids
    follow each other in a fixed order, rows without an id first. Two empty
    texts are equal, so their likeness is 1.
    """
    return _blocks(docs.select("doc_id", "text")).mapInArrow(_edits, _EDITS)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with a trial of how well they tell an edit from another text."""
    return (edit_trials(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                    "edited_fingerprint", "near_edited", "near_next"))
