"""Remove passages that an earlier document already has.

Every run of 13 words is an edge of a De Bruijn graph whose nodes are the
runs one word shorter.  Neighbouring edges that share the same lowest-hashed
5-word anchor are compacted into one *path*, so the graph is stored and
shuffled as one row per path (five edges on average) instead of one per edge.

* A path that a smaller document has too is repeated as a whole. The smallest
  document that has it is its source.
* An anchor with several paths branches: the paths may still have edges in
  common. These are looked up at the paths' sources and compared one by one.

Anchors that stand in one document only, which most do, are left out first.
Statistics are combined before each shuffle, and a path's copies are settled
by its source, so a passage in a third of all documents stays cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.tables import read_table, stored
from saleslens.llm.words import grams, mix, split_words, text_slices

ANCHOR_WORDS = 5
_SHORT = np.uint64(16)  # 48 of 64 hash bits identify an anchor or, beside its anchor, a path

_PATHS = "doc_id long, anchor long, path long, start int, edges int"
_EDGES = "doc_id long, anchor long, edge long, start int"


def _edges(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Text, start (within it), hash, anchor and place of the anchor of each window, in order."""
    words = split_words(texts)
    count = len(words.hash) - window + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),)
    short = grams(words.hash, ANCHOR_WORDS)
    lowest, offset = short[:count].copy(), np.zeros(count, np.int64)
    for j in range(1, window - ANCHOR_WORDS + 1):
        lower = short[j:j + count] < lowest
        lowest[lower] = short[j:j + count][lower]
        offset[lower] = j
    whole = np.flatnonzero(words.text[:count] == words.text[window - 1:])
    text = words.text[whole]
    return text, whole - words.first[text], grams(words.hash, window)[whole], lowest[whole], (whole + offset[whole])


def _long(values: np.ndarray) -> np.ndarray:
    return (values >> _SHORT).astype(np.int64)


def _paths(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                text, start, edge, anchor, place = _edges(part.column("text"), window)
                if not len(text):
                    continue
                head = np.flatnonzero(np.r_[True, (np.diff(place) != 0) | (np.diff(text) != 0)])
                edges = np.diff(np.r_[head, len(text)])
                with np.errstate(over="ignore"):
                    power = np.cumprod(np.full(window, 0x9E3779B97F4A7C15, np.uint64))
                    path = mix(np.add.reduceat(edge * power[np.arange(len(text)) - np.repeat(head, edges)], head))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text[head])), pa.array(_long(anchor[head])),
                     pa.array(_long(path)), pa.array(start[head].astype(np.int32)), pa.array(edges.astype(np.int32))],
                    names=["doc_id", "anchor", "path", "start", "edges"])
    return run


def _edges_at_sources(window: int):
    """Single edges of the paths named in ``paths`` (struct of start and edges)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                text, start, edge, anchor, _ = _edges(part.column("text"), window)
                wanted = np.zeros(len(text), bool)
                first = np.searchsorted(text, np.arange(part.num_rows))
                for row, paths in enumerate(part.column("paths").to_pylist()):
                    for p in paths:
                        wanted[first[row] + p["start"]:first[row] + p["start"] + p["edges"]] = True
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text[wanted])), pa.array(_long(anchor[wanted])),
                     pa.array(edge[wanted].view(np.int64)), pa.array(start[wanted].astype(np.int32))],
                    names=["doc_id", "anchor", "edge", "start"])
    return run


def repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """Spans of words that repeat a run of ``window`` words of a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  The
    result has ``doc_id, start, words`` with ``start`` counted from 0; spans
    of one document may overlap.  Null texts and texts of fewer than
    ``window`` words have none, nor have rows without an id.  Rows that share
    an id count as one document, which never repeats itself.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    paths = docs.mapInArrow(_paths(window), _PATHS)
    anchors = (paths.groupBy("anchor").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
               .where("source < last").select("anchor"))
    shared = stored(paths.join(anchors, "anchor"), "paths")
    sources = shared.groupBy("anchor", "path").agg(F.min("doc_id").alias("source"))
    branching = sources.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    placed = shared.join(sources, ["anchor", "path"])
    straight = (placed.where("doc_id > source")
                .select("doc_id", "start", (F.col("edges") + (window - 1)).alias("words")))
    sources = (placed.where("doc_id = source").join(branching, "anchor", "left_semi")
               .groupBy("doc_id").agg(F.collect_list(F.struct("start", "edges")).alias("paths")))
    edges = docs.join(sources, "doc_id").mapInArrow(_edges_at_sources(window), _EDGES)
    firsts = (edges.groupBy("anchor", "edge").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
              .where("source < last").drop("last"))
    single = (edges.join(firsts, ["anchor", "edge"]).where("doc_id > source")
                 .select("doc_id", "start", F.lit(window).alias("words")))
    return straight.unionByName(single)


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            counts, removed, kept = [], [], []
            for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                words = (text or "").encode().split()
                keep = np.ones(len(words), bool)
                for span in spans or ():
                    keep[span["start"]:span["start"] + span["words"]] = False
                counts.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                kept.append(b" ".join(compress(words, keep.tolist()) if removed[-1] else words))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """Each document's words without those that ``repeated_spans`` covers.

    Returns ``doc_id, n_words, n_removed, kept_text`` for every row of
    ``docs``, the kept words joined by one space.  A null text has no words.
    """
    docs = docs.select("doc_id", "text")
    spans = (repeated_spans(docs, window).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "words")).alias("spans")))
    # Without null ids, this join moves the same rows as the one in repeated_spans, and Spark moves them once.
    joined = docs.where("doc_id is not null").join(spans, "doc_id", "left")
    alone = docs.where("doc_id is null").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return joined.unionByName(alone).mapInArrow(
        _without_spans, "doc_id long, n_words long, n_removed long, kept_text string")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are gone, with its digest."""
    return (remove_repeated_spans(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))
