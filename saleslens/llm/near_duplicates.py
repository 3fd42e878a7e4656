"""Group documents whose texts are equal or nearly so.

Texts are compared by their runs of five words, weighted by how often each
stands in the text.  A ProbMinHash signature draws, for every run, the events
of a Poisson process whose rate is the run's weight; each event picks a
register, which keeps the run that came first.  A run stops as soon as its
next event is later than all registers' own.  Two signatures agree in a
register with the probability Jaccard similarity of their texts.  A text that
repeats runs has a second signature in which every run weighs the same, so that
texts whose sets of runs are similar meet however often each repeats its own.

Signatures are cut into bands.  Documents that share a band are candidates,
and candidates are verified on their sets of runs:

1. In each band's bucket, every document is compared with one leader, another
   one in each band, and the links found give first groups.
2. Only pairs of a bucket that are still in different groups are compared
   then, so no link between groups is lost and a bucket of thousands of
   copies never becomes all its pairs. Bitmaps of the runs bound what two
   documents can share, and rule most of these pairs out inside the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.components import connected_components
from saleslens.llm.tables import read_table, stored
from saleslens.llm.words import grams, mix, split_words, text_slices

RUN_WORDS = 5
BANDS, BAND_REGISTERS = 28, 5  # at a similarity of 0.8 a pair shares no band in 1 of 70,000 cases

BITMAP_LONGS = 16

_FEATURES = "doc_id long, n_runs int, runs array<int>, bands array<long>, bitmap array<long>"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_runs(texts: pa.Array, length: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and number of each distinct run; a text of fewer words is one run of them all."""
    words = split_words(texts)
    sizes = np.diff(words.first)
    hashes = grams(words.hash, length)
    inside = np.flatnonzero(words.text[:len(hashes)] == words.text[length - 1:]) if len(hashes) else np.zeros(0, int)
    text, run = [words.text[inside]], [hashes[inside]]
    for n in range(1, length):
        short = np.flatnonzero(sizes == n)
        text.append(short)
        run.append(grams(words.hash, n)[words.first[short]] if len(short) else np.zeros(0, np.uint64))
    text, run = np.concatenate(text), np.concatenate(run)
    order = np.lexsort((run, text))
    text, run = text[order], run[order]
    new = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (run[1:] != run[:-1])][:len(text)])
    return text[new], run[new], np.diff(np.r_[new, len(text)])


def signatures(text: np.ndarray, run: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures of ``texts`` texts side by side: for each register the run whose event came first."""
    first = np.full((texts, registers), np.inf)
    winner = np.zeros((texts, registers), np.uint64)
    time = np.zeros(len(run))
    stream = mix(run)
    while len(run):
        with np.errstate(over="ignore"):
            stream = stream + _STEP
        draw = mix(stream)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weight
        register = text * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first.reshape(-1), register, time)
        won = first.reshape(-1)[register] == time
        winner.reshape(-1)[register[won]] = run[won]
        going = time < first.max(axis=1)[text]
        text, run, weight, time, stream = (x[going] for x in (text, run, weight, time, stream))
    return winner


def bitmaps(text: np.ndarray, run: np.ndarray, texts: int) -> np.ndarray:
    """One row of ``BITMAP_LONGS`` longs per text, with a bit set for each of its runs."""
    bits = np.zeros((texts, 64 * BITMAP_LONGS), bool)
    bits[text, run % np.uint32(bits.shape[1])] = True
    return np.packbits(bits, axis=1).view(np.int64)


def band_keys(text: np.ndarray, run: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """One key for each band of each text's signature."""
    bands = signatures(text, run, weight, texts, BANDS * BAND_REGISTERS).reshape(texts, BANDS, BAND_REGISTERS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2]).copy()
    with np.errstate(over="ignore"):
        for j in range(BAND_REGISTERS):
            key = mix(key * _STEP + bands[:, :, j])
    return key


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            text, run, count = word_runs(part.column("text"))
            sizes = np.bincount(text, minlength=part.num_rows)
            full = np.flatnonzero(sizes)
            if not len(full):
                continue
            text = np.searchsorted(full, text)
            weighted = band_keys(text, run, count.astype(float), len(full))
            even = weighted.copy()  # without repeated runs both signatures are the same
            repeating = np.unique(text[count > 1])
            if len(repeating):
                own = np.isin(text, repeating)
                even[repeating] = band_keys(np.searchsorted(repeating, text[own]), run[own], np.ones(own.sum()), len(repeating))
            differs = np.hstack([np.ones(even.shape, bool), even != weighted])
            key = np.hstack([weighted, even])[differs]
            run = (run >> np.uint64(32)).astype(np.uint32)
            bitmap = bitmaps(text, run, len(full))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(full)), pa.array(sizes[full].astype(np.int32)),
                 pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes[full])].astype(np.int32),
                                          run.view(np.int32)),
                 pa.ListArray.from_arrays(np.r_[0, np.cumsum(differs.sum(axis=1))].astype(np.int32), key.view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(0, bitmap.size + 1, BITMAP_LONGS, dtype=np.int32), bitmap.reshape(-1))],
                names=["doc_id", "n_runs", "runs", "bands", "bitmap"])


def _may_be_close(threshold: float) -> Column:
    """Whether documents ``a`` and ``b`` can reach ``threshold``: a bit that only one has is a run the other lacks."""
    differing = reduce(add, [F.bit_count(F.col("a.bitmap")[i].bitwiseXOR(F.col("b.bitmap")[i])) for i in range(BITMAP_LONGS)])
    most = (F.col("a.n_runs") + F.col("b.n_runs")) * ((1 - threshold) / (1 + threshold))
    return differing <= most + 0.5  # whole numbers are compared, so a half only absorbs rounding


def _verified(pairs: DataFrame, features: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``a, b`` with their sizes) whose sets of runs have a Jaccard similarity of ``threshold`` or more."""
    close = pairs.where(F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b")).select("a", "b").distinct()
    runs = features.select("doc_id", "runs")
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    return (close.join(runs.select(F.col("doc_id").alias("a"), F.col("runs").alias("runs_a")), "a")
            .join(runs.select(F.col("doc_id").alias("b"), F.col("runs").alias("runs_b")), "b")
            .where(shared >= threshold * (F.size("runs_a") + F.size("runs_b") - shared))
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The group of every document: ``doc_id, group_id, n_verified_links``.

    Two documents are linked if their texts are equal or their sets of
    five-word runs have a Jaccard similarity of ``threshold`` or more, and a
    group is what links connect. ``group_id`` is its smallest id.
    ``n_verified_links`` counts the links of the document, or of the first copy
    of its text, that were verified to form the group; in a large group that is
    a part of all its links. Texts without a word and rows without an id stay
    alone; rows that share an id count as one document.
    """
    docs = docs.select("doc_id", "text")
    keyed = (docs.where("doc_id is not null and text is not null")
             .select("doc_id", F.xxhash64("text").alias("hash"), F.hash("text").alias("check")))
    firsts = keyed.groupBy("hash", "check").agg(F.min("doc_id").alias("first"))
    copies = stored(keyed.join(firsts, ["hash", "check"]).groupBy("doc_id").agg(F.min("first").alias("first")), "copies")
    features = stored(docs.where("doc_id is not null and text is not null").mapInArrow(_features, _FEATURES), "runs")

    distinct = copies.where("doc_id = first").select("doc_id")
    rows = (features.select("doc_id", "n_runs", "bands").join(distinct, "doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", "n_runs", F.explode("bands").alias("band")))
    leader = F.min(F.struct(F.xxhash64("band", "doc_id").alias("draw"), F.col("doc_id").alias("a"), F.col("n_runs").alias("n_a")))
    leaders = rows.groupBy("band").agg(leader.alias("leader"), F.count("*").alias("n")).where("n > 1").select("band", "leader.*")
    members = stored(rows.join(leaders.select("band", "a", "n_a"), "band"), "members")
    pairs = members.where("a != doc_id").select("a", F.col("doc_id").alias("b"), "n_a", F.col("n_runs").alias("n_b"))
    links = stored(_verified(_ordered(pairs), features, threshold), "links")

    groups = connected_components(links)
    placed = (members.select("band", "doc_id", "n_runs").join(groups, F.col("doc_id") == F.col("node"), "left")
              .select("band", "doc_id", "n_runs", F.coalesce("component", "doc_id").alias("component")))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    apart = stored(placed.join(mixed.select("band"), "band").join(features.select("doc_id", "bitmap"), "doc_id"), "apart")
    a, b = apart.alias("a"), apart.alias("b")
    pairs = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.component") < F.col("b.component"))
                    & _may_be_close(threshold))
             .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"),
                     F.col("a.n_runs").alias("n_a"), F.col("b.n_runs").alias("n_b")))
    late = stored(_verified(_ordered(pairs), features, threshold), "links")
    if not late.isEmpty():
        links = stored(links.union(late).distinct(), "links")
        groups = connected_components(late.union(groups.select("component", "node")))
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_verified_links"))
    return (docs.select("doc_id").join(copies, "doc_id", "left")
            .join(groups.join(ends, "node").withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", F.coalesce("component", "first", "doc_id").alias("group_id"),
                    F.coalesce("n_verified_links", F.lit(0)).cast("long").alias("n_verified_links")))


def _ordered(pairs: DataFrame) -> DataFrame:
    """Name the smaller id of each pair ``a``, so that a pair found twice is one."""
    turn = F.col("a") > F.col("b")
    return pairs.select(*[F.when(turn, F.col(y)).otherwise(F.col(x)).alias(x)
                          for x, y in (("a", "b"), ("b", "a"), ("n_a", "n_b"), ("n_b", "n_a"))])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal or nearly equal texts that each document belongs to."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
