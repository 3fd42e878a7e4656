"""Draw the documents that resemble a target collection, by importance resampling.

Runs of one or two words are hashed into buckets. A bucket's gain says how
much more often it occurs in the target than in the documents, and a
document's weight is the mean gain of its runs. Adding Gumbel noise to the
weights and keeping the highest scores draws without replacement, with chances
in proportion to the exponentials of the weights.

The lowest score to keep is found by counting: each job counts the rows below
a few values between the known bounds and so narrows them. Nothing is sorted
but the rows drawn, and those by ranges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.tables import read_table, stored
from saleslens.operators.numbering import number_rows

BUCKETS = 10_000
CUTS = 15                      # values compared by one counting job
NO_ID = 2**63 - 1              # where rows without an id stand among ties

# Words of lower-cased UTF-8: digits, a to z, and every byte of a character beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def run_buckets(text: bytes, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of ``text``, and the bucket of each run of one or two of them."""
    words = _WORD.findall(text.lower())
    single = [crc32(w) for w in words]
    double = [crc32(b" " + w, before) for before, w in zip(single, words[1:])]
    return len(words), np.array(single + double, np.uint32) % buckets


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all ``texts`` fall in each bucket; null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                total += np.bincount(run_buckets(text.as_py() or b"", buckets)[1], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], ["bucket", "runs"])

    rows = (texts.select("text").mapInArrow(count, "bucket int, runs long")
            .groupBy("bucket").agg(F.sum("runs").alias("runs")).collect())  # at most one row for each bucket
    total = np.zeros(buckets, np.int64)
    for row in rows:
        total[row.bucket] = row.runs
    return total


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The logarithm, in thousandths, of how much more often a bucket occurs in the target; add-one smoothed."""
    s, t = float(docs.sum() + len(docs)), float(target.sum() + len(target))
    return np.array([floor(1000 * log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(docs.tolist(), target.tolist())],
                    np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row of ``docs``; without runs the weight is 0."""
    known = docs.sparkSession.sparkContext.broadcast(gains)
    kind = "struct<n_words: long, n_features: long, weight: long>"

    @F.arrow_udf(kind)
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gains = known.value
        for texts in batches:
            found = []
            for text in texts.cast(pa.large_binary()):
                words, runs = run_buckets(text.as_py() or b"", len(gains))
                found.append((words, len(runs), int(gains[runs].sum()) // max(1, len(runs))))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return docs.select("doc_id", weigh("text").alias("found")).select("doc_id", "found.*")


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by ``seed`` and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(uniform)))


def first_rows(rows: DataFrame, order: list[str], wanted: int) -> DataFrame:
    """The first ``wanted`` rows by ``order``, whole-number columns without nulls, found by counting alone.

    Where many rows tie in a column at the border, the next one divides them
    in the same way; the last column has no repeats. ``rows`` should be
    stored, as each job reads them.
    """
    tied, taken = F.lit(wanted > 0), F.lit(False)
    for column in map(F.col, order):
        low, high, count = rows.where(tied).agg(F.min(column), F.max(column), F.count("*")).first()
        if wanted >= count:
            break
        below = 0  # rows with a value less than low
        while low < high:
            step = max(1, (high - low) // (CUTS + 1))
            cuts = [low + step * i for i in range(1, CUTS + 1) if low + step * i <= high]
            counts = rows.where(tied).agg(*[F.count_if(column < c) for c in cuts]).first()
            under = [(c, n) for c, n in zip(cuts, counts) if n < wanted]
            over = [c for c, n in zip(cuts, counts) if n >= wanted]
            if under:
                low, below = under[-1]
            if over:
                high = over[0] - 1
        taken, tied = taken | (tied & (column < low)), tied & (column == low)
        wanted -= below
    return rows.where(taken | tied)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS) -> DataFrame:
    """Weigh all ``docs`` (``doc_id, text``) by their likeness to ``target`` (``text``) and rank the rows drawn.

    Drawn are ``percent`` of those with ``least_words`` or more, rounded down,
    highest scores first and the smaller id first among ties, a null id last.
    The others have no ``rank``. Rows that share an id are rows of their own.
    Null and empty texts weigh 0 and are never drawn, unless ``least_words`` is 0.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = stored(importance_weights(docs, gains)
                    .withColumns({"score": F.col("weight") + noise(seed), "row": F.monotonically_increasing_id()})
                    .withColumns({"place": -F.col("score"), "id": F.coalesce("doc_id", F.lit(NO_ID))}), "importance")
    fit = scored.where(F.col("n_words") >= least_words)
    order = ["place", "id", "row"]
    drawn = number_rows(first_rows(fit, order, percent * fit.count() // 100).select(*order), order, "rank")
    return (scored.join(drawn.select("row", "rank"), "row", "left")
            .select("doc_id", "n_words", "n_features", "weight", "score", "rank"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight and score against the benchmark texts, and the rank of those drawn."""
    docs, target = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
