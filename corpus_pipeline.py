"""Prepare a document table for training: filter, deduplicate, decontaminate and pack it.

``STAGES`` names the steps in order. Each takes ``(spark, docs, data_dir)``
and returns the documents it keeps, with their columns; the last returns
training sequences. ``run`` applies them to the ``documents`` of a folder and
writes every step's result, so a later step never repeats an earlier one.

Every row is a document of its own, whatever its ``doc_id``: ids may repeat or
be null. Columns beside ``doc_id`` and ``text`` pass through unchanged, whatever
their names, but for ``n_chars``, which follows the text. A null text counts as
empty; rows without words are never copies of each other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.decontamination import find_leaks
from saleslens.llm.near_duplicates import near_duplicate_groups
from saleslens.llm.packing import pack
from saleslens.llm.repeated_lines import drop_lines, kept_line_bitmaps
from saleslens.llm.tables import read_table, stored
from saleslens.llm.toxicity import fit_scorer, labelled_documents, score_toxicity

TOXIC_SCORE = 0.3


def _rows(docs: DataFrame) -> DataFrame:
    """``text`` under a key of its own for each row, named ``doc_id``, with all other columns put aside in ``row``.

    Keys are places in the stored table, so they stay the same however often it is read.
    """
    return docs.select(F.monotonically_increasing_id().alias("doc_id"), "text",
                       F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def _documents(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below ``TOXIC_SCORE``."""
    scorer = fit_scorer(labelled_documents(docs, read_table(spark, data_dir, "labels")))
    return _documents(score_toxicity(_rows(docs), scorer).where(F.col("toxicity.score") < TOXIC_SCORE), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document, without the lines that three or more share."""
    rows = _rows(docs)
    kept = drop_lines(rows, kept_line_bitmaps(rows))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("row", F.when(F.col("n_dropped") > 0, F.col("row").withField("n_chars", length))
                               .otherwise(F.col("row")))
    return _documents(kept, docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of equal or nearly equal texts, in the order of the table."""
    rows = _rows(docs)
    copies = near_duplicate_groups(rows).where("doc_id != group_id").select("doc_id")
    return _documents(rows.join(copies, "doc_id", "left_anti"), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark item."""
    rows = _rows(docs)
    leaks = find_leaks(rows, read_table(spark, data_dir, "benchmark")).select("doc_id")
    return _documents(rows.join(leaks, "doc_id", "left_anti"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of up to 2048 ids, each from one document."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
