"""Mix sources to target weights by a low-discrepancy schedule.

A mix is a row of slots. Slot n stands at n times the golden section, modulo
1, and belongs to the source whose stretch of the cumulative targets holds
that point. Such points fill the line evenly from the start, so every stretch
of the mix holds the sources in nearly their final shares.

A source's documents are shuffled by a hash and laid end to end, again from
the first when the target is larger than the source. This stream is cut into
as many equal blocks of words as the source has slots, and its k-th slot takes
the k-th block, so a source yields exactly its target.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslens.llm.running_totals import total_before
from saleslens.llm.tables import read_table, stored

# Neighbouring Fibonacci numbers: their ratio is the golden section, and products of both fit in 64 bits.
STEP, PERIOD = 1_134_903_170, 1_836_311_903
SLOTS_IN_PART = 1 << 16
BROADCAST_SOURCES = 100_000   # up to which a table with one row for each source goes to every task
WORD = r"[^\x20\x09-\x0D]+"
WORD_WITH_SPACE = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+\z)?"


class Mix(NamedTuple):
    documents: DataFrame  # row, doc_id, origin, size: every document, its words counted
    sources: DataFrame    # origin, source, source_size, target, words (the target as a whole number)
    pieces: DataFrame     # slot, offset (words before it in the slot), row, doc_id, text_hash, start, length


def _origin() -> Column:
    """The source as a key that is never null."""
    return F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source")))


def with_sources(rows: DataFrame, sources: DataFrame, count: int) -> DataFrame:
    """Join facts of ``count`` sources to ``rows`` without sending a large source's rows to one task."""
    return rows.join(F.broadcast(sources) if count <= BROADCAST_SOURCES else sources, "origin")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   repeats: int = 2) -> DataFrame:
    """Words that each source gives to a mix of ``share`` times all words.

    ``sizes`` has ``source`` and ``size``. Sources take ``weights`` in turn,
    in code-point order, the null source last. None gives more than
    ``repeats`` times its words; what it can't give goes to the others by
    weight. There is one row for each source, so the windows stay small.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.array(*map(F.lit, weights))[number % len(weights)])
               .withColumn("limit", F.col("source_size") * repeats))
    # Fill sources like vessels, the one that is full first at the front: the level holds from the first not full.
    full_at = F.col("limit") / F.col("weight")
    by_limit = Window.orderBy(full_at, F.col("source").asc_nulls_last())
    given = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - given) / weight_left
    filled = (sources.withColumns({"full_at": full_at, "place": F.row_number().over(by_limit), "level": level})
              .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level")))
                          .over(everything)["level"]))
    target = F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight"))
    return (filled.withColumn("target", target)
            .select(_origin().alias("origin"), "source", "source_size", "target",
                    F.least(F.round("target").cast("long"), "limit").alias("words")))


def slot_schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """The ``slot`` numbers of each ``origin`` and their ``rank`` among its slots, both from 0.

    Slots hold about ``block_words`` words. A source with so small a target
    that no point meets it gets one slot after all others.
    """
    total, count = sources.agg(F.sum("words"), F.count("*")).first()
    slots = ceil((total or 0) / block_words)
    cell = PERIOD // (4 * count + 1) + 1
    end = F.sum("words").over(Window.orderBy("origin")) / max(1, total or 0) * PERIOD
    stretches = (sources.withColumn("to", F.floor(end))
                 .withColumn("from", F.coalesce(F.lag("to").over(Window.orderBy("origin")), F.lit(0)))
                 .where("`from` < `to`")
                 .select("origin", "from", "to", F.expr(f"explode(sequence(`from` div {cell}, (`to` - 1) div {cell}))")
                         .alias("cell")))
    points = (sources.sparkSession.range(slots)
              .select(F.col("id").alias("slot"), (F.col("id") % PERIOD * STEP % PERIOD).alias("point"))
              .withColumn("cell", F.expr(f"point div {cell}")))
    met = points.join(stretches, "cell").where("point >= `from` and point < `to`").select("slot", "origin")
    missed = (sources.where("words > 0").join(met.select("origin").distinct(), "origin", "left_anti")
              .select((F.row_number().over(Window.orderBy("origin")) + slots - 1).cast("long").alias("slot"), "origin"))
    parts = met.union(missed).withColumns({"part": F.expr(f"slot div {SLOTS_IN_PART}"), "one": F.lit(1)})
    return total_before(parts, "origin", "part", ["slot"], "one", "rank").select("slot", "origin", "rank")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
                  block_words: int = 1024, seed: int = 1) -> Mix:
    """Mix ``docs`` (``doc_id, text, source``; other columns are left out) to the targets of ``source_targets``.

    Null and empty texts have no words and give no piece. Rows with equal ids
    stay rows of their own, also if they are equal throughout. The same rows
    and ``seed`` always give the same mix, however they are partitioned.
    """
    order = ["shuffle", "doc_id", "text_hash"]
    documents = stored(
        docs.select("doc_id", _origin().alias("origin"), "source", F.xxhash64("text").alias("text_hash"),
                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                    F.xxhash64(F.lit(seed), "doc_id").alias("shuffle"))
        .repartitionByRange("origin", *order)
        .withColumns({"block": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "mix-sizes")
    sources = stored(source_targets(documents, weights, share, repeats), "mix-sources")
    schedule = slot_schedule(sources, block_words)
    slots = schedule.groupBy("origin").agg(F.count("*").alias("slots"))

    # The first `longer` blocks of a source have one word more than its other blocks.
    blocks = (sources.join(slots, "origin")
              .select("origin", "source_size", "words", F.expr("words div slots").alias("short"),
                      F.expr("words % slots").alias("longer")))
    holding = ("if({0} < longer * (short + 1), {0} div (short + 1), "
               "longer + ({0} - longer * (short + 1)) div greatest(short, 1L))")
    begin = "{0} * short + least({0}, longer)"
    placed = total_before(documents.where("size > 0"), "origin", "block", order, "size", "before")
    pieces = (with_sources(placed, blocks, sources.count())
              .withColumn("turn", F.expr("explode(sequence(0L, (words - 1) div source_size))"))
              .withColumn("low", F.expr("turn * source_size + before"))
              .withColumn("high", F.expr("least(low + size, words)"))
              .where("low < high")
              .withColumn("rank", F.expr(f"explode(sequence({holding.format('low')}, {holding.format('(high - 1)')}))"))
              .withColumn("block_begin", F.expr(begin.format("rank")))
              .withColumn("from", F.greatest("low", "block_begin"))
              .withColumn("to", F.least("high", F.expr(begin.format("(rank + 1)"))))
              .join(schedule, ["origin", "rank"])
              .select("slot", (F.col("from") - F.col("block_begin")).alias("offset"), "row", "doc_id", "text_hash",
                      (F.col("from") - F.col("low")).alias("start"), (F.col("to") - F.col("from")).alias("length")))
    return Mix(documents, sources, pieces)


def mixed_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """``pieces`` with their own part of the ``text``; a document's parts, joined in order, give it whole."""
    texts = (docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), "text")
             .dropDuplicates(["_id", "_hash"]))
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD_WITH_SPACE), F.lit(0)),
                    (F.col("start") + 1).cast("int"), F.col("length").cast("int"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return pieces.join(texts, same).withColumn("text", F.array_join(words, "")).drop("_id", "_hash")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted, with its source's size and target."""
    mix = mix_documents(read_table(spark, data_dir, "documents"))
    taken = mix.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
    return (with_sources(mix.documents.join(taken, "row", "left"), mix.sources.drop("source"), mix.sources.count())
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
