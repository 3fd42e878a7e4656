"""Find benchmark questions in a corpus, also when their numbers or names were changed.

Both sides are reduced to templates: numbers, units and names become typed
slots, other words are lower-cased.  Runs of ``window`` template words are
hashed and joined.  Where a document and an item line up, the values in their
slots are compared.  Runs with the item's own values are copies.  In the others,
a re-parameterised question replaces each value by the same other value
throughout a series of neighbouring runs, a chance match does not.

Names are told by their capital letters, so a copy in another letter case can
have another template.  The item's own words are therefore also searched for in
lower case.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.tables import read_table

BROADCAST_BYTES = 8 << 20  # text of benchmark items up to which their windows go to every task

UNITS = ["mm", "cm", "m", "km", "g", "kg", "mg", "ml", "l", "s", "min", "h", "hours", "minutes", "seconds", "days",
         "weeks", "years", "miles", "feet", "inches", "pounds", "dollars", "euros", "cents", "percent", "meters",
         "kilometers", "grams", "kilograms", "liters", "degrees"]

# A word or number with the end of the sentence before it, if there is one.
_WORD = r"(?:\p{N}+(?:[.,]\p{N}+)*|[\p{L}\p{M}]+)"
_TOKEN = r"(?:[.!?:\n][^\p{L}\p{N}]*)?" + _WORD
_NUMBER, _NAME, _UNIT = "<number>", "<name>", "<unit>"


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit("."), text), F.lit(_TOKEN), F.lit(0))


def _bare(token: Column) -> Column:
    return F.lower(F.regexp_replace(token, r"^[^\p{L}\p{N}]+", ""))


def _template(tokens: Column) -> Column:
    """Capitals that open a sentence carry its mark, so a token that starts with one is a name."""
    return F.transform(tokens, lambda t: F.when(t.rlike(r"^\p{Lu}\p{Ll}"), F.lit(_NAME))
                       .when(t.rlike(r"^\P{L}*\p{N}"), F.lit(_NUMBER))
                       .when(t.isin(UNITS), F.lit(_UNIT))
                       .when(t.rlike(r"^\p{L}"), F.lower(t)).otherwise(_bare(t)))


def _words(text: Column) -> Column:
    """All words and numbers in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, not again for each element that ``body`` looks at."""
    return F.transform(F.array(value), body)[0]


def _windows(template: Column, window: int) -> Column:
    """Hashes of the runs of ``window`` template words."""
    return _once(template, lambda t: F.when(F.size(t) >= window, F.transform(
        F.sequence(F.lit(1), F.size(t) - window + 1), lambda i: F.xxhash64(F.slice(t, i, window)))))


def _tells(template: Column, window: int, min_words: int) -> Column:
    """For each run of ``window`` template words, whether it has ``min_words`` different plain words."""
    slots = F.array(F.lit(_NUMBER), F.lit(_NAME), F.lit(_UNIT))
    return _once(template, lambda t: F.when(F.size(t) >= window, F.transform(
        F.sequence(F.lit(1), F.size(t) - window + 1),
        lambda i: F.size(F.array_except(F.slice(t, i, window), slots)) >= min_words)).otherwise(F.array().cast("array<boolean>")))


def _literal_copies(docs: DataFrame, items: DataFrame, window: int, min_words: int, bound: bool) -> DataFrame:
    """Documents that hold ``window`` words of an item in a row, in any letter case.

    Runs with fewer than ``min_words`` different words, numbers not counted, identify nothing.
    """
    def telling(words: Column, at: Column) -> Column:
        return F.size(F.array_distinct(F.filter(F.slice(words, at + 1, window), lambda w: w.rlike(r"^\p{L}")))) >= min_words

    asked = items.select("item_id", _words(F.col("text")).alias("asked"))
    sought = (asked.select("item_id", "asked", F.posexplode(_windows(F.col("asked"), window)).alias("item_at", "run"))
              .where(telling(F.col("asked"), F.col("item_at"))).select("item_id", "item_at", "run"))
    runs = docs.select("doc_id", F.posexplode(_windows(_words(F.col("text")), window)).alias("at", "run"))
    return (runs.join(F.broadcast(sought) if bound else sought, "run")
            .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
            .agg(F.count("*").alias("n_windows"), F.min("at").alias("start"),
                 (F.max("at") - F.min("at") + window).alias("words"), F.lit(False).alias("reparameterised"))
            .drop("shift"))


def _whole_copies(docs: DataFrame, items: DataFrame, window: int, bound: bool) -> DataFrame | None:
    """Documents that hold all words and numbers of an item in a row, or None if there is nothing to look for.

    Documents are found by the hash of the item's first ``window`` words, or of all if it has fewer.
    """
    asked = items.select("item_id", _words(F.col("text")).alias("asked")).where(F.size("asked") > 0).distinct()
    lengths = [r.n for r in asked.select(F.least(F.size("asked"), F.lit(window)).alias("n")).distinct().collect()]
    if not lengths:
        return None
    opening = asked.select("item_id", "asked", F.xxhash64(F.slice("asked", 1, window)).alias("run"))
    runs = docs.select("doc_id", F.explode(_once(_words(F.col("text")), lambda t: F.array_distinct(F.flatten(F.array(*[
        F.coalesce(_windows(t, n), F.array().cast("array<bigint>")) for n in lengths]))))).alias("run"))
    found = runs.join(F.broadcast(opening) if bound else opening, "run").select("doc_id", "item_id", "asked").distinct()

    def places(found: Column) -> Column:
        return F.when(F.size(found) >= F.size("asked"), F.filter(
            F.sequence(F.lit(1), F.size(found) - F.size("asked") + 1),
            lambda i: F.slice(found, i, F.size("asked")) == F.col("asked")))

    return (found.join(docs.select("doc_id", "text"), "doc_id")
            .select("doc_id", "item_id", F.size("asked").alias("words"), _once(_words(F.col("text")), places).alias("places"))
            .where(F.size("places") > 0)
            .select("doc_id", "item_id", F.size("places").cast("long").alias("n_windows"), (F.col("places")[0] - 1).alias("start"),
                    "words", F.lit(False).alias("reparameterised")))


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 8, min_words: int = 5) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. The result has one row per document and item: ``doc_id,
    item_id, n_windows`` (runs that match), ``start`` and ``words`` (place in
    the document, in words and numbers) and ``reparameterised`` (whether slot
    values differ). Runs with fewer than ``min_words`` different plain words
    identify nothing. Items without any other run, such as short questions, are
    found where all their words and numbers stand in a row, and each such place
    counts as one run. Copies are found in any letter case. Null ids and texts
    match nothing.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    items = items.select("item_id", "text").where("item_id is not null and text is not null").dropDuplicates()
    bound = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] <= BROADCAST_BYTES

    slots = F.array(F.lit(_NUMBER), F.lit(_NAME), F.lit(_UNIT))
    template = _template(_tokens(F.col("text")))
    items = items.withColumn("tells", _tells(template, window, min_words))
    sought = (items.select("item_id", "tells", F.posexplode(_windows(template, window)).alias("item_at", "run"))
              .where(F.col("tells")[F.col("item_at")]).select("item_id", "item_at", "run"))
    runs = docs.select("doc_id", F.posexplode(_windows(_template(_tokens(F.col("text"))), window)).alias("at", "run"))
    # Where an item stands in a document, all its runs have the same shift.
    found = (runs.join(F.broadcast(sought) if bound else sought, "run")
             .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
             .agg(F.array_sort(F.collect_set("item_at")).alias("places")))
    first = F.col("places")[0]

    def pairs(sides: Column) -> Column:
        return F.transform(F.sequence(first + 1, F.element_at("places", -1) + window), lambda i: F.struct(
            F.element_at(sides["template"], i).alias("kind"),
            _bare(F.element_at(sides["asked"], i)).alias("asked"),
            _bare(F.try_element_at(sides["found"], (i + F.col("shift")).cast("int"))).alias("found")))

    def filled(pairs: Column) -> Column:
        return F.transform("places", lambda at: F.struct(at.alias("at"), F.filter(
            F.slice(pairs, at - first + 1, window), lambda p: F.array_contains(slots, p["kind"])).alias("slots")))

    def passages(runs: Column) -> Column:
        """Runs with a changed value and runs without one, each with the number of its unbroken series."""
        return F.concat(*[F.transform(
            F.filter(runs, lambda r: F.exists(r["slots"], lambda p: ~p["asked"].eqNullSafe(p["found"])) == changed),
            lambda r, i: F.struct(r["at"].alias("at"), (r["at"] - i).alias("series"), F.lit(changed).alias("changed"),
                                  r["slots"].alias("slots"))) for changed in (False, True)])

    asked = items.select("item_id", _tokens(F.col("text")).alias("asked"))
    sides = F.struct(_template(F.col("asked")).alias("template"), "asked", _tokens(F.col("text")).alias("found"))
    aligned = (found.join(asked, "item_id").join(docs.select("doc_id", "text"), "doc_id")
               .select("doc_id", "item_id", "shift", F.inline(_once(_once(_once(sides, pairs), filled), passages))))
    # Each value asked for must have one counterpart in a series; runs that repeat the item's own values always do.
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda p: F.struct(p["kind"], p["asked"]))))
    leaks = (aligned.groupBy("doc_id", "item_id", "shift", "changed", "series")
             .agg(F.count("*").alias("n_windows"), F.min("at").alias("first"), F.max("at").alias("last"),
                  F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
             .where(consistent)
             .groupBy("doc_id", "item_id", "shift")
             .agg(F.sum("n_windows").alias("n_windows"), (F.min("first") + F.col("shift")).alias("start"),
                  (F.max("last") - F.min("first") + window).alias("words"), F.max("changed").alias("reparameterised"))
             .drop("shift"))
    ways = [leaks, _literal_copies(docs, items, window, min_words, bound),
            _whole_copies(docs, items.where(~F.exists("tells", lambda t: t)), window, bound)]
    # A run can be found in several ways; each way counts it once.
    counted = [way.withColumn("way", F.lit(i)) for i, way in enumerate(ways) if way is not None]
    facts = [F.min("start").alias("start"), F.max("words").alias("words"),
             F.max("reparameterised").alias("reparameterised")]
    return (reduce(DataFrame.unionByName, counted)
            .groupBy("doc_id", "item_id", "way").agg(F.sum("n_windows").alias("n_windows"), *facts)
            .groupBy("doc_id", "item_id").agg(F.max("n_windows").alias("n_windows"), *facts))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
