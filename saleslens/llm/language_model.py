"""Score texts with a bigram model that grows with the corpus it is counted on.

A word's probability after another is its count there, smoothed by the word's
overall frequency.  Every word is a context of its own.

The model is never in one place.  Documents are dealt into blocks, and each
block sends its distinct bigrams once to the shards that hold them, with their
training counts.  A shard builds a trie of what it received: Elias-Fano coded
words, pointers to their contexts and the contexts themselves, beside
quantised logarithms of the smoothed counts.  It answers every block's bigrams by
successor search below the word.  The block divides by how often each context was
seen, which it knows from the answers since a context is a word of the same text,
and adds up its documents' scores.  Bigrams of a word that would fill much of a
shard are spread over all shards by their context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.elias_fano import EliasFano, mapped
from saleslens.llm.tables import read_table, stored
from saleslens.llm.words import split_words, text_slices

SPREAD = 16             # words with more than this part of a shard's share of the tokens are spread
BLOCK_BYTES = 4 << 20
SMOOTHING = 300.0       # weight of the overall frequency, in words seen after a context
STEP = 2048             # quantised values to a power of ten
END = np.uint64(1)      # stands for the end of a text

_ASKED = "shard int, block int, words array<long>, sizes array<int>, contexts array<long>, counts array<int>"
_ANSWERS = "shard int, block int, seen array<long>, codes array<short>"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word, lower-cased, and of the end after each text."""
    words = split_words(texts, lower=True)
    ends = words.first[1:]
    return np.insert(words.text, ends, np.arange(len(ends))), np.insert(words.hash, ends, END)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, slice_bytes=BLOCK_BYTES):
            word, n = np.unique(_tokens(part.column("text"))[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])


class Frequent:
    """The words whose bigrams are spread over all shards, with their counts, and the totals over all words."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int, shards: int):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.unseen, self.shards = total + distinct + 1, shards

    def number(self, words: np.ndarray) -> np.ndarray:
        """Numbers from 1 for frequent words, 0 for others."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, place + 1, 0)


class Bigrams:
    """Distinct bigrams of a block, ordered by shard, word and context.

    ``names`` are the block's words; ``word`` and ``context`` are places in
    them. ``which`` has the bigram of each token, ``heads`` the first bigram of
    each word in a shard.
    """

    def __init__(self, words: np.ndarray, frequent: Frequent):
        self.names, name = np.unique(words, return_inverse=True)
        size = len(self.names)
        # The last token is the end of a text, as is what stands before the first.
        pairs, which = np.unique(name * size + np.roll(name, 1), return_inverse=True)
        word, context = pairs // size, pairs % size
        high = (self.names >> np.uint64(32)).astype(np.int64)
        shard = (high[word] + np.where(frequent.number(self.names)[word] > 0, high[context], 0)) % frequent.shards
        order = np.argsort(shard, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.word, self.context, self.shard, self.which = word[order], context[order], shard[order], place[which]
        self.heads = np.flatnonzero(np.r_[True, (np.diff(self.word) != 0) | (np.diff(self.shard) != 0)])


def _lists(cuts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(values))


def _ask(frequent: Frequent):
    def run(table: pa.Table) -> pa.Table:
        text, words = _tokens(table.column("text").combine_chunks())
        found = Bigrams(words, frequent)
        trained = table.column("trained").to_numpy()[text]
        counts = np.bincount(found.which[trained], minlength=len(found.word))
        shards, first = np.unique(found.shard, return_index=True)
        cuts = np.r_[first, len(found.word)]
        heads = np.searchsorted(found.heads, cuts)
        names = found.names.view(np.int64)
        return pa.table([pa.array(shards.astype(np.int32)), pa.array(np.full(len(shards), table.column("block")[0].as_py(), np.int32)),
                         _lists(heads, names[found.word[found.heads]]),
                         _lists(heads, np.diff(np.r_[found.heads, len(found.word)]).astype(np.int32)),
                         _lists(cuts, names[found.context]), _lists(cuts, counts.astype(np.int32))],
                        names=["shard", "block", "words", "sizes", "contexts", "counts"])
    return run


class Trie:
    """Bigrams of one shard: words, the range of contexts below each, and a coded smoothed count for each pair."""

    def __init__(self, words: np.ndarray, contexts: np.ndarray, counts: np.ndarray, frequent: Frequent):
        names, contexts = np.unique(contexts, return_inverse=True)
        self.names = EliasFano(names)
        order = np.lexsort((contexts, words))
        words, contexts, counts = words[order], contexts[order], counts[order]
        new = np.flatnonzero(np.r_[True, (np.diff(contexts) != 0) | (words[1:] != words[:-1])])
        counts = np.add.reduceat(counts, new)
        words, contexts = words[new], contexts[new]
        heads = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
        self.words = EliasFano(words[heads])
        self.pointers = EliasFano(heads.astype(np.uint64))
        self._width = np.uint64(len(names))
        sizes = np.diff(np.r_[heads, len(words)])
        node = np.repeat(np.arange(len(heads), dtype=np.uint64), sizes)
        self.contexts = EliasFano(node * self._width + contexts.astype(np.uint64))
        number = frequent.number(words[heads])
        seen = np.add.reduceat(counts, heads)
        if len(frequent.counts):  # other shards have a part of a frequent word's bigrams
            seen = np.where(number > 0, frequent.counts[np.maximum(number, 1) - 1], seen)
        self.seen = mapped(seen)
        smoothed = counts * (frequent.unseen / SMOOTHING) + np.repeat(seen, sizes) + 1
        self.codes = mapped(np.minimum(np.round(np.log10(smoothed) * STEP), 65_535).astype(np.uint16))

    def look_up(self, words: np.ndarray, sizes: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each word and code of each of its ``sizes`` bigrams, all of which the trie holds."""
        node = self.words.successor(words)
        below = np.repeat(node, sizes).astype(np.uint64) * self._width
        place = self.contexts.successor(below + self.names.successor(contexts).astype(np.uint64))
        return self.seen[node], self.codes[place]


def _answer(frequent: Frequent):
    def run(table: pa.Table) -> pa.Table:
        lists = [table.column(c).combine_chunks() for c in ("words", "sizes", "contexts", "counts")]
        heads, cuts = (np.r_[0, np.cumsum(x.value_lengths().to_numpy())] for x in (lists[0], lists[2]))
        words, sizes, contexts, counts = (x.flatten().to_numpy() for x in lists)
        words, contexts = words.view(np.uint64), contexts.view(np.uint64)
        seen, codes = Trie(np.repeat(words, sizes), contexts, counts.astype(np.int64), frequent).look_up(words, sizes, contexts)
        return pa.table([table.column("shard"), table.column("block"), _lists(heads, np.asarray(seen, np.int64)),
                         _lists(cuts, np.asarray(codes).view(np.int16))], names=["shard", "block", "seen", "codes"])
    return run


def _add_up(frequent: Frequent):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        text, words = _tokens(docs.column("text").combine_chunks())
        found = Bigrams(words, frequent)
        answers = answers.sort_by("shard")
        seen = np.empty(len(found.names), np.int64)
        seen[found.word[found.heads]] = answers.column("seen").combine_chunks().flatten().to_numpy()
        codes = answers.column("codes").combine_chunks().flatten().to_numpy().view(np.uint16)
        n = docs.num_rows
        word = found.word[found.which]
        base = np.log10((seen + 1) / frequent.unseen)
        # What follows a word is counted as often as the word.
        score = codes / STEP + np.log10(SMOOTHING / frequent.unseen) - np.log10(seen + SMOOTHING)[found.context]
        return pa.table([docs.column("doc_id"), pa.array(np.bincount(text, minlength=n)),
                         pa.array(np.bincount(text, seen[word] > 0, n).astype(np.int64)),
                         pa.array(np.bincount(text, base[word], n)),
                         pa.array(np.bincount(text, score[found.which], n))],
                        names=["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, trained: Column) -> DataFrame:
    """Log10 probability of every text under a model counted on the texts where ``trained`` holds.

    Returns ``doc_id, n_tokens, n_known, base_score, score, train_tokens``. A
    text's end counts as a token, so a null or empty text has one.
    ``base_score`` is that of the words' overall frequencies alone. Rows may
    share an id or have none; each is scored by its text.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(trained, F.lit(False)).alias("trained"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    shards = max(blocks // 4, 1)

    counts = stored(docs.where("trained").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("n") * (SPREAD * shards) > total).collect()  # fewer than SPREAD for each shard
    frequent = Frequent(np.array([r.word for r in top], np.int64).view(np.uint64), np.array([r.n for r in top], np.int64),
                        total, distinct, shards)
    model = spark.sparkContext.broadcast(frequent)

    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    asked = dealt.groupBy("block").applyInArrow(lambda t: _ask(model.value)(t), _ASKED)
    answers = asked.groupBy("shard").applyInArrow(lambda t: _answer(model.value)(t), _ANSWERS)
    return (dealt.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(lambda d, a: _add_up(model.value)(d, a), _SCORES)
            .withColumn("train_tokens", F.lit(total).cast("long")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model counted on six of seven folds of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return (score_texts(read_table(spark, data_dir, "documents"), ~held_out)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
