import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from saleslens.llm.mixing import mix_documents, mixed_texts, source_targets
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, source string"


def brute_targets(sizes, weights=(5, 2, 1), share=1.5, repeats=2):
    """Share out by weight, cut those above their limit, and share out the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    open_ = set(names)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        over = {s for s in open_ if target[s] >= repeats * sizes[s]}
        left = sum(target[s] - repeats * sizes[s] for s in over)
        target.update({s: float(repeats * sizes[s]) for s in over})
        open_ -= over
    return target


def made_up_sources(rng, count):
    return {rng.choice(["", "é", "Z", "a"]) + str(i): rng.choice([0, 3, 50, 1000, 10**6]) for i in range(count)}


@pytest.mark.parametrize("count", [1, 2, 7, 40])
def test_targets_match_repeated_sharing(spark, count):
    sizes = made_up_sources(random.Random(count), count) | {None: 70}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(brute_targets(sizes))


def mixed(docs, **options):
    mix = mix_documents(docs, **options)
    return mix, sorted(mix.pieces.collect(), key=lambda p: (p.slot, p.offset))


def test_slots_take_equal_blocks_of_shuffled_sources(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.choice([1, 5, 40, 900]), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix, pieces = mixed(docs, block_words=100)
    words, source = {i: len(t.split()) for i, t, _ in rows}, {i: s for i, _, s in rows}
    targets = {r.source: r.target for r in mix.sources.collect()}

    blocks, times = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for p in pieces:
        assert p.offset == blocks[p.slot, source[p.doc_id]]  # without gaps, from one source
        blocks[p.slot, source[p.doc_id]] += p.length
        for word in range(p.start, p.start + p.length):
            times[p.doc_id][word] += 1
    assert len({slot for slot, _ in blocks}) == len(blocks)
    for name, target in targets.items():
        own = [n for (_, s), n in blocks.items() if s == name]
        assert max(own) - min(own) <= 1 and abs(sum(own) - target) <= 0.5
    # Every word of a source is taken equally often, or once more.
    for name in targets:
        counts = {times[i][w] for i in words if source[i] == name for w in range(words[i])}
        assert max(counts) <= 2 and max(counts) - min(counts) <= 1

    # Any first part of the mix is close to the targets.
    total = sum(targets.values())
    for upto in (20, 100, 300):
        for name, target in targets.items():
            own = sum(s == name for slot, s in blocks if slot < upto)
            assert abs(own - upto * target / total) < 3


def test_same_mix_however_rows_are_partitioned(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    plain = [tuple(p)[:2] + tuple(p)[3:] for p in mixed(docs)[1]]
    assert plain == [tuple(p)[:2] + tuple(p)[3:] for p in mixed(docs.repartition(7))[1]]
    assert plain != [tuple(p)[:2] + tuple(p)[3:] for p in mixed(docs, seed=2)[1]]


def test_texts_of_pieces_give_the_documents(spark):
    rows = [(1, "  one two\nthree\t four  ", "a"), (2, "é" * 50 + " b", "a"), (3, None, "b"), (4, "x", None), (5, " ", "b")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("start", F.lit("own column"))
    mix, _ = mixed(docs, block_words=2, share=1.0, repeats=1)
    parts = defaultdict(list)
    for p in mixed_texts(docs, mix.pieces).collect():
        assert len(re.findall(r"\S+", p.text)) == p.length
        parts[p.doc_id].append((p.start, p.text))
    assert {i: "".join(t for _, t in sorted(own)) for i, own in parts.items()} == {
        i: t for i, t, _ in rows if t and t.strip()}


def test_odd_rows(spark):
    assert mixed(spark.createDataFrame([], SCHEMA))[1] == []
    assert mixed(spark.createDataFrame([(1, None, "a"), (None, "", None)], SCHEMA))[1] == []
    same = [(None, "a b c", "s")] * 3 + [(7, "d " * 5000, "s")]
    mix, pieces = mixed(spark.createDataFrame(same, SCHEMA), share=2.0)
    assert len({p.row for p in pieces}) == 4 and sum(p.length for p in pieces) == 2 * 5009
    # Many tiny sources: each keeps its target.
    tiny = [(i, "w w", f"s{i}") for i in range(500)]
    mix, pieces = mixed(spark.createDataFrame(tiny, SCHEMA), block_words=50)
    assert sum(p.length for p in pieces) == sum(r.words for r in mix.sources.collect())
